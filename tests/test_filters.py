"""The event filters and small checks on hand-made rows."""


from sessionlens.operators.approx import approx_daily_users
from sessionlens.operators.events import filter_event_names, filter_has_session, filter_hostname
from tests.events import HOST, event, frame, param


def _times(df):
    return sorted(r["event_timestamp"] for r in df.select("event_timestamp").collect())


def test_hostname_must_be_equal(spark):
    hosts = [HOST, HOST.upper(), "staging." + HOST, None, HOST]
    events = frame(spark, [event(host=h, ts=i) for i, h in enumerate(hosts)])
    assert _times(filter_hostname(events, HOST)) == [0, 4]


def test_event_names_in_the_list(spark):
    names = ["page_view", "purchase", "Page_View", "scroll", "purchase"]
    events = frame(spark, [event(name=n, ts=i) for i, n in enumerate(names)])
    assert _times(filter_event_names(events, ["page_view", "purchase"])) == [0, 1, 4]


def test_session_id_must_be_an_integer(spark):
    rows = [event(ts=0), event(sid=None, ts=1), event(sid=None, params=[param("ga_session_id", s="100")], ts=2)]
    assert _times(filter_has_session(frame(spark, rows))) == [0]


def test_an_empty_user_id_is_counted(spark):
    found = approx_daily_users(frame(spark, [event(user=""), event(user=None)])).first()
    assert found["approx_users"] == 1
