"""Property tests: operators against brute-force Python versions on random small inputs."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from sessionlens.config import ReportConfig
from sessionlens.functions import int_param, string_param
from sessionlens.operators import sessions
from sessionlens.operators.counting import stacked_id_counts
from sessionlens.operators.joins import assign_channels
from sessionlens.sources.schema import PARAMS_TYPE
from tests.events import event, frame, item, param

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["a", "b", "ga_session_id", None])
entries = st.builds(
    lambda k, s, i: Row(key=k, value=Row(string_value=s, int_value=i, double_value=None)),
    keys,
    st.one_of(st.none(), st.text("xyz ", max_size=3)),
    st.one_of(st.none(), st.integers(-5, 5)),
)
bags = st.one_of(st.none(), st.lists(entries, max_size=5))


def first(bag, key, slot):
    for entry in bag or []:
        if entry["key"] == key:
            return entry["value"][slot]
    return None


@SETTINGS
@given(st.lists(bags, min_size=1, max_size=8))
def test_bag_lookups_take_the_first_entry(spark, rows):
    df = spark.createDataFrame([(b,) for b in rows], f"p {PARAMS_TYPE.simpleString()}")
    got = df.select(string_param("p", "a"), int_param("p", "ga_session_id")).collect()
    assert [tuple(r) for r in got] == [(first(b, "a", "string_value"), first(b, "ga_session_id", "int_value")) for b in rows]


records = st.lists(
    st.tuples(st.sampled_from(["k1", "k2"]), st.sampled_from(["u1", "u2", "u3", None]),
              st.sampled_from(["s1", "s2", None]), st.booleans(), st.one_of(st.none(), st.booleans())),
    min_size=1, max_size=25,
)


@SETTINGS
@given(records)
def test_stacked_counts_equal_distinct_counts(spark, rows):
    df = spark.createDataFrame(rows, "k string, u string, s string, c1 boolean, c2 boolean")
    got = {r["k"]: r.asDict() for r in stacked_id_counts(
        df, ["k"], [("u", [("users", F.lit(True)), ("u_c1", F.col("c1"))]), ("s", [("sessions", F.lit(True)), ("s_c2", F.col("c2"))])]
    ).collect()}
    for k in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == k]
        assert got[k]["users"] == len({r[1] for r in mine if r[1] is not None})
        assert got[k]["u_c1"] == len({r[1] for r in mine if r[1] is not None and r[3]})
        assert got[k]["sessions"] == len({r[2] for r in mine if r[2] is not None})
        assert got[k]["s_c2"] == len({r[2] for r in mine if r[2] is not None and r[4]})
    assert set(got) == {r[0] for r in rows}


RULES = [("^cpc$", ".*", "Paid"), ("cpc", "^searchly$", "Paid"), ("^organic$", ".*", "Organic"),
         ("none", "direct", "Direct"), ("^unknown$", "^unknown$", "Unassigned"), ("^sms$", None, "SMS")]
values = st.one_of(st.none(), st.sampled_from(["cpc", "CPC", "cpc\n", "organic", "(none)", "unknown", "sms", "x"]))
sources = st.one_of(st.none(), st.sampled_from(["searchly", "Searchly ", "(direct)", "unknown", "g"]))


def brute_channels(source, medium):
    if source is None or medium is None:
        return ["Other"]
    hits = [label for mp, sp, label in RULES
            if sp is not None and re.search(mp.replace("$", r"\Z"), medium.lower()) and re.search(sp.replace("$", r"\Z"), source.lower())]
    return sorted(hits) or ["Other"]


@SETTINGS
@given(st.lists(st.tuples(sources, values), min_size=1, max_size=10, unique=True))
def test_channel_fan_out_matches_brute_force(spark, pairs):
    rules = spark.createDataFrame(RULES, "medium_pattern string, source_pattern string, channel_group string")
    df = spark.createDataFrame(pairs, "source string, medium string")
    got = {}
    for r in assign_channels(df, rules, "source", "medium").collect():
        got.setdefault((r["source"], r["medium"]), []).append(r["channel_group"])
    assert {k: sorted(v) for k, v in got.items()} == {p: brute_channels(*p) for p in pairs}


def test_facts_do_not_depend_on_partitioning(spark):
    rows = []
    for n in range(60):
        rows.append(event("20251201" if n % 3 else "20251202", ["page_view", "view_item", "add_to_cart"][n % 3],
                          user=None if n % 7 == 0 else f"{n % 5}.1", sid=None if n % 11 == 0 else n % 4,
                          url=f"https://www.northtrail.example/categories/c{n % 3}/p{n % 2}/",
                          items=[item(sku=n % 13, category=f"c{n % 3}")] if n % 3 else None,
                          params=[param("market_id", s=f"m{n % 2}")]))
    events = frame(spark, rows)
    config = ReportConfig(as_of=dt.date(2025, 12, 10))
    a = sorted(map(tuple, sessions.session_facts(events, config).collect()), key=repr)
    b = sorted(map(tuple, sessions.session_facts(events.repartition(7), config).collect()), key=repr)
    c = sorted(map(tuple, sessions.session_facts(events.coalesce(1), config).collect()), key=repr)
    assert a == b == c


def test_salted_enrichment_equals_a_plain_window_on_a_hot_key(spark):
    from pyspark.sql import Window

    url = "https://www.northtrail.example/categories/tents/p1/"
    rows = [event("20251201", "view_item", user=None, sid=None, url=url + f"?v={n}",
                  items=[item(sku=n, category=f"c{n % 4}")]) for n in range(150)]
    rows += [event("20251202", "page_view", user=None, sid=None, url=url), event("20251201", "page_view", user="1.1", sid=1, url=url)]
    events = frame(spark, rows)
    config = ReportConfig(as_of=dt.date(2025, 12, 10))
    got = sessions.enrich_item_attributes(events, config)
    base = sessions.expanded_event_rows(sessions.fact_event_rows(events, config))
    w = Window.partitionBy("user_pseudo_id", "session_id", "join_key")
    naive = base.select(
        "shard", "event_name", "user_pseudo_id", "session_id", "join_key", *sessions.ITEM_FIELDS,
        *[F.max(c).over(w).alias(f"enriched_{c}") for c in sessions.ITEM_FIELDS],
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, naive.collect()), key=repr)
