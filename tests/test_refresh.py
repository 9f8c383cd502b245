"""Stored tables: replacement, partitions, the resumable refresh and the merge."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sessionlens import jobs
from sessionlens.config import ReportConfig
from sessionlens.operators import sessions
from sessionlens.operators.events import ITEM_FIELDS, narrow_events
from sessionlens.plans import refresh
from sessionlens.sources.writers import write_partitioned, write_replace
from tests.conftest import data_root
from tests.events import event, frame, item, param

AS_OF = dt.date(2026, 1, 9)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(data_root(), "sf0.001")


def test_write_replace_keeps_one_copy(spark):
    path = tempfile.mkdtemp(prefix="replace-") + "/t"
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    write_replace(df, path)
    back = write_replace(df.where("id < 3"), path)
    assert _rows(back) == [(0, 0), (1, 2), (2, 4)]


def test_write_partitioned_removes_stale_partitions(spark, sf):
    facts = jobs.session_facts_frame(spark, sf, AS_OF).cache()
    path = tempfile.mkdtemp(prefix="facts-") + "/facts"
    write_partitioned(facts.where(F.col("date") < dt.date(2025, 7, 1)), path)
    back = write_partitioned(facts.where(F.col("date") >= dt.date(2025, 7, 1)), path)
    assert dict(back.dtypes)["date"] == "date"
    assert _rows(back) == _rows(facts.where(F.col("date") >= dt.date(2025, 7, 1)))
    one_day = back.where(F.col("date") == dt.date(2025, 8, 1))
    assert _rows(one_day) == _rows(facts.where(F.col("date") == dt.date(2025, 8, 1)))


def test_daily_refresh_tables_equal_their_reports(spark, sf):
    out = tempfile.mkdtemp(prefix="daily-")
    result = {r["table_name"]: r["row_count"] for r in jobs.daily_refresh(spark, sf, AS_OF, out).collect()}
    assert set(result) == set(refresh.DAILY_TABLES)
    assert result["session_facts"] == jobs.session_facts_frame(spark, sf, AS_OF).count()
    assert result["funnel_kpis_wide"] == jobs.funnel_kpis_wide_frame(spark, sf, AS_OF).count()


def test_daily_refresh_reads_the_export_once(spark, sf, monkeypatch):
    """All reports read the narrow copy of the events."""
    read = {}
    for module, name in ((refresh.channels, "channel_ecommerce"), (refresh.registration, "registration_funnel"), (refresh.pages, "product_pages")):
        real = getattr(module, name)
        monkeypatch.setattr(module, name, lambda events, *rest, n=name, f=real: f(read.setdefault(n, events), *rest))
    jobs.daily_refresh(spark, sf, AS_OF, tempfile.mkdtemp(prefix="once-"))
    assert len(read) == 3
    assert all("narrow-events" in path for events in read.values() for path in events.inputFiles())


def test_narrow_events_hold_looked_up_values(spark):
    """Reports look nothing up in nested lists: first entries and largest product values are columns."""
    items = [item(sku=9, category="b", lob="x"), item(sku=10, variant="v", catalog="c"), None]
    params = [param("market_id", s="US"), param("market_id", s="ZZ"), param("value", i=3)]
    rows = [event(url="https://h/a?b", params=params, items=items), event(sid=None, items=[]), event(shard="intraday_20251201")]
    narrow = narrow_events(frame(spark, rows))
    assert not any(isinstance(f.dataType, ArrayType) for f in narrow.schema)
    day = dt.date(2025, 12, 1)
    columns = ["shard_day", "event_day", "ga_session_id", "page_location", "market_id", "value", *ITEM_FIELDS]
    assert [tuple(r) for r in narrow.select(*columns).collect()] == [
        (day, day, 100, "https://h/a?b", "US", None, "9", "b", "v", "x", "c"),
        (day, day, None, None, None, None, None, None, None, None, None),
        (None, day, 100, None, None, None, None, None, None, None, None),
    ]
    assert narrow_events(narrow).columns == narrow.columns


class Stop(Exception):
    pass


def test_resume_after_a_stop_matches_one_run(spark, sf, monkeypatch):
    clean = tempfile.mkdtemp(prefix="clean-")
    expected = _rows(jobs.daily_refresh(spark, sf, AS_OF, clean))

    broken = tempfile.mkdtemp(prefix="broken-")
    real = refresh.commit_table
    calls = {"n": 0}

    def stop_on_third(df, out_dir, table, key, partition_col=None):
        calls["n"] += 1
        if calls["n"] == 3:
            # stop inside the third write: data started, no marker
            df.limit(1).write.parquet(f"{out_dir}/{table}/v-half")
            raise Stop()
        return real(df, out_dir, table, key, partition_col)

    monkeypatch.setattr(refresh, "commit_table", stop_on_third)
    with pytest.raises(Stop):
        jobs.daily_refresh(spark, sf, AS_OF, broken)
    monkeypatch.setattr(refresh, "commit_table", real)

    resumed = jobs.resume_daily_refresh(spark, sf, AS_OF, broken)
    assert _rows(resumed) == expected
    again = jobs.resume_daily_refresh(spark, sf, AS_OF, broken)
    assert _rows(again) == expected


def test_failed_facts_write_leaves_kpis_untouched(spark, sf, monkeypatch):
    out = tempfile.mkdtemp(prefix="kpi-")
    jobs.refresh_facts_and_kpis(spark, sf, AS_OF, out)
    before = sorted(os.listdir(os.path.join(out, "funnel_kpis_wide")))

    def fail(*args, **kwargs):
        raise Stop()

    monkeypatch.setattr(refresh, "commit_table", fail)
    with pytest.raises(Stop):
        jobs.refresh_facts_and_kpis(spark, sf, AS_OF + dt.timedelta(days=1), out)
    assert sorted(os.listdir(os.path.join(out, "funnel_kpis_wide"))) == before


def test_merge_equals_full_rebuild(spark, sf):
    merged = jobs.merge_session_facts(spark, sf, AS_OF)
    full = sessions.session_facts(jobs.events_table(spark, sf), ReportConfig(as_of=AS_OF))
    assert _rows(merged) == _rows(full)


def test_merge_over_several_new_days_and_repeat_changes_nothing(spark, sf):
    events = jobs.events_table(spark, sf)
    base = tempfile.mkdtemp(prefix="merge-")
    prior = ReportConfig(as_of=dt.date(2025, 12, 20))
    write_partitioned(sessions.session_facts(events, prior), f"{base}/facts")
    refresh.shard_inventory(sessions.fact_event_rows(events, prior)).write.parquet(f"{base}/inv-0")
    untouched_day = dt.date(2025, 7, 1)
    stored = spark.read.parquet(f"{base}/facts").select(*sessions.FACT_COLUMNS)
    before = _rows(stored.where(F.col("date") == untouched_day))
    merged = refresh.merge_session_facts(spark, events, f"{base}/facts", f"{base}/inv-0", f"{base}/inv-1", AS_OF)
    full = sessions.session_facts(events, ReportConfig(as_of=AS_OF))
    assert _rows(merged) == _rows(full)
    assert _rows(merged.where(F.col("date") == untouched_day)) == before
    again = refresh.merge_session_facts(spark, events, f"{base}/facts", f"{base}/inv-1", f"{base}/inv-2", AS_OF)
    assert _rows(again) == _rows(full)


def test_merge_follows_corrected_and_vanished_shards_from_an_empty_table(spark):
    base, day = tempfile.mkdtemp(prefix="fix-"), dt.date(2025, 12, 10)
    first = [event(day="20251201"), event(day="20251202", user="2.2"), event(day="20251203", user="3.3")]
    corrected = [first[0], event(day="20251202", user="2.9", name="purchase")]  # same count on the 2nd, no 3rd
    none = sessions.fact_event_rows(frame(spark, []), ReportConfig(as_of=day))
    write_partitioned(sessions.session_facts_from_scoped(none), f"{base}/facts")
    refresh.shard_inventory(none).write.parquet(f"{base}/inventory-0")
    for step, rows in enumerate([first, corrected, corrected]):
        events = frame(spark, rows)
        seen = [f"{base}/inventory-{min(step, 1)}", f"{base}/inventory-{min(step, 1) + 1}"]
        merged = refresh.merge_session_facts(spark, events, f"{base}/facts", *seen, day)
        assert _rows(merged) == _rows(sessions.session_facts(events, ReportConfig(as_of=day)))


def test_merge_joins_no_whole_events(spark, monkeypatch):
    """Touched sessions are picked after events are summed up, not among the events."""
    base, config = tempfile.mkdtemp(prefix="joins-"), ReportConfig(as_of=dt.date(2025, 12, 10))
    old = frame(spark, [event(day="20251201")])
    write_partitioned(sessions.session_facts(old, config), f"{base}/facts")
    refresh.shard_inventory(sessions.fact_event_rows(old, config)).write.parquet(f"{base}/inventory-0")
    read, real = [], sessions.expanded_event_rows
    monkeypatch.setattr(sessions, "expanded_event_rows", lambda events, *a, **kw: read.append(events) or real(events, *a, **kw))
    events = frame(spark, [event(day="20251201"), event(day="20251202")])
    merged = refresh.merge_session_facts(spark, events, f"{base}/facts", f"{base}/inventory-0", f"{base}/inventory-1", config.as_of)
    assert merged.count() == 2 and read
    assert not any("Join" in df._jdf.queryExecution().optimizedPlan().toString() for df in read)


def test_current_table_is_the_one_published_last(spark):
    out = tempfile.mkdtemp(prefix="current-")
    run = lambda rows, day: refresh.refresh_facts_and_kpis(spark, frame(spark, rows), out, day).collect()
    current = lambda: refresh.read_current(spark, out, "session_facts").select("user_pseudo_id").collect()
    assert run([], dt.date(2025, 12, 5))[0]["row_count"] == 0
    assert current() == []
    run([event()], dt.date(2025, 12, 6))
    run([event(user="2.2")], dt.date(2025, 12, 6))
    assert [r[0] for r in current()] == ["2.2"]


def test_report_jobs_replace_the_table_at_a_given_path(spark, sf):
    base = tempfile.mkdtemp(prefix="replaced-")
    for job in (jobs.write_report_table, jobs.write_partitioned_facts):
        path = f"{base}/{job.__name__}"
        once = job(spark, sf, AS_OF, path).count()
        job(spark, sf, AS_OF, path)
        assert spark.read.parquet(path).count() == once
