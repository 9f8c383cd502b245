"""Tables kept up to date in part: daily imports, backfilled days, clean events."""

import datetime as dt
import glob
import os
import tempfile

import pytest

from sessionlens.config import ReportConfig
from sessionlens.operators.channels import channel_ecommerce
from sessionlens.operators.cleaning import clean_event_table
from sessionlens.operators.sessions import session_facts
from sessionlens.plans import refresh
from sessionlens.plans.backfill import backfill_channel_report
from sessionlens.sources.imports import import_daily_exports
from sessionlens.sources.writers import write_partitioned
from tests.events import event, frame, param


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _files(path):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{path}/*/*.parquet")}


def _shuffles(spark, job):
    """How many shuffles ``job`` sets up."""
    number = spark.sparkContext._jsc.sc().newShuffleId
    before = number()
    job()
    return number() - before - 1


def test_import_moves_no_rows_between_tasks(spark):
    base = tempfile.mkdtemp(prefix="unmoved-")
    for shard in ("20250601", "20250602"):
        frame(spark, [event(shard)] * 3).drop("shard").write.parquet(f"{base}/export/events_{shard}")
    assert _shuffles(spark, lambda: import_daily_exports(spark, f"{base}/export", f"{base}/table")) == 0
    assert spark.read.parquet(f"{base}/table").count() == 6


def test_cleaning_moves_whole_rows_once(spark):
    """One shuffle each for the counts by shard, the bad rows and the clean ones."""
    base = tempfile.mkdtemp(prefix="once-")
    rows = frame(spark, [event("20251201"), event("20251201", shard="20251202"), event("20251202")])
    assert _shuffles(spark, lambda: clean_event_table(rows, f"{base}/clean", f"{base}/bad")) == 3
    assert spark.read.parquet(f"{base}/clean").count() == 2


def test_import_replaces_delivered_days_only(spark):
    base = tempfile.mkdtemp(prefix="import-")
    export, table = f"{base}/export", f"{base}/table"
    deliver = lambda shard, rows: frame(spark, rows).drop("shard").write.mode("overwrite").parquet(f"{export}/events_{shard}")
    first = {s: [event("20250601", shard=s, user=s)] * 2 for s in ("20250601", "20250602", "intraday_20250603")}
    os.makedirs(export)
    assert import_daily_exports(spark, export, table).count() == 0
    for shard, rows in first.items():
        deliver(shard, rows)
    frame(spark, [event()]).write.parquet(f"{export}/users_20250601")
    everything = _rows(frame(spark, [r for rows in first.values() for r in rows]))
    assert _rows(import_daily_exports(spark, export, table)) == everything
    assert _rows(import_daily_exports(spark, export, table)) == everything

    again = f"{base}/again"  # a later delivery: one day corrected, one without rows
    export = again
    deliver("20250602", [event("20250602", "purchase")])
    deliver("intraday_20250603", [])
    kept = {p: t for p, t in _files(table).items() if "shard=20250601" in p}
    found = import_daily_exports(spark, again, table)
    assert _rows(found) == _rows(frame(spark, [*first["20250601"], event("20250602", "purchase")]))
    assert kept.items() <= _files(table).items()
    assert found.where("shard = '20250602'").count() == 1


def test_backfill_leaves_other_days(spark):
    days = ["20251130", "20251201", "20251202", "20251203"]
    traffic = dict(source="s", medium="cpc")
    events = frame(spark, [event(d, "purchase", params=[param("value", d=2.0)], **traffic) for d in days])
    config, schema = ReportConfig(as_of=dt.date(2025, 12, 10)), "medium_pattern string, source_pattern string, channel_group string"
    old = spark.createDataFrame([("cpc", ".*", "Paid")], schema)
    new = spark.createDataFrame([("cpc", ".*", "Ads"), ("c", "s", "Ads")], schema)
    path, facts = tempfile.mkdtemp(prefix="backfill-") + "/t", session_facts(events, config)
    write_partitioned(channel_ecommerce(events, facts, old, config), path)
    before = _files(path)
    redo = lambda events: backfill_channel_report(events, facts, new, path, dt.date(2025, 12, 1), dt.date(2025, 12, 2), config)
    expected = [("Paid", 1, 2.0), ("Ads", 1, 4.0), ("Ads", 1, 4.0), ("Paid", 1, 2.0)]
    for _ in range(2):
        found = redo(events).orderBy("date").collect()
        assert [(r["channel_group"], r["users"], r["revenue"]) for r in found] == expected
    outside = {p: t for p, t in before.items() if "2025-12-01" not in p and "2025-12-02" not in p}
    assert len(outside) == 2 and outside.items() <= _files(path).items()
    left = redo(events.where("event_date != '20251202'")).orderBy("date").collect()
    assert [str(r["date"]) for r in left] == ["2025-11-30", "2025-12-01", "2025-12-03"]


def test_clean_events(spark):
    twice = [param("x", s="1"), param("x", s="2")]
    rows = [
        event("20251201", params=[param("value", d=0.0)]),
        event("20251201", params=[param("value", d=-0.0)], shard="20251202"),
        event("20251201", params=[param("value", d=float("nan"))]),
        event("20251201", params=[param("value", d=float("nan"))]),
        event("20251202", user="2.2"),
        event("20251202", user="3.3", shard="intraday_20251202"),
        event("20251203", user="4.4", shard="intraday_20251203"),
        event("20251201", user="5.5", params=twice),
        event("20251201", user="5.5", params=twice),
        event("20251341", user="6.6"),
    ]
    base = tempfile.mkdtemp(prefix="clean-")
    clean = clean_event_table(frame(spark, rows), f"{base}/clean", f"{base}/bad")
    assert sorted((r["shard"], r["user_pseudo_id"]) for r in clean.collect()) == [
        ("20251201", "1.1"), ("20251201", "1.1"), ("20251202", "2.2"), ("intraday_20251203", "4.4")
    ]
    bad = spark.read.parquet(f"{base}/bad").collect()
    assert sorted((r["user_pseudo_id"], r["reason"]) for r in bad) == [
        ("5.5", "repeated parameter key"), ("5.5", "repeated parameter key"), ("6.6", "event_date is no day")
    ]
    again = clean_event_table(clean, f"{base}/clean2", f"{base}/bad2")
    assert str(_rows(again)) == str(_rows(clean))


def test_resume_takes_up_the_last_run_only(spark, monkeypatch):
    out, day = tempfile.mkdtemp(prefix="runs-"), dt.date(2025, 12, 10)
    run = lambda rows, resume=False: refresh.refresh_facts_and_kpis(spark, frame(spark, rows), out, day, resume=resume).collect()
    assert [r["row_count"] for r in run([event()])] == [1, 1]
    corrected = [event(), event(day="20251203", user="2.2")]
    real = refresh.commit_table

    def stop_after_facts(df, out_dir, table, key, partition_col=None):
        if table != "session_facts":
            raise RuntimeError("stopped")
        return real(df, out_dir, table, key, partition_col)

    monkeypatch.setattr(refresh, "commit_table", stop_after_facts)
    with pytest.raises(RuntimeError):
        run(corrected)
    monkeypatch.setattr(refresh, "commit_table", real)
    assert [r["row_count"] for r in run(corrected, resume=True)] == [2, 2]
    assert refresh.read_current(spark, out, "funnel_kpis_wide").count() == 2
    with pytest.raises(Exception):
        refresh.read_current(spark, out, "no_such_table")


@pytest.mark.parametrize("job", ["attributes", "carts", "products"])
def test_cookieless_rows_that_look_alike_reach_many_tasks(spark, job):
    """Views that differ in nothing but their time are spread over the join's partitions."""
    from pyspark.sql import functions as F

    from sessionlens.operators import channels, pages, sessions

    one = frame(spark, [event(user=None, url="https://h/x")])
    events = spark.range(10_000).join(one).withColumn("event_timestamp", F.col("id")).drop("id").select(*one.columns)
    config = ReportConfig(as_of=dt.date(2025, 12, 10))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        if job == "attributes":
            found = channels.session_attribute_rows(events, session_facts(one, config), config)
        elif job == "carts":
            found = pages.mark_cart_sessions(events, config)
        else:
            found = sessions.enrich_item_attributes(events, config)
        used = [F.max(c) for c in found.columns]  # or the join would be left out
        sizes = [r["n"] for r in found.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), *used).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 10_000 and len(sizes) == 8 and max(sizes) < 3_000
