"""Streaming jobs end equal to the batch reports, across restarts and batches."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from sessionlens import jobs, streaming
from sessionlens.config import ReportConfig, STANDALONE_CHANNEL_START
from sessionlens.operators import channels, sessions
from tests.conftest import data_root
from tests.events import event, frame, param

AS_OF = dt.date(2026, 1, 9)


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def landing(spark):
    """The events cut into four files by a hash of the row, in a landing folder."""
    events = jobs.events_table(spark, os.path.join(data_root(), "sf0.001"))
    parts = tempfile.mkdtemp(prefix="parts-")
    bucketed = events.withColumn("_b", F.abs(F.xxhash64(*events.columns)) % 4)
    for b in range(4):
        bucketed.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{parts}/p{b}")
    files = []
    for b in range(4):
        (name,) = [f for f in os.listdir(f"{parts}/p{b}") if f.endswith(".parquet")]
        files.append(f"{parts}/p{b}/{name}")
    return events, files


def _land(files, folder, names):
    for i in names:
        shutil.copy(files[i], os.path.join(folder, f"part-{i}.parquet"))


def _source(spark, folder):
    return streaming.stream_events(spark, folder, "*.parquet", max_files_per_trigger=1)


def test_stream_session_facts_with_restart_and_redelivery(spark, landing):
    events, files = landing
    folder, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    _land(files, folder, [0, 1])
    streaming.stream_session_facts(spark, _source(spark, folder), out, AS_OF)
    _land(files, folder, [2, 3])
    # the same rows delivered a second time, under another file name
    shutil.copy(files[1], os.path.join(folder, "part-1-again.parquet"))
    got = streaming.stream_session_facts(spark, _source(spark, folder), out, AS_OF)
    expected = sessions.session_facts(events, ReportConfig(as_of=AS_OF))
    assert _rows(got) == _rows(expected)


def test_stream_channel_ecommerce_with_restart(spark, landing):
    events, files = landing
    rules = jobs.channel_rules_table(spark, os.path.join(data_root(), "sf0.001"))
    folder, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    _land(files, folder, [3])
    streaming.stream_channel_ecommerce(spark, _source(spark, folder), rules, out, AS_OF)
    _land(files, folder, [0, 1, 2])
    got = streaming.stream_channel_ecommerce(spark, _source(spark, folder), rules, out, AS_OF)
    expected = channels.channel_ecommerce_standalone(
        events, rules, ReportConfig(as_of=AS_OF, start=STANDALONE_CHANNEL_START)
    )
    assert _rows(got) == _rows(expected)


def test_stream_monitors_with_restart(spark, landing):
    events, files = landing
    folder = tempfile.mkdtemp(prefix="land-")
    out_hosts, out_shards = tempfile.mkdtemp(prefix="hosts-"), tempfile.mkdtemp(prefix="shards-")
    _land(files, folder, [0, 2])
    streaming.stream_hostname_volume(spark, _source(spark, folder), out_hosts)
    streaming.stream_shard_arrivals(spark, _source(spark, folder), out_shards)
    _land(files, folder, [1, 3])
    hosts = streaming.stream_hostname_volume(spark, _source(spark, folder), out_hosts)
    shards = streaming.stream_shard_arrivals(spark, _source(spark, folder), out_shards)
    host_expected = events.groupBy("shard", F.col("device.web_info.hostname").alias("hostname")).count()
    assert _rows(hosts) == _rows(host_expected)
    late = F.col("event_date") != F.substring("shard", -8, 8)
    shard_expected = events.groupBy("shard").agg(
        F.count(F.lit(1)), F.min("event_timestamp"), F.max("event_timestamp"), F.count_if(late)
    )
    assert _rows(shards) == _rows(shard_expected)


def test_streams_keep_shards_for_a_later_run_day(spark):
    """The first run day precedes every shard; a later one brings their rows without new files."""
    base = tempfile.mkdtemp(prefix="later-")
    events = frame(spark, [event(day="20251201"), event(day="20251202", user="2.2"), event(day="20251203", user="3.3")])
    events.repartition(2).write.parquet(f"{base}/web_events.parquet")  # a table of part files
    rules = spark.createDataFrame([], "rule_order int, channel_group string, source_pattern string, medium_pattern string")
    source = lambda: streaming.stream_events(spark, f"{base}/web_events.parquet*")
    facts = lambda day: streaming.stream_session_facts(spark, source(), f"{base}/facts", day)
    assert facts(dt.date(2025, 12, 1)).count() == 0
    assert [r[0] for r in facts(dt.date(2025, 12, 3)).select("user_pseudo_id").sort("date").collect()] == ["1.1", "2.2"]
    report = lambda day: streaming.stream_channel_ecommerce(spark, source(), rules, f"{base}/channels", day)
    assert report(dt.date(2025, 12, 1)).count() == 0
    assert report(dt.date(2025, 12, 4)).select("date").distinct().count() == 3


def test_merged_partials_replace_their_batches(spark):
    """After every two batches or more one table holds their rows; a half-written one is ignored."""
    base = tempfile.mkdtemp(prefix="merged-")
    buy = lambda i: event(f"2025120{i}", "purchase", user=f"{i % 2}.1", params=[param("value", d=float(i))])
    rules = spark.createDataFrame([], "rule_order int, channel_group string, source_pattern string, medium_pattern string")
    day, rows = dt.date(2025, 12, 20), []
    for i in range(1, 6):
        rows += [buy(i), buy(1)]
        frame(spark, rows[-2:]).coalesce(1).write.mode("append").parquet(f"{base}/in")
        source = lambda: streaming.stream_events(spark, f"{base}/in")
        facts = streaming.stream_session_facts(spark, source(), f"{base}/facts", day, merge_after=2)
        report = streaming.stream_channel_ecommerce(spark, source(), rules, f"{base}/report", day, merge_after=2)
        events = frame(spark, rows)
        assert _rows(facts) == _rows(sessions.session_facts(events, ReportConfig(as_of=day)))
        config = ReportConfig(as_of=day, start=STANDALONE_CHANNEL_START)
        assert _rows(report) == _rows(channels.channel_ecommerce_standalone(events, rules, config))
        for job in ("facts", "report"):
            names = os.listdir(f"{base}/{job}/merged") if i > 1 else []
            assert sorted(n.split("-")[0] for n in names if n != "9-stopped") == ["1", "3"][: i // 2]
            os.makedirs(f"{base}/{job}/merged/9-stopped", exist_ok=True)
