"""Export layout, SQL functions and ordering helpers."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from sessionlens import jobs
from sessionlens.config import ReportConfig, recommended_spark_conf
from sessionlens.functions.sql import register_sql_functions
from sessionlens.operators import events as ev
from sessionlens.operators import sessions
from sessionlens.operators.ordering import order_report, top_k
from sessionlens.sources.readers import scan_event_shards
from sessionlens.sources.writers import write_event_shards
from tests.conftest import data_root
from tests.events import event, frame, param


def test_shard_layout_prunes_partitions_and_keeps_results(spark):
    events = jobs.events_table(spark, os.path.join(data_root(), "sf0.001"))
    path = tempfile.mkdtemp(prefix="shards-") + "/web_events"
    write_event_shards(events, path)
    laid_out = scan_event_shards(spark, path)
    assert dict(laid_out.dtypes)["shard"] == "string"
    scoped = ev.scan_date_range(laid_out, "20251201", dt.date(2026, 1, 9))
    plan = scoped._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "shard" in plan.split("PartitionFilters")[1].split("]")[0]
    config = ReportConfig(as_of=dt.date(2026, 1, 9))
    a = sorted(map(tuple, sessions.session_facts(laid_out, config).collect()), key=repr)
    b = sorted(map(tuple, sessions.session_facts(events, config).collect()), key=repr)
    assert a == b


def test_sql_functions_match_column_builders(spark):
    register_sql_functions(spark)
    df = frame(spark, [event(params=[param("market_id", s="us"), param("market_id", s="ca"), param("value", i=3)])])
    df.createOrReplaceTempView("one_event")
    row = spark.sql(
        "SELECT string_param(event_params, 'market_id') AS m, int_param(event_params, 'ga_session_id') AS s, "
        "double_param(event_params, 'value') AS v FROM one_event"
    ).first()
    assert (row["m"], row["s"], row["v"]) == ("us", 100, None)


def test_order_and_top_k(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 1, 1), "a", 5), (dt.date(2025, 1, 2), "b", 1), (dt.date(2025, 1, 2), "c", 9), (None, None, 9)],
        "date date, k string, n long",
    )
    assert [r["k"] for r in order_report(df.where(F.col("date").isNotNull()), "n").collect()] == ["c", "b", "a"]
    assert [r["k"] for r in top_k(df, "n", 2, ["date", "k"]).collect()] == [None, "c"]


def test_recommended_conf_scales_partitions():
    small = recommended_spark_conf(8, 1 << 20)
    large = recommended_spark_conf(8000, 100 * (1 << 40))
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 8 * 1024
