"""Physical plans: pushed filters, no row expansion, no Python evaluation."""

import os

import pytest
from pyspark.sql import functions as F

from sessionlens import jobs
from sessionlens.operators.counting import stacked_id_counts
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(data_root(), "sf0.001")


def test_wide_kpis_have_no_expand(spark, sf):
    plan = _plan(jobs.funnel_kpis_wide_frame(spark, sf))
    assert "Expand" not in plan


def test_facts_scan_pushes_shard_host_and_name_filters(spark, sf):
    plan = _plan(jobs.session_facts_frame(spark, sf))
    assert "PushedFilters" in plan
    for needle in ("shard", "device.web_info.hostname", "event_name"):
        assert needle in plan.split("PushedFilters")[1]


def test_facts_read_only_needed_columns(spark, sf):
    plan = _plan(jobs.session_facts_frame(spark, sf))
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    for unused in ("geo", "platform", "event_server_timestamp_offset", "user_first_touch_timestamp"):
        assert unused not in read_schema


@pytest.mark.parametrize(
    "job",
    ["session_facts_frame", "funnel_kpis_wide_frame", "channel_revenue_by_day", "brand_page_performance",
     "distinct_counts", "event_quality_by_shard"],
)
def test_no_python_evaluation(spark, sf, job):
    plan = _plan(getattr(jobs, job)(spark, sf))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_channel_report_reads_the_bags_once(spark, sf):
    plan = _plan(jobs.channel_revenue_by_day(spark, sf))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line and "web_events" in line]
    # the second scan, for the distinct traffic pairs, reads two fields and those that select days and site
    pairs = "struct<shard:string,device:struct<web_info:struct<hostname:string>>,traffic_source:struct<source:"
    assert len(schemas) == 2 and sum("event_params" in x for x in schemas) == 1
    assert any(x.startswith(pairs) for x in schemas)


def test_rule_matching_on_pairs_broadcasts_the_rules(spark, sf):
    plan = _plan(jobs.join_channel_rules(spark, sf))
    assert "BroadcastNestedLoopJoin" in plan


def test_wide_kpis_compute_the_facts_once(spark, sf):
    plan = _plan(jobs.funnel_kpis_wide_frame(spark, sf))
    assert plan.count("FileScan") == 1


def test_facts_aggregate_map_side_before_any_shuffle(spark, sf):
    plan = jobs.session_facts_frame(spark, sf)._jdf.queryExecution().executedPlan().toString()
    # bool_or is planned as max over booleans, so every partial step shows partial_max
    below_first_shuffle = plan[plan.rfind("Exchange"):]
    assert "partial_max" in below_first_shuffle
    assert plan.count("partial_max") >= 2 * plan.count("Window")


def test_conditional_counts_shuffle_one_number_per_id(spark):
    """However many conditions there are, an id's row holds them as bits."""
    conditions = [(f"from_{i}", F.col("x") >= i) for i in range(100)]
    rows = spark.createDataFrame([("a", "p", 0), ("a", "q", 61), ("a", "q", 62), ("a", None, 99), ("b", "p", None)], "k string, id string, x int")
    counted = stacked_id_counts(rows, ["k"], [("id", conditions)])
    a, b = counted.orderBy("k").collect()
    assert [a[f"from_{i}"] for i in range(100)] == [2] + [1] * 62 + [0] * 37
    assert set(b[1:]) == {0}
    plan = stacked_id_counts(rows, ["k"], [("id", conditions[:50])])._jdf.queryExecution().optimizedPlan().toString()
    stacked = next(line for line in plan.splitlines() if "Generate inline" in line)
    assert len(stacked[stacked.rindex("[") :].split(",")) == 3
