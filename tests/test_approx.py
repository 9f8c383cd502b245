"""Sketch estimates stay within their error bounds of the exact counts."""

import os

import pytest

from sessionlens import jobs
from tests.conftest import data_root


def _check(approx_rows, exact_rows, keys, pairs):
    exact = {tuple(r[k] for k in keys): r for r in exact_rows}
    assert set(exact) == {tuple(r[k] for k in keys) for r in approx_rows}
    within5 = total = 0
    for r in approx_rows:
        e = exact[tuple(r[k] for k in keys)]
        for est_col, exact_col in pairs:
            est, true = r[est_col], e[exact_col]
            assert est >= 0
            assert (est == 0) == (true == 0)
            if true:
                err = abs(est - true) / true
                total += 1
                within5 += err <= 0.05
                if true >= 100:
                    assert err <= 0.10
    assert total == 0 or within5 / total >= 0.95


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_daily_and_step_users(spark, folder):
    d = os.path.join(data_root(), folder)
    _check(jobs.approx_daily_users(spark, d).collect(), jobs.distinct_counts(spark, d).collect(),
           ["date"], [("approx_users", "users"), ("approx_sessions", "sessions")])
    cols = ["users", "view_item_list_users", "view_item_users", "add_to_cart_users", "checkout_users", "purchase_users"]
    _check(jobs.approx_step_users(spark, d).collect(), jobs.conditional_distinct_counts(spark, d).collect(),
           ["date"], [(c, c) for c in cols])


def test_approx_channel_users_and_page_sessions(spark):
    from pyspark.sql import functions as F

    d = os.path.join(data_root(), "sf0.01")
    approx = jobs.approx_channel_users(spark, d).collect()
    standalone = jobs.channel_ecommerce_standalone(spark, d)
    # exact users per (date, market, channel) need a fresh distinct count, not a sum of rows
    from sessionlens.config import ReportConfig, STANDALONE_CHANNEL_START
    from sessionlens.operators.channels import channel_event_rows
    from sessionlens.operators.events import event_day
    from sessionlens.operators.joins import assign_channels
    from sessionlens.functions.params import string_param

    rows = channel_event_rows(jobs.events_table(spark, d), ReportConfig(start=STANDALONE_CHANNEL_START), host=False)
    flat = rows.select(
        event_day().alias("date"),
        string_param("event_params", "market_id").alias("market_id"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        "user_pseudo_id",
        "event_name",
    )
    exact = (
        assign_channels(flat, jobs.channel_rules_table(spark, d), "source", "medium")
        .groupBy("date", "market_id", "channel_group")
        .agg(
            F.count_distinct("user_pseudo_id").alias("users"),
            F.count_distinct(F.when(F.col("event_name") == "purchase", F.col("user_pseudo_id"))).alias("buyers"),
        )
        .collect()
    )
    _check(approx, exact, ["date", "market_id", "channel_group"],
           [("approx_users", "users"), ("approx_purchase_users", "buyers")])
    revenue = {(r["date"], r["market_id"], r["channel_group"]): r["revenue"] for r in approx}
    summed = standalone.groupBy("date", "market_id", "channel_group").agg(F.sum("revenue").alias("r")).collect()
    for r in summed:
        assert revenue[(r["date"], r["market_id"], r["channel_group"])] == pytest.approx(r["r"])
    pages = jobs.approx_page_sessions(spark, d).collect()
    assert all(p["page_views"] >= p["approx_sessions"] * 0.9 for p in pages)
