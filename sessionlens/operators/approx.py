"""Approximate distinct counts for trend dashboards, with HyperLogLog sketches.

Each group keeps a DataSketches HLL sketch (``hll_sketch_agg``): partial
sketches are built map-side and merged after the shuffle, so no id list is
ever shuffled, and a sketch is a compact binary buffer whatever its
precision.  With ``lg_k = 14`` (16,384 buckets) the relative standard error is
about 0.8%, and small sets are counted exactly (the sketch keeps a plain list
until it fills).  Rows (groups) and exact measures such as views and revenue
stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.config import ReportConfig
from sessionlens.functions.params import string_param
from sessionlens.functions.urls import page_key
from sessionlens.operators.channels import channel_event_rows, purchase_value, report_scope
from sessionlens.operators.events import (
    event_day,
    event_session_id,
    filter_event_names,
    filter_hostname,
    scan_date_range,
)
from sessionlens.operators.joins import assign_channels, traffic_pairs
from sessionlens.operators.metrics import STEP_USER_MEASURES

# log2 of the number of sketch buckets.
LG_K = 14


def _approx(col) -> F.Column:
    # a sketch leaves out empty strings, so every id gets a first character
    marked = F.concat(F.lit("#"), col)
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(marked, LG_K)), F.lit(0)).cast("long")


def approx_daily_users(events: DataFrame) -> DataFrame:
    """Estimated distinct users and sessions per event day."""
    return events.groupBy(event_day().alias("date")).agg(
        _approx("user_pseudo_id").alias("approx_users"),
        _approx(event_session_id()).alias("approx_sessions"),
    )


def approx_step_users(events: DataFrame) -> DataFrame:
    """Estimated distinct users per event day, overall and per commerce step."""
    user = F.col("user_pseudo_id")
    return events.groupBy(event_day().alias("date")).agg(
        _approx(user).alias("users"),
        *[_approx(F.when(F.col("event_name") == name, user)).alias(m) for m, name in STEP_USER_MEASURES],
    )


def approx_channel_users(events: DataFrame, rules: DataFrame, config: ReportConfig) -> DataFrame:
    """Estimated users and purchasers per (date, market, channel); exact revenue.

    Scope as the standalone channel report (no host filter).  Events are first
    reduced to (date, market, raw source, medium, user) before the channel
    fan-out; the sketches then count users per group.
    """
    rows = channel_event_rows(events, config, host=False)
    per_user = rows.groupBy(
        event_day().alias("date"),
        string_param("event_params", "market_id").alias("market_id"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        "user_pseudo_id",
    ).agg(
        F.bool_or(F.col("event_name") == "purchase").alias("_buyer"),
        F.sum(purchase_value()).alias("_revenue"),
    )
    with_channel = assign_channels(per_user, rules, "source", "medium", traffic_pairs(report_scope(events, config, host=False)))
    user = F.col("user_pseudo_id")
    return with_channel.groupBy("date", "market_id", "channel_group").agg(
        _approx(user).alias("approx_users"),
        _approx(F.when(F.col("_buyer"), user)).alias("approx_purchase_users"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue"),
    )


def approx_page_sessions(events: DataFrame, config: ReportConfig) -> DataFrame:
    """Exact views and estimated distinct sessions per (date, page URL) on the site."""
    scoped = filter_hostname(scan_date_range(events, config.start, config.as_of), config.host)
    rows = filter_event_names(scoped, config.page_view_event_names)
    return rows.groupBy(
        event_day().alias("date"),
        page_key(string_param("event_params", "page_location")).alias("page_url"),
    ).agg(
        F.count(F.lit(1)).alias("page_views"),
        _approx(event_session_id()).alias("approx_sessions"),
    )
