"""Funnels for any site, in any order of steps, and per product."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.config import NOT_SET, ReportConfig
from sessionlens.functions.labels import utc_day
from sessionlens.functions.params import string_param
from sessionlens.functions.urls import page_path
from sessionlens.operators.channels import channel_event_rows
from sessionlens.operators.counting import stacked_id_counts
from sessionlens.operators.events import (
    ITEM_FIELDS,
    event_day,
    event_session_id,
    filter_event_names,
    filter_hostname,
    item_field_columns,
    scan_date_range,
    shard_day,
)
from sessionlens.sources.writers import checkpointed

#: Steps on the way to an order, with the event that marks each one.
PURCHASE_STEPS = {"view": "view_item", "cart": "add_to_cart", "checkout": "begin_checkout", "purchase": "purchase"}
PRODUCT_STEPS = {"list": "view_item_list"} | PURCHASE_STEPS


def site_funnel(
    events: DataFrame, host: str, start: str, end: str, segments: Mapping[str, str], steps: list[str]
) -> DataFrame:
    """Sessions per day and site area, and how many of them reach each step.

    ``start`` and ``end`` are the first and last export shard.  ``segments`` maps a label
    to a pattern; a session-day belongs to every segment whose pattern is found in the path of
    one of its pages.  ``steps`` are event names.  Each (date, segment) with sessions has one
    row per step, with 0 where none reaches it.
    """
    rows = filter_hostname(scan_date_range(events, start, end=end), host)
    path = page_path(string_param("event_params", "page_location"))
    inside = [F.bool_or(path.rlike(pattern)).alias(f"_in{i}") for i, pattern in enumerate(segments.values())]
    reached = [F.bool_or(F.col("event_name") == step).alias(f"_step{i}") for i, step in enumerate(steps)]
    per_session = rows.groupBy(shard_day().alias("date"), event_session_id().alias("session_id")).agg(*inside, *reached)
    touched = F.array_compact(F.array(*[F.when(F.col(f"_in{i}"), F.lit(s)) for i, s in enumerate(segments)]))
    per_segment = per_session.where("session_id is not null").select(
        "date", F.explode(touched).alias("segment"), *[f"_step{i}" for i in range(len(steps))]
    )
    counted = per_segment.groupBy("date", "segment").agg(
        F.count("*").alias("sessions"), *[F.count_if(f"_step{i}").alias(f"_n{i}") for i in range(len(steps))]
    )
    per_step = [F.struct(F.lit(step).alias("step"), F.col(f"_n{i}").alias("n")) for i, step in enumerate(steps)]
    return counted.select("date", "segment", "sessions", F.inline(F.array(*per_step))).select(
        "date", "segment", "step", "sessions", F.col("n").alias("step_sessions")
    )


def ordered_purchase_funnel(events: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Sessions that view, cart, check out and buy in this order, per day and market.

    A session starts with its first product view; each later step is its first event of that
    name not before the step ahead, across midnight.  ``mean_seconds_to_purchase`` runs from
    view to purchase.  Steps are found by grouped minima, so a long session is never
    collected.  Repeated events change nothing.
    """
    rows = channel_event_rows(events, config or ReportConfig()).select(
        event_session_id().alias("session_id"),
        F.when(F.col("event_name").isin(*PURCHASE_STEPS.values()), F.col("event_name")).alias("step"),
        "event_timestamp",
        string_param("event_params", "market_id").alias("market_id"),
    )
    rows = rows.withColumn("at", F.when(F.col("step").isNotNull(), F.col("event_timestamp"))).where("session_id is not null")
    # all other events of a session become one row, which only carries its market
    times = checkpointed(rows.groupBy("session_id", "step", "at").agg(F.max("market_id").alias("market_id")))
    first, *later = PURCHASE_STEPS.items()
    reached = times.where(F.col("step") == first[1]).groupBy("session_id").agg(F.min("at").alias(first[0]))
    before = first[0]
    for step, name in later:
        ahead = reached.select("session_id", F.col(before).alias("_before")).where("_before is not null")
        next_ = times.where(F.col("step") == name).join(ahead, "session_id").where("at >= _before")
        reached = reached.join(next_.groupBy("session_id").agg(F.min("at").alias(step)), "session_id", "left")
        before = step
    markets = times.groupBy("session_id").agg(F.coalesce(F.max("market_id"), F.lit(NOT_SET)).alias("market_id"))
    sessions = reached.join(markets, "session_id")
    return sessions.groupBy(utc_day(first[0]).alias("date"), "market_id").agg(
        *[F.count(step).alias(f"{step}_sessions") for step in PURCHASE_STEPS],
        F.avg((F.col(before) - F.col(first[0])) / F.lit(1e6)).alias("mean_seconds_to_purchase"),
    )


def product_funnel(events: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Sessions per day and product at each step, each event counting only for the products it carries.

    Missing product fields read ``'(not set)'``.  Steps are independent.  Repeated events and
    items change nothing.
    """
    rows = filter_event_names(channel_event_rows(events, config or ReportConfig()), PRODUCT_STEPS.values())
    items = rows.select(
        event_day().alias("date"), "user_pseudo_id", event_session_id().alias("session_id"), "event_name", F.explode("items").alias("item")
    )
    products = items.select("date", "user_pseudo_id", "session_id", "event_name", *item_field_columns(F.col("item")))
    products = products.withColumns({c: F.coalesce(c, F.lit(NOT_SET)) for c in ITEM_FIELDS})
    reached = lambda name: F.col("event_name") == name
    keys = ["date", "item_sku", "item_catalog", "line_of_business", "product_class", "super_class"]
    return stacked_id_counts(
        products,
        keys,
        [
            ("session_id", [(f"{step}_sessions", reached(name)) for step, name in PRODUCT_STEPS.items()]),
            ("user_pseudo_id", [("purchase_users", reached("purchase"))]),
        ],
    )
