"""Daily event metrics over the whole export: distinct counts, revenue, volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.params import int_param
from sessionlens.operators.channels import purchase_value
from sessionlens.operators.events import event_day, event_session_id, ga_session_id
from sessionlens.operators.counting import conditional_id_counts, stacked_id_counts

# (measure, event name) of the daily commerce-step user counts.
STEP_USER_MEASURES = (
    ("view_item_list_users", "view_item_list"),
    ("view_item_users", "view_item"),
    ("add_to_cart_users", "add_to_cart"),
    ("checkout_users", "begin_checkout"),
    ("purchase_users", "purchase"),
)


def distinct_counts(events: DataFrame) -> DataFrame:
    """Distinct users and distinct sessions per event day (one pass, no join)."""
    rows = events.select(
        event_day().alias("date"), "user_pseudo_id", event_session_id().alias("session_id")
    )
    counted = stacked_id_counts(
        rows, ["date"], [("user_pseudo_id", [("users", F.lit(True))]), ("session_id", [("sessions", F.lit(True))])]
    )
    return counted.select("date", "users", "sessions")


def conditional_distinct_counts(events: DataFrame) -> DataFrame:
    """Per event day, distinct users overall and among those reaching each commerce step."""
    rows = events.select(event_day().alias("date"), "user_pseudo_id", "event_name")
    conds = [("users", F.lit(True))] + [(m, F.col("event_name") == name) for m, name in STEP_USER_MEASURES]
    counted = conditional_id_counts(rows, ["date"], "user_pseudo_id", conds, drop_null_ids=False)
    return counted.select("date", "users", *[m for m, _ in STEP_USER_MEASURES])


def purchase_revenue(events: DataFrame) -> DataFrame:
    """Per event day: purchase events and their summed double ``value`` (0.0, never NULL)."""
    return events.groupBy(event_day().alias("date")).agg(
        F.count_if(F.col("event_name") == "purchase").cast("long").alias("purchase_events"),
        F.coalesce(F.sum(purchase_value()), F.lit(0.0)).alias("revenue"),
    )


def count_and_sum_measures(events: DataFrame) -> DataFrame:
    """Per (event day, event name): rows, rows with a session, with a transaction, engagement time."""
    return events.groupBy(event_day().alias("date"), "event_name").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(ga_session_id().isNotNull()).cast("long").alias("with_session"),
        F.count_if(F.col("ecommerce.transaction_id").isNotNull()).cast("long").alias("with_transaction"),
        F.coalesce(F.sum(int_param("event_params", "engagement_time_msec")), F.lit(0)).cast("long").alias(
            "engagement_msec"
        ),
    )
