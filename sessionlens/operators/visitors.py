"""Visitors who come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.config import ReportConfig
from sessionlens.functions.labels import utc_day
from sessionlens.operators.channels import channel_event_rows


def _monday(day):
    return F.date_sub(day, F.weekday(day))


def visitor_retention(events: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Visitors and buyers in each week after the visitors' first week (Monday to Sunday, UTC).

    The first week holds the earliest time known of a visitor: a first visit noted on the
    events, or an event.  ``cohort_visitors`` counts all visitors of that week.  Events are reduced
    to one row per visitor and week first.
    """
    rows = channel_event_rows(events, config or ReportConfig()).where("user_pseudo_id is not null")
    weeks = rows.groupBy("user_pseudo_id", _monday(utc_day("event_timestamp")).alias("week")).agg(
        F.min(F.least("event_timestamp", "user_first_touch_timestamp")).alias("first"),
        F.bool_or(F.col("event_name") == "purchase").alias("bought"),
    )
    weeks = weeks.groupBy("user_pseudo_id").agg(
        _monday(utc_day(F.min("first"))).alias("first_week"), F.collect_list(F.struct("week", "bought")).alias("weeks")
    )  # a row per week at most
    active = weeks.select("first_week", F.inline("weeks"))
    counted = active.groupBy("first_week", F.floor(F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count("*").alias("visitors"), F.count_if("bought").alias("buyers")
    )
    cohorts = weeks.groupBy("first_week").agg(F.count("*").alias("cohort_visitors"))
    return counted.join(cohorts, "first_week").select("first_week", "weeks_later", "cohort_visitors", "visitors", "buyers")
