"""Orders and their revenue, to reconcile reports with the shop's books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.config import NOT_SET, ReportConfig
from sessionlens.functions.labels import utc_day
from sessionlens.functions.params import double_param, int_param, string_param
from sessionlens.operators.channels import report_scope
from sessionlens.operators.events import ga_session_id

AMOUNT_PATTERN = r"^-?[0-9]+([.][0-9]+)?\z"


def order_revenue_audit(events: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Each order once, with its own revenue and what the channel reports count for it.

    An order's revenue is its largest amount, so repeated rows don't raise it.  A row's
    amount is the double slot of its first ``value`` entry, else the integer slot, else a plain
    number in the string slot; without any it is NULL.  ``reported_revenue`` adds up the double
    slots of all rows that carry a session id, as the channel reports do.
    """
    order = F.col("ecommerce.transaction_id")
    rows = report_scope(events, config or ReportConfig()).where((F.col("event_name") == "purchase") & (order != NOT_SET))
    double, text = double_param("event_params", "value"), string_param("event_params", "value")
    number = F.when(text.rlike(AMOUNT_PATTERN), text.cast("double"))
    amount = F.coalesce(double, int_param("event_params", "value").cast("double"), number)
    reported = F.when(ga_session_id().isNotNull(), F.coalesce(double, F.lit(0.0))).otherwise(F.lit(0.0))
    return rows.groupBy(order.alias("transaction_id")).agg(
        utc_day(F.min("event_timestamp")).alias("order_date"),
        F.count("*").alias("purchase_rows"),
        F.max(amount).alias("order_revenue"),
        F.sum(reported).alias("reported_revenue"),
    )
