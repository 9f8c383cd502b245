"""Each visitor's chance to buy soon, learnt from what earlier visitors went on to do."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.config import ReportConfig
from sessionlens.operators.channels import channel_event_rows
from sessionlens.operators.events import event_day, event_session_id
from sessionlens.sources.writers import checkpointed

FEATURES = ("has_carted", "log_sessions", "log_carts", "log_purchases", "log_days_since")
COUNTS = ("sessions", "cart_sessions", "purchase_sessions")
MAX_LOGIT = 20


def visitor_history(events: DataFrame, cut: dt.date, config: ReportConfig) -> DataFrame:
    """One row per visitor: session counts and last day, overall and before ``cut`` (``past_``).

    ``buys`` tells whether the visitor has a purchase from ``cut`` on.
    """
    rows = channel_event_rows(events, config).where("user_pseudo_id is not null")
    is_, past = lambda name: F.col("event_name") == name, F.col("day") < F.lit(cut)
    sessions = (
        rows.select("user_pseudo_id", event_session_id().alias("session_id"), "event_name", event_day().alias("day"))
        .groupBy("user_pseudo_id", "session_id")
        .agg(
            F.bool_or(is_("add_to_cart")).alias("cart"),
            F.bool_or(is_("purchase")).alias("purchase"),
            F.max("day").alias("last_day"),
            F.bool_or(past).alias("past"),
            F.bool_or(past & is_("add_to_cart")).alias("past_cart"),
            F.bool_or(past & is_("purchase")).alias("past_purchase"),
            F.max(F.when(past, F.col("day"))).alias("past_last_day"),
            F.bool_or(~past & is_("purchase")).alias("buys"),
        )
    )
    return sessions.groupBy("user_pseudo_id").agg(
        F.count("*").alias("sessions"),
        F.count_if("cart").alias("cart_sessions"),
        F.count_if("purchase").alias("purchase_sessions"),
        F.max("last_day").alias("last_day"),
        F.count_if("past").alias("past_sessions"),
        F.count_if("past_cart").alias("past_cart_sessions"),
        F.count_if("past_purchase").alias("past_purchase_sessions"),
        F.max("past_last_day").alias("past_last_day"),
        F.coalesce(F.bool_or("buys"), F.lit(False)).cast("double").alias("buys"),
    )


def _features(today: dt.date, prefix: str = "") -> list[Column]:
    """What is known of a visitor on the morning of ``today``, in the order of ``FEATURES``."""
    sessions, carts, purchases = (F.col(prefix + name) for name in COUNTS)
    days = F.greatest(F.date_diff(F.lit(today), F.col(f"{prefix}last_day")), F.lit(0))
    values = [(carts > 0).cast("double"), *map(F.log1p, (sessions, carts, purchases)), F.log1p(F.coalesce(days, F.lit(0)))]
    return [value.alias(name) for value, name in zip(values, FEATURES)]


def _chance(logit: float) -> float:
    return 1 / (1 + math.exp(-logit))


def _shift(logits: DataFrame, share: float) -> float:
    """What to add to all logits so that the mean chance becomes ``share``."""
    # at most 100 steps for each unit between the logit's bounds
    steps = logits.groupBy(F.round("logit", 2).alias("logit")).count().collect()
    total, low, high = sum(n for _, n in steps), -2.0 * MAX_LOGIT, 2.0 * MAX_LOGIT
    for _ in range(50):
        middle = (low + high) / 2
        if sum(n * _chance(logit + middle) for logit, n in steps) < share * total:
            low = middle
        else:
            high = middle
    return low


def purchase_propensity(events: DataFrame, as_of: dt.date, days: int = 28, config: ReportConfig | None = None) -> DataFrame:
    """Every visitor's sessions, carts and purchases, and the chance of a purchase within ``days`` days.

    A logistic regression learns from all visitors known ``days`` days before ``as_of``: from
    what they had done by then, and whether they bought since.  It then scores all visitors on
    their whole history.  As histories have grown meanwhile, scores are shifted so that their
    mean is the share of buyers seen.  Without a buyer all scores are 0; if all bought, 1.
    """
    cut = as_of - dt.timedelta(days=days)
    visitors = checkpointed(visitor_history(events, cut, config or ReportConfig(as_of=as_of)))
    known = visitors.where("past_sessions > 0").select("buys", *_features(cut, "past_"))
    share = known.agg(F.avg("buys")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return visitors.select("user_pseudo_id", *COUNTS, F.lit(share).alias("buy_score"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
    model = LogisticRegression(labelCol="buys", regParam=1e-4, maxIter=50).fit(vectors)
    scored = visitors.select("user_pseudo_id", *COUNTS, *_features(as_of))
    logit = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        logit += F.col(name) * float(weight)
    scored = scored.withColumn("logit", F.greatest(F.least(logit, F.lit(float(MAX_LOGIT))), F.lit(-float(MAX_LOGIT))))
    chance = 1 / (1 + F.exp(-(F.col("logit") + _shift(scored, share))))
    return scored.select("user_pseudo_id", *COUNTS, chance.alias("buy_score"))
