"""Segment funnel KPI reports over session facts, wide and tall.

Both reports count distinct sessions and users under many conditions.  Spark
plans ``count(DISTINCT if(cond, id))`` for n conditions as an ``Expand`` that
copies every input row n+1 times before the shuffle (57 times for the wide
report).  Here each session-day row is stacked once as a session id and once
as a user id, the conditions are OR-ed per (keys, id) with partial
aggregation, and the ids whose condition holds are counted: one pass over the
facts, two aggregations, no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.config import NOT_SET, ReportConfig, TALL_FUNNEL_START
from sessionlens.operators.counting import stacked_id_counts
from sessionlens.operators.sessions import (
    DIMENSIONS,
    fill_defaults,
    session_rollup,
    unpivot_segments,
    with_login_label,
)

# Wide report: (column prefix, segment flag), in column order.
WIDE_SEGMENTS = (
    ("overall", "is_overall"),
    ("pdp", "is_pdp"),
    ("search", "is_search"),
    ("pcp", "is_pcp"),
    ("accounts", "is_my_account"),
    ("solutions", "is_solutions"),
    ("logged_in", "is_logged_in_session"),
)
# Steps counted in sessions and in users: (name infix, step flag).
WIDE_SESSION_STEPS = (
    ("", None),
    ("atc_", "has_atc"),
    ("view_cart_", "has_view_cart"),
    ("checkout_", "has_checkout"),
    ("purchase_", "has_purchase"),
)
WIDE_USER_STEPS = (("", None), ("atc_", "has_atc"), ("purchase_", "has_purchase"))


def _conditions(steps, kind: str):
    out = []
    for prefix, seg in WIDE_SEGMENTS:
        for infix, step in steps:
            cond = F.col(seg) if step is None else F.col(seg) & F.col(step)
            out.append((f"{prefix}_{infix}{kind}", cond))
    return out


def funnel_kpis_wide(facts: DataFrame) -> DataFrame:
    """Per date and the seven dimensions, 56 distinct counts.

    For each segment prefix (overall, pdp, search, pcp, accounts, solutions,
    logged_in): sessions in the segment, and those that added to cart, viewed
    the cart, checked out and purchased; then users in the segment, and those
    that added to cart and purchased.  NULL dimensions count as '(not set)'.
    """
    filled = fill_defaults(facts)
    keys = ["date", *DIMENSIONS]
    session_conds = _conditions(WIDE_SESSION_STEPS, "sessions")
    user_conds = _conditions(WIDE_USER_STEPS, "users")
    counted = stacked_id_counts(filled, keys, [("session_id", session_conds), ("user_pseudo_id", user_conds)])
    return counted.select(*keys, *[n for n, _ in session_conds], *[n for n, _ in user_conds])


TALL_STEPS = (
    ("view_item_users", "has_view_item"),
    ("view_item_list_users", "has_view_item_list"),
    ("atc_users", "has_atc"),
    ("checkout_users", "has_checkout"),
    ("purchase_users", "has_purchase"),
)
TALL_KEYS = ["date", *DIMENSIONS, "Segment", "logged_in_status", "page_title", "page_location"]


def tall_session_rows(events: DataFrame, config: ReportConfig) -> DataFrame:
    """Session-days for the tall funnel, filled and labelled, one row per segment."""
    rolled = session_rollup(events, config, enrich=True, page_columns=True)
    filled = with_login_label(fill_defaults(rolled)).withColumns(
        {
            "page_title": F.coalesce(F.col("page_title"), F.lit(NOT_SET)),
            "page_location": F.coalesce(F.col("page_location"), F.lit(NOT_SET)),
        }
    )
    keep = [
        "date",
        "user_pseudo_id",
        "session_id",
        *DIMENSIONS,
        "logged_in_status",
        "page_title",
        "page_location",
        *[flag for _, flag in TALL_STEPS],
    ]
    return unpivot_segments(filled, keep=keep)


def funnel_kpis_tall(events: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Tall daily segment funnel from the events (shards from 2025-12-01 by default).

    One row per (date, dimensions, Segment, logged_in_status, page_title,
    page_location): distinct users and sessions, and distinct users whose
    session reached each of five steps.  Segments overlap, so rows must not
    be summed across Segment.
    """
    config = config or ReportConfig(start=TALL_FUNNEL_START)
    rows = tall_session_rows(events, config)
    counted = stacked_id_counts(
        rows,
        TALL_KEYS,
        [
            ("session_id", [("sessions", F.lit(True))]),
            ("user_pseudo_id", [("total_users", F.lit(True)), *[(n, F.col(f)) for n, f in TALL_STEPS]]),
        ],
    )
    counts = ["total_users", "sessions", *[n for n, _ in TALL_STEPS]]
    return counted.select(*TALL_KEYS, *counts)


def funnel_conversion_rates(kpis: DataFrame) -> DataFrame:
    """Daily session conversion per segment, from the wide KPI table.

    One row per (date, segment prefix): sessions summed over the dimension
    combinations (each session-day falls in exactly one, so the sum counts the
    day's session-days), and the shares of those sessions that added to cart,
    checked out and purchased.  A rate is NULL when the segment had no
    sessions that day.
    """
    stacked = F.array(
        *[
            F.struct(
                F.lit(prefix).alias("segment"),
                F.col(f"{prefix}_sessions").alias("sessions"),
                F.col(f"{prefix}_atc_sessions").alias("atc_sessions"),
                F.col(f"{prefix}_checkout_sessions").alias("checkout_sessions"),
                F.col(f"{prefix}_purchase_sessions").alias("purchase_sessions"),
            )
            for prefix, _ in WIDE_SEGMENTS
        ]
    )
    per_segment = kpis.select("date", F.inline(stacked)).groupBy("date", "segment").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("sessions", "atc_sessions", "checkout_sessions", "purchase_sessions")]
    )
    has_sessions = F.col("sessions") > 0
    return per_segment.select(
        "date",
        "segment",
        "sessions",
        *[
            F.when(has_sessions, F.col(f"{step}_sessions") / F.col("sessions")).alias(f"{step}_rate")
            for step in ("atc", "checkout", "purchase")
        ],
    )
