"""Registration-form funnel per session attributes and marketing channel.

The report starts from traffic sessions (one row per session-day and traffic
source), attaches session attributes from the facts, the channel (matched on
the *filled* source and medium, so 'unknown' can hit a rule), the session's
form flags (matched on user and session id only, so a session crossing
midnight carries them on both days) and the day's session-start count of the
user under that source (plain equality, so a NULL raw source never matches
'unknown').  All joins run on session-grain tables, never on raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.config import ReportConfig
from sessionlens.functions.labels import normalize_label, session_key
from sessionlens.functions.params import string_param
from sessionlens.operators.channels import CHANNEL_DIMENSIONS, channel_event_rows, fill_traffic
from sessionlens.operators.events import event_day, event_session_id, ga_session_id, report_fields
from sessionlens.operators.joins import assign_channels, join_session_attributes, left_join_nullable_keys
from sessionlens.sources.writers import checkpointed

FORM_FLAGS = (
    "did_pageview",
    "did_user_info",
    "did_country_dropdown",
    "did_existing_customer",
    "did_registration_complete",
    "is_customer_true",
    "is_customer_false",
)
REPORTED_FORM_FLAGS = ("did_pageview", "did_registration_complete", "is_customer_true", "is_customer_false")
TRAFFIC_KEYS = ("date", "source", "medium", "campaign", "user_pseudo_id")


def traffic_sessions(events: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """One row per (date, filled source/medium/campaign, user, session) with an engaged flag.

    ``is_engaged_session`` is 1 when any event's string ``session_engaged`` is
    exactly '1'; an integer slot never counts.
    """
    config = config or ReportConfig()
    rows = channel_event_rows(events, config).select(
        event_day().alias("date"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign"),
        "user_pseudo_id",
        ga_session_id().cast("string").alias("ga_session_id"),
        event_session_id().alias("session_id"),
        (string_param("event_params", "session_engaged") == F.lit("1")).alias("_engaged"),
    )
    return (
        fill_traffic(rows)
        .groupBy(*TRAFFIC_KEYS, "ga_session_id", "session_id")
        .agg(F.max(F.when(F.col("_engaged"), 1).otherwise(0)).cast("int").alias("is_engaged_session"))
    )


def session_start_counts(events: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """``session_start`` events per (date, raw source, medium, campaign, user).

    Raw NULLs are kept and group together; repeated rows count.
    """
    config = config or ReportConfig()
    rows = channel_event_rows(events, config).where(F.col("event_name") == "session_start")
    return rows.groupBy(
        event_day().alias("date"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign"),
        "user_pseudo_id",
    ).agg(F.count(F.lit(1)).alias("session_start_event_count"))


def registration_step_flags(events: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Form-progress flags per (user, session id), from normalised step labels.

    Dates play no part.  A flag is true when any event passes, NULL when its
    test is unknown on every event, else false.
    """
    config = config or ReportConfig()
    rows = (
        channel_event_rows(events, config)
        .where(F.col("event_name") == "registration_step")
        .select(
            "user_pseudo_id",
            ga_session_id().cast("string").alias("ga_session_id"),
            normalize_label(string_param("event_params", "registration_step")).alias("step"),
            normalize_label(string_param("event_params", "registration_existing_cust")).alias("answer"),
        )
    )
    tests = _form_tests(F.col("step"), F.col("answer"))
    return rows.groupBy("user_pseudo_id", "ga_session_id").agg(
        *[F.bool_or(tests[f]).alias(f) for f in FORM_FLAGS]
    )


def join_registration_flags(sessions: DataFrame, flags: DataFrame) -> DataFrame:
    """Attach the four reported form flags on (user, session id); misses read false."""
    right = flags.select(
        F.col("user_pseudo_id").alias("_r_user"),
        F.col("ga_session_id").alias("_r_sid"),
        *[F.col(f).alias(f"_r_{f}") for f in REPORTED_FORM_FLAGS],
    )
    flag_columns = [f"_r_{f}" for f in REPORTED_FORM_FLAGS]
    joined = left_join_nullable_keys(
        sessions, right, [("user_pseudo_id", "_r_user"), ("ga_session_id", "_r_sid")], flag_columns
    )
    return joined.select(
        *sessions.columns,
        *[F.coalesce(F.col(f"_r_{f}"), F.lit(False)).alias(f) for f in REPORTED_FORM_FLAGS],
    )


def join_session_starts(sessions: DataFrame, starts: DataFrame) -> DataFrame:
    """Attach the user's session-start count for the day and traffic source.

    Plain equality on (date, source, medium, campaign, user): every session of
    a user-day under one source gets the whole day's count, so summing over
    sessions reports n sessions x their starts; a raw NULL never equals
    'unknown', so such starts are lost.  Misses read 0.
    """
    right = starts.select(
        *[F.col(k).alias(f"_s_{k}") for k in TRAFFIC_KEYS],
        F.col("session_start_event_count").alias("_s_count"),
    )
    joined = left_join_nullable_keys(sessions, right, [(k, f"_s_{k}") for k in TRAFFIC_KEYS], ["_s_count"])
    return joined.select(
        *sessions.columns,
        F.coalesce(F.col("_s_count"), F.lit(0)).cast("long").alias("session_start_event_count"),
    )


def registration_session_rows(events: DataFrame, config: ReportConfig) -> DataFrame:
    """One pass over the events: per (date, raw traffic, user, session) everything the funnel needs.

    Carries the engaged flag, the session-start count and, over
    ``registration_step`` events only, the partial form flags (NULL when the
    group has no such event), so traffic sessions, start counts and form flags
    all derive from this one aggregate.
    """
    rows = report_fields(channel_event_rows(events, config))
    is_form = F.col("event_name") == F.lit("registration_step")
    step = F.when(is_form, normalize_label("registration_step"))
    answer = F.when(is_form, normalize_label("registration_existing_cust"))
    rows = rows.withColumns({"_step": step, "_answer": answer})
    return rows.groupBy(
        F.col("event_day").alias("date"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign"),
        "user_pseudo_id",
        F.col("ga_session_id").cast("string").alias("ga_session_id"),
        session_key("user_pseudo_id", "ga_session_id").alias("session_id"),
    ).agg(
        F.max(F.when(F.col("session_engaged") == F.lit("1"), 1).otherwise(0))
        .cast("int")
        .alias("is_engaged_session"),
        F.count_if(F.col("event_name") == F.lit("session_start")).alias("session_start_event_count"),
        F.count_if(is_form).alias("_form_events"),
        *[F.bool_or(F.when(is_form, test)).alias(f) for f, test in _form_tests(F.col("_step"), F.col("_answer")).items()],
    )


def _form_tests(step, answer) -> dict:
    existing = step == F.lit("existing customer")
    return {
        "did_pageview": step == F.lit("pageview"),
        "did_user_info": step == F.lit("user info"),
        "did_country_dropdown": step == F.lit("country dropdown"),
        "did_existing_customer": existing & answer.isNotNull(),
        "did_registration_complete": step.isin("registration complete", "registration_complete"),
        "is_customer_true": existing & (answer == F.lit("customer - true")),
        "is_customer_false": existing & (answer == F.lit("customer - false")),
    }


def registration_funnel(
    events: DataFrame, facts: DataFrame, rules: DataFrame, config: ReportConfig | None = None
) -> DataFrame:
    """Daily registration funnel per session attributes and channel.

    ``sessions`` counts distinct session ids; the other measures are sums and
    row counts that do not de-duplicate, so rule fan-out doubles them, and a
    user with n sessions and one start on a day reports n x n starts.
    """
    config = config or ReportConfig()
    # Three tables derive from one aggregate; a checkpoint in the shared
    # folder stores it once instead of scanning the events three times.
    base = checkpointed(registration_session_rows(events, config))
    sessions = (
        fill_traffic(base)
        .groupBy(*TRAFFIC_KEYS, "ga_session_id", "session_id")
        .agg(F.max("is_engaged_session").alias("is_engaged_session"))
    )
    flags = (
        base.where(F.col("_form_events") > 0)
        .groupBy("user_pseudo_id", "ga_session_id")
        .agg(*[F.bool_or(f).alias(f) for f in FORM_FLAGS])
    )
    starts = base.groupBy(*TRAFFIC_KEYS).agg(
        F.sum("session_start_event_count").alias("session_start_event_count")
    )
    with_attrs = join_session_attributes(sessions, facts, CHANNEL_DIMENSIONS)
    with_channel = assign_channels(with_attrs, rules, "source", "medium")
    with_flags = join_registration_flags(with_channel, flags)
    full = join_session_starts(with_flags, starts)
    keys = [
        "date",
        *CHANNEL_DIMENSIONS,
        "logged_in_status",
        "source",
        "medium",
        "campaign",
        "channel_group",
    ]
    return full.groupBy(*keys).agg(
        F.count_distinct("session_id").cast("long").alias("sessions"),
        F.coalesce(F.sum("is_engaged_session"), F.lit(0)).cast("long").alias("sessions_engaged"),
        F.coalesce(F.sum("session_start_event_count"), F.lit(0)).cast("long").alias("session_start_events"),
        F.count_if("did_pageview").cast("long").alias("sessions_with_form_start"),
        F.count_if("did_registration_complete").cast("long").alias("sessions_with_registration_complete"),
        F.count_if("is_customer_true").cast("long").alias("sessions_with_customer_true"),
        F.count_if("is_customer_false").cast("long").alias("sessions_with_customer_false"),
    )
