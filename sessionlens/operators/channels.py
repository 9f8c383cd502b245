"""Marketing-channel e-commerce reports.

Events are first reduced to one row per (day, user, session, traffic source)
with step flags and revenue, which shrinks the data by the events-per-session
factor before the facts join and the channel fan-out, and defuses hot keys
through map-side partial aggregation.  Distinct users are then counted with a
(keys, user) grouping followed by a count, instead of an ``Expand`` per
conditional distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.config import UNKNOWN, ReportConfig, STANDALONE_CHANNEL_START
from sessionlens.functions.labels import session_key
from sessionlens.functions.params import double_param, string_param
from sessionlens.operators.events import (
    event_day,
    event_session_id,
    filter_has_session,
    filter_hostname,
    report_fields,
    scan_date_range,
)
from sessionlens.operators.joins import assign_channels, join_session_attributes, traffic_pairs

CHANNEL_DIMENSIONS = ("market_id", "priority_region", "line_of_business")
# (measure, event name) of the per-step user counts.
STEP_USERS = (
    ("view_item_list_users", "view_item_list"),
    ("view_item_users", "view_item"),
    ("add_to_cart_users", "add_to_cart"),
    ("purchase_users", "purchase"),
)
MEASURES = ("users", *[m for m, _ in STEP_USERS], "revenue")


def channel_event_rows(events: DataFrame, config: ReportConfig, host: bool = True) -> DataFrame:
    """Events the channel reports read: shard window, optional host, integer session id."""
    return filter_has_session(report_scope(events, config, host))


def report_scope(events: DataFrame, config: ReportConfig, host: bool = True) -> DataFrame:
    """Events in the shard window, optionally of one site; both filters reach the scan."""
    scoped = scan_date_range(events, config.start, config.as_of)
    return filter_hostname(scoped, config.host) if host else scoped


def purchase_value(value: Column | None = None) -> Column:
    """Revenue of a row: the double ``value`` of a purchase, NULL as 0; 0 otherwise.

    The value comes from the parameter bag unless it is given.
    """
    paid = double_param("event_params", "value") if value is None else value
    return F.when(F.col("event_name") == "purchase", F.coalesce(paid, F.lit(0.0))).otherwise(F.lit(0.0))


def _traffic_columns():
    return [
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign"),
    ]


def _step_aggregates(value: Column | None = None):
    return [F.bool_or(F.col("event_name") == name).alias(m) for m, name in STEP_USERS] + [
        F.sum(purchase_value(value)).alias("revenue")
    ]


def fill_traffic(df: DataFrame) -> DataFrame:
    """Replace NULL source, medium and campaign with ``'unknown'``."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in ("source", "medium", "campaign")})


def count_users(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: distinct users, distinct users per step, and summed revenue.

    Rows copied by rule fan-out keep adding revenue but count a user once.
    """
    per_user = df.groupBy(*keys, "user_pseudo_id").agg(
        *[F.bool_or(m).alias(m) for m, _ in STEP_USERS], F.sum("revenue").alias("revenue")
    )
    has_user = F.col("user_pseudo_id").isNotNull()
    return per_user.groupBy(*keys).agg(
        F.count_if(has_user).cast("long").alias("users"),
        *[F.count_if(has_user & F.col(m)).cast("long").alias(m) for m, _ in STEP_USERS],
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def session_traffic_rows(rows: DataFrame) -> DataFrame:
    """One row per (event day, user, session, raw traffic) with step flags and revenue."""
    return report_fields(rows).groupBy(
        F.col("event_day").alias("date"),
        "user_pseudo_id",
        session_key("user_pseudo_id", "ga_session_id").alias("session_id"),
        *_traffic_columns(),
    ).agg(*_step_aggregates(F.col("value")))


def channel_ecommerce(
    events: DataFrame, facts: DataFrame, rules: DataFrame, config: ReportConfig | None = None
) -> DataFrame:
    """Daily users, step users and revenue by session attributes, traffic and channel.

    Session attributes (market, region, line of business, login) come from
    the facts; channels are matched on the raw lower-cased medium and source
    (so NULL traffic is ``Other``), and only afterwards are NULL source,
    medium and campaign shown as ``'unknown'``.
    """
    config = config or ReportConfig()
    sessions = session_traffic_rows(channel_event_rows(events, config))
    with_attrs = join_session_attributes(sessions, facts, CHANNEL_DIMENSIONS)
    pairs = traffic_pairs(report_scope(events, config))
    with_channel = fill_traffic(assign_channels(with_attrs, rules, "source", "medium", pairs))
    keys = [
        "date",
        *CHANNEL_DIMENSIONS,
        "logged_in_status",
        "source",
        "medium",
        "campaign",
        "channel_group",
    ]
    return count_users(with_channel, keys).select(*keys, *MEASURES)


def channel_ecommerce_standalone(
    events: DataFrame, rules: DataFrame, config: ReportConfig | None = None
) -> DataFrame:
    """Channel e-commerce by each event's own market, without facts or host filter.

    Shards from 2025-01-01 by default; ``market_id`` is the event's own
    parameter with NULL kept.
    """
    config = config or ReportConfig(start=STANDALONE_CHANNEL_START)
    rows = channel_event_rows(events, config, host=False)
    per_user = rows.groupBy(
        event_day().alias("date"),
        string_param("event_params", "market_id").alias("market_id"),
        *_traffic_columns(),
        "user_pseudo_id",
    ).agg(*_step_aggregates())
    pairs = traffic_pairs(report_scope(events, config, host=False))
    with_channel = fill_traffic(assign_channels(per_user, rules, "source", "medium", pairs))
    keys = ["date", "market_id", "source", "medium", "campaign", "channel_group"]
    return count_users(with_channel, keys).select(*keys, *MEASURES)


def channel_revenue_by_day(
    events: DataFrame, rules: DataFrame, config: ReportConfig | None = None
) -> DataFrame:
    """Daily users, purchasers and revenue per channel across markets and sources."""
    config = config or ReportConfig()
    rows = channel_event_rows(events, config)
    per_user = rows.groupBy(
        event_day().alias("date"),
        *_traffic_columns()[:2],
        "user_pseudo_id",
    ).agg(*_step_aggregates())
    with_channel = assign_channels(per_user, rules, "source", "medium", traffic_pairs(report_scope(events, config)))
    counted = count_users(with_channel, ["date", "channel_group"])
    return counted.select("date", "channel_group", "users", "purchase_users", "revenue")


def session_attribute_rows(
    events: DataFrame, facts: DataFrame, config: ReportConfig | None = None
) -> DataFrame:
    """Each channel-report event with its session's dimensions and login label."""
    from sessionlens.operators.sessions import DIMENSIONS

    config = config or ReportConfig()
    rows = channel_event_rows(events, config).select(
        event_day().alias("date"),
        "user_pseudo_id",
        event_session_id().alias("session_id"),
        "event_name",
        F.col("event_timestamp").alias("_at"),  # spreads cookieless rows that are otherwise alike
    )
    return join_session_attributes(rows, facts, DIMENSIONS).drop("_at")
