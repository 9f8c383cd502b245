"""Event-level operators: shard windows, host/name/session filters, flattening.

All of these are narrow transformations.  Filters on ``shard``, the hostname
and the event name reach the Parquet scan as pushed filters (and, for a
shard-partitioned export, as partition pruning).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.config import DEFAULT_HOST, FACT_EVENT_NAMES, FACTS_START
from sessionlens.functions.labels import (
    DAY_FORMAT,
    parse_day,
    previous_day_key,
    session_key,
)
from sessionlens.functions.params import double_param, int_param, string_param

def hostname() -> Column:
    """Hostname of the site that sent the hit."""
    return F.col("device.web_info.hostname")


def end_key(as_of: dt.date | None) -> Column:
    """Last shard a report reads: the day before ``as_of`` as ``yyyyMMdd``."""
    if as_of is not None:
        return F.lit((as_of - dt.timedelta(days=1)).strftime("%Y%m%d"))
    return previous_day_key(None)


def scan_date_range(
    events: DataFrame,
    start: str = FACTS_START,
    as_of: dt.date | None = None,
    end: str | None = None,
) -> DataFrame:
    """Keep shards ``start <= shard <= end`` compared as text.

    ``end`` defaults to the day before ``as_of``.  Because the test is textual,
    ``intraday_`` shards and any other suffix starting with a letter fall
    outside every range without an error; ``event_date`` plays no part.
    """
    upper = F.lit(end) if end is not None else end_key(as_of)
    return events.where(F.col("shard").between(F.lit(start), upper))


def filter_hostname(events: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Keep events whose hostname equals ``host`` exactly; NULL hosts drop out."""
    return events.where(hostname() == F.lit(host))


def filter_event_names(events: DataFrame, names: Iterable[str] = FACT_EVENT_NAMES) -> DataFrame:
    """Keep events whose name is one of ``names`` (exact, case-sensitive)."""
    return events.where(F.col("event_name").isin(list(names)))


def ga_session_id() -> Column:
    """Integer session id of an event (first bag entry, int slot)."""
    return int_param("event_params", "ga_session_id")


def event_session_id() -> Column:
    """Session key of an event: browser id followed by the integer session id."""
    return session_key(F.col("user_pseudo_id"), ga_session_id())


def filter_has_session(events: DataFrame) -> DataFrame:
    """Keep events carrying an integer session id; string ids are not converted."""
    number = F.col("ga_session_id") if has_report_fields(events) else ga_session_id()
    return events.where(number.isNotNull())


def event_day() -> Column:
    """Day of the event itself, from ``event_date``."""
    return parse_day(F.col("event_date"))


def shard_day() -> Column:
    """Day of the export shard the event sits in."""
    return parse_day(F.col("shard"))


def project_events(events: DataFrame) -> DataFrame:
    """Flatten struct fields and the named bag parameters into plain columns."""
    bag = "event_params"
    return events.select(
        "shard",
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        hostname().alias("hostname"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        int_param(bag, "ga_session_id").alias("ga_session_id"),
        string_param(bag, "page_location").alias("page_location"),
        string_param(bag, "page_title").alias("page_title"),
        string_param(bag, "market_id").alias("market_id"),
        string_param(bag, "priority_region").alias("priority_region"),
        string_param(bag, "logged_in_status").alias("logged_in_status"),
        string_param(bag, "session_engaged").alias("session_engaged"),
        string_param(bag, "registration_step").alias("registration_step"),
        double_param(bag, "value").alias("value"),
    )


#: Bag keys that the reports read, each with the lookup of its slot.
REPORT_PARAMS = {
    "ga_session_id": int_param,
    "page_location": string_param,
    "page_title": string_param,
    "market_id": string_param,
    "priority_region": string_param,
    "logged_in_status": string_param,
    "session_engaged": string_param,
    "registration_step": string_param,
    "registration_existing_cust": string_param,
    "value": double_param,
}

# Product fields of an item, as strings.
_ITEM_LOOKUPS = {
    "item_sku": lambda item: int_param(item["item_params"], "item_sku").cast("string"),
    "product_class": lambda item: item["item_category"],
    "super_class": lambda item: item["item_variant"],
    "line_of_business": lambda item: string_param(item["item_params"], "line_of_business"),
    "item_catalog": lambda item: string_param(item["item_params"], "item_catalog"),
}
ITEM_FIELDS = tuple(_ITEM_LOOKUPS)


def has_report_fields(events: DataFrame) -> bool:
    """Whether ``events`` carry the columns of :func:`report_fields`."""
    return "shard_day" in events.columns


def report_fields(events: DataFrame) -> DataFrame:
    """Events with everything that the reports look up in them as plain columns.

    These are the days of the shard and of the event, the parameters of
    :data:`REPORT_PARAMS` and the maximum of each product field over the event's items.
    Events that have the columns already are returned as they are.
    """
    if has_report_fields(events):
        return events
    return events.select(
        "*",
        shard_day().alias("shard_day"),
        event_day().alias("event_day"),
        *[lookup("event_params", key).alias(key) for key, lookup in REPORT_PARAMS.items()],
        *[F.array_max(F.transform("items", lookup)).alias(name) for name, lookup in _ITEM_LOOKUPS.items()],
    )


def narrow_events(events: DataFrame) -> DataFrame:
    """Events with only the fields that the reports read, without parameter bags and items."""
    site = F.struct(F.struct(hostname().alias("hostname")).alias("web_info"))
    plain = ("shard", "event_timestamp", "event_name", "user_pseudo_id", "traffic_source", "ecommerce")
    return report_fields(events).select(
        *plain, site.alias("device"), "shard_day", "event_day", *REPORT_PARAMS, *ITEM_FIELDS
    )


def item_field_columns(item: Column) -> list[Column]:
    """The five product fields of one item, all as strings."""
    return [lookup(item).alias(name) for name, lookup in _ITEM_LOOKUPS.items()]


def explode_items(events: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per item of each event, keeping item-less events as one row.

    ``item_index`` is the 0-based position (NULL for an item-less event).
    ``keep`` lists further input columns to carry along.
    """
    passthrough = ["shard", "event_timestamp", "event_name", "user_pseudo_id", *keep]
    exploded = events.select(*passthrough, F.posexplode_outer("items").alias("item_index", "item"))
    return exploded.select(
        *passthrough,
        F.col("item_index").cast("int").alias("item_index"),
        *item_field_columns(F.col("item")),
    )


__all__ = [
    "DAY_FORMAT",
    "hostname",
    "ITEM_FIELDS",
    "end_key",
    "event_day",
    "event_session_id",
    "explode_items",
    "filter_event_names",
    "filter_has_session",
    "filter_hostname",
    "ga_session_id",
    "has_report_fields",
    "item_field_columns",
    "narrow_events",
    "project_events",
    "report_fields",
    "scan_date_range",
    "shard_day",
]
