"""Scans of the event export and of the small rule tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sessionlens.sources.schema import (
    BRAND_RULES_SCHEMA,
    CATEGORY_LABELS_SCHEMA,
    CHANNEL_RULES_SCHEMA,
    EVENT_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def scan_event_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read every daily and intraday export shard as one event table.

    ``path`` is either one Parquet file/folder holding a ``shard`` column or a
    folder laid out as ``shard=<suffix>/``; with the declared schema, partition
    discovery keeps ``shard`` a string, and a shard-range filter prunes whole
    folders instead of reading them.
    """
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def scan_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored table (facts, a report, or a rule table) from ``path``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_channel_rules(spark: SparkSession, path: str) -> DataFrame:
    """Marketing channel rules: two unanchored regexes and a channel label.

    Rows are returned verbatim, repeats and NULL patterns included.
    """
    return scan_table(spark, path, CHANNEL_RULES_SCHEMA).select(
        "medium_pattern", "source_pattern", "channel_group"
    )


def read_brand_rules(spark: SparkSession, path: str) -> DataFrame:
    """Ordered brand rules for product pages: (rule_order, url_token, brand_label)."""
    return scan_table(spark, path, BRAND_RULES_SCHEMA).select(
        "rule_order", "url_token", "brand_label"
    )


def read_category_labels(spark: SparkSession, path: str) -> DataFrame:
    """Category taxonomy: (slug, label, master_group)."""
    return scan_table(spark, path, CATEGORY_LABELS_SCHEMA).select(
        "slug", "label", "master_group"
    )
