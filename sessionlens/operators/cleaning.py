"""One clean event table: each event once, final days only, unreadable rows set aside."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.events import event_day
from sessionlens.sources.writers import write_partitioned

INTRADAY = "intraday_"
# Events in which one task looks for repetitions: few enough to hold in memory.
TASK_ROWS = 100_000


def shard_rows(events: DataFrame) -> dict[str, int]:
    """Number of rows of each shard, one entry a day."""
    return {r["shard"]: r["count"] for r in events.groupBy("shard").count().collect()}


def final_shards(events: DataFrame, shards: Iterable[str]) -> DataFrame:
    """Events without the intraday shards whose daily shard is among ``shards``, too."""
    shards = set(shards)
    replaced = sorted(s for s in shards if s.startswith(INTRADAY) and s.removeprefix(INTRADAY) in shards)
    return events.where(~F.col("shard").isin(replaced)) if replaced else events


def with_fault(events: DataFrame) -> DataFrame:
    """Events with ``reason``: why reports can't read a row, or NULL.

    A row is bad without a calendar day in ``event_date``, or when a key stands in its bag
    more than once.
    """
    keys = F.col("event_params")["key"]
    named = F.filter(keys, lambda k: k.isNotNull())
    fewer = lambda some: F.size(F.array_distinct(some)) < F.size(some)
    # the filter is slow: only bags that repeat a key or NULL need it
    repeated = F.when(fewer(keys), fewer(named)).otherwise(F.lit(False))
    reason = F.when(event_day().isNull(), "event_date is no day").when(repeated, "repeated parameter key")
    return events.withColumn("reason", reason)


def each_event_once(events: DataFrame, shards: Iterable[str], tasks: int) -> DataFrame:
    """One row for rows that are equal in every column but ``shard``; the smallest of ``shards`` stays.

    Equal rows have one day, time and browser.  Dealt to ``tasks`` ranges of these, they meet in
    one task, and each task has rows of few days, so the result can be written by shard as it lies.
    """
    rest = [c for c in events.columns if c != "shard"]
    dealt = events.repartitionByRange(tasks, "event_date", "event_timestamp", "user_pseudo_id")
    names = F.lit(sorted(s for s in shards if s is not None)).cast("array<string>")
    # the least place instead of the least name: rows are then hashed, not sorted
    first = F.min(F.array_position(names, F.col("shard"))).alias("_first")
    kept = dealt.groupBy(*rest).agg(first)
    return kept.withColumn("shard", F.get(names, F.col("_first") - 1)).select(*events.columns)


def clean_event_table(events: DataFrame, clean_path: str, bad_path: str) -> DataFrame:
    """Store clean events at ``clean_path`` and bad ones with their reason at ``bad_path``, by shard.

    Both tables are replaced.  Bad rows keep their repetitions.  Returns the clean table, read
    back.
    """
    rows = shard_rows(events)
    checked = with_fault(final_shards(events, rows))
    write_partitioned(checked.where("reason is not null"), bad_path, "shard")
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, sum(rows.values()) // TASK_ROWS)
    clean = each_event_once(checked.where("reason is null").drop("reason"), rows, tasks)
    return write_partitioned(clean, clean_path, "shard", rebalance=False)
