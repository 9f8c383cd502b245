"""Streaming jobs over the event export as files arrive.

Restart safety comes from Structured Streaming's checkpoint: the file source
records which files each micro-batch read, and a batch that did not commit is
re-run with the same files and the same batch id.

* The session facts and the channel report need exact distinct counts and
  cross-day enrichment, which streaming state cannot finalise row by row.
  Each micro-batch instead writes a *partial aggregate* of its rows under its
  own batch id (overwriting only that batch's folder, so a replay replaces
  rather than adds).  Partials keep every shard, also those that no report reads
  yet; the run day applies when the table is built from them at the end of a
  run.  Facts partials are maxima and ORs, so re-delivered rows change nothing;
  channel partials carry sums, and every delivered row counts once.  Once enough
  batches have come in, their partials are merged into one table, and later runs read
  that table and the batches after it: what a run reads doesn't grow with the number of batches.
* The volume monitors are plain stateful aggregations (counts, min, max) in
  complete mode; their state is a row per shard (and host).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.config import STANDALONE_CHANNEL_START, ReportConfig
from sessionlens.functions.params import string_param
from sessionlens.operators import channels
from sessionlens.operators import sessions
from sessionlens.operators.events import event_day, hostname, scan_date_range
from sessionlens.operators.joins import assign_channels
from sessionlens.plans.refresh import resolve_as_of
from sessionlens.sources.schema import EVENT_SCHEMA
from sessionlens.sources.writers import folder_names, path_exists, write_partitioned

#: Batches whose partial rows wait to be merged, at most.
MERGE_AFTER = 50


def stream_events(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The export as a stream of Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _store_partials(
    source: DataFrame,
    partials_of: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    out_dir: str,
    merge_after: int,
) -> DataFrame:
    """Store the partial rows of each new micro-batch; return those of every batch so far.

    ``merge`` turns partial rows into fewer ones of the same columns.  It is applied when
    ``merge_after`` batches or more aren't merged yet.  A merged table is named after its last
    batch and counts once Spark has marked it complete, so a run that stops while merging
    loses nothing.  Earlier folders stay; they are no longer read.
    """
    spark = source.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        partials_of(batch).write.mode("overwrite").parquet(f"{out_dir}/partials/batch_id={batch_id}")

    _run(source.writeStream.foreachBatch(process), f"{out_dir}/checkpoint")
    columns = partials_of(spark.createDataFrame([], EVENT_SCHEMA)).schema
    merged = {int(name.split("-")[0]): f"{out_dir}/merged/{name}" for name in _complete(spark, f"{out_dir}/merged")}
    last = max(merged, default=-1)
    batches = [int(name.removeprefix("batch_id=")) for name in folder_names(spark, f"{out_dir}/partials")]
    waiting = [batch for batch in batches if batch > last]
    paths = [merged[last]] if merged else []
    paths += [f"{out_dir}/partials/batch_id={batch}" for batch in waiting]
    if not paths:
        return spark.createDataFrame([], columns)
    partials = spark.read.schema(columns).parquet(*paths)
    if len(waiting) < merge_after:
        return partials
    path = f"{out_dir}/merged/{max(waiting)}-{uuid.uuid4().hex}"
    merge(partials).select(*columns.names).write.parquet(path)
    return spark.read.schema(columns).parquet(path)


def _complete(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in folder_names(spark, folder) if path_exists(spark, f"{folder}/{name}/_SUCCESS")]


# --- session facts --------------------------------------------------------------


def session_facts_from_partials(partials: DataFrame) -> DataFrame:
    """Final session facts from streamed page-day partials (any number of copies)."""
    merged = sessions.page_day_rows_merge(partials)
    return sessions.rollup_page_days(merged, enrich=True).select(*sessions.FACT_COLUMNS)


def stream_session_facts(
    spark: SparkSession, source: DataFrame, out_dir: str, as_of: dt.date | None = None, merge_after: int = MERGE_AFTER
) -> DataFrame:
    """Keep the session fact table current from the event stream.

    Each batch adds its page-day rows to the partials.  Once the available
    input is processed, ``<out_dir>/facts`` is replaced by the facts of all
    shards before ``as_of`` and returned.  Shards from ``as_of`` on wait in the
    partials for a later run.
    """
    day, scope = resolve_as_of(spark, as_of), ReportConfig(as_of=dt.date.max)

    def page_days(batch: DataFrame) -> DataFrame:
        return sessions.page_day_rows(sessions.expanded_event_rows(sessions.fact_event_rows(batch, scope)))

    partials = _store_partials(source, page_days, sessions.page_day_rows_merge, out_dir, merge_after)
    due = partials.where(F.col("date").isNull() | (F.col("date") < F.lit(day)))
    return write_partitioned(session_facts_from_partials(due), f"{out_dir}/facts")


# --- channel e-commerce ------------------------------------------------------------

_CHANNEL_KEYS = ["date", "market_id", "source", "medium", "campaign"]


def _merged_users(partials: DataFrame, *keys: str) -> DataFrame:
    return partials.groupBy(*keys, *_CHANNEL_KEYS, "user_pseudo_id").agg(
        *[F.bool_or(m).alias(m) for m, _ in channels.STEP_USERS], F.sum("revenue").alias("revenue")
    )


def channel_report_from_partials(partials: DataFrame, rules: DataFrame) -> DataFrame:
    """The standalone channel report from streamed per-user partials."""
    per_user = _merged_users(partials)
    with_channel = channels.fill_traffic(assign_channels(per_user, rules, "source", "medium"))
    keys = ["date", "market_id", "source", "medium", "campaign", "channel_group"]
    return channels.count_users(with_channel, keys).select(*keys, *channels.MEASURES)


def stream_channel_ecommerce(
    spark: SparkSession,
    source: DataFrame,
    rules: DataFrame,
    out_dir: str,
    as_of: dt.date | None = None,
    merge_after: int = MERGE_AFTER,
) -> DataFrame:
    """Maintain the standalone channel e-commerce report from the event stream.

    Each batch adds the step flags and revenue of every (shard, date, market,
    raw traffic, user) to the partials.  Once the available input is processed,
    ``<out_dir>/report`` is replaced by the report over all shards before
    ``as_of`` and returned.
    """
    day, scope = resolve_as_of(spark, as_of), ReportConfig(as_of=dt.date.max, start=STANDALONE_CHANNEL_START)

    def user_steps(batch: DataFrame) -> DataFrame:
        return channels.channel_event_rows(batch, scope, host=False).groupBy(
            "shard",
            event_day().alias("date"),
            string_param("event_params", "market_id").alias("market_id"),
            F.col("traffic_source.source").alias("source"),
            F.col("traffic_source.medium").alias("medium"),
            F.col("traffic_source.name").alias("campaign"),
            "user_pseudo_id",
        ).agg(*channels._step_aggregates())

    partials = _store_partials(source, user_steps, lambda rows: _merged_users(rows, "shard"), out_dir, merge_after)
    due = scan_date_range(partials, STANDALONE_CHANNEL_START, day)
    return write_partitioned(channel_report_from_partials(due, rules), f"{out_dir}/report")


# --- monitors ---------------------------------------------------------------------


def _complete_to_table(agg: DataFrame, out_dir: str) -> None:
    table = f"{out_dir}/result"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    _run(agg.writeStream.outputMode("complete").foreachBatch(process), f"{out_dir}/checkpoint")


def stream_hostname_volume(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Running event counts per (shard, hostname); NULL hostname is its own group."""
    agg = source.groupBy("shard", hostname().alias("hostname")).agg(F.count(F.lit(1)).alias("event_count"))
    _complete_to_table(agg, out_dir)
    return spark.read.parquet(f"{out_dir}/result").select("shard", "hostname", "event_count")


def stream_shard_arrivals(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Running rows, event-time span and late rows per shard as files arrive."""
    late = F.col("event_date") != F.substring(F.col("shard"), -8, 8)
    agg = source.groupBy("shard").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        F.count_if(late).cast("long").alias("late_rows"),
    )
    _complete_to_table(agg, out_dir)
    return spark.read.parquet(f"{out_dir}/result").select("shard", "rows", "first_event", "last_event", "late_rows")
