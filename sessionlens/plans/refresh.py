"""The morning refresh: store the facts, then the reports built from them.

Commit protocol.  Every table version is written to a new folder, never over
an existing one, and is published by a commit marker written only after the
data (and its row count) are complete.  Readers call :func:`read_current`, which
follows the newest marker of a table's name, so a run stopped inside a write
leaves a folder nobody reads, and the tables of the previous run stay current.  Every
run notes its own id before it writes.  A restart takes up the last run started on the same
inputs and ``as_of``, skips the tables that it committed and rebuilds only what is missing.  The facts are written first and read back from storage for the four
reports, so a failure in the facts stops the run before any report is touched.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sessionlens import __version__
from sessionlens.config import ReportConfig
from sessionlens.operators import channels, pages, registration, sessions
from sessionlens.operators.events import event_session_id, narrow_events, shard_day
from sessionlens.plans import funnels
from sessionlens.sources.writers import checkpointed, path_exists, stored_copy

MARKER_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("path", StringType()),
        StructField("row_count", LongType()),
        StructField("run_key", StringType()),
        StructField("published", StringType()),
        StructField("columns", StringType()),
    ]
)
RESULT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])

DAILY_TABLES = ("session_facts", "funnel_kpis_wide", "channel_ecommerce", "registration_funnel", "product_pages")


def resolve_as_of(spark: SparkSession, as_of: dt.date | None) -> dt.date:
    """The run day: ``as_of`` itself, or the session's current date."""
    if as_of is not None:
        return as_of
    return spark.range(1).select(F.current_date().alias("d")).first()["d"]


def run_key(*parts) -> str:
    """Identity of a run: same inputs and day give the same key."""
    text = "|".join([__version__, *[str(p) for p in parts]])
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _marker_dir(out_dir: str, table: str, key: str) -> str:
    return f"{out_dir.rstrip('/')}/_commits/{table}/{key}"


def _newest_marker(spark: SparkSession, folder: str):
    markers = spark.read.schema(MARKER_SCHEMA).option("recursiveFileLookup", "true").json(folder)
    return markers.orderBy(F.desc("published")).first()


def committed(spark: SparkSession, out_dir: str, table: str, key: str):
    """The newest commit marker of ``table`` for run ``key``, or None if not complete."""
    folder = _marker_dir(out_dir, table, key)
    return _newest_marker(spark, folder) if path_exists(spark, f"{folder}/_SUCCESS") else None


def read_current(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The version of ``table`` under ``out_dir`` that was published last."""
    return read_committed(spark, _newest_marker(spark, f"{out_dir.rstrip('/')}/_commits/{table}"))


def commit_table(
    df: DataFrame,
    out_dir: str,
    table: str,
    key: str,
    partition_col: str | None = None,
):
    """Write ``df`` as a new version of ``table`` and publish it with a marker."""
    spark = df.sparkSession
    path = f"{out_dir.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_col is not None:
        writer = df.hint("rebalance", partition_col).write.mode("errorifexists").partitionBy(partition_col)
    writer.parquet(path)
    row_count = spark.read.schema(df.schema).parquet(path).count()
    published = dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")
    marker = spark.createDataFrame([(table, path, row_count, key, published, df.schema.json())], MARKER_SCHEMA)
    marker.coalesce(1).write.mode("append").json(_marker_dir(out_dir, table, key))
    return committed(spark, out_dir, table, key)


def read_committed(spark: SparkSession, marker) -> DataFrame:
    """The table version that ``marker`` names, its columns as they were written."""
    schema = StructType.fromJson(json.loads(marker["columns"]))
    return spark.read.schema(schema).parquet(marker["path"]).select(*schema.names)


def _ensure(spark, out_dir, table, key, build, resume: bool, partition_col=None):
    marker = committed(spark, out_dir, table, key) if resume else None
    if marker is None:
        marker = commit_table(build(), out_dir, table, key, partition_col)
    return marker


def _result(spark: SparkSession, markers: list) -> DataFrame:
    return spark.createDataFrame([(m["table_name"], m["row_count"]) for m in markers], RESULT_SCHEMA)


def _this_run(spark: SparkSession, out_dir: str, key: str, resume: bool) -> str:
    """Key of the tables of one run: of the last one started on these inputs, or of a new one.

    A new run is noted before it writes anything, so a restart never takes up the tables of
    an earlier run of the same day.
    """
    folder = f"{out_dir.rstrip('/')}/_runs/{key}"
    schema = "run_id string, started string"
    if resume and path_exists(spark, f"{folder}/_SUCCESS"):
        return f"{key}-{spark.read.schema(schema).json(folder).orderBy(F.desc('started')).first()['run_id']}"
    run = (uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds"))
    spark.createDataFrame([run], schema).coalesce(1).write.mode("append").json(folder)
    return f"{key}-{run[0]}"


def refresh_facts_and_kpis(
    spark: SparkSession,
    events: DataFrame,
    out_dir: str,
    as_of: dt.date | None = None,
    source_id: str = "",
    resume: bool = False,
) -> DataFrame:
    """Store the session facts (all date partitions replaced), then the wide KPIs from them.

    Returns one row per written table with the rows it holds when read back.
    A failure while building the facts leaves the KPI table untouched.  These are the first
    two tables of :func:`daily_refresh`, which can resume from them.
    """
    day = resolve_as_of(spark, as_of)
    key = _this_run(spark, out_dir, run_key(source_id, day), resume)
    facts_frame = sessions.session_facts(events, ReportConfig(as_of=day))
    facts_marker = _ensure(spark, out_dir, "session_facts", key, lambda: facts_frame, resume, "date")
    stored = read_committed(spark, facts_marker)
    kpi_marker = _ensure(
        spark, out_dir, "funnel_kpis_wide", key, lambda: funnels.funnel_kpis_wide(stored), resume
    )
    return _result(spark, [facts_marker, kpi_marker])


def daily_refresh(
    spark: SparkSession,
    events: DataFrame,
    rules: DataFrame,
    brand_rules: DataFrame,
    category_labels: DataFrame,
    out_dir: str,
    as_of: dt.date | None = None,
    source_id: str = "",
    resume: bool = False,
) -> DataFrame:
    """The morning run: facts first, then wide KPIs, channel, registration and page reports.

    The nested export is read once, into a narrow copy of the events that all tables
    use.  Each report is computed from the facts as stored.  With ``resume`` the
    tables already committed by the last run started on these inputs are kept and only missing
    or half-written ones are rebuilt, so a restart after any stop ends with what
    one uninterrupted run writes.
    """
    day = resolve_as_of(spark, as_of)
    key = _this_run(spark, out_dir, run_key(source_id, day), resume)
    done = [committed(spark, out_dir, table, key) for table in DAILY_TABLES] if resume else [None]
    if all(done):
        return _result(spark, done)
    config = ReportConfig(as_of=day)
    events = stored_copy(narrow_events(channels.report_scope(events, config)), "narrow-events")
    facts_frame = sessions.session_facts(events, config)
    markers = [_ensure(spark, out_dir, "session_facts", key, lambda: facts_frame, resume, "date")]
    stored = read_committed(spark, markers[0])
    builders = {
        "funnel_kpis_wide": lambda: funnels.funnel_kpis_wide(stored),
        "channel_ecommerce": lambda: channels.channel_ecommerce(events, stored, rules, config),
        "registration_funnel": lambda: registration.registration_funnel(events, stored, rules, config),
        "product_pages": lambda: pages.product_pages(events, stored, brand_rules, category_labels, config),
    }
    # The reports depend only on the stored facts, not on each other: submit
    # them as concurrent Spark jobs so one report's narrow stages do not
    # leave the cluster idle.
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = [
            pool.submit(_ensure, spark, out_dir, table, key, build, resume) for table, build in builders.items()
        ]
        markers.extend(f.result() for f in futures)
    return _result(spark, markers)


# --- incremental facts ---------------------------------------------------------------


#: The event columns that decide a shard's facts.
FACT_INPUTS = ("event_name", "user_pseudo_id", "event_params", "items", "ecommerce")


def shard_inventory(scoped: DataFrame) -> DataFrame:
    """Rows and content digest of each shard of the facts' input: what a build has seen.

    The digest adds up a hash of every row, so it doesn't depend on row order.
    """
    content = F.xxhash64(F.to_json(F.struct(*FACT_INPUTS))).cast("decimal(20,0)")
    return scoped.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"), F.sum(content).alias("content"))


def merge_session_facts(
    spark: SparkSession,
    events: DataFrame,
    facts_path: str,
    inventory_path: str,
    new_inventory_path: str,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Bring a stored, date-partitioned fact table up to date with its shards.

    A shard counts as changed when the inventory of the earlier build lacks it,
    holds other content for it, or lists it though its rows are gone.  Sessions crossing midnight share product
    enrichment across their days, so every date of every (user, session) that has
    or had rows in a changed shard is recomputed, from all events of all sessions on those
    dates, and exactly those date partitions are replaced (dynamic overwrite);
    the others are untouched.

    Only the changed shards are scanned to find the touched sessions; the stored
    facts (one narrow row per session-day) say on which other days those
    sessions have rows, so the recompute reads just the shards of those days
    (partition pruning on a ``shard=`` layout).  The session keys are
    checkpointed first, so the write never reads the table it overwrites.
    The new inventory replaces ``new_inventory_path``.  Repeating a call gives
    the same table.  Returns the merged table.
    """
    config = ReportConfig(as_of=resolve_as_of(spark, as_of))
    scoped = sessions.fact_event_rows(events, config)
    facts_schema = sessions.session_facts_from_scoped(scoped).schema
    inventory = checkpointed(shard_inventory(scoped))
    seen = spark.read.schema(inventory.schema).parquet(inventory_path)
    # Shard names are per-day metadata: a bounded list, fine on the driver.
    its_day = shard_day().alias("day")
    changed = inventory.join(seen, inventory.columns, "left_anti").select("shard", its_day).collect()
    gone_days = [r["day"] for r in seen.join(inventory, "shard", "left_anti").select(its_day).collect()]
    new_shards = [r["shard"] for r in changed]
    changed_days = gone_days + [r["day"] for r in changed]

    def keys(df):
        return df.select(F.col("user_pseudo_id").alias("_u"), F.col("session_id").alias("_s"))

    def on_keys(df, ks):
        cond = df["user_pseudo_id"].eqNullSafe(ks["_u"]) & df["session_id"].eqNullSafe(ks["_s"])
        return df.join(ks, cond, "left_semi")

    fresh = scoped.where(F.col("shard").isin(new_shards)).select(
        "user_pseudo_id", event_session_id().alias("session_id"), shard_day().alias("date")
    ).distinct()
    stored = spark.read.schema(facts_schema).parquet(facts_path).select("date", "user_pseudo_id", "session_id")
    session_days = stored.unionByName(fresh)
    touched = keys(session_days.where(F.col("date").isin(changed_days))).distinct()
    dates = [r["date"] for r in on_keys(session_days, touched).select("date").distinct().collect()]
    on_dates = checkpointed(keys(session_days.where(F.col("date").isin(dates))).distinct())
    needed_days = [r["date"] for r in on_keys(session_days, on_dates).select("date").distinct().collect()]
    needed_shards = sorted({d.strftime("%Y%m%d") for d in needed_days if d is not None} | set(new_shards))

    # Sessions are picked from their pages of a day, which are far fewer and narrower than events.
    rows = scoped.where(F.col("shard").isin(needed_shards))
    page_days = on_keys(sessions.page_day_rows(sessions.expanded_event_rows(rows)), on_dates)
    facts = sessions.rollup_page_days(page_days).select(*sessions.FACT_COLUMNS)
    recomputed = facts.where(F.col("date").isin(dates))
    (
        recomputed.hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(facts_path)
    )
    for gone in gone_days:  # no row is left to replace these partitions
        nothing = spark.createDataFrame([], facts_schema).drop("date")
        nothing.write.mode("overwrite").parquet(f"{facts_path}/date={gone}")
    inventory.write.mode("overwrite").parquet(new_inventory_path)
    return spark.read.schema(facts_schema).parquet(facts_path).select(*facts_schema.names)


__all__ = [
    "DAILY_TABLES",
    "commit_table",
    "committed",
    "daily_refresh",
    "merge_session_facts",
    "read_current",
    "refresh_facts_and_kpis",
    "resolve_as_of",
    "run_key",
    "shard_inventory",
]
