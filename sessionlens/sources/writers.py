"""Sinks: whole-table replacement and date-partitioned fact tables.

Reports are small and rebuilt in full, so a report sink replaces the whole
table.  The session fact table is partitioned by date, which lets readers
prune to the days they need and lets an incremental refresh replace only the
days it recomputed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder the cluster shares for checkpoints and intermediate tables.

    It is the session's checkpoint directory.  Only a local session (as in
    tests) without one gets a fresh local folder; on a cluster a missing
    ``spark.checkpoint.dir`` is an error, since a machine-local folder would
    not be visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="sessionlens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder, with its lineage cut.

    For an intermediate that several branches of one report read: the
    branches then read the stored copy instead of each recomputing it, and a
    lost executor does not force a recompute from the raw events.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as Parquet in a new shared folder and read back."""
    path = fresh_location(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run's outputs."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path``; none if it doesn't exist."""
    fs, hpath = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def write_event_shards(events: DataFrame, path: str) -> DataFrame:
    """Store an event export laid out as ``shard=<suffix>/`` folders and read it back.

    With this layout the reports' shard-window filter becomes partition
    pruning: whole days outside the window are never listed or opened.
    """
    (events.hint("rebalance", "shard").write.mode("overwrite").partitionBy("shard").parquet(path))
    from sessionlens.sources.schema import EVENT_SCHEMA

    return events.sparkSession.read.schema(EVENT_SCHEMA).parquet(path).select(*events.columns)


def write_replace(df: DataFrame, path: str) -> DataFrame:
    """Create or wholly replace the table at ``path``; return it read back.

    Spark's overwrite mode removes every earlier file of the table, so nothing
    of a previous version remains and writing twice leaves one copy.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_partitioned(
    df: DataFrame, path: str, partition_col: str = "date", dynamic: bool = False, rebalance: bool = True
) -> DataFrame:
    """Write ``df`` partitioned by ``partition_col`` and return it read back.

    Static mode (the default) replaces the whole table, removing partitions
    absent from ``df``.  Dynamic mode replaces only the partitions present in
    ``df`` and leaves the others untouched, which is how an incremental merge
    swaps in recomputed days.  The partition column is read back with its
    declared type rather than an inferred one.  ``rebalance`` False writes the rows
    as they lie, for a ``df`` whose tasks hold few partitions each.
    """
    mode = "dynamic" if dynamic else "static"
    # Rebalance on the partition column: each day lands in few, well-sized
    # files, and adaptive execution splits an oversized day across tasks.
    (
        (df.hint("rebalance", partition_col) if rebalance else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(partition_col)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
