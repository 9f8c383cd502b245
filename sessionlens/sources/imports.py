"""Load an export that arrives as one dataset per day."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionlens.sources.schema import EVENT_SCHEMA
from sessionlens.sources.writers import _hadoop_path, path_exists

PREFIX = "events_"
# Days that are written at the same time, as one day may be too small to keep a cluster busy.
JOBS_AT_ONCE = 16


def daily_datasets(spark: SparkSession, export_dir: str, prefix: str = PREFIX) -> dict[str, str]:
    """Path of each day's dataset below ``export_dir`` by its shard, the name's text after ``prefix``."""
    fs, folder = _hadoop_path(spark, export_dir)
    paths = [status.getPath() for status in fs.listStatus(folder)]
    return {p.getName().removeprefix(prefix): p.toString() for p in paths if p.getName().startswith(prefix)}


def import_daily_exports(spark: SparkSession, export_dir: str, table_path: str, prefix: str = PREFIX) -> DataFrame:
    """Store the daily datasets below ``export_dir`` as one event table partitioned by shard.

    Each dataset replaces its own shard in the table at ``table_path`` and no other, also when
    it has no rows any more; importing the same datasets again changes nothing.  Datasets of
    other names are ignored.  Returns the whole table, read back.
    """
    found = daily_datasets(spark, export_dir, prefix)
    fields = StructType([f for f in EVENT_SCHEMA if f.name != "shard"])

    def replace(shard: str) -> None:
        rows = spark.read.schema(fields).parquet(found[shard])
        if rows.select("event_date").take(1):
            writer = rows.withColumn("shard", F.lit(shard)).write.mode("overwrite").partitionBy("shard")
            writer.option("partitionOverwriteMode", "dynamic").parquet(table_path)
        else:  # no row is left to replace the partition
            rows.write.mode("overwrite").parquet(f"{table_path}/shard={shard}")

    # A dataset is one shard, so its rows are written as they lie, without a shuffle or a sort.
    with ThreadPoolExecutor(max_workers=JOBS_AT_ONCE) as pool:
        list(pool.map(replace, found))
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], EVENT_SCHEMA)
    return spark.read.schema(EVENT_SCHEMA).parquet(table_path).select(*EVENT_SCHEMA.names)
