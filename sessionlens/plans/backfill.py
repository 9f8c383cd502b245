"""Recompute some days of a stored report and leave the others as they are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.config import ReportConfig
from sessionlens.operators.channels import channel_ecommerce
from sessionlens.operators.events import event_day
from sessionlens.sources.writers import checkpointed, write_partitioned


def replace_days(report: DataFrame, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Replace the days ``first`` to ``last`` of the table at ``path``, partitioned by date, by ``report``'s.

    Days for which ``report`` has no rows are emptied; no file of another day is touched.
    Returns the whole table, read back.
    """
    spark, within = report.sparkSession, F.col("date").between(F.lit(first), F.lit(last))
    stored = spark.read.schema(report.schema).parquet(path)
    new = checkpointed(report.where(within))
    gone = stored.where(within).select("date").distinct().join(new.select("date").distinct(), "date", "left_anti").collect()
    back = write_partitioned(new, path, "date", dynamic=True)
    for day in gone:  # no row is left to replace these partitions
        spark.createDataFrame([], report.schema).drop("date").write.mode("overwrite").parquet(f"{path}/date={day['date']}")
    return spark.read.schema(report.schema).parquet(path).select(*back.columns) if gone else back


def backfill_channel_report(
    events: DataFrame, facts: DataFrame, rules: DataFrame, path: str, first: dt.date, last: dt.date, config: ReportConfig | None = None
) -> DataFrame:
    """Bring the given days of the stored channel report in line with ``rules``.

    Only events of those days are read.
    """
    days = events.where(event_day().between(F.lit(first), F.lit(last)))
    return replace_days(channel_ecommerce(days, facts, rules, config), path, first, last)
