"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sessionlens.sources.writers import fresh_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as Parquet in a new shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation and
    random or order-dependent columns keep their values.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
