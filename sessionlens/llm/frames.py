"""Pandas functions over rows that keep whole numbers whole."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType


def map_rows(df: DataFrame, function: Callable, schema: StructType | str, passed: Iterable[str]) -> DataFrame:
    """``df.mapInPandas`` for a function that hands the columns ``passed`` through unchanged.

    pandas turns integers into floating-point numbers when one is missing, which alters
    large ids.  So integers among these columns travel as text.
    """
    if isinstance(schema, str):
        schema = df.sparkSession.createDataFrame([], schema).schema
    given = {f.name for f in df.schema if isinstance(f.dataType, IntegralType)} & set(passed)
    passed = {f.name: f.dataType for f in schema if f.name in given}
    sent = df.select(*[F.col(f"`{c}`").cast("string").alias(c) if c in passed else F.col(f"`{c}`") for c in df.columns])
    made = StructType([StructField(f.name, StringType()) if f.name in passed else f for f in schema])
    found = sent.mapInPandas(function, made)
    return found.select(*[F.col(f"`{c}`").cast(passed[c]).alias(c) if c in passed else F.col(f"`{c}`") for c in schema.names])
