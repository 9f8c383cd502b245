"""Presentation order and top-k selection for finished reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_report(df: DataFrame, measure: str, date_col: str = "date", newest_first: bool = True) -> DataFrame:
    """Rows ordered by day (newest first by default), then ``measure`` descending.

    A global sort is a range-partitioned shuffle; use it for presentation,
    not before storing (tables keep no order).
    """
    day = F.desc(date_col) if newest_first else F.asc(date_col)
    return df.orderBy(day, F.desc(measure))


def top_k(df: DataFrame, measure: str, k: int, tie_keys: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties broken by ``tie_keys`` ascending, NULL first.

    ``orderBy().limit()`` plans as a per-partition top-k and a final merge of
    k rows per partition, so nothing but k rows per task is shuffled.
    """
    return df.orderBy(F.desc(measure), *[F.asc_nulls_first(c) for c in tie_keys]).limit(k)
