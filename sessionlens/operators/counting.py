"""Exact conditional distinct counts without row expansion.

``count(DISTINCT if(cond, id))`` over n conditions makes Spark copy every row
n+1 times (an ``Expand``) before the shuffle.  Here each row is stacked once
per id kind (two rows for sessions and users), OR-ed per (keys, kind, id) with
map-side partial aggregation, and then counted per key: one pass over the
input, two aggregations, no join.  The conditions of an id are the bits of one
number, so rows stay narrow however many there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Conditions that one number holds.
BITS = 62


def _bits(conditions: list[Column]) -> Column:
    """A number whose i-th bit tells whether the i-th condition is true."""
    bits = [F.when(c, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, c in enumerate(conditions)]
    return reduce(Column.bitwiseOR, bits, F.lit(0).cast("long"))


def stacked_id_counts(df: DataFrame, keys: list[str], specs: list) -> DataFrame:
    """Distinct non-NULL ids meeting each condition, per ``keys``, for several id kinds.

    ``specs`` is a list of ``(id_column, [(measure, condition Column), ...])``.
    Every input row contributes to the key group set, so a group whose ids are
    all NULL still appears, with zeros.
    """
    words = range(-(-max(len(conds) for _, conds in specs) // BITS))
    entries = []
    for kind, (id_col, conds) in enumerate(specs):
        met = [_bits([c for _, c in conds[BITS * w : BITS * (w + 1)]]).alias(f"_met_{w}") for w in words]
        entries.append(F.struct(F.lit(kind).alias("_kind"), F.col(id_col).cast("string").alias("_id"), *met))
    stacked = df.select(*keys, F.inline(F.array(*entries)))
    per_id = stacked.groupBy(*keys, "_kind", "_id").agg(*[F.bit_or(f"_met_{w}").alias(f"_met_{w}") for w in words])
    has_id = F.col("_id").isNotNull()
    out = []
    for kind, (_, conds) in enumerate(specs):
        for i, (n, _) in enumerate(conds):
            met = F.col(f"_met_{i // BITS}").bitwiseAND(F.lit(1 << i % BITS)) != 0
            out.append(F.count_if(has_id & (F.col("_kind") == kind) & met).cast("long").alias(n))
    return per_id.groupBy(*keys).agg(*out)


def conditional_id_counts(
    df: DataFrame, keys: list[str], id_col: str, conditions: list, drop_null_ids: bool = True
) -> DataFrame:
    """Per ``keys``, the number of distinct non-NULL ``id_col`` meeting each condition.

    With ``drop_null_ids`` False the rows with a NULL id still make their key
    group appear (with zeros).
    """
    scoped = df.where(F.col(id_col).isNotNull()) if drop_null_ids else df
    return stacked_id_counts(scoped, keys, [(id_col, conditions)])
