"""Joins shared by the reports: session attributes from the facts, channel rules.

Channel rules are regular expressions, so they can't be hash-joined.  They are
matched on the distinct (source, medium) pairs, which are few, and the channels
found are joined back by equality.  This is the same for any number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.config import NOT_SET, OTHER_CHANNEL
from sessionlens.functions.labels import flag_label
from sessionlens.functions.patterns import end_anchored_column

ATTRIBUTE_KEYS = ("date", "user_pseudo_id", "session_id")


def match_channel_rules(pairs: DataFrame, rules: DataFrame, lower: bool = True) -> DataFrame:
    """Channels of distinct (source, medium) pairs, one row per matching rule.

    A rule matches when its medium pattern is found anywhere in the
    (lower-cased) medium and its source pattern anywhere in the source;
    patterns are used verbatim.  NULL values or patterns never match.  A pair
    matching several rules yields one row per rule (labels may repeat); a pair
    matching none yields one ``Other`` row.
    """
    r = rules.select(
        end_anchored_column(F.col("medium_pattern")).alias("_mp"),
        end_anchored_column(F.col("source_pattern")).alias("_sp"),
        F.col("channel_group").alias("_cg"),
    )
    medium = F.lower("medium") if lower else F.col("medium")
    source = F.lower("source") if lower else F.col("source")
    cond = F.regexp_like(medium, F.col("_mp")) & F.regexp_like(source, F.col("_sp"))
    matched = pairs.join(r, cond, "left")
    return matched.select(
        "source", "medium", F.coalesce(F.col("_cg"), F.lit(OTHER_CHANNEL)).alias("channel_group")
    )


def traffic_pairs(events: DataFrame) -> DataFrame:
    """Distinct raw (source, medium) pairs; only those two fields are read."""
    return events.select(
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
    ).distinct()


def join_channel_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Channel of every distinct raw (traffic source, medium) pair of ``events``."""
    return match_channel_rules(traffic_pairs(events), rules)


def assign_channels(
    df: DataFrame, rules: DataFrame, source: str, medium: str, pairs: DataFrame | None = None
) -> DataFrame:
    """Add ``channel_group`` to ``df`` from its ``source`` and ``medium`` columns.

    Matching uses the lower-cased values.  Rows fan out to one copy per
    matching rule (two rules with one label give two copies); unmatched rows,
    and rows with a NULL source or medium, get ``Other``.  ``pairs`` may give
    distinct (source, medium) pairs that cover ``df``, where they can be read
    more cheaply than from ``df`` itself.
    """
    if pairs is None:
        pairs = df.select(F.col(source).alias("source"), F.col(medium).alias("medium")).distinct()
    channels = match_channel_rules(pairs, rules).select(
        F.col("source").alias("_ch_source"), F.col("medium").alias("_ch_medium"), "channel_group"
    )
    cond = df[source].eqNullSafe(channels["_ch_source"]) & df[medium].eqNullSafe(channels["_ch_medium"])
    return df.join(channels, cond, "inner").drop("_ch_source", "_ch_medium")


# Number of join partitions rows with a NULL key are spread over.
NULL_KEY_SPREAD = 1024


def left_join_nullable_keys(
    left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]], right_columns: list[str]
) -> DataFrame:
    """Left equi-join with plain equality, salting the rows that have a NULL key.

    ``pairs`` lists (left column, right column).  A NULL key never matches,
    yet Spark would hash every such row (cookieless hits share one NULL user
    and session) into a single join task.  An extra key column spreads them:
    it is a hash of the row (1 to :data:`NULL_KEY_SPREAD`) for NULL-key rows
    and 0 otherwise, and 0 on every right row, so matching rows still meet
    and NULL-key rows land on many tasks and pass through unmatched.
    """
    null_key = None
    for lk, _ in pairs:
        test = left[lk].isNull()
        null_key = test if null_key is None else (null_key | test)
    salt = F.when(
        null_key, F.pmod(F.xxhash64(*[left[c] for c in left.columns]), F.lit(NULL_KEY_SPREAD)) + F.lit(1)
    ).otherwise(F.lit(0).cast("long"))
    salted = left.withColumn("_null_salt", salt)
    # always 0, but not a constant: Spark would take a constant out of the join's keys
    keyed_right = right.withColumn("_null_salt_r", F.pmod(F.xxhash64(*[rk for _, rk in pairs]), F.lit(1).cast("long")))
    cond = [salted[lk] == keyed_right[rk] for lk, rk in pairs]
    cond.append(salted["_null_salt"] == keyed_right["_null_salt_r"])
    joined = salted.join(keyed_right, cond, "left")
    return joined.select(*[salted[c] for c in left.columns], *[keyed_right[c] for c in right_columns])


def session_attribute_columns(dimensions) -> list[Column]:
    """Facts columns renamed for joining: filled dimensions and the login label."""
    return [
        *[F.coalesce(F.col(f"_f_{d}"), F.lit(NOT_SET)).alias(d) for d in dimensions],
        flag_label(F.col("_f_is_logged_in_session")).alias("logged_in_status"),
    ]


def join_session_attributes(df: DataFrame, facts: DataFrame, dimensions) -> DataFrame:
    """Attach session dimensions and the login label from the facts.

    Plain equality on (date, user_pseudo_id, session_id): NULL ids and rows
    whose day differs from the fact's day miss, and misses read as
    ``'(not set)'`` and ``'false'``.  Facts are unique on the key, so rows are
    never multiplied.
    """
    right = facts.select(
        *[F.col(k).alias(f"_f_{k}") for k in ATTRIBUTE_KEYS],
        *[F.col(d).alias(f"_f_{d}") for d in dimensions],
        F.col("is_logged_in_session").alias("_f_is_logged_in_session"),
    )
    right_columns = [c for c in right.columns if c not in {f"_f_{k}" for k in ATTRIBUTE_KEYS}]
    joined = left_join_nullable_keys(df, right, [(k, f"_f_{k}") for k in ATTRIBUTE_KEYS], right_columns)
    return joined.select(*df.columns, *session_attribute_columns(dimensions))
