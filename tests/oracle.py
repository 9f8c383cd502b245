"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

TABLES = ("web_events", "channel_rules", "brand_rules", "category_labels")


def duckdb_rows(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if glob.glob(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 4)
    if isinstance(v, Decimal):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def normalize(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, sql: str, data_dir: str, max_show: int = 5):
    cols, expected = duckdb_rows(sql, data_dir)
    got_cols = spark_df.columns
    assert list(cols) == list(got_cols), f"columns differ: {cols} vs {got_cols}"
    got = [tuple(r) for r in spark_df.collect()]
    e, g = normalize(expected), normalize(got)
    if e != g:
        missing = list((e - g).elements())[:max_show]
        extra = list((g - e).elements())[:max_show]
        raise AssertionError(
            f"{len(expected)} expected rows vs {len(got)} rows; "
            f"missing {missing}; unexpected {extra}"
        )
