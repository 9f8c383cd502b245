"""Column builders on small hand-made rows, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionlens.functions import (
    category_slug,
    page_type,
    flag_label,
    int_param,
    is_pcp_path,
    is_pdp_path,
    normalize_label,
    page_path,
    parse_day,
    scalar_param,
    session_key,
    string_param,
    strip_origin,
    page_key,
    strip_query,
)
from tests.events import event, frame, param


def _one(spark, values, fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col(df.columns[0]))).collect()]


def test_page_path_cases(spark):
    urls = ["https://h", "junk", None, "https://h?next=/search/", "https://h/a b?x", "about:blank",
            "https://h/x/#frag"]
    assert _one(spark, urls, page_path) == ["", "/", "/", "/search/", "/a b", "/", "/x/"]


def test_strip_query_keeps_later_lines(spark):
    urls = ["a?b\nc#d", "a#b?c", "a?b\r\n\nx", "", None]
    assert _one(spark, urls, strip_query) == ["a\nc", "a", "a\n\nx", "", None]
    assert _one(spark, urls, page_key) == ["a", "a", "a", "", None]


def test_strip_query_and_origin(spark):
    urls = ["https://h/a?b#c", "https://h/a#c?b", "https://h/a", None, "HTTPS://H/x?y", "about:blank"]
    assert _one(spark, urls, strip_query) == ["https://h/a", "https://h/a", "https://h/a", None, "HTTPS://H/x", "about:blank"]
    assert _one(spark, urls, strip_origin) == ["/a?b#c", "/a#c?b", "/a", None, "HTTPS://H/x?y", "about:blank"]


def test_category_slug_and_page_type(spark):
    paths = ["/categories/a/", "/categories/a", "/categories/a/?utm=1", "/categories/a//",
             "/categories/a/b/c", "/Categories/a/b", None]
    assert _one(spark, paths, category_slug) == ["a", None, "a", "a", "a", None, None]
    assert _one(spark, paths, page_type) == ["category", "category", "?utm=1", None, "c", "Other", "Other"]


def test_segment_patterns_end_at_text_end(spark):
    paths = ["/categories/tents/", "/categories/tents/\n", "/categories/tents/x-1", "/x/Addons/y/", "/Categories/a/"]
    assert _one(spark, paths, is_pcp_path) == [True, False, False, False, False]
    # [^/]+ also matches a new line, so the last segment may be "\n"
    assert _one(spark, paths, is_pdp_path) == [False, True, True, True, False]


def test_normalize_label(spark):
    # made-up registration labels with odd white space
    raw = [" PageView ", "\tpageview\n", "CUSTOMER - TRUE ", "page  view", None, " Done "]
    got = _one(spark, raw, normalize_label)
    assert got == ["pageview", "pageview", "customer - true", "page  view", None, "done"]
    assert _one(spark, got, normalize_label) == got


def test_parse_day_tolerates_suffixes(spark):
    got = _one(spark, ["20250601", "intraday_20260109", "20250230", "2025060", None], parse_day)
    assert got == [dt.date(2025, 6, 1), None, None, None, None]


def test_flag_label(spark):
    assert _one(spark, [True, False, None], flag_label, "b boolean") == ["true", "false", "false"]


def test_session_key_has_no_separator(spark):
    df = spark.createDataFrame([("a1", 23), ("a12", 3), (None, 5), ("u", None)], "u string, s long")
    got = [r[0] for r in df.select(session_key("u", "s")).collect()]
    assert got == ["a123", "a123", None, None]


def test_params_take_first_entry_and_one_slot(spark):
    rows = [
        event(params=[param("market_id", s="us"), param("market_id", s="ca")]),
        event(sid=None, params=[param("ga_session_id", s="123")]),
        event(params=[]),
        event(params=[param("value", i=40)]),
    ]
    df = frame(spark, rows)
    got = df.select(
        string_param("event_params", "market_id"),
        int_param("event_params", "ga_session_id"),
        scalar_param("event_params", "value", "double_value"),
    ).collect()
    assert [tuple(r) for r in got] == [("us", 100, None), (None, None, None), (None, 100, None), (None, 100, None)]


def test_strict_param_fails_on_repeated_key(spark):
    df = frame(spark, [event(params=[param("value", d=1.0), param("value", d=2.0)])])
    with pytest.raises(Exception):
        df.select(scalar_param("event_params", "value", "double_value", strict=True)).collect()
    assert df.select(scalar_param("event_params", "value", "double_value")).first()[0] == 1.0


def test_matches_anchors_at_the_very_end(spark):
    from sessionlens.functions import matches

    df = spark.createDataFrame([("cpc",), ("cpc\n",), ("a.b",), ("a\nb",), (None,)], "s string")
    assert [r[0] for r in df.select(matches("s", "^cpc$")).collect()] == [True, False, False, False, None]
    assert [r[0] for r in df.select(matches("s", "a.b")).collect()] == [False, False, True, False, None]
    pat = df.select(F.col("s"), F.lit("^cpc$").alias("p"))
    assert [r[0] for r in pat.select(matches("s", F.col("p"))).collect()] == [True, False, False, False, None]
