"""The salted left join and channel rule matching on odd rows."""

from pyspark.sql import functions as F

from sessionlens.operators.joins import assign_channels, left_join_nullable_keys


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_salted_left_join_equals_plain_left_join(spark):
    left = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "x"), (None, 1, "y"), ("b", None, "z"), (None, None, "w"), ("c", 2, "v")]
        + [(None, None, f"hot{i}") for i in range(200)],
        "u string, s long, payload string",
    )
    right = spark.createDataFrame([("a", 1, 10), (None, 1, 20), ("b", None, 30), ("c", 3, 40)], "ru string, rs long, val long")
    salted = left_join_nullable_keys(left, right, [("u", "ru"), ("s", "rs")], ["val"])
    plain = left.join(right, (left.u == right.ru) & (left.s == right.rs), "left").select("u", "s", "payload", "val")
    assert _sorted(salted) == _sorted(plain)
    hot = salted.where(F.col("u").isNull() & F.col("s").isNull())
    assert hot.count() == 201 and hot.where(F.col("val").isNotNull()).count() == 0


def test_channels_of_odd_traffic_values(spark):
    # made-up traffic values, with case, white space and NULL variants
    rules = spark.createDataFrame(
        [("^organic$", ".*", "Organic"), ("^cpc$|^ppc$", ".*", "Paid"), ("cpc", "^searchly$", "Paid"),
         ("^\\(none\\)$", "^\\(direct\\)$", "Direct"), ("^CPC$", ".*", "Paid"), ("^sms$", None, "SMS"),
         ("^unknown$", "^unknown$", "Unassigned")],
        "medium_pattern string, source_pattern string, channel_group string",
    )
    pairs = spark.createDataFrame(
        [("Searchly", "CPC"), ("searchly", "cpc\n"), ("google", "organic"), ("(direct)", "(none)"), (None, "cpc"),
         ("x", None), ("unknown", "unknown"), ("news", "sms"), ("a", "ppc")],
        "source string, medium string",
    )
    got = {}
    for r in assign_channels(pairs, rules, "source", "medium").collect():
        got.setdefault((r["source"], r["medium"]), []).append(r["channel_group"])
    assert sorted(got[("Searchly", "CPC")]) == ["Paid", "Paid"]
    # the anchored "^cpc$" rule fails on a trailing new line; the unanchored "cpc" rule still matches
    assert got[("searchly", "cpc\n")] == ["Paid"]
    assert got[(None, "cpc")] == ["Other"] and got[("news", "sms")] == ["Other"]
    assert got[("unknown", "unknown")] == ["Unassigned"] and got[("(direct)", "(none)")] == ["Direct"]


def test_any_number_of_channel_rules(spark):
    pairs = spark.createDataFrame([("shop", "m7"), ("shop", "cost$"), ("shop", "none")], "source string, medium string")
    for count in (1, 300, 20_000):
        rules = spark.range(count).selectExpr(
            "concat('^m', id + 7, '$') AS medium_pattern", "'.' AS source_pattern", "concat('C', id + 7) AS channel_group"
        )
        dollar = spark.createDataFrame([("cost[$]$", "^shop$", "Paid")], rules.schema)
        found = assign_channels(pairs, rules.union(dollar), "source", "medium")
        assert _sorted(found) == [("shop", "cost$", "Paid"), ("shop", "m7", "C7"), ("shop", "none", "Other")]
