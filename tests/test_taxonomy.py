"""Pages classified by rule tables of any size."""

import re

import pytest

from sessionlens.operators.taxonomy import add_brand, classify_urls


def test_classes_of_pages(spark):
    brands = spark.createDataFrame(
        [(1, "summit", "Summit"), (2, "summitline", "SummitLine"), (3, "boreal", "Boreal")],
        "rule_order int, url_token string, brand_label string",
    )
    labels = spark.createDataFrame(
        [("tents", "Tents", "Camping"), ("chalk", "Chalk", None)], "slug string, label string, master_group string"
    )
    urls = [
        "https://h/categories/tents/summitline-dome/",
        "https://h/categories/tents/Boreal-x/",
        "https://h/categories/tents/other/",
        "https://h/categories/tents/",
        "https://h/categories/Tents/x/",
        "https://h/categories/chalk/x/",
        "https://h/categories/tents",
        "https://h/blog/",
        None,
    ]
    df = spark.createDataFrame([(u,) for u in urls], "page_location string")
    found = {r["page_location"]: r for r in classify_urls(df.repartition(3), brands, labels).collect()}
    columns = ("PDP_Brand", "category_lookup", "master_category_strict", "master_category_loose")
    assert [tuple(found[u][c] for c in columns) for u in urls] == [
        ("Summit", "Tents", "Camping", "Camping"),
        ("Boreal", "Tents", "Camping", "Camping"),
        ("Non-Brand", "Tents", "Camping", "Camping"),
        (None, "Tents", "Camping", "Camping"),
        ("Non-Brand", "Other", "Other Category", "Other Category"),
        ("Non-Brand", "Chalk", "Other Category", "Other Category"),
        (None, "Other", "Non-Category Page", "Other Category"),
        (None, "Other", "Non-Category Page", "Non-Category Page"),
        (None, "Other", "Non-Category Page", "Non-Category Page"),
    ]


def brand_by_trying(url, rules):
    """First rule whose pattern is found in the URL."""
    for _, token, label in sorted(rules):
        if url and re.search("/categories/.*/" + re.escape(token), url, re.IGNORECASE):
            return label
    return "Non-Brand" if url and re.search("/categories/.+/.+", url, re.IGNORECASE) else None


@pytest.mark.parametrize("size", [0, 1, 300, 20_000])
def test_brand_rules_of_any_number(spark, size):
    rules = [(size - i, f"b{i}", f"Brand {i}") for i in range(size)]
    if size:
        rules[0] = (size + 5, "b", "Any b")
    if size > 2:
        rules[1:3] = [(size + 6, "a/b?x", "With slash"), (size + 7, "new\nline", "Two lines")]
    urls = [
        "https://h/categories/x/b7-tent/",
        "https://h/CATEGORIES/x/B299/",
        "https://h/categories/x/y/b19999?b5",
        "https://h/categories/b7/",
        "https://h/categories//b12",
        "https://h/categories/x/a/B?X",
        "https://h/categories/x/New\nline/b3",
        "https://h/categories/x\n/b3/",
        "https://h/categories/\n/categories/x/b4",
        "https://h/b7/categories/q",
        "/categories/",
        "",
        None,
    ]
    table = spark.createDataFrame(rules, "rule_order int, url_token string, brand_label string")
    pages = spark.createDataFrame([(u,) for u in urls], "page_location string")
    found = {r["page_location"]: r["PDP_Brand"] for r in add_brand(pages, table).collect()}
    assert found == {u: brand_by_trying(u, rules) for u in urls}
