"""Classify pages by tables of brand tokens and category labels of any size.

Classes depend on the URL alone, so each distinct URL is classified once and
reports join the result to their pages.  Rules are found by equality, not tried one
by one: a brand token must stand right after a slash below a category, so the text
after each such slash is cut to every length that tokens have and looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.urls import category_slug, page_type

NON_BRAND = "Non-Brand"
OTHER_CATEGORY_LABEL = "Other"
OTHER_CATEGORY = "Other Category"
NON_CATEGORY_PAGE = "Non-Category Page"
# Any page below a category: /categories/<something>/<something>.
DEEPER_CATEGORY_PATTERN = r"(?diu)/categories/.+/.+"
# What stands before a brand token; "." excludes only a new line.
BEFORE_TOKEN_PATTERN = r"(?diu)/categories/.*/\z"


def _folded(text):
    """``text`` without differences of case."""
    return F.lower(F.upper(text))


def _token_places(urls: DataFrame) -> DataFrame:
    """``url`` and ``rest``: what follows each slash below a category."""
    slashes = "length(url) - length(replace(url, '/', ''))"
    places = f"""filter(transform(sequence(1, {slashes}), k -> length(substring_index(url, '/', k)) + 1),
        at -> left(url, at) RLIKE r'{BEFORE_TOKEN_PATTERN}')"""
    # On a single line every slash after the first category counts, so none needs a test of its own.
    below = "length(below) - length(replace(below, '/', ''))"
    plain = f"""CASE WHEN {below} > 0 THEN transform(sequence(1, {below}),
        k -> length(url) - length(below) + length(substring_index(below, '/', k)) + 1) END"""
    category = urls.where(F.col("url").rlike(r"(?iu)/categories/")).withColumn(
        "below", F.regexp_extract("url", r"(?siu)/categories/(.*)", 1)
    )
    at = F.when(F.col("url").contains("\n"), F.expr(places)).otherwise(F.expr(plain))
    return category.select("url", F.explode(at).alias("at")).selectExpr("url", "substring(url, at + 1) AS rest")


def add_brand(urls: DataFrame, brand_rules: DataFrame, url_col: str = "page_location") -> DataFrame:
    """Distinct URLs with ``PDP_Brand``, the first brand whose token follows ``/categories/<anything>/``.

    Rules rank by ``rule_order``; case doesn't matter and tokens are literal, so a token
    also claims pages whose product name merely starts with it.  Other pages below a
    category are ``Non-Brand``; the rest, and NULL URLs, are NULL.
    """
    rules = brand_rules.where("url_token is not null").select(
        _folded("url_token").alias("key"), F.length("url_token").alias("size"), F.struct("rule_order", "brand_label").alias("rule")
    )
    # as many sizes as the longest token has characters at most
    sizes = [r["size"] for r in rules.select("size").distinct().collect()]
    rules = rules.groupBy("key", "size").agg(F.min("rule").alias("rule"))
    places = _token_places(urls.select(F.col(url_col).alias("url")))
    cuts = places.select("url", "rest", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("size"))
    cuts = cuts.where(F.length("rest") >= F.col("size")).select("url", "size", _folded(F.expr("left(rest, size)")).alias("key"))
    best = cuts.join(rules, ["key", "size"]).groupBy("url").agg(F.min("rule").alias("_rule"))
    deeper = F.when(F.col(url_col).rlike(DEEPER_CATEGORY_PATTERN), F.lit(NON_BRAND))
    brand = F.when(F.col("_rule").isNotNull(), F.col("_rule.brand_label")).otherwise(deeper)
    joined = urls.join(best, urls[url_col] == best["url"], "left")
    return joined.select(*[urls[c] for c in urls.columns], brand.alias("PDP_Brand"))


def add_category(slugs: DataFrame, category_labels: DataFrame, slug_col: str = "category_slug") -> DataFrame:
    """Rows with ``category_lookup`` and ``_group``, label and master group of an exactly equal slug.

    The label of an unknown or NULL slug is ``Other``, its group NULL.
    """
    labels = category_labels.groupBy(F.col("slug").alias("_slug")).agg(
        F.min("label").alias("_label"), F.min("master_group").alias("_group")
    )
    joined = slugs.join(labels, slugs[slug_col] == labels["_slug"], "left")
    label = F.coalesce("_label", F.lit(OTHER_CATEGORY_LABEL)).alias("category_lookup")
    return joined.select(*[slugs[c] for c in slugs.columns], label, "_group")


def master_category(strict: bool = True) -> Column:
    """Master category of a page from :func:`add_category`.

    Strict: the slug's group, else ``Other Category`` when there is a slug, else
    ``Non-Category Page``.  Loose: any URL containing ``/categories/`` is a category
    page, so one without a usable slug is ``Other Category``.
    """
    in_category = F.col("category_slug").isNotNull() if strict else F.col("page_location").contains("/categories/")
    group = F.coalesce("_group", F.lit(OTHER_CATEGORY))
    return F.when(in_category, group).otherwise(F.lit(NON_CATEGORY_PAGE))


def classify_urls(urls: DataFrame, brand_rules: DataFrame, category_labels: DataFrame) -> DataFrame:
    """Distinct ``page_location`` values with slug, brand, label, master categories and page type."""
    found = add_category(urls.withColumn("category_slug", category_slug("page_location")), category_labels)
    return add_brand(found, brand_rules).select(
        "page_location",
        "category_slug",
        "PDP_Brand",
        "category_lookup",
        master_category(strict=True).alias("master_category_strict"),
        master_category(strict=False).alias("master_category_loose"),
        page_type("page_location").alias("page_type"),
    )
