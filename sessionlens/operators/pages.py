"""Product-page reports: page classification, views, sessions and cart sessions.

Views are reduced to one row per (day, user, session, page, title) before the
facts join.  A session "added to cart" when it has any ``add_to_cart`` event in
the report's input, on any page or day; the cart set is a distinct list of
session ids equi-joined onto the views.  Classification depends on the URL
alone, which is a grouping key, so it runs after aggregation on far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.config import NOT_SET, ReportConfig
from sessionlens.functions.labels import session_key
from sessionlens.functions.params import string_param
from sessionlens.functions.urls import page_key
from sessionlens.operators.events import filter_event_names, filter_hostname, report_fields, scan_date_range
from sessionlens.operators.joins import join_session_attributes, left_join_nullable_keys
from sessionlens.operators.ordering import top_k
from sessionlens.operators.sessions import DIMENSIONS
from sessionlens.operators.taxonomy import classify_urls
from sessionlens.sources.writers import checkpointed

PAGE_MEASURES = ("total_sessions_on_page", "total_page_views", "sessions_that_added_to_cart")


def page_event_rows(events: DataFrame, config: ReportConfig, host: bool = True) -> DataFrame:
    """Page views, screen views and cart adds in the report window, with page fields."""
    scoped = scan_date_range(events, config.start, config.as_of)
    if host:
        scoped = filter_hostname(scoped, config.host)
    rows = report_fields(filter_event_names(scoped, config.page_event_names))
    return rows.select(
        F.col("event_day").alias("date"),
        "user_pseudo_id",
        session_key("user_pseudo_id", "ga_session_id").alias("session_id"),
        "event_name",
        "event_timestamp",
        "page_location",
        "page_title",
        "market_id",
        "priority_region",
    )


def cart_session_ids(rows: DataFrame) -> DataFrame:
    """Distinct session ids with an ``add_to_cart`` row (a NULL id appears once)."""
    return rows.where(F.col("event_name") == "add_to_cart").select("session_id").distinct()


def cart_sessions(events: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Sessions that added anything to the cart, within the page reports' scope."""
    config = config or ReportConfig()
    return cart_session_ids(page_event_rows(events, config))


def _with_cart_flag(df: DataFrame, carts: DataFrame) -> DataFrame:
    """Add ``added_to_cart``: the row's non-NULL session id is in the cart set."""
    marked = carts.where(F.col("session_id").isNotNull()).select(
        F.col("session_id").alias("_cart_sid"), F.lit(True).alias("_in_cart")
    )
    joined = left_join_nullable_keys(df, marked, [("session_id", "_cart_sid")], ["_in_cart"])
    return joined.select(*df.columns, F.coalesce(F.col("_in_cart"), F.lit(False)).alias("added_to_cart"))


def mark_cart_sessions(events: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Each page or screen view, flagged when its session added to cart at any time."""
    config = config or ReportConfig()
    rows = page_event_rows(events, config)
    views = rows.where(F.col("event_name").isin(list(config.page_view_event_names))).select(
        "date", "user_pseudo_id", "session_id", "event_name", "page_location", "event_timestamp"
    )
    # the time spreads cookieless views that are otherwise alike over the join's tasks
    return _with_cart_flag(views, cart_session_ids(rows)).drop("event_timestamp")


def _page_session_rows(rows: DataFrame, config: ReportConfig, extra_keys: list[str]) -> DataFrame:
    """One pass: per (date, page, session and ``extra_keys``) view and cart-add counts.

    Views and the cart set both derive from it, so it is checkpointed in the
    shared folder once rather than scanning the events twice.
    """
    is_view = F.col("event_name").isin(list(config.page_view_event_names))
    grouped = rows.groupBy("date", "page_location", "session_id", *extra_keys).agg(
        F.count_if(is_view).alias("views"),
        F.count_if(F.col("event_name") == "add_to_cart").alias("_carts"),
    )
    return checkpointed(grouped)


def _carted(pages_seen: DataFrame) -> DataFrame:
    return pages_seen.where(F.col("_carts") > 0).select("session_id").distinct()


def _count_pages(df: DataFrame, keys: list[str]) -> DataFrame:
    """Views, distinct sessions and distinct cart sessions per ``keys``.

    ``df`` holds per-session view counts; sessions are first collapsed per
    (keys, session) so each is counted once without a distinct aggregate.
    """
    per_session = df.groupBy(*keys, "session_id").agg(
        F.sum("views").alias("views"), F.bool_or("added_to_cart").alias("added_to_cart")
    )
    has_session = F.col("session_id").isNotNull()
    return per_session.groupBy(*keys).agg(
        F.count_if(has_session).cast("long").alias("total_sessions_on_page"),
        F.sum("views").cast("long").alias("total_page_views"),
        F.count_if(has_session & F.col("added_to_cart")).cast("long").alias("sessions_that_added_to_cart"),
    )


def classify_pages(
    df: DataFrame, pages_seen: DataFrame, brand_rules: DataFrame, category_labels: DataFrame, strict: bool = True
) -> DataFrame:
    """Add brand, category label, master category and page type from ``page_location``.

    ``pages_seen`` is the stored table that ``df`` derives from; its distinct URLs are
    classified once.
    """
    urls = pages_seen.select("page_location").distinct()
    classes = classify_urls(urls, brand_rules, category_labels).withColumnRenamed("page_location", "_url")
    master = F.col("master_category_strict" if strict else "master_category_loose").alias("master_category")
    joined = df.join(classes, df["page_location"].eqNullSafe(classes["_url"]))
    return joined.select(*[df[c] for c in df.columns], "PDP_Brand", "category_lookup", master, "page_type")


def product_pages(
    events: DataFrame,
    facts: DataFrame,
    brand_rules: DataFrame,
    category_labels: DataFrame,
    config: ReportConfig | None = None,
) -> DataFrame:
    """Daily page-level views and sessions with page classes and session attributes.

    Session dimensions and the login label come from the facts; the page is
    classified from its raw URL (strict master-category rule); NULL titles
    read '(not set)'.
    """
    config = config or ReportConfig()
    pages_seen = _page_session_rows(page_event_rows(events, config), config, ["user_pseudo_id", "page_title"])
    views = pages_seen.where(F.col("views") > 0).drop("_carts")
    with_attrs = join_session_attributes(views, facts, DIMENSIONS).withColumn(
        "page_title", F.coalesce(F.col("page_title"), F.lit(NOT_SET))
    )
    marked = _with_cart_flag(with_attrs, _carted(pages_seen))
    keys = ["date", *DIMENSIONS, "logged_in_status", "page_location", "page_title"]
    counted = classify_pages(_count_pages(marked, keys), pages_seen, brand_rules, category_labels, strict=True)
    return counted.select(
        "date",
        *DIMENSIONS,
        "logged_in_status",
        "PDP_Brand",
        "category_lookup",
        "master_category",
        "page_type",
        "page_location",
        "page_title",
        *PAGE_MEASURES,
    )


def product_pages_standalone(
    events: DataFrame,
    brand_rules: DataFrame,
    category_labels: DataFrame,
    config: ReportConfig | None = None,
) -> DataFrame:
    """Page-level views and sessions by each event's own market and region, any host.

    Uses the loose master-category rule: a URL containing '/categories/' but
    no usable slug is 'Other Category'.
    """
    config = config or ReportConfig()
    keys = ["date", "market_id", "priority_region", "page_location"]
    pages_seen = _page_session_rows(
        page_event_rows(events, config, host=False), config, ["market_id", "priority_region"]
    )
    views = pages_seen.where(F.col("views") > 0).drop("_carts")
    marked = _with_cart_flag(views, _carted(pages_seen))
    counted = classify_pages(_count_pages(marked, keys), pages_seen, brand_rules, category_labels, strict=False)
    return counted.select(
        "date",
        "market_id",
        "priority_region",
        "PDP_Brand",
        "category_lookup",
        "master_category",
        "page_type",
        "page_location",
        *PAGE_MEASURES,
    )


def brand_page_performance(
    events: DataFrame,
    brand_rules: DataFrame,
    category_labels: DataFrame,
    config: ReportConfig | None = None,
) -> DataFrame:
    """Daily views, sessions and cart sessions per brand and master category.

    A session counts once per (date, brand, master category) even when it
    viewed several pages of it.
    """
    config = config or ReportConfig()
    pages_seen = _page_session_rows(page_event_rows(events, config), config, [])
    views = pages_seen.where(F.col("views") > 0).drop("_carts")
    classified = classify_pages(views, pages_seen, brand_rules, category_labels, strict=True)
    marked = _with_cart_flag(classified, _carted(pages_seen))
    counted = _count_pages(marked, ["date", "PDP_Brand", "master_category"])
    return counted.select(
        "date",
        "PDP_Brand",
        "master_category",
        "total_page_views",
        "total_sessions_on_page",
        "sessions_that_added_to_cart",
    )


def distinct_page_locations(events: DataFrame) -> DataFrame:
    """Every distinct raw ``page_location`` of the events, NULL included once."""
    return events.select(string_param("event_params", "page_location").alias("page_location")).distinct()


def page_classification(
    events: DataFrame, brand_rules: DataFrame, category_labels: DataFrame
) -> DataFrame:
    """Classify every distinct URL once: slug, brand, label, both master rules, type."""
    return classify_urls(distinct_page_locations(events), brand_rules, category_labels)


def top_k_pages(events: DataFrame, k: int = 20, host: str | None = None) -> DataFrame:
    """The ``k`` most viewed pages of the site, URLs without query or fragment.

    Ties are broken by URL ascending.  Spark plans ``orderBy().limit()`` as a
    per-partition top-k followed by a final merge of k rows per partition.
    """
    config = ReportConfig() if host is None else ReportConfig(host=host)
    rows = filter_hostname(events.where(F.col("event_name") == "page_view"), config.host)
    urls = rows.select(page_key(string_param("event_params", "page_location")).alias("page_url"))
    counted = urls.where(F.col("page_url").isNotNull()).groupBy("page_url").agg(
        F.count(F.lit(1)).alias("page_views")
    )
    return top_k(counted, "page_views", k, ["page_url"])
