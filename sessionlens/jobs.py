"""Runnable jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds
``web_events.parquet`` and the rule tables (``channel_rules``, ``brand_rules``,
``category_labels``), plus optional keyword arguments.  ``as_of`` defaults to
the session's current date, so a scheduled morning run reads every shard up to
yesterday.  Jobs whose product is a stored table write it to a fresh folder
under the session's shared (checkpoint) folder and return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.config import (
    DEFAULT_HOST,
    FACT_EVENT_NAMES,
    STANDALONE_CHANNEL_START,
    TALL_FUNNEL_START,
    ReportConfig,
)
from sessionlens.functions.labels import flag_label, normalize_label, parse_day, session_key
from sessionlens.functions.params import int_param, scalar_param, string_param
from sessionlens.functions.urls import (
    category_slug as category_slug_of,
    page_type,
    is_my_account_path,
    is_pcp_path,
    is_pdp_path,
    is_search_path,
    is_solutions_path,
    page_path as page_path_of,
    strip_origin as strip_origin_of,
    strip_query as strip_query_of,
)
from sessionlens.operators import (
    approx,
    channels,
    cleaning,
    events as ev,
    health,
    joins,
    journeys,
    metrics,
    orders,
    pages,
    propensity,
    recommendations,
    registration,
    searches,
    sessions,
    taxonomy,
    visitors,
)
from sessionlens import streaming
from sessionlens.operators import ordering
from sessionlens.plans import funnels, refresh
from sessionlens.sources.readers import (
    read_brand_rules,
    read_category_labels,
    read_channel_rules,
    scan_event_shards as scan_events,
    table_path,
)
from sessionlens.sources.writers import fresh_location, write_partitioned, write_replace


def events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_events(spark, table_path(data_dir, "web_events"))


def channel_rules_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_channel_rules(spark, table_path(data_dir, "channel_rules"))


def brand_rules_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_brand_rules(spark, table_path(data_dir, "brand_rules"))


def category_labels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_category_labels(spark, table_path(data_dir, "category_labels"))


def _config(as_of: dt.date | None, **kw) -> ReportConfig:
    return ReportConfig(as_of=as_of, **kw)


def _store(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    return write_replace(df, path or fresh_location(df.sparkSession, name))


# --- sources and sinks ---------------------------------------------------------


def scan_event_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole export under its declared nested schema."""
    return events_table(spark, data_dir)


def read_channel_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel rule table, verbatim."""
    return channel_rules_table(spark, data_dir)


def write_report_table(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, path: str | None = None
) -> DataFrame:
    """Store the standalone channel report as the table at ``path``, replacing it, and read it back."""
    report = channels.channel_ecommerce_standalone(
        events_table(spark, data_dir), channel_rules_table(spark, data_dir), _config(as_of, start=STANDALONE_CHANNEL_START)
    )
    return _store(report, "channel_ecommerce_standalone", path)


def write_partitioned_facts(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, path: str | None = None
) -> DataFrame:
    """Store the session facts by date at ``path``, replacing all partitions, and read them back."""
    facts = session_facts_frame(spark, data_dir, as_of)
    return write_partitioned(facts, path or fresh_location(spark, "session_facts"), "date")


def clean_event_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each readable event once, and unreadable rows apart; return the clean table."""
    out = out_dir or fresh_location(spark, "clean")
    return cleaning.clean_event_table(events_table(spark, data_dir), f"{out}/events", f"{out}/bad_events")


# --- event filters and projections ----------------------------------------------


def scan_date_range(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Export rows whose shard lies from 2025-06-01 to the day before ``as_of``."""
    return ev.scan_date_range(events_table(spark, data_dir), as_of=as_of)


def filter_hostname(spark: SparkSession, data_dir: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Export rows sent by one site hostname."""
    return ev.filter_hostname(events_table(spark, data_dir), host)


def filter_event_names(spark: SparkSession, data_dir: str, names=FACT_EVENT_NAMES) -> DataFrame:
    """Export rows whose event name is in ``names`` (default: the facts' nine)."""
    return ev.filter_event_names(events_table(spark, data_dir), names)


def filter_has_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows carrying an integer session id."""
    return ev.filter_has_session(events_table(spark, data_dir))


def project_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event flattened to plain columns."""
    return ev.project_events(events_table(spark, data_dir))


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product of each event, item-less events kept."""
    return ev.explode_items(events_table(spark, data_dir))


def _passthrough(spark, data_dir):
    return events_table(spark, data_dir).select("shard", "event_timestamp", "user_pseudo_id", "event_params")


def string_param_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page location, market and login state read from every event's bag."""
    df = _passthrough(spark, data_dir)
    return df.select(
        "shard",
        "event_timestamp",
        "user_pseudo_id",
        *[string_param("event_params", k).alias(k) for k in ("page_location", "market_id", "logged_in_status")],
    )


def int_param_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session id and session number read from every event's bag."""
    df = _passthrough(spark, data_dir)
    return df.select(
        "shard",
        "event_timestamp",
        "user_pseudo_id",
        *[int_param("event_params", k).alias(k) for k in ("ga_session_id", "ga_session_number")],
    )


def scalar_param_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase value read in strict mode: a bag with two 'value' entries fails the query."""
    df = events_table(spark, data_dir).where(F.col("event_name") == "purchase")
    return df.select(
        "shard",
        "event_timestamp",
        "user_pseudo_id",
        scalar_param("event_params", "value", "double_value", strict=True).alias("value"),
    )


def parse_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and event-date strings read as dates, per distinct pair."""
    pairs = events_table(spark, data_dir).select("shard", "event_date").distinct()
    return pairs.select("shard", "event_date", parse_day("shard").alias("shard_day"), parse_day("event_date").alias("event_day"))


def session_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session key of every distinct (browser, integer session id) pair."""
    pairs = events_table(spark, data_dir).select("user_pseudo_id", ev.ga_session_id().alias("ga_session_id")).distinct()
    return pairs.select("user_pseudo_id", "ga_session_id", session_key("user_pseudo_id", "ga_session_id").alias("session_id"))


def _urls(spark, data_dir):
    return pages.distinct_page_locations(events_table(spark, data_dir))


def strip_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct URL without query string and fragment."""
    return _urls(spark, data_dir).select("page_location", strip_query_of("page_location").alias("join_key"))


def page_path_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct URL with the path the segment tests see."""
    return _urls(spark, data_dir).select("page_location", page_path_of("page_location").alias("page_path"))


def strip_origin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct URL without its scheme and host."""
    return _urls(spark, data_dir).select("page_location", strip_origin_of("page_location").alias("full_path"))


def category_slug_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct URL with its category slug."""
    return _urls(spark, data_dir).select("page_location", category_slug_of("page_location").alias("category_slug"))


def page_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct URL with its page type."""
    return _urls(spark, data_dir).select("page_location", page_type("page_location").alias("page_type"))


def classify_brand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct URL with its brand by the ordered brand rules."""
    rules = brand_rules_table(spark, data_dir)
    return taxonomy.add_brand(_urls(spark, data_dir), rules)


def category_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct category slug with its display label."""
    labels = category_labels_table(spark, data_dir)
    slugs = _urls(spark, data_dir).select(category_slug_of("page_location").alias("category_slug")).distinct()
    return taxonomy.add_category(slugs, labels).drop("_group")


def master_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct URL with its master category under the strict and the loose rule."""
    urls = _urls(spark, data_dir).withColumn("category_slug", category_slug_of("page_location"))
    return taxonomy.add_category(urls, category_labels_table(spark, data_dir)).select(
        "page_location",
        taxonomy.master_category(strict=True).alias("master_category_strict"),
        taxonomy.master_category(strict=False).alias("master_category_loose"),
    )


def page_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct URL classified once: slug, brand, label, master categories, type."""
    return pages.page_classification(
        events_table(spark, data_dir), brand_rules_table(spark, data_dir), category_labels_table(spark, data_dir)
    )


def normalize_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registration labels with their normalised form."""
    df = events_table(spark, data_dir)
    keys = ("registration_step", "registration_existing_cust")
    per_key = F.array(
        *[F.struct(F.lit(k).alias("param_key"), string_param("event_params", k).alias("raw_value")) for k in keys]
    )
    values = df.select(F.inline(per_key)).distinct()
    return values.select("param_key", "raw_value", normalize_label("raw_value").alias("normalized"))


def path_segment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct page path with the site-area tests it passes."""
    paths = _urls(spark, data_dir).select(page_path_of("page_location").alias("page_path")).distinct()
    p = F.col("page_path")
    return paths.select(
        "page_path",
        is_search_path(p).alias("has_search"),
        is_pcp_path(p).alias("is_pcp_path"),
        is_pdp_path(p).alias("is_pdp_path"),
        is_my_account_path(p).alias("has_my_account"),
        is_solutions_path(p).alias("has_solutions"),
    )


# --- session facts and funnels ------------------------------------------------


def session_facts_frame(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Session facts as a lazy DataFrame, without storing them."""
    return sessions.session_facts(events_table(spark, data_dir), _config(as_of))


def session_facts(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Build the session fact table, store it partitioned by date, return it read back."""
    return write_partitioned_facts(spark, data_dir, as_of)


def session_facts_by_event_day(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Session facts on the days the events happened, stored partitioned by date and read back."""
    facts = sessions.session_facts(events_table(spark, data_dir), _config(as_of), by_event_day=True)
    return write_partitioned(facts, fresh_location(spark, "session_facts_by_event_day"), "date")


def enrich_item_attributes(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Fact-scope events per item with product fields copied across the session's page."""
    return sessions.enrich_item_attributes(events_table(spark, data_dir), _config(as_of))


def session_dimensions(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per session-day dimension maxima without enrichment."""
    return sessions.session_dimensions(events_table(spark, data_dir), _config(as_of))


def session_segment_flags(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per session-day site-area flags."""
    return sessions.session_segment_flags(events_table(spark, data_dir), _config(as_of))


def session_funnel_flags(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per session-day funnel-step flags."""
    return sessions.session_funnel_flags(events_table(spark, data_dir), _config(as_of))


def session_logged_in(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per session-day login flag."""
    return sessions.session_logged_in(events_table(spark, data_dir), _config(as_of))


def fill_defaults(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Session facts with NULL dimensions and flags filled."""
    return sessions.fill_defaults(session_facts_frame(spark, data_dir, as_of))


def flag_label_job(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each session fact row with its login label."""
    facts = session_facts_frame(spark, data_dir, as_of)
    return facts.select(
        "date", "user_pseudo_id", "session_id", "is_logged_in_session",
        flag_label("is_logged_in_session").alias("logged_in_status"),
    )


def unpivot_segments(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """One labelled row per segment each session-day touched."""
    return sessions.unpivot_segments(session_facts_frame(spark, data_dir, as_of))


def funnel_kpis_wide_frame(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return funnels.funnel_kpis_wide(session_facts_frame(spark, data_dir, as_of))


def funnel_kpis_wide(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Wide daily segment funnel KPIs from the session facts, stored and read back."""
    return _store(funnel_kpis_wide_frame(spark, data_dir, as_of), "funnel_kpis_wide")


def funnel_conversion_rates(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Daily add-to-cart, checkout and purchase rates of sessions per segment."""
    return funnels.funnel_conversion_rates(funnel_kpis_wide_frame(spark, data_dir, as_of))


def funnel_kpis_tall(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Tall daily segment funnel over shards from 2025-12-01, stored and read back."""
    kpis = funnels.funnel_kpis_tall(events_table(spark, data_dir), _config(as_of, start=TALL_FUNNEL_START))
    return _store(kpis, "funnel_kpis_tall")


def site_funnel(
    spark: SparkSession,
    data_dir: str,
    host: str = "staging.northtrail.example",
    start: str = "20250601",
    end: str = "20260108",
    segments: dict[str, str] | None = None,
    steps: tuple[str, ...] = ("view_item", "add_to_cart", "registration_step"),
) -> DataFrame:
    """Daily funnel of any site, period, site areas and steps (default: content areas of the staging site)."""
    areas = segments or {"Category": "/categories/", "Editorial": "/(blog|journal)/", "Registration": "/register/"}
    return journeys.site_funnel(events_table(spark, data_dir), host, start, end, areas, list(steps))


def ordered_purchase_funnel(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Sessions that view, cart, check out and buy in this order, per day and market."""
    return journeys.ordered_purchase_funnel(events_table(spark, data_dir), _config(as_of))


def product_funnel(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Sessions per day and product at each step from list view to purchase."""
    return journeys.product_funnel(events_table(spark, data_dir), _config(as_of))


def order_revenue_audit(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each order's revenue once, beside what the channel reports count for it."""
    return orders.order_revenue_audit(events_table(spark, data_dir), _config(as_of))


def visitor_retention(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Visitors and buyers in each week after their first."""
    return visitors.visitor_retention(events_table(spark, data_dir), _config(as_of))


def related_products(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Products that the same sessions viewed, carted or bought."""
    return recommendations.related_products(events_table(spark, data_dir), _config(as_of))


def site_search_report(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Search terms per day and what the searching sessions did next."""
    return searches.site_search_report(events_table(spark, data_dir), _config(as_of))


def purchase_propensity(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 1, 9)) -> DataFrame:
    """Each visitor's chance to buy in the 28 days from ``as_of`` on."""
    return propensity.purchase_propensity(events_table(spark, data_dir), as_of)


# --- channel, registration and page reports ----------------------------------------


def channel_ecommerce(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Channel e-commerce report with session attributes, stored and read back."""
    report = channels.channel_ecommerce(
        events_table(spark, data_dir),
        session_facts_frame(spark, data_dir, as_of),
        channel_rules_table(spark, data_dir),
        _config(as_of),
    )
    return _store(report, "channel_ecommerce")


def channel_ecommerce_standalone(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Channel e-commerce by each event's own market, stored and read back."""
    return write_report_table(spark, data_dir, as_of)


def channel_revenue_by_day(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Daily users, purchasers and revenue per channel."""
    return channels.channel_revenue_by_day(
        events_table(spark, data_dir), channel_rules_table(spark, data_dir), _config(as_of)
    )


def order_report(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The channel e-commerce report, newest day first, then by users descending."""
    return ordering.order_report(channel_ecommerce(spark, data_dir, as_of), "users")


def join_channel_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels of every distinct raw (source, medium) pair, one row per matching rule."""
    return joins.join_channel_rules(events_table(spark, data_dir), channel_rules_table(spark, data_dir))


def join_session_attributes(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Channel-report events with their session's dimensions and login label."""
    return channels.session_attribute_rows(
        events_table(spark, data_dir), session_facts_frame(spark, data_dir, as_of), _config(as_of)
    )


def traffic_sessions(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Session-days under their (filled) traffic source with an engaged flag."""
    return registration.traffic_sessions(events_table(spark, data_dir), _config(as_of))


def session_start_counts(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Session starts per user, day and raw traffic source."""
    return registration.session_start_counts(events_table(spark, data_dir), _config(as_of))


def registration_step_flags(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Registration-form flags per (user, session id)."""
    return registration.registration_step_flags(events_table(spark, data_dir), _config(as_of))


def join_registration_flags(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Traffic sessions with their form flags (matched without the date)."""
    events = events_table(spark, data_dir)
    config = _config(as_of)
    joined = registration.join_registration_flags(
        registration.traffic_sessions(events, config), registration.registration_step_flags(events, config)
    )
    return joined.drop("is_engaged_session")


def join_session_starts(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Traffic sessions with the user's session-start count for the day and source."""
    events = events_table(spark, data_dir)
    config = _config(as_of)
    joined = registration.join_session_starts(
        registration.traffic_sessions(events, config), registration.session_start_counts(events, config)
    )
    return joined.select(
        "date", "source", "medium", "campaign", "user_pseudo_id", "session_id", "session_start_event_count"
    )


def registration_funnel(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Registration-form funnel per session attributes and channel, stored and read back."""
    report = registration.registration_funnel(
        events_table(spark, data_dir),
        session_facts_frame(spark, data_dir, as_of),
        channel_rules_table(spark, data_dir),
        _config(as_of),
    )
    return _store(report, "registration_funnel")


def cart_sessions(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Distinct sessions that added to cart on the site."""
    return pages.cart_sessions(events_table(spark, data_dir), _config(as_of))


def mark_cart_sessions(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Page and screen views flagged when their session added to cart."""
    return pages.mark_cart_sessions(events_table(spark, data_dir), _config(as_of))


def product_pages(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Product-page report with session attributes, stored and read back."""
    report = pages.product_pages(
        events_table(spark, data_dir),
        session_facts_frame(spark, data_dir, as_of),
        brand_rules_table(spark, data_dir),
        category_labels_table(spark, data_dir),
        _config(as_of),
    )
    return _store(report, "product_pages")


def product_pages_standalone(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Product-page report by each event's own market and region, stored and read back."""
    report = pages.product_pages_standalone(
        events_table(spark, data_dir),
        brand_rules_table(spark, data_dir),
        category_labels_table(spark, data_dir),
        _config(as_of),
    )
    return _store(report, "product_pages_standalone")


def brand_page_performance(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Daily views, sessions and cart sessions per brand and master category."""
    return pages.brand_page_performance(
        events_table(spark, data_dir),
        brand_rules_table(spark, data_dir),
        category_labels_table(spark, data_dir),
        _config(as_of),
    )


def top_k_pages(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty most viewed pages of the site."""
    return pages.top_k_pages(events_table(spark, data_dir), k)


# --- whole-export metrics -----------------------------------------------------------


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and sessions per event day."""
    return metrics.distinct_counts(events_table(spark, data_dir))


def conditional_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per event day, overall and per commerce step."""
    return metrics.conditional_distinct_counts(events_table(spark, data_dir))


def purchase_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events and revenue per event day."""
    return metrics.purchase_revenue(events_table(spark, data_dir))


def count_and_sum_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily event volume per event name."""
    return metrics.count_and_sum_measures(events_table(spark, data_dir))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users and sessions per event day."""
    return approx.approx_daily_users(events_table(spark, data_dir))


def approx_step_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per event day and commerce step."""
    return approx.approx_step_users(events_table(spark, data_dir))


def approx_channel_users(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Estimated users per day, market and channel, with exact revenue."""
    return approx.approx_channel_users(
        events_table(spark, data_dir),
        channel_rules_table(spark, data_dir),
        _config(as_of, start=STANDALONE_CHANNEL_START),
    )


def approx_page_sessions(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Exact views and estimated sessions per day and page of the site."""
    return approx.approx_page_sessions(events_table(spark, data_dir), _config(as_of))


# --- data health ----------------------------------------------------------------


def shard_coverage(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Earliest, latest and number of shards from 2025-12-01 to ``as_of``."""
    return health.shard_coverage(events_table(spark, data_dir), as_of=as_of)


def hostname_volume(
    spark: SparkSession, data_dir: str, start: str = "20251101", end: str = "20251130", k: int = 20
) -> DataFrame:
    """Top (day, hostname) pairs by events in a shard window (default November 2025)."""
    return health.hostname_volume(events_table(spark, data_dir), start, end, k)


def table_coverage(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Coverage of the stored wide KPI table."""
    return health.table_coverage(funnel_kpis_wide(spark, data_dir, as_of))


def daily_totals(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    start: dt.date = dt.date(2025, 11, 1),
    end: dt.date = dt.date(2025, 11, 30),
) -> DataFrame:
    """Overall sessions and users summed per day of a range (default November 2025)."""
    return health.daily_totals(funnel_kpis_wide(spark, data_dir, as_of), start, end)


def event_quality_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-shard validation counts of the export."""
    return health.event_quality_by_shard(events_table(spark, data_dir))


# --- refresh, merge and streaming jobs ---------------------------------------------


def _source_id(data_dir: str) -> str:
    return table_path(data_dir, "web_events")


def refresh_facts_and_kpis(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """First scheduled job: facts then wide KPIs; returns (table_name, row_count)."""
    out = out_dir or fresh_location(spark, "refresh")
    return refresh.refresh_facts_and_kpis(spark, events_table(spark, data_dir), out, as_of, _source_id(data_dir))


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    out_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """The morning run: facts, wide KPIs, channel, registration and page reports."""
    out = out_dir or fresh_location(spark, "daily")
    return refresh.daily_refresh(
        spark,
        events_table(spark, data_dir),
        channel_rules_table(spark, data_dir),
        brand_rules_table(spark, data_dir),
        category_labels_table(spark, data_dir),
        out,
        as_of,
        _source_id(data_dir),
        resume=resume,
    )


def resume_daily_refresh(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """Restart the morning run in ``out_dir``, keeping the tables it already committed."""
    return daily_refresh(spark, data_dir, as_of, out_dir, resume=True)


def read_published_report(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The version of a refreshed table that was published last; an unknown name is an error."""
    return refresh.read_current(spark, out_dir, table)


def merge_session_facts(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    prior_as_of: dt.date | None = None,
) -> DataFrame:
    """Build facts as of an earlier day, then merge the shards that arrived since.

    ``prior_as_of`` defaults to the day of the newest daily shard, so the
    stored table misses the last day and every late row that sits in it; the
    merge must bring the table to what a full rebuild for ``as_of`` gives.
    """
    events = events_table(spark, data_dir)
    day = refresh.resolve_as_of(spark, as_of)
    if prior_as_of is None:
        newest = (
            ev.scan_date_range(events, as_of=day)
            .agg(F.max(ev.shard_day()).alias("d"))
            .first()["d"]
        )
        prior_as_of = newest or day
    base = fresh_location(spark, "merge")
    prior_config = ReportConfig(as_of=prior_as_of)
    prior = sessions.session_facts(events, prior_config)
    write_partitioned(prior, f"{base}/facts", "date")
    refresh.shard_inventory(sessions.fact_event_rows(events, prior_config)).write.parquet(f"{base}/inventory-0")
    return refresh.merge_session_facts(
        spark, events, f"{base}/facts", f"{base}/inventory-0", f"{base}/inventory-1", day
    )


def _stream_source(spark: SparkSession, data_dir: str):
    # The pattern lets the stream read a single file as well as a folder of part files.
    return streaming.stream_events(spark, f"{data_dir}/web_events.parquet*")


def stream_session_facts(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Session facts maintained from the event stream."""
    return streaming.stream_session_facts(
        spark, _stream_source(spark, data_dir), fresh_location(spark, "stream-facts"), as_of
    )


def stream_channel_ecommerce(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Standalone channel report maintained from the event stream."""
    return streaming.stream_channel_ecommerce(
        spark,
        _stream_source(spark, data_dir),
        channel_rules_table(spark, data_dir),
        fresh_location(spark, "stream-channel"),
        as_of,
    )


def stream_hostname_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running events per (shard, hostname) from the event stream."""
    return streaming.stream_hostname_volume(
        spark, _stream_source(spark, data_dir), fresh_location(spark, "stream-hosts")
    )


def stream_shard_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-shard rows, event-time span and late rows from the event stream."""
    return streaming.stream_shard_arrivals(
        spark, _stream_source(spark, data_dir), fresh_location(spark, "stream-shards")
    )
