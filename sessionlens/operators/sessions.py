"""Session facts: one row per (day, browser, session) with dimensions and flags.

Plan.  The facts need two groupings that disagree: product fields are copied
across every event of the same (user, session, page) regardless of day, and
the result is grouped by (day, user, session).  A direct translation windows
over raw events and then groups them, which puts every event of a hot key
(cookieless hits share a NULL user and session; a crawler sends a tenth of all
traffic) through one task.  Instead:

1. aggregate exploded events to (day, user, session, page) "page-day" rows,
   with map-side partial aggregation, so a hot key leaves each map task as a
   single row;
2. take the per-(user, session, page) product maxima with a window over those
   much smaller page-day rows (the days of one session-page, a few rows);
3. roll page-days up to (day, user, session), again with partial aggregation.

Maxima and logical ORs are associative and idempotent, so re-aggregating
partial results gives exactly the per-event answer and repeated rows change
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.config import NOT_SET, ReportConfig
from sessionlens.functions.labels import flag_label, session_key
from sessionlens.functions.urls import (
    is_my_account_path,
    is_pcp_path,
    is_pdp_path,
    is_search_path,
    is_solutions_path,
    page_path,
    page_key,
)
from sessionlens.operators.events import (
    ITEM_FIELDS,
    explode_items,
    filter_event_names,
    filter_hostname,
    report_fields,
    scan_date_range,
)

SESSION_KEYS = ("date", "user_pseudo_id", "session_id")
# Salt values over which the cookieless (NULL user and session) key is spread in joins.
HOT_KEY_SALTS = 64
PAGE_KEYS = ("user_pseudo_id", "session_id", "join_key")
DIMENSIONS = (
    "market_id",
    "priority_region",
    "line_of_business",
    "item_catalog",
    "product_class",
    "super_class",
    "item_sku",
)
SEGMENT_FLAGS = ("is_overall", "is_search", "is_pcp", "is_pdp", "is_my_account", "is_solutions")
STEP_FLAGS = ("has_atc", "has_view_cart", "has_checkout", "has_purchase")
FACT_COLUMNS = (*SESSION_KEYS, *DIMENSIONS, *SEGMENT_FLAGS, *STEP_FLAGS, "is_logged_in_session")

# Labels of the site segments in the tall reports, in report order.
SEGMENT_LABELS = (
    ("1. Overall", "is_overall"),
    ("2. Search", "is_search"),
    ("3. PCP", "is_pcp"),
    ("4. Product", "is_pdp"),
    ("5. My Account", "is_my_account"),
    ("6. Solutions", "is_solutions"),
)

# Event-level tests, OR-ed over a session-day.
_EVENT_FLAGS = {
    "is_search": lambda: (F.col("event_name") == "view_search_results") | is_search_path("page_path"),
    "is_pcp": lambda: is_pcp_path("page_path"),
    "is_pdp": lambda: is_pdp_path("page_path"),
    "is_my_account": lambda: is_my_account_path("page_path"),
    "is_solutions": lambda: is_solutions_path("page_path"),
    "has_view_item": lambda: F.col("event_name") == "view_item",
    "has_view_item_list": lambda: F.col("event_name") == "view_item_list",
    "has_atc": lambda: F.col("event_name") == "add_to_cart",
    "has_view_cart": lambda: F.col("event_name") == "view_cart",
    "has_checkout": lambda: F.col("event_name") == "begin_checkout",
    "has_purchase": lambda: F.col("transaction_id").isNotNull()
    & (F.col("transaction_id") != F.lit("(not set)")),
    "is_logged_in_session": lambda: F.col("logged_in_status") == F.lit("true"),
}
ALL_EVENT_FLAGS = tuple(_EVENT_FLAGS)


def fact_event_rows(events: DataFrame, config: ReportConfig) -> DataFrame:
    """The events session facts read: shard window, site host, the nine names."""
    scoped = scan_date_range(events, config.start, config.as_of)
    return filter_event_names(filter_hostname(scoped, config.host), config.fact_event_names)


def expanded_event_rows(
    events: DataFrame, page_columns: bool = False, by_event_day: bool = False, per_item: bool = True
) -> DataFrame:
    """Events exploded per item with the fields the session rollup uses.

    ``events`` must already be scoped (see :func:`fact_event_rows`).  ``date`` is the
    shard's day, or with ``by_event_day`` the day of the event itself.  Without
    ``per_item`` each event stays one row with the maximum of each product field.
    """
    keep = ["page_location", "market_id", "priority_region", "logged_in_status", "transaction_id"]
    if page_columns:
        keep.append("page_title")
    plain = ["shard", "event_timestamp", "event_name", "user_pseudo_id"]
    rows = report_fields(events).withColumns(
        {
            "date": F.col("event_day" if by_event_day else "shard_day"),
            "session_id": session_key("user_pseudo_id", "ga_session_id"),
            "transaction_id": F.col("ecommerce.transaction_id"),
        }
    )
    if per_item:
        rows = explode_items(rows.select(*plain, "date", "session_id", *keep, "items"), keep=["date", "session_id", *keep])
    return rows.select(
        "date",
        *plain,
        "session_id",
        page_key("page_location").alias("join_key"),
        page_path("page_location").alias("page_path"),
        *keep,
        *ITEM_FIELDS,
    )


def enrich_item_attributes(events: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Copy each product field's maximum onto every event of the same session and page.

    Rows are the facts' scope expanded per item; the page is the URL without
    query or fragment and the day plays no part, so values cross midnight.
    The maxima are aggregated per (user, session, page) with partial
    aggregation and joined back null-safely, so a hot key is not funnelled
    through one window partition.
    """
    config = config or ReportConfig()
    rows = expanded_event_rows(fact_event_rows(events, config))
    maxima = rows.groupBy(*PAGE_KEYS).agg(
        *[F.max(c).alias(f"enriched_{c}") for c in ITEM_FIELDS]
    ).select(*[F.col(k).alias(f"_m_{k}") for k in PAGE_KEYS], *[f"enriched_{c}" for c in ITEM_FIELDS])
    # Cookieless hits share a NULL user and session, and null-safe keys make
    # them match, so one page's cookieless views would meet in one task.  They
    # get a row-hash salt; the (one row per page) maxima of that key are
    # replicated once per salt value so every salted row still finds its match.
    hot_left = rows["user_pseudo_id"].isNull() & rows["session_id"].isNull()
    salted = rows.withColumn(
        "_salt",
        F.when(hot_left, F.pmod(F.xxhash64(*[rows[c] for c in rows.columns]), F.lit(HOT_KEY_SALTS))).otherwise(
            F.lit(0).cast("long")
        ),
    )
    hot_right = maxima["_m_user_pseudo_id"].isNull() & maxima["_m_session_id"].isNull()
    spread = maxima.withColumn(
        "_m_salt",
        F.explode(
            F.when(hot_right, F.sequence(F.lit(0).cast("long"), F.lit(HOT_KEY_SALTS - 1).cast("long"))).otherwise(
                F.array(F.lit(0).cast("long"))
            )
        ),
    )
    cond = [salted[k].eqNullSafe(spread[f"_m_{k}"]) for k in PAGE_KEYS] + [salted["_salt"] == spread["_m_salt"]]
    joined = salted.join(spread, cond, "left")
    return joined.select(
        "shard",
        "event_name",
        "user_pseudo_id",
        "session_id",
        "join_key",
        *ITEM_FIELDS,
        *[f"enriched_{c}" for c in ITEM_FIELDS],
    )


def page_day_rows(expanded: DataFrame, page_columns: bool = False) -> DataFrame:
    """Aggregate expanded events to one row per (day, user, session, page)."""
    texts = (*ITEM_FIELDS, "market_id", "priority_region")
    page_texts = ("page_title", "page_location") if page_columns else ()
    # Maxima of texts are found by sorting: flags are narrower to sort than what they are read from.
    flags = [_EVENT_FLAGS[f]().alias(f) for f in ALL_EVENT_FLAGS]
    rows = expanded.select("date", *PAGE_KEYS, *texts, *flags, *page_texts)
    aggs = [F.max(c).alias(c) for c in texts]
    aggs += [F.bool_or(f).alias(f) for f in ALL_EVENT_FLAGS]
    aggs += [F.max(c).alias(c) for c in page_texts]
    # The user comes first, as sorting by it tells most rows apart at once.
    return rows.groupBy(*PAGE_KEYS, "date").agg(*aggs).select("date", *PAGE_KEYS, *rows.columns[4:])


def page_day_rows_merge(partials: DataFrame) -> DataFrame:
    """Merge copies of page-day rows (same keys) into one row per key."""
    aggs = [F.max(c).alias(c) for c in (*ITEM_FIELDS, "market_id", "priority_region")]
    aggs += [F.bool_or(f).alias(f) for f in ALL_EVENT_FLAGS]
    return partials.groupBy("date", *PAGE_KEYS).agg(*aggs)


def session_rollup(
    events: DataFrame,
    config: ReportConfig,
    enrich: bool = True,
    page_columns: bool = False,
    prescoped: bool = False,
    by_event_day: bool = False,
) -> DataFrame:
    """Session-day rows with every dimension and flag the reports use.

    ``prescoped`` says ``events`` are already restricted to the facts' scope.

    With ``enrich`` the product fields are first copied across the events of
    the same (user, session, page), days included; without it each field is
    the plain maximum over the session-day.  ``page_columns`` adds the
    session-day maxima of page title and URL.
    """
    scoped = events if prescoped else fact_event_rows(events, config)
    expanded = expanded_event_rows(scoped, page_columns, by_event_day, per_item=False)
    return rollup_page_days(page_day_rows(expanded, page_columns=page_columns), enrich, page_columns)


def rollup_page_days(pages: DataFrame, enrich: bool = True, page_columns: bool = False) -> DataFrame:
    """Session-day rows from page-day rows (see :func:`page_day_rows`).

    Page-day rows may come in several partial copies (for example one per
    streamed batch): maxima and ORs make the result the same.
    """
    if enrich:
        w = Window.partitionBy(*PAGE_KEYS)
        pages = pages.select(
            *[c for c in pages.columns if c not in ITEM_FIELDS],
            *[F.max(c).over(w).alias(c) for c in ITEM_FIELDS],
        )
    aggs = [F.max(c).alias(c) for c in ("market_id", "priority_region", *ITEM_FIELDS)]
    aggs += [F.bool_or(f).alias(f) for f in ALL_EVENT_FLAGS]
    if page_columns:
        aggs += [F.max("page_title").alias("page_title"), F.max("page_location").alias("page_location")]
    return pages.groupBy(*SESSION_KEYS).agg(*aggs).withColumn("is_overall", F.lit(True))


def session_facts(events: DataFrame, config: ReportConfig | None = None, by_event_day: bool = False) -> DataFrame:
    """The session fact table: one row per (date, user_pseudo_id, session_id).

    ``date`` is the shard's day, or with ``by_event_day`` the day on which the events
    happened, so late rows count on their own day.  NULL ids form their own groups.  Dimensions
    are string maxima, each on its own (so SKU '9' beats '10'); segment and
    step flags are ORs over the session-day; ``is_logged_in_session`` is NULL
    when no event carried a login state.
    """
    config = config or ReportConfig()
    return session_rollup(events, config, enrich=True, by_event_day=by_event_day).select(*FACT_COLUMNS)


def session_facts_from_scoped(scoped: DataFrame) -> DataFrame:
    """Session facts from events already restricted to the facts' scope."""
    return session_rollup(scoped, ReportConfig(), enrich=True, prescoped=True).select(*FACT_COLUMNS)


def session_dimensions(events: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Per session-day string maxima of market, region and product fields, no enrichment."""
    config = config or ReportConfig()
    return session_rollup(events, config, enrich=False).select(*SESSION_KEYS, *DIMENSIONS)


def session_segment_flags(events: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Which site areas each session-day touched."""
    config = config or ReportConfig()
    return session_rollup(events, config, enrich=False).select(*SESSION_KEYS, *SEGMENT_FLAGS)


def session_funnel_flags(events: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Which funnel steps each session-day reached, independently and unordered."""
    config = config or ReportConfig()
    return session_rollup(events, config, enrich=False).select(
        *SESSION_KEYS,
        "has_view_item",
        "has_view_item_list",
        "has_atc",
        "has_view_cart",
        "has_checkout",
        "has_purchase",
    )


def session_logged_in(events: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Whether the visitor was logged in at any event of the session-day."""
    config = config or ReportConfig()
    return session_rollup(events, config, enrich=False).select(*SESSION_KEYS, "is_logged_in_session")


def fill_defaults(facts: DataFrame) -> DataFrame:
    """Fill NULL dimensions with ``'(not set)'`` and NULL flags with false.

    Ids and the date are left alone, and existing ``'(not set)'`` values stay,
    so filled and genuine values merge downstream.
    """
    out = []
    for c in facts.columns:
        if c in DIMENSIONS:
            out.append(F.coalesce(F.col(c), F.lit(NOT_SET)).alias(c))
        elif c in SEGMENT_FLAGS or c in STEP_FLAGS or c in ("is_logged_in_session", "has_view_item", "has_view_item_list"):
            out.append(F.coalesce(F.col(c), F.lit(False)).alias(c))
        else:
            out.append(F.col(c))
    return facts.select(*out)


def with_login_label(facts: DataFrame) -> DataFrame:
    """Add ``logged_in_status``: 'true' when the session was logged in, else 'false'."""
    return facts.withColumn("logged_in_status", flag_label("is_logged_in_session"))


def unpivot_segments(facts: DataFrame, labels=SEGMENT_LABELS, keep=SESSION_KEYS) -> DataFrame:
    """One labelled row per true segment flag of each session-day.

    The flags are packed into an array of (label, flag) structs and inlined,
    a narrow per-row expansion with no shuffle.
    """
    packed = F.array(
        *[F.struct(F.lit(label).alias("Segment"), F.col(flag).alias("_on")) for label, flag in labels]
    )
    exploded = facts.select(*keep, F.inline(packed))
    return exploded.where(F.col("_on")).drop("_on")

