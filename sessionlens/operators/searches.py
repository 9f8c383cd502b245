"""What visitors search for on the site, and what comes of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.config import ReportConfig
from sessionlens.functions.labels import utc_day
from sessionlens.functions.params import string_param
from sessionlens.functions.urls import is_search_path, page_path
from sessionlens.operators.channels import channel_event_rows
from sessionlens.operators.events import event_session_id
from sessionlens.sources.writers import checkpointed

#: What a search may lead to, with the event that marks it.
OUTCOMES = {"view": "view_item", "cart": "add_to_cart", "purchase": "purchase"}

QUERY_PATTERN = r"[?&]q=([^&#]*)"
UNREADABLE = "\ufffd"


def decoded_query(text: Column) -> Column:
    """Text of a URL's query value: ``+`` as a space and ``%XX`` codes as the UTF-8 text they spell.

    If a ``%`` lacks its two digits or the codes spell no UTF-8 text, all codes stay as they are.
    """
    spaced = F.translate(text, "+", " ")
    plain = F.try_url_decode(spaced)
    # bytes that are no text decode to a replacement mark that the value itself doesn't hold
    marks = F.regexp_count(plain, F.lit(UNREADABLE)) == F.regexp_count(spaced, F.lit(f"(?i)%EF%BF%BD|{UNREADABLE}"))
    whole = ~spaced.rlike("%(?![0-9A-Fa-f]{2})")
    return F.when(whole & marks, plain).otherwise(spaced)


def search_term(url: Column) -> Column:
    """Term that a search page's URL asks for, in lower case with single spaces; NULL if there is none."""
    found = decoded_query(F.regexp_extract(url, QUERY_PATTERN, 1))
    term = F.trim(F.regexp_replace(F.lower(found), r"(?U)\s+", " "))
    return F.when(is_search_path(page_path(url)), F.nullif(term, F.lit("")))


def site_search_report(events: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Sessions per day and search term, and how many then view, cart or buy a product.

    A session counts on the UTC day of its first search for the term; an outcome counts if any
    such event is not earlier than that search.  Repeated events change nothing.
    """
    rows = channel_event_rows(events, config or ReportConfig()).select(
        event_session_id().alias("session_id"),
        search_term(string_param("event_params", "page_location")).alias("term"),
        "event_name",
        "event_timestamp",
    )
    rows = rows.where(F.col("session_id").isNotNull() & (F.col("term").isNotNull() | F.col("event_name").isin(*OUTCOMES.values())))
    last = [F.max(F.when(F.col("event_name") == name, F.col("event_timestamp"))).alias(step) for step, name in OUTCOMES.items()]
    per_term = checkpointed(rows.groupBy("session_id", "term").agg(F.min("event_timestamp").alias("searched"), *last))
    outcomes = per_term.groupBy("session_id").agg(*[F.max(step).alias(step) for step in OUTCOMES])
    searches = per_term.where("term is not null").select("session_id", "term", "searched").join(outcomes, "session_id")
    return searches.groupBy(utc_day("searched").alias("date"), "term").agg(
        F.count("*").alias("search_sessions"),
        *[F.count_if(F.col(step) >= F.col("searched")).alias(f"{step}_sessions") for step in OUTCOMES],
    )
