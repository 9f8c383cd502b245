"""URL parsing and the site-area tests, as native regex Column expressions.

Spark's regexes are Java's.  Two flags make them behave like the plain
POSIX-ish patterns the reports are specified in: ``(?d)`` so that ``.`` only
excludes a new line (Java also excludes other line terminators), and ``\\z``
for "very end of the text" (Java's ``$`` also matches before a final new line).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path of an http(s) URL: group 1 of the first match anywhere in the URL.
PAGE_PATH_PATTERN = r"https?://[^/]+([^?#]*)"
# Category landing page path: /categories/<slug> with an optional final slash.
PCP_PATH_PATTERN = r"(?d)^(.*/)?categories/[^/]+/?\z"
# Product page path: /categories/<slug>/<product> with an optional final slash.
PDP_PATH_PATTERN = r"(?d)^(.*/)?categories/[^/]+/[^/]+/?\z"
# Category slug: the segment after /categories/, only when a slash follows it.
CATEGORY_SLUG_PATTERN = r"/categories/([^/]+)/"
# Raw-URL page types: landing page, deeper page, and the deeper page's last segment.
LANDING_PAGE_PATTERN = r"(?d)/categories/[^/]+/?\z"
DEEPER_PAGE_PATTERN = r"(?d)/categories/.*/.*/?\z"
LAST_SEGMENT_PATTERN = r"(?d)/categories/.*/([^/]+)/?\z"
# Scheme and host at the very start of a URL.
ORIGIN_PATTERN = r"^https?://[^/]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_query(url) -> Column:
    """The URL without query string and fragment; NULL stays NULL.

    What begins at a ``?`` or ``#`` goes up to the next new line, which stays with
    the text after it.
    """
    return F.regexp_replace(_col(url), r"[?#][^\n]*", "")


def page_key(url) -> Column:
    """The URL up to, not including, its first ``?`` or ``#``; NULL stays NULL.

    It is the key that matches events on the same page.
    """
    return F.substring_index(F.substring_index(_col(url), "?", 1), "#", 1)


def page_path(url) -> Column:
    """Path of an http(s) URL as the segment tests see it.

    Group 1 of the leftmost match of ``https?://[^/]+([^?#]*)``; ``'/'`` when
    the URL is NULL or does not match; it may be empty (``https://host``).
    """
    u = _col(url)
    return F.when(u.rlike(PAGE_PATH_PATTERN), F.regexp_extract(u, PAGE_PATH_PATTERN, 1)).otherwise(
        F.lit("/")
    )


def strip_origin(url) -> Column:
    """Remove a leading ``http(s)://host``; keep path, query and fragment."""
    return F.regexp_replace(_col(url), ORIGIN_PATTERN, "")


def is_search_path(path) -> Column:
    return _col(path).contains("/search/")


def is_pcp_path(path) -> Column:
    return _col(path).rlike(PCP_PATH_PATTERN)


def is_pdp_path(path) -> Column:
    p = _col(path)
    return p.rlike(PDP_PATH_PATTERN) | p.contains("/Addons/")


def is_my_account_path(path) -> Column:
    return _col(path).contains("/my-account/")


def is_solutions_path(path) -> Column:
    return _col(path).contains("/solutions/")


def category_slug(url) -> Column:
    """Segment after ``/categories/`` in the raw URL when a slash follows; else NULL."""
    return F.nullif(F.regexp_extract(_col(url), CATEGORY_SLUG_PATTERN, 1), F.lit(""))


def page_type(url) -> Column:
    """``'category'`` for a landing page, the last segment of a deeper page, else ``'Other'``.

    It reads the raw URL, so ``/categories/a/?utm=1`` is of type ``?utm=1``;
    a deeper page whose last segment is empty gives NULL.
    """
    u = _col(url)
    # Both patterns need the literal "/categories/"; test that first.
    return (
        F.when(~u.contains("/categories/"), F.lit("Other"))
        .when(u.rlike(LANDING_PAGE_PATTERN), F.lit("category"))
        .when(
            u.rlike(DEEPER_PAGE_PATTERN),
            F.nullif(F.regexp_extract(u, LAST_SEGMENT_PATTERN, 1), F.lit("")),
        )
        .otherwise(F.lit("Other"))
    )
