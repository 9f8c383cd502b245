"""Small scalar helpers: day keys, the session key and label normalisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyyMMdd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(s) -> Column:
    """Read a ``yyyyMMdd`` string as a date; NULL (never an error) otherwise.

    Shard suffixes such as ``intraday_20260109`` therefore give NULL.
    """
    s = _col(s)
    # Casts read many days faster than a date format does.
    day = F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))
    return F.when(s.rlike(r"^[0-9]{8}\z"), day.try_cast("date"))


def day_key(day) -> Column:
    """Format a date as a ``yyyyMMdd`` key."""
    return F.date_format(_col(day), DAY_FORMAT)


def as_of_column(as_of: dt.date | None) -> Column:
    """The run day as a Column: a literal date, or the session's current date."""
    return F.current_date() if as_of is None else F.lit(as_of)


def previous_day_key(as_of: dt.date | None = None) -> Column:
    """The day before ``as_of`` (default: today) as ``yyyyMMdd``."""
    return day_key(F.date_sub(as_of_column(as_of), 1))


def utc_day(microseconds) -> Column:
    """UTC day of a time in microseconds since 1970, whatever the session's time zone."""
    t, day = _col(microseconds), F.lit(86_400_000_000)
    return F.date_from_unix_date(((t - F.pmod(t, day)) / day).cast("int"))


def session_key(user, ga_session_id) -> Column:
    """Browser id immediately followed by the integer session id in decimal.

    NULL when either part is NULL.  There is no separator, so the key is not
    injective: ('a1', 23) and ('a12', 3) give the same text.
    """
    return F.concat(_col(user), _col(ga_session_id).cast("string"))


def normalize_label(s) -> Column:
    """Trim all surrounding (Unicode) white space, then lower-case.

    Inner white space is kept; NULL stays NULL; applying it twice changes
    nothing.
    """
    return F.lower(F.regexp_replace(_col(s), r"(?U)^\s+|\s+\z", ""))


def flag_label(flag) -> Column:
    """Render a nullable flag as ``'true'`` or ``'false'``; NULL gives ``'false'``."""
    return F.when(_col(flag), F.lit("true")).otherwise(F.lit("false"))
