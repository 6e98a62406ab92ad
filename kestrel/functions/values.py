"""Value parsing with explicit rules: decimals, integers, counters, dates and post times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER_RE = r"^[+-]?[0-9]+\z"
COUNTER_RE = r"^-?[0-9]+\z"
YMD_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Post timestamps look like 'Thu Mar 12 20:30:21 +0000 2015'. Spark formats but cannot parse
# the day-of-week field, so it is skipped (not checked) and the rest parsed with its offset.
POST_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(s) -> Column:
    """A plain decimal number as DOUBLE (``000`` is 0); NULL for anything else (``null``, ``-``, NaN).

    A number too large for a double is NULL too, not infinite.
    """
    s = _c(s)
    return F.when(s.rlike(DECIMAL_RE) & (F.abs(s.try_cast("double")) < float("inf")), s.try_cast("double"))


def decimal_text(x) -> Column:
    """A double as plain decimal text, without exponent, that reads back as the same double."""
    x = _c(x)
    plain = F.regexp_replace(F.format_string("%.40f", x), r"\.?0+\z", "")
    return F.when(x.cast("string").contains("E"), plain).otherwise(x.cast("string"))


def integer_or_null(s) -> Column:
    """A decimal integer as INT (``05`` is 5); NULL when not an integer or out of range."""
    s = _c(s)
    return F.when(s.rlike(INTEGER_RE), s.try_cast("int"))


def counter_value(s) -> Column:
    """A counter mutation: optional '-' then digits, leading zeros allowed; NULL otherwise."""
    s = _c(s)
    return F.when(s.rlike(COUNTER_RE), s.try_cast("bigint"))


def strict_ymd_date(s) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``; NULL otherwise."""
    s = _c(s)
    return F.when(s.rlike(YMD_RE), F.try_to_date(s, "yyyy-MM-dd"))


def post_timestamp(s) -> Column:
    """Parse ``EEE MMM dd HH:mm:ss Z yyyy`` (English names, offset applied); NULL if it does not read."""
    s = _c(s)
    return F.when(s.rlike(r"^[A-Za-z]{3} "),
                  F.try_to_timestamp(F.substr(s, F.lit(5)), F.lit(POST_TIME_FORMAT)))


def simple_return(start, end) -> Column:
    """Relative change ``(end - start) / start``; NULL when start is 0."""
    start, end = _c(start), _c(end)
    return F.try_divide(end - start, start)
