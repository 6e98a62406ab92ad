"""Row keys for exported cell tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(symbol, year, month) -> Column:
    """``symbol#yyyy#MM``: the key of a monthly-return cell."""
    return F.concat_ws("#", _c(symbol), F.lpad(_c(year).cast("string"), 4, "0"),
                       F.lpad(_c(month).cast("string"), 2, "0"))


def date_key(symbol, date) -> Column:
    """``symbol#yyyy-MM-dd``: the key of an exported daily price row."""
    return F.concat_ws("#", _c(symbol), F.date_format(_c(date), "yyyy-MM-dd"))
