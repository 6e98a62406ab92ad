"""Daily price rows: counting rules, de-duplication and per-month views.

A *counted* price row has a non-NULL, non-NaN ``adj_close``. A repeated ``(symbol, date)``
counts once, with its highest ``adj_close``. All operators take a DataFrame with at least
``symbol``, ``date`` and ``adj_close``.

Scale notes: every operator here is an aggregation with a map-side partial step, so a
symbol, a month or a group of exact copies that holds a large share of the rows is
collapsed before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICE_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume", "adj_close"]


def counted_rows(prices: DataFrame) -> DataFrame:
    """Rows whose adjusted close can be used: not NULL and not NaN."""
    return prices.where(F.col("adj_close").isNotNull() & ~F.isnan("adj_close"))


def dedupe_quotes(prices: DataFrame) -> DataFrame:
    """One row per counted ``(symbol, date)``: the highest ``adj_close`` wins.

    Ties go to the row greatest in ``(close, volume, open, high, low)``, NULL lowest. The
    choice is a ``max`` over a struct, so the map side keeps one row per key and a pile of
    repeated rows never reaches the shuffle.
    """
    best = F.max(F.struct("adj_close", "close", "volume", "open", "high", "low")).alias("best")
    return (counted_rows(prices).groupBy("symbol", "date").agg(best)
            .select("symbol", "date", "best.open", "best.high", "best.low", "best.close",
                    "best.volume", "best.adj_close"))


def daily_closes(prices: DataFrame) -> DataFrame:
    """``(symbol, date, adj_close)``, one row per counted date with its highest close."""
    return counted_rows(prices).groupBy("symbol", "date").agg(F.max("adj_close").alias("adj_close"))


def price_points(prices: DataFrame) -> DataFrame:
    """What volatility needs from each counted row: symbol, year, month, day, adj_close."""
    return daily_closes(prices).select(
        "symbol", F.year("date").alias("year"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"), "adj_close")


def _month_cols():
    return [F.year("date").alias("year"), F.month("date").alias("month")]


def month_bounds(prices: DataFrame) -> DataFrame:
    """First and last trading day of each symbol-month (``min_day``, ``max_day``)."""
    return (counted_rows(prices).groupBy("symbol", *_month_cols())
            .agg(F.min(F.dayofmonth("date")).alias("min_day"),
                 F.max(F.dayofmonth("date")).alias("max_day")))


def distinct_symbol_months(prices: DataFrame) -> DataFrame:
    """Each symbol-month that holds a counted row."""
    return counted_rows(prices).select("symbol", *_month_cols()).distinct()


def month_start_end(prices: DataFrame) -> DataFrame:
    """Start and end of every symbol-month in one aggregation.

    ``start`` is the smallest ``(date, -adj_close)`` and ``end`` the largest
    ``(date, adj_close)``, so a repeated first or last date resolves to its highest close
    without a separate de-duplication shuffle. Returns
    ``symbol, year, month, start_day, start_price, end_day, end_price``.
    """
    first = F.min(F.struct(F.col("date"), (-F.col("adj_close")).alias("neg"))).alias("first")
    last = F.max(F.struct("date", "adj_close")).alias("last")
    return (counted_rows(prices).groupBy("symbol", *_month_cols()).agg(first, last)
            .select("symbol", "year", "month",
                    F.dayofmonth("first.date").alias("start_day"),
                    (-F.col("first.neg")).alias("start_price"),
                    F.dayofmonth("last.date").alias("end_day"),
                    F.col("last.adj_close").alias("end_price")))


def month_endpoints(prices: DataFrame) -> DataFrame:
    """``symbol, year, month, start_price, end_price`` of each symbol-month."""
    return month_start_end(prices).select("symbol", "year", "month", "start_price", "end_price")


def month_boundary_rows(prices: DataFrame) -> DataFrame:
    """Two rows per symbol-month: side ``first`` and ``last``, each with its day and close."""
    ends = month_start_end(prices)
    return ends.select(
        "symbol", "year", "month",
        F.inline(F.array(
            F.struct(F.lit("first").alias("side"), F.col("start_day").alias("day"),
                     F.col("start_price").alias("adj_close")),
            F.struct(F.lit("last").alias("side"), F.col("end_day").alias("day"),
                     F.col("end_price").alias("adj_close")))))


def monthly_price_bags(prices: DataFrame) -> DataFrame:
    """Each symbol-month's counted days as one list of ``(day, adj_close)`` sorted by day.

    A bag holds at most one entry per calendar day (31) because rows are de-duplicated
    first, so no group can grow with the data.
    """
    points = price_points(prices)
    return (points.groupBy("symbol", "year", "month")
            .agg(F.sort_array(F.collect_list(F.struct("day", "adj_close"))).alias("days")))
