"""Within-month returns and per-symbol volatility.

``xi = (end - start) / start`` with start and end the adjusted close on a month's first and
last trading day (a one-day month gives 0; a zero start gives NULL). Volatility is the
sample standard deviation of a symbol's ``xi``, not annualised.

Plan shape: one partial+final aggregation per symbol-month, then one per symbol. Both
shuffles carry pre-aggregated rows, never the daily rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import month_key, simple_return
from kestrel.operators.prices import month_endpoints
from kestrel.session import cut_lineage

NULL_RETURNS_MODES = ("drop_symbol", "count")


def monthly_returns(prices: DataFrame) -> DataFrame:
    """``symbol, year, month, xi`` for every symbol-month with counted rows."""
    ends = month_endpoints(prices)
    return ends.select("symbol", "year", "month",
                       simple_return("start_price", "end_price").alias("xi"))


def symbol_volatility(returns: DataFrame, null_returns: str = "drop_symbol") -> DataFrame:
    """``symbol, n_months, volatility`` from monthly returns.

    ``null_returns='drop_symbol'``: any NULL return makes the volatility NULL.
    ``null_returns='count'``: NULL returns are skipped in the mean and the sum of squares
    but still counted in ``n`` (``sqrt(sum_sq / (n - 1))``).
    One month gives NULL either way.
    """
    if null_returns not in NULL_RETURNS_MODES:
        raise ValueError(f"null_returns must be one of {NULL_RETURNS_MODES}")
    stats = returns.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.count("xi").alias("n_valid"),
        F.stddev_samp("xi").alias("sd"),
        F.var_pop("xi").alias("vp"))
    if null_returns == "drop_symbol":
        vol = F.when(F.col("n_valid") == F.col("n_months"), F.col("sd"))
    else:
        sum_sq = F.col("vp") * F.col("n_valid")
        vol = F.when(F.col("n_valid") > 0, stddev_from_totals(sum_sq, F.col("n_months")))
    return stats.select("symbol", "n_months", vol.alias("volatility"))


def volatility(prices: DataFrame, null_returns: str = "drop_symbol") -> DataFrame:
    """Prices straight to ``symbol, n_months, volatility``."""
    return symbol_volatility(monthly_returns(prices), null_returns)


def rankable(vol: DataFrame) -> DataFrame:
    """Only volatilities that can be ranked: not NULL, not NaN, not 0."""
    v = F.col("volatility")
    return vol.where(v.isNotNull() & ~F.isnan(v) & (v != 0))


def min_months(vol: DataFrame, n: int = 2) -> DataFrame:
    """Symbols with at least ``n`` monthly returns."""
    return vol.where(F.col("n_months") >= n)


def mean_return(returns: DataFrame) -> DataFrame:
    """``symbol, mean_xi``: mean of the non-NULL returns (NULL when all are NULL)."""
    return returns.groupBy("symbol").agg(F.avg("xi").alias("mean_xi"))


def squared_deviations(returns: DataFrame) -> DataFrame:
    """``symbol, year, month, xi, sq`` with ``sq = (xi - mean_xi)^2`` for non-NULL returns.

    The mean is a window over the symbol's months. Months per symbol are bounded by the
    calendar, so the window partition cannot grow with the daily data.
    """
    mean = F.avg("xi").over(Window.partitionBy("symbol"))
    return (returns.withColumn("mean_xi", mean).where(F.col("xi").isNotNull())
            .select("symbol", "year", "month", "xi",
                    F.pow(F.col("xi") - F.col("mean_xi"), 2).alias("sq")))


def deviation_totals(returns: DataFrame) -> DataFrame:
    """``symbol, sum_sq, n_months``: sum of squared deviations over non-NULL returns
    (NULL when there are none) and the count of all months."""
    return returns.groupBy("symbol").agg(
        (F.var_pop("xi") * F.count("xi")).alias("sum_sq"),
        F.count(F.lit(1)).alias("n_months"))


def stddev_from_totals(sum_sq, n):
    """``sqrt(sum_sq / (n - 1))``, NULL when ``n <= 1``."""
    sum_sq = F.col(sum_sq) if isinstance(sum_sq, str) else sum_sq
    n = F.col(n) if isinstance(n, str) else n
    return F.when(n > 1, F.sqrt(F.try_divide(sum_sq, n - 1)))


def return_cells_frame(returns: DataFrame) -> DataFrame:
    """Monthly returns keyed ``symbol#yyyy#MM`` (non-NULL returns only)."""
    key = month_key("symbol", "year", "month")
    return (returns.where(F.col("xi").isNotNull())
            .select(key.alias("row_key"), key.alias("name"), "xi"))


def risk_and_return(returns: DataFrame) -> DataFrame:
    """``symbol, volatility, mean_xi`` of symbols with two or more monthly returns that differ.

    A NULL or infinite return leaves the symbol out. Returns are added up in order of size, so
    symbols with equal returns get exactly equal figures.
    """
    rows = returns.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.abs("xi") < float("inf")).alias("n_finite"),
        F.sort_array(F.collect_list("xi")).alias("xs")).where("n > 1 and n = n_finite and xs[0] < xs[n - 1]")
    rows = rows.withColumn("mean_xi", F.aggregate("xs", F.lit(0.0), lambda total, x: total + x) / F.col("n"))
    sum_sq = F.aggregate("xs", F.lit(0.0), lambda total, x: total + (x - F.col("mean_xi")) * (x - F.col("mean_xi")))
    return rows.select("symbol", stddev_from_totals(sum_sq, "n").alias("volatility"), "mean_xi")


def unbeaten(figures: DataFrame) -> DataFrame:
    """The rows of ``symbol, volatility, mean_xi`` that no other row beats.

    A row is beaten by one that is no worse in both figures and better in one. In order of
    volatility, a row stays if its mean return is the highest so far and was not reached at a
    lower volatility. The order is cut into slices, and each slice gets the best of those before it.
    """
    ranged = cut_lineage(figures.repartitionByRange("volatility").withColumn("_slice", F.spark_partition_id()))
    point = F.struct("mean_xi", (-F.col("volatility")).alias("calm"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice: a window and a broadcast bounded by the number of slices.
    earlier = ranged.groupBy("_slice").agg(F.max(point).alias("best")).select(
        "_slice", F.max("best").over(before).alias("_earlier"))
    here = F.max(point).over(Window.partitionBy("_slice").orderBy("volatility"))
    return (ranged.withColumn("_here", here).join(F.broadcast(earlier), "_slice")
            .where(point == F.greatest("_earlier", "_here")).select("symbol", "volatility", "mean_xi"))
