"""Price series for backtesting: eligibility screen, positional index and holdout split.

A series qualifies for the backtest when it has exactly ``n_obs`` rows (754 by default),
``n_obs`` distinct dates and no NULL or NaN adjusted close. Its values in date order are
``y_1 .. y_n``; training is ``t <= n - horizon`` and the test is the last ``horizon``.

Scale notes: the screen is an aggregation with a map-side step (distinct dates are
counted through a partial aggregate on ``(symbol, date)``). Only qualifying symbols are
gathered into per-series arrays, so every gathered group holds exactly ``n_obs`` values no
matter how large the table or any symbol in it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.prices import daily_closes

# A complete series has 754 daily rows; the last 10 are held out; seasons repeat every 365 rows.
N_OBS = 754
HORIZON = 10
PERIOD = 365


def screen(prices: DataFrame, n_obs: int = N_OBS) -> DataFrame:
    """``symbol, n_rows, n_dates, n_bad, eligible`` for every symbol."""
    bad = F.col("adj_close").isNull() | F.isnan("adj_close")
    stats = prices.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("date").alias("n_dates"),
        F.count_if(bad).alias("n_bad"))
    eligible = (F.col("n_rows") == n_obs) & (F.col("n_dates") == n_obs) & (F.col("n_bad") == 0)
    return stats.select("symbol", "n_rows", "n_dates", "n_bad", eligible.alias("eligible"))


def complete_series(prices: DataFrame, n_obs: int = N_OBS) -> DataFrame:
    """``symbol, date, adj_close`` of every qualifying series."""
    ok = screen(prices, n_obs).where("eligible").select("symbol")
    return prices.join(ok, "symbol", "left_semi").select("symbol", "date", "adj_close")


def index_series(prices: DataFrame, period: int = PERIOD) -> DataFrame:
    """``symbol, date, t, season, y``: counted rows in date order, ``t`` from 1 and
    ``season = (t - 1) mod period + 1``. A series has one row per trading day at most, so each is
    numbered in one window."""
    daily = daily_closes(prices)
    numbered = daily.withColumn("t", F.row_number().over(Window.partitionBy("symbol").orderBy("date")))
    t = F.col("t")
    return numbered.select("symbol", "date", "t",
                           (F.pmod(t - 1, F.lit(period)) + 1).cast("int").alias("season"),
                           F.col("adj_close").alias("y"))


def series_arrays(prices: DataFrame, n_obs: int = N_OBS) -> DataFrame:
    """``symbol, y``: one array of ``n_obs`` values in date order per qualifying series."""
    rows = complete_series(prices, n_obs)
    return (rows.groupBy("symbol")
            .agg(F.sort_array(F.collect_list(F.struct("date", "adj_close"))).alias("obs"))
            .select("symbol", F.transform("obs", lambda o: o["adj_close"]).alias("y")))


def holdout_split(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``symbol, t, y, split``: ``train`` up to ``n - horizon``, then ``test``."""
    n = F.size("y")
    return series.select("symbol", n.alias("n"), F.posexplode("y").alias("pos", "v")).select(
        "symbol", (F.col("pos") + 1).cast("int").alias("t"), F.col("v").alias("y"),
        F.when(F.col("pos") + 1 <= F.col("n") - horizon, F.lit("train")).otherwise(F.lit("test"))
        .alias("split"))


def train_test(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``symbol, train, test``: the arrays split at ``n - horizon``."""
    n = F.size("y")
    cut = F.greatest(n - horizon, F.lit(0))
    return series.select("symbol", F.slice("y", 1, cut).alias("train"),
                         F.slice("y", cut + 1, horizon).alias("test"))
