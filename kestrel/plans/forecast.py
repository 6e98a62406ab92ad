"""Forecast backtest jobs over the ``quotes`` table.

Series with exactly 754 readable rows are split into 744 training and 10 test days. Each
model forecasts the ten test days from the end of training; errors are summed per series
(``sae``, and its true mean ``mae``) and each model's ten best-predicted series are listed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import arima
from kestrel.operators import forecast as FC
from kestrel.operators import series as SR
from kestrel.session import job_dir
from kestrel.sources import sinks
from kestrel.tables import read_table

HORIZON = 10
K = 10


def _quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quotes")


def _train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return SR.train_test(SR.series_arrays(_quotes(spark, base_dir)), HORIZON)


# --- SQL statements of the same results (DuckDB dialect) -------------------------------

SERIES_SQL = """
WITH scr AS (
  SELECT symbol, count(*) AS n_rows, count(DISTINCT date) AS n_dates,
         count(*) FILTER (WHERE adj_close IS NULL OR isnan(adj_close)) AS n_bad
  FROM quotes GROUP BY symbol),
ok AS (SELECT symbol FROM scr WHERE n_rows = 754 AND n_dates = 754 AND n_bad = 0),
ser AS (
  SELECT q.symbol, q.date, q.adj_close AS y,
         CAST(row_number() OVER (PARTITION BY q.symbol ORDER BY q.date) AS INTEGER) AS t
  FROM quotes q JOIN ok USING (symbol)),
train AS (SELECT * FROM ser WHERE t <= 744),
test AS (SELECT * FROM ser WHERE t > 744),
ends AS (
  SELECT symbol, max(y) FILTER (WHERE t = 1) AS y1, max(y) FILTER (WHERE t = 744) AS yn FROM ser
  GROUP BY symbol),
steps AS (SELECT CAST(unnest(range(1, 11)) AS INTEGER) AS step),
drift AS (
  SELECT symbol, step, yn + step * (yn - y1) / 743 AS forecast FROM ends, steps),
ts AS (
  SELECT symbol, (t - 1) % 365 + 1 AS season, avg(t) AS mt, avg(y) AS my,
         regr_sxy(y, t) AS sxy, regr_sxx(y, t) AS sxx
  FROM train GROUP BY 1, 2),
tb AS (SELECT symbol, sum(sxy) / sum(sxx) AS b FROM ts GROUP BY symbol),
trend AS (
  SELECT ts.symbol, steps.step, CAST(744 + steps.step AS INTEGER) AS t, CAST(ts.season AS INTEGER) AS season,
         ts.my - tb.b * ts.mt + tb.b * (744 + steps.step) AS forecast
  FROM ts JOIN tb USING (symbol) JOIN steps ON ts.season = (743 + steps.step) % 365 + 1)
"""

SERIES_SCREEN_SQL = """
SELECT symbol, count(*) AS n_rows, count(DISTINCT date) AS n_dates,
       count(*) FILTER (WHERE adj_close IS NULL OR isnan(adj_close)) AS n_bad,
       count(*) = 754 AND count(DISTINCT date) = 754
         AND count(*) FILTER (WHERE adj_close IS NULL OR isnan(adj_close)) = 0 AS eligible
FROM quotes GROUP BY symbol"""

COMPLETE_SERIES_SQL = SERIES_SQL + "SELECT symbol, date, y AS adj_close FROM ser"

HOLDOUT_SPLIT_SQL = SERIES_SQL + """
SELECT symbol, t, y, CASE WHEN t <= 744 THEN 'train' ELSE 'test' END AS split FROM ser"""

INDEX_SERIES_SQL = """
WITH daily AS (
  SELECT symbol, date, max(adj_close) AS y FROM quotes
  WHERE adj_close IS NOT NULL AND NOT isnan(adj_close) GROUP BY symbol, date)
SELECT symbol, date, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) AS INTEGER) AS t,
       CAST((row_number() OVER (PARTITION BY symbol ORDER BY date) - 1) % 365 + 1 AS INTEGER) AS season, y
FROM daily"""

ARIMA_DRIFT_FORECAST_SQL = SERIES_SQL + "SELECT symbol, step, forecast FROM drift"

SES_FORECAST_FIXED_ALPHA_SQL = SERIES_SQL + """
, lv AS (
  SELECT symbol, sum(y * CASE WHEN t = 1 THEN pow(0.5, 743) ELSE 0.5 * pow(0.5, 744 - t) END) AS level
  FROM train GROUP BY symbol)
SELECT symbol, step, level AS forecast FROM lv, steps"""

TREND_SEASON_FORECAST_SQL = SERIES_SQL + "SELECT symbol, step, t, season, forecast FROM trend"

ARIMA_110_FORECAST_SQL = """
WITH RECURSIVE scr AS (
  SELECT symbol, count(*) AS n_rows, count(DISTINCT date) AS n_dates,
         count(*) FILTER (WHERE adj_close IS NULL OR isnan(adj_close)) AS n_bad
  FROM quotes GROUP BY symbol),
ok AS (SELECT symbol FROM scr WHERE n_rows = 754 AND n_dates = 754 AND n_bad = 0),
ser AS (
  SELECT q.symbol, q.adj_close AS y, row_number() OVER (PARTITION BY q.symbol ORDER BY q.date) AS t
  FROM quotes q JOIN ok USING (symbol)),
dd AS (SELECT symbol, t, y, y - lag(y) OVER (PARTITION BY symbol ORDER BY t) AS d FROM ser WHERE t <= 744),
pairs AS (SELECT symbol, t, y, d, lag(d) OVER (PARTITION BY symbol ORDER BY t) AS dp FROM dd),
fit AS (
  SELECT symbol,
         CASE WHEN min(dp) = max(dp) THEN 0.0 ELSE regr_slope(d, dp) END AS phi,
         avg(d) - (CASE WHEN min(dp) = max(dp) THEN 0.0 ELSE regr_slope(d, dp) END) * avg(dp) AS c,
         max(d) FILTER (WHERE t = 744) AS dn, max(y) FILTER (WHERE t = 744) AS yn
  FROM pairs WHERE t >= 3 GROUP BY symbol),
r(symbol, step, e, f) AS (
  SELECT symbol, 0, dn, yn FROM fit
  UNION ALL
  SELECT r.symbol, r.step + 1, fit.c + fit.phi * r.e, r.f + fit.c + fit.phi * r.e
  FROM r JOIN fit USING (symbol) WHERE r.step < 10)
SELECT r.symbol, CAST(r.step AS INTEGER) AS step, fit.phi, fit.c, r.f AS forecast
FROM r JOIN fit USING (symbol) WHERE r.step >= 1"""

FORECAST_ERROR_SCORES_SQL = SERIES_SQL + """
, fc AS (
  SELECT symbol, 'drift' AS model, step, forecast FROM drift
  UNION ALL SELECT symbol, 'trend_season', step, forecast FROM trend)
SELECT fc.symbol, fc.model, sum(abs(fc.forecast - test.y)) AS sae, sum(abs(fc.forecast - test.y)) / 10 AS mae
FROM fc JOIN test ON test.symbol = fc.symbol AND test.t = 744 + fc.step
GROUP BY fc.symbol, fc.model"""


# --- jobs ----------------------------------------------------------------------------

def series_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backtest eligibility of every series: exactly 754 readable rows and dates."""
    return SR.screen(_quotes(spark, base_dir))


def complete_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the series that qualify for the backtest."""
    return SR.complete_series(_quotes(spark, base_dir))


def index_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted rows numbered oldest first, with a season position of period 365."""
    return SR.index_series(_quotes(spark, base_dir))


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Qualifying series split into 744 training and 10 test observations."""
    return SR.holdout_split(SR.series_arrays(_quotes(spark, base_dir)), HORIZON)


def ses_forecast_fixed_alpha(spark: SparkSession, base_dir: str, alpha: float = 0.5) -> DataFrame:
    """Simple exponential smoothing with a given alpha over the holdout."""
    return FC.ses_fixed_forecast(_train_test(spark, base_dir), alpha, HORIZON)


def ses_forecast_fitted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Simple exponential smoothing with alpha fitted per series."""
    return FC.ses_fitted_forecast(_train_test(spark, base_dir), HORIZON)


def trend_season_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear trend plus one level per season position (period 365) over the holdout."""
    return FC.trend_season_forecast(_train_test(spark, base_dir), 365, HORIZON)


def arima_drift_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random walk with drift over the holdout."""
    return FC.drift_forecast(_train_test(spark, base_dir), HORIZON)


def arima_110_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """ARIMA(1,1,0) with constant, conditional least squares, over the holdout."""
    return FC.arima_110_forecast(_train_test(spark, base_dir), HORIZON)


def _stored_series(spark: SparkSession, base_dir: str, job: str, out_dir: str | None) -> DataFrame:
    """The qualifying series' train/test arrays, computed once and stored for reuse."""
    out = out_dir or job_dir(spark, job)
    return sinks.stored(_train_test(spark, base_dir), f"{out}/series")


def arima_auto_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Automatic non-seasonal ARIMA per series, ten steps past training."""
    return FC.auto_arima_forecast(_stored_series(spark, base_dir, "arima_auto_forecast", out_dir), HORIZON)


def arima_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ARIMA model chosen per qualifying series: ``symbol, p, d, q, constant, status``.

    The order search of :func:`arima_auto_forecast`, reported once per series so model
    choices can be compared between runs and between series.
    """
    fc = FC.auto_arima_forecast(_stored_series(spark, base_dir, "arima_orders", out_dir), HORIZON)
    return fc.where(F.col("step") == 1).select("symbol", "p", "d", "q", "constant", "status")


def arima_price_ranges(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten days past the end of each complete series with 95 % ranges, and the ARIMA model behind them."""
    out = out_dir or job_dir(spark, "arima_price_ranges")
    finite = F.forall("y", lambda y: F.abs(y) < float("inf"))
    series = sinks.stored(SR.series_arrays(_quotes(spark, base_dir)).where(finite).select("symbol", F.col("y").alias("train")), f"{out}/series")
    models = sinks.stored(arima.best_models(series), f"{out}/models")
    ranges = arima.forecast_ranges(models, series, HORIZON)

    def bound(side: int):
        return F.zip_with("forecast", "error", lambda value, error: value + side * 1.96 * error)

    return ranges.select("symbol", "d", "phi", "theta", "mu", "forecast", bound(-1).alias("low_95"), bound(1).alias("high_95"))


def forecast_error_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Holdout error totals per series for the drift and trend-plus-season models."""
    out = out_dir or job_dir(spark, "forecast_error_scores")
    tt = sinks.stored(_train_test(spark, base_dir), f"{out}/series")
    drift = FC.holdout_scores(FC.drift_forecast(tt, HORIZON), tt, "drift")
    trend = FC.holdout_scores(FC.trend_season_forecast(tt, 365, HORIZON), tt, "trend_season")
    return drift.unionByName(trend)


def _write_top_tables(best: DataFrame, out: str) -> None:
    """One tab-separated table with a header per model, in folders ``model=<name>``.

    The best lists hold at most ``k`` rows per model, so they are written from a single
    ordered partition in one job.
    """
    ordered = best.orderBy("model", "rank").coalesce(1)
    (ordered.write.option("sep", "\t").option("header", True).partitionBy("model")
     .csv(f"{out}/top_tables"))


def smoothing_trend_backtest(spark: SparkSession, base_dir: str, k: int = K,
                             out_dir: str | None = None) -> DataFrame:
    """The ten series that fitted smoothing and trend-plus-season each predict best.

    Writes one tab-separated top-k table per model (with header) under the job folder,
    in ``top_tables/model=<name>``.
    """
    out = out_dir or job_dir(spark, "smoothing_trend_backtest")
    tt = sinks.stored(_train_test(spark, base_dir), f"{out}/series")
    scores = FC.holdout_scores(FC.ses_fitted_forecast(tt, HORIZON).drop("alpha"), tt, "ses").unionByName(
        FC.holdout_scores(FC.trend_season_forecast(tt, 365, HORIZON), tt, "trend_season"))
    best = sinks.stored(FC.best_k(scores, k), f"{out}/best")
    _write_top_tables(best, out)
    return best


def _backtest_scores(tt: DataFrame) -> DataFrame:
    arima = FC.auto_arima_forecast(tt, HORIZON).select("symbol", "step", "forecast")
    return (FC.holdout_scores(arima, tt, "arima")
            .unionByName(FC.holdout_scores(FC.ses_fitted_forecast(tt, HORIZON).drop("alpha"), tt, "ses"))
            .unionByName(FC.holdout_scores(FC.trend_season_forecast(tt, 365, HORIZON), tt,
                                           "trend_season")))


def forecast_backtest_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every qualifying series' holdout error totals under the three backtest models
    (automatic ARIMA, fitted smoothing, trend plus season): ``symbol, model, sae, mae``."""
    out = out_dir or job_dir(spark, "forecast_backtest_scores")
    tt = sinks.stored(_train_test(spark, base_dir), f"{out}/series")
    return _backtest_scores(tt)


def forecast_backtest(spark: SparkSession, base_dir: str, k: int = K,
                      out_dir: str | None = None) -> DataFrame:
    """The forecast workload: screen, fit automatic ARIMA, fitted smoothing and
    trend-plus-season per series, score the ten holdout days, list each model's best ten.

    Writes the scores and one tab-separated top-k table per model under the job folder.
    """
    out = out_dir or job_dir(spark, "forecast_backtest")
    tt = sinks.stored(_train_test(spark, base_dir), f"{out}/series")
    scores = sinks.stored(_backtest_scores(tt), f"{out}/scores")
    best = sinks.stored(FC.best_k(scores, k), f"{out}/best")
    _write_top_tables(best, out)
    return best


# Models that compete for the next days' forecast.
NEXT_DAYS_MODELS = {"drift": FC.drift_forecast, "ses": FC.ses_fitted_forecast, "trend_season": FC.trend_season_forecast}


def next_days_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten days past the end of each complete series, by the model that fitted its last ten days best.

    Each model is scored on the held-out days; only the chosen one is fitted again, on the
    whole series. Ties go to the first model by name.
    """
    out = out_dir or job_dir(spark, "next_days_forecast")
    series = sinks.stored(SR.series_arrays(_quotes(spark, base_dir)), f"{out}/series")
    tt = SR.train_test(series, HORIZON)
    scores = [FC.holdout_scores(forecast(tt).select("symbol", "step", "forecast"), tt, model)
              for model, forecast in NEXT_DAYS_MODELS.items()]
    best = reduce(DataFrame.unionByName, scores).where("sae is not null and not isnan(sae)").groupBy("symbol").agg(
        F.min(F.struct("sae", "model")).alias("best")).select("symbol", "best.model")
    chosen = sinks.stored(series.join(best, "symbol").select("symbol", "model", F.col("y").alias("train")), f"{out}/chosen")
    return reduce(DataFrame.unionByName, [
        forecast(chosen.where(F.col("model") == model)).select("symbol", "step", F.lit(model).alias("model"), "forecast")
        for model, forecast in NEXT_DAYS_MODELS.items()])
