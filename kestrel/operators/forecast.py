"""Forecast models over many series at once, their holdout errors and the per-model best.

Input: ``symbol, train, test`` (arrays, see :func:`kestrel.operators.series.train_test`).
Every model returns ``symbol, step, forecast`` (plus model-specific columns), all steps
forecast from the end of training.

* Closed-form models run as JVM array expressions, no Python: random walk with drift,
  smoothing with a given alpha, ARIMA(1,1,0) by conditional least squares.
* Trend plus season is least squares ``y_t = a_season(t) + b t``; it has a closed form
  from per-season centred sums, computed inside each series' array without a shuffle.
* Automatic ARIMA fits many orders per series, spread over the cluster.
* Fitted smoothing needs a numerical search per series; it runs in an Arrow-batched Pandas UDF
  on the bounded training arrays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators import arima, smoothing
from kestrel.session import cut_lineage

HORIZON = 10
PERIOD = 365


def _explode_steps(df: DataFrame, keep, forecasts: Column) -> DataFrame:
    return (df.select(*keep, F.posexplode(forecasts).alias("pos", "forecast"))
            .withColumn("step", (F.col("pos") + 1).cast("int")).drop("pos"))


def drift_forecast(tt: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Random walk with drift: ``y_n + h (y_n - y_1) / (n - 1)``."""
    n = F.size("train")
    first, last = F.element_at("train", 1), F.element_at("train", n)
    drift = F.try_divide(last - first, n - 1)
    f = F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda h: last + h * drift)
    return _explode_steps(tt, ["symbol"], f).select("symbol", "step", "forecast")


def ses_level(train: Column, alpha: float) -> Column:
    """Final smoothed level: ``l_1 = y_1``, ``l_t = alpha y_t + (1 - alpha) l_(t-1)``."""
    n = F.size(train)
    return F.aggregate(F.slice(train, 2, F.greatest(n - 1, F.lit(0))), F.try_element_at(train, F.lit(1)),
                       lambda acc, y: F.lit(alpha) * y + F.lit(1.0 - alpha) * acc)


def ses_fixed_forecast(tt: DataFrame, alpha: float = 0.5, horizon: int = HORIZON) -> DataFrame:
    """Smoothing with a given alpha; every step forecasts the final level."""
    level = ses_level(F.col("train"), alpha)
    f = F.array_repeat(level, horizon)
    return _explode_steps(tt, ["symbol"], f).select("symbol", "step", "forecast")


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, v: a + v)


def arima_110_forecast(tt: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """ARIMA(1,1,0) with constant by conditional least squares on the differences.

    ``d_t = c + phi d_(t-1)`` fitted over ``t = 3..n``; if ``d_2..d_(n-1)`` are all equal,
    ``phi = 0`` and ``c`` is the mean of ``d_3..d_n``. Forecast differences follow the
    recursion from ``d_n`` and are summed onto ``y_n``.
    """
    n = F.size("train")
    # Differences d_2..d_n (none for a one-point series; sequence() would count down).
    positions = F.when(n >= 2, F.sequence(F.lit(2), n)).otherwise(F.array().cast("array<int>"))
    d = F.transform(positions,
                    lambda i: F.element_at("train", i) - F.element_at("train", i - 1))
    base = tt.select("symbol", "train", d.alias("d"), n.alias("n"))
    m = F.greatest(F.col("n") - 2, F.lit(0))
    x = F.slice("d", 1, m)
    yv = F.slice("d", 2, m)
    stats = base.select("symbol", "train", "d", x.alias("x"), yv.alias("yv"), m.alias("m"))
    stats = stats.withColumn("mx", F.try_divide(_sum(F.col("x")), F.col("m"))).withColumn(
        "my", F.try_divide(_sum(F.col("yv")), F.col("m")))
    sxx = F.aggregate("x", F.lit(0.0), lambda a, v: a + (v - F.col("mx")) * (v - F.col("mx")))
    sxy = _sum(F.zip_with("x", "yv", lambda a, b: (a - F.col("mx")) * (b - F.col("my"))))
    flat = F.array_min("x") == F.array_max("x")
    phi = F.when(flat, F.lit(0.0)).otherwise(F.try_divide(sxy, sxx))
    fit = stats.select("symbol", "train", "d", "mx", "my", phi.alias("phi"))
    fit = fit.withColumn("c", F.col("my") - F.col("phi") * F.col("mx"))
    last_y = F.element_at("train", F.size("train"))
    last_d = F.when(F.size("d") > 0, F.element_at("d", F.greatest(F.size("d"), F.lit(1))))
    init = F.struct(last_d.alias("e"), last_y.alias("f"), F.array().cast("array<double>").alias("out"))

    def step(acc, _h):
        e = F.col("c") + F.col("phi") * acc["e"]
        f = acc["f"] + e
        return F.struct(e.alias("e"), f.alias("f"), F.concat(acc["out"], F.array(f)).alias("out"))

    path = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step, lambda acc: acc["out"])
    return _explode_steps(fit, ["symbol", "phi", "c"], path).select("symbol", "step", "phi", "c", "forecast")


def trend_season_forecast(tt: DataFrame, period: int = PERIOD, horizon: int = HORIZON) -> DataFrame:
    """Least squares ``y_t = a_season(t) + b t`` over training, ``season = (t-1) mod period + 1``.

    ``b`` pools the centred sums of all seasons (``sum Sxy / sum Sxx``) and
    ``a_s = mean_y_s - b mean_t_s``. Needs more training points than ``period``; a series
    whose seasons give no spread in ``t`` gets NULL forecasts.
    """
    n, places = F.size("train"), F.sequence(F.lit(1), F.least(F.size("train"), F.lit(period)))

    def season_sums(first: Column) -> Column:
        at = F.sequence(first, F.col("n"), F.lit(period))
        values = F.transform(at, lambda t: F.element_at("train", t))
        mean_t = _sum(at.cast("array<double>")) / F.size(at)
        mean_y = _sum(values) / F.size(at)
        return F.struct(
            first.alias("season"), mean_t.alias("mt"), mean_y.alias("my"),
            F.aggregate(at, F.lit(0.0), lambda a, t: a + (t - mean_t) * (F.element_at("train", t) - mean_y)).alias("sxy"),
            F.aggregate(at, F.lit(0.0), lambda a, t: a + (t - mean_t) * (t - mean_t)).alias("sxx"))

    seasons = tt.where(n > 0).select("symbol", "train", n.alias("n")).select("symbol", "n", F.transform(places, season_sums).alias("seasons"))
    steps = seasons.select(
        "symbol", "n", "seasons", F.try_divide(_sum(F.col("seasons.sxy")), _sum(F.col("seasons.sxx"))).alias("b"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    t_new = F.col("n") + F.col("step")
    season = F.pmod(t_new - 1, F.lit(period)) + 1
    st = F.get("seasons", season - 1)
    forecast = F.when(F.col("b").isNotNull() & ~F.isnan("b"),
                      st["my"] - F.col("b") * st["mt"] + F.col("b") * t_new)
    return steps.select("symbol", F.col("step").cast("int").alias("step"), t_new.cast("int").alias("t"),
                        season.cast("int").alias("season"), forecast.alias("forecast"))


def ses_fitted_forecast(tt: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Smoothing with alpha fitted per series (global minimum of one-step squared error)."""
    fitted = tt.select("symbol", _ses_udf(F.col("train")).alias("fit"))
    f = F.array_repeat(F.col("fit.level"), horizon)
    return _explode_steps(fitted, ["symbol", F.col("fit.alpha").alias("alpha")], f).select(
        "symbol", "alpha", "step", "forecast")


def _fit_ses_batch(train: pd.Series) -> pd.DataFrame:
    alpha = np.full(len(train), np.nan)
    level = np.full(len(train), np.nan)
    lengths = train.map(len).to_numpy()
    for n in np.unique(lengths):
        idx = np.nonzero(lengths == n)[0]
        if n == 0:
            continue
        y = np.vstack([np.asarray(train.iloc[i], dtype=float) for i in idx])
        a, lv = smoothing.fit_ses(y)
        alpha[idx], level[idx] = a, lv
    return pd.DataFrame({"alpha": alpha, "level": level})


_ses_udf = F.pandas_udf(_fit_ses_batch, T.StructType([
    T.StructField("alpha", T.DoubleType()), T.StructField("level", T.DoubleType())]))


def auto_arima_forecast(tt: DataFrame, horizon: int = HORIZON, terms: int = 3) -> DataFrame:
    """ARIMA with the model chosen per series, see :func:`kestrel.operators.arima.best_models`.

    Models have up to ``terms`` past values and as many past errors.

    Returns ``symbol, step, p, d, q, constant, status, forecast``; a series too short for any
    candidate has status ``failed`` and NULL forecasts.
    """
    models = cut_lineage(arima.best_models(tt, terms))
    ahead = tt.select("symbol").join(arima.forecast_ranges(models, tt, horizon), "symbol", "left")
    path = F.coalesce("forecast", F.array_repeat(F.lit(None).cast("double"), horizon))
    status = F.when(F.col("forecast").isNull(), "failed").otherwise("ok")
    return _explode_steps(
        ahead, ["symbol", F.size("phi").alias("p"), "d", F.size("theta").alias("q"), "constant", status.alias("status")],
        path).select("symbol", "step", "p", "d", "q", "constant", "status", "forecast")


def holdout_scores(forecasts: DataFrame, tt: DataFrame, model: str | None = None) -> DataFrame:
    """``symbol, model, sae, mae``: sum of absolute errors over the test steps and its mean.

    ``forecasts`` has ``symbol, step, forecast`` (and ``model`` unless given). The test
    values are looked up by step in the series' test array (a join on symbol).
    """
    if model is not None:
        forecasts = forecasts.withColumn("model", F.lit(model))
    joined = forecasts.join(tt.select("symbol", "test"), "symbol", "inner")
    err = F.abs(F.col("forecast") - F.try_element_at("test", F.col("step")))
    return (joined.groupBy("symbol", "model")
            .agg(F.sum(err).alias("sae"), F.count(F.lit(1)).alias("n"),
                 F.count(err).alias("n_valid"))
            .select("symbol", "model",
                    F.when(F.col("n_valid") == F.col("n"), F.col("sae")).alias("sae"),
                    F.when(F.col("n_valid") == F.col("n"), F.col("sae") / F.col("n")).alias("mae")))


def best_k(scores: DataFrame, k: int = 10) -> DataFrame:
    """``model, rank, symbol, sae, mae``: the ``k`` smallest error totals per model.

    Ranked by ``(sae, symbol)`` with NULL errors last; the rank filter becomes a
    per-partition group limit before the shuffle.
    """
    w = Window.partitionBy("model").orderBy(F.col("sae").asc_nulls_last(), F.col("symbol"))
    return (scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("model", F.col("rank").cast("int").alias("rank"), "symbol", "sae", "mae"))
