"""Forecast models against NumPy brute force on generated series (all made up)."""

from __future__ import annotations

import numpy as np
import pytest

from kestrel.operators import forecast as FC
from kestrel.operators import smoothing

TT = "symbol STRING, train ARRAY<DOUBLE>, test ARRAY<DOUBLE>"


def _ses_sse(y, a):
    level, sse = y[0], 0.0
    for v in y[1:]:
        sse += (v - level) ** 2
        level = a * v + (1 - a) * level
    return sse, level


@pytest.mark.parametrize("seed", [0, 1, 2, 3])
def test_ses_fit_reaches_grid_minimum(seed):
    rng = np.random.default_rng(seed)
    y = np.cumsum(rng.normal(0, 1, 300)) + rng.normal(0, 2, 300) + 50
    alpha, level = smoothing.fit_ses(y[None, :])
    grid = np.linspace(0, 1, 2001)
    sses = [_ses_sse(y, a)[0] for a in grid]
    best = grid[int(np.argmin(sses))]
    assert _ses_sse(y, alpha[0])[0] <= min(sses) * (1 + 1e-9)
    assert level[0] == pytest.approx(_ses_sse(y, best)[1], rel=1e-3)


def test_ses_fitted_on_spark(spark):
    rng = np.random.default_rng(7)
    series = [(f"S{i}", [float(v) for v in np.cumsum(rng.normal(0, 1, 120)) + 10], [0.0]) for i in range(5)]
    rows = FC.ses_fitted_forecast(spark.createDataFrame(series, TT), 3).collect()
    for r in rows:
        y = np.array(dict((s, t) for s, t, _ in series)[r.symbol])
        assert r.forecast == pytest.approx(_ses_sse(y, r.alpha)[1], rel=1e-9)


def test_trend_season_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    period, n = 7, 40
    y = rng.normal(0, 1, n) + 0.3 * np.arange(1, n + 1) + np.tile(rng.normal(0, 3, period), 6)[:n]
    t = np.arange(1, n + 1)
    season = (t - 1) % period
    x = np.column_stack([np.eye(period)[season], t])
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    tf = np.arange(n + 1, n + 4)
    want = coef[:period][(tf - 1) % period] + coef[period] * tf
    df = spark.createDataFrame([("S", [float(v) for v in y], [0.0])], TT)
    got = [r.forecast for r in FC.trend_season_forecast(df, period, 3).orderBy("step").collect()]
    assert got == pytest.approx(list(want), rel=1e-9)


def test_arima_110_matches_least_squares(spark):
    rng = np.random.default_rng(5)
    y = np.cumsum(rng.normal(0.2, 1, 200)) + 100
    d = np.diff(y)
    x, target = d[:-1], d[1:]
    phi, c = np.polyfit(x, target, 1)
    e, f, want = d[-1], y[-1], []
    for _ in range(4):
        e = c + phi * e
        f += e
        want.append(f)
    df = spark.createDataFrame([("S", [float(v) for v in y], [0.0])], TT)
    rows = FC.arima_110_forecast(df, 4).orderBy("step").collect()
    assert rows[0].phi == pytest.approx(phi, rel=1e-9)
    assert [r.forecast for r in rows] == pytest.approx(want, rel=1e-9)


def _fit(spark, values, horizon=5):
    df = spark.createDataFrame([("S", [float(v) for v in values], [0.0])], TT)
    return FC.auto_arima_forecast(df, horizon).orderBy("step").collect()


@pytest.mark.parametrize("phi", [(0.7,), (0.5, 0.3)])
def test_auto_arima_recovers_the_order(spark, phi):
    rng = np.random.default_rng(11)
    x = np.zeros(2000)
    for t in range(2, 2000):
        x[t] = sum(c * x[t - 1 - k] for k, c in enumerate(phi)) + rng.normal()
    fit = _fit(spark, x + 20)
    assert (fit[0].p, fit[0].d, fit[0].q, fit[0].constant) == (len(phi), 0, 0, True)
    back = np.stack([x[2 - k:len(x) - k] for k in range(1, len(phi) + 1)] + [np.ones(len(x) - 2)], axis=1)
    c = np.linalg.lstsq(back, x[2:], rcond=None)[0]
    want = sum(c[k] * x[-1 - k] for k in range(len(phi))) + c[-1] + 20
    assert fit[0].forecast == pytest.approx(want, abs=0.02)


def test_auto_arima_random_walk_with_drift(spark):
    rng = np.random.default_rng(2)
    fit = _fit(spark, np.cumsum(rng.normal(0.5, 0.3, 744)) + 100)
    assert fit[0].d == 1 and fit[0].constant
    assert all(b.forecast > a.forecast for a, b in zip(fit, fit[1:]))


def test_auto_arima_exact_and_short_series(spark):
    assert [r.forecast for r in _fit(spark, [8.0] * 50, 3)] == [8.0, 8.0, 8.0]
    assert [r.forecast for r in _fit(spark, np.arange(100) * 2.0 + 5, 3)] == pytest.approx([205.0, 207.0, 209.0])
    short = _fit(spark, [1.0, 2.0], 2)
    assert [(r.status, r.forecast) for r in short] == [("failed", None)] * 2


def test_backtest_best_lists_come_from_the_scores(spark, data_root):
    from kestrel.plans import forecast as plans
    base = f"{data_root}/sf0.01"
    scores = plans.forecast_backtest_scores(spark, base).collect()
    best = plans.forecast_backtest(spark, base).collect()
    by_model = {}
    for r in scores:
        by_model.setdefault(r.model, []).append((r.sae if r.sae is not None else float("inf"), r.symbol))
    for model, rows in by_model.items():
        want = [sym for _, sym in sorted(rows)[:10]]
        got = [r.symbol for r in sorted((b for b in best if b.model == model), key=lambda b: b.rank)]
        assert got == want
    assert {r.model for r in scores} == {"arima", "ses", "trend_season"}
    assert all(r.mae is None or abs(r.mae - r.sae / 10) < 1e-12 for r in scores)


def test_trend_season_short_series_gives_null(spark):
    df = spark.createDataFrame([("S", [1.0, 2.0, 3.0], [0.0])], TT)
    rows = FC.trend_season_forecast(df, 5, 3).collect()
    assert len(rows) == 3 and all(r.forecast is None for r in rows)


def test_closed_forms_tolerate_tiny_series(spark):
    df = spark.createDataFrame([("S", [5.0], [0.0]), ("T", [1.0, 2.0], [0.0])], TT)
    drift = {(r.symbol, r.step): r.forecast for r in FC.drift_forecast(df, 1).collect()}
    assert drift[("S", 1)] is None and drift[("T", 1)] == 3.0
    assert len(FC.arima_110_forecast(df, 2).collect()) == 4
