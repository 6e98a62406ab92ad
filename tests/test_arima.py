"""ARIMA models with moving-average terms on simulated series (all made up)."""

from __future__ import annotations

import numpy as np
import pytest

from kestrel.operators import arima


def _simulated(seed: int, phi=(), theta=(), n: int = 744) -> np.ndarray:
    shocks, x = np.random.default_rng(seed).normal(size=n + 200), np.zeros(n + 200)
    for t in range(6, n + 200):
        x[t] = shocks[t] + sum(c * x[t - 1 - i] for i, c in enumerate(phi)) + sum(c * shocks[t - 1 - j] for j, c in enumerate(theta))
    return x[200:]


def _squares(w, phi, theta, mu):
    x, e = w - mu, []
    for t in range(len(w)):
        e.append(x[t] - sum(c * x[t - 1 - i] for i, c in enumerate(phi) if t > i) - sum(c * e[t - 1 - j] for j, c in enumerate(theta) if t > j))
    return float(np.square(e).sum()), np.array(e)


def test_known_orders_are_recovered(spark):
    known = {"arma": ((0.6,), (0.5,), 0), "ma": ((), (0.5, 0.4), 0), "ar": ((0.5, 0.3), (), 0), "differenced": ((), (-0.5,), 1)}
    series = []
    for k, (name, (phi, theta, d)) in enumerate(known.items()):
        values = _simulated(k + 20, phi, theta)
        series.append((name, [float(v) for v in (np.cumsum(values) if d else values) + 20]))
    frame = spark.createDataFrame(series, "symbol STRING, train ARRAY<DOUBLE>")
    models = arima.best_models(frame)
    rows = {r.symbol: r for r in arima.forecast_ranges(models, frame, 3).collect()}
    for name, (phi, theta, d) in known.items():
        row = rows[name]
        assert (row.d, len(row.phi), len(row.theta)) == (d, len(phi), len(theta))
        assert row.phi == pytest.approx(phi, abs=0.15) and row.theta == pytest.approx(theta, abs=0.15)
    row, values = rows["arma"], np.array(dict(series)["arma"])
    squares, e = _squares(values, row.phi, row.theta, row.mu)
    assert row.variance == pytest.approx(squares / len(values))
    one = row.mu + row.phi[0] * (values[-1] - row.mu) + row.theta[0] * e[-1]
    assert row.forecast[:2] == pytest.approx([one, row.mu + row.phi[0] * (one - row.mu)])
    assert np.square(row.error[:2]) == pytest.approx(row.variance * np.array([1, 1 + (row.phi[0] + row.theta[0]) ** 2]))
    assert rows["differenced"].error[1] ** 2 == pytest.approx(rows["differenced"].variance * (1 + (1 + rows["differenced"].theta[0]) ** 2))


def test_fit_is_a_minimum():
    w = _simulated(5, (0.5,), (0.4,), 300)
    beta, squares = arima.fit_orders(w[:, None], np.array([1]), np.array([1]), np.array([1]))
    phi, theta, mu = beta[:, 0]
    assert squares[0] == pytest.approx(_squares(w, [phi], [theta], mu)[0])
    for step in np.vstack([np.eye(3), -np.eye(3)]) * 0.01:
        assert _squares(w, [phi + step[0]], [theta + step[1]], mu + step[2])[0] > squares[0]


def test_odd_series(spark):
    rows = [("flat", [8.0] * 50), ("line", [5.0 + 2 * k for k in range(60)]), ("short", [1.0, 2.0]), ("none", []),
            ("gaps", [8.0, None, float("nan")] * 20)]
    frame = spark.createDataFrame(rows, "symbol STRING, train ARRAY<DOUBLE>")
    models = arima.best_models(frame)
    got = {r.symbol: r.forecast for r in arima.forecast_ranges(models, frame, 2).collect()}
    assert got["flat"] == [8.0, 8.0] and got["line"] == pytest.approx([125.0, 127.0]) and set(got) == {"flat", "line", "gaps"}
    assert models.where("symbol = 'gaps'").first().mu == 8.0


def test_each_model_is_fitted_once(spark, tmp_path):
    path = str(tmp_path / "levels")
    levels = [(name, 1, [float(v) for v in _simulated(k, (0.5,), n=60)]) for k, name in enumerate("ab")]
    spark.createDataFrame(levels, "symbol STRING, d INT, w ARRAY<DOUBLE>").write.parquet(path)
    chosen = arima._simplest(arima._fits(spark.read.parquet(path), 1), 1)
    plan = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython [_fit(") == 1
    assert {r.symbol for r in chosen.collect()} == {"a", "b"}


def test_only_open_series_are_fitted_with_more_terms(spark, monkeypatch):
    fits, fitted = arima._fits, {}
    known = {"noise": (), "one": (0.6,), "two": (0.5, 0.3)}
    series = [(name, [float(v) for v in _simulated(k + 20, phi, n=300)]) for k, (name, phi) in enumerate(known.items())]
    frame = spark.createDataFrame(series, "symbol STRING, train ARRAY<DOUBLE>")

    def watched(levels, terms):
        fitted[terms] = {r.symbol for r in levels.select("symbol").collect()}
        return fits(levels, terms)

    monkeypatch.setattr(arima, "_fits", watched)
    models = arima.best_models(frame, 3)
    assert fitted == {1: {"noise", "one", "two"}, 2: {"one", "two"}, 3: {"two"}}
    # The choice is that of a search through all models.
    levels = frame.select("symbol", arima._levelled(6)("train").alias("level")).select("symbol", "level.*")
    every = {r.symbol: r for r in arima._simplest(fits(levels, 3), 3).collect()}
    for row in models.collect():
        one = every.pop(row.symbol)
        assert (row.constant, row.phi, row.theta) == (one.constant, pytest.approx(one.model.phi), pytest.approx(one.model.theta))
    assert not every


def test_orders_fitted_together_and_alone_agree():
    w = np.stack([_simulated(k, (0.4,), (0.3,), 120) for k in range(8)], axis=1)
    p, q, constant = np.array([0, 1, 2, 0, 2, 1, 0, 1]), np.array([0, 2, 0, 1, 1, 0, 2, 1]), np.array([0, 1] * 4)
    beta, squares = arima.fit_orders(w, p, q, constant)
    for k in range(8):
        one, alone = arima.fit_orders(w[:, [k]], p[[k]], q[[k]], constant[[k]])
        terms = len(one) // 2
        assert squares[k] == pytest.approx(alone[0])
        assert beta[:p[k], k] == pytest.approx(one[:p[k], 0], abs=1e-6)
        assert beta[2:2 + q[k], k] == pytest.approx(one[terms:terms + q[k], 0], abs=1e-6)
        assert squares[k] == pytest.approx(_squares(w[:, k], beta[:p[k], k], beta[2:2 + q[k], k], beta[-1, k])[0])
