"""ARIMA models with moving-average terms, their orders chosen per series, and forecast ranges.

Spark deals out one row per series and candidate order, so many cores share the search however few
series there are, and picks the best candidate of each series. A task fits all of its rows at
once: array steps over time do the same work for every row.

A model reads ``x = w - mu`` and ``e_t = x_t - sum phi_i x_(t-i) - sum theta_j e_(t-j)``, with zeros
before the start, where ``w`` is the series after ``d`` differences. Coefficients minimise the sum
of squared ``e``. A long autoregression gives first errors, a regression on past values and errors
gives first coefficients, and damped Newton steps do the rest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import cut_lineage

TERMS = 5             # most past values, and most past errors, that a model looks back on
LEAST_ROOT = 1.01     # how far from 1 the roots of both polynomials stay
NEARLY_BEST = 1.5     # a simpler model is taken if its AICc is at most this much worse
STEPS = 60
ROW_VALUES = 1_500_000    # values of series that a task fits at once
CACHED_VALUES = 60_000    # values that a step works on while they are in the processor's cache
MODEL = "aicc double, phi array<double>, theta array<double>, mu double, variance double"


def best_models(series: DataFrame, terms: int = TERMS, lag: int = 6) -> DataFrame:
    """``symbol, d, w, constant, phi, theta, mu, variance``: the model chosen for each of ``series (symbol, train)``.

    ``d`` is the first of 0, 1 and 2 differences after which the series is level by the KPSS test at
    5 %, which looks at ``lag`` autocovariances. Models have up to ``terms`` coefficients of each kind, with
    and without ``mu`` (without, if ``d`` is 2), and are compared by AICc. The simplest one is taken
    that no model with up to one coefficient of each kind more or fewer beats by ``NEARLY_BEST``.
    A series too short for any candidate gets no row; values that aren't finite are left out.
    """
    levels = series.select("symbol", _levelled(lag)("train").alias("level")).select("symbol", "level.d", "level.w")
    # Most series need few coefficients, so only those still open go on to models with more.
    few, left, chosen = min(3, terms), levels, []
    for fitted in range(1, few):
        chosen.append(cut_lineage(_simplest(_fits(left, fitted), fitted - 1, fitted)))
        left = left.join(chosen[-1], "symbol", "left_anti")
    chosen.append(cut_lineage(_simplest(_fits(left, few), few if few == terms else few - 1)))
    if few < terms:
        chosen.append(_simplest(_fits(left.join(chosen[-1], "symbol", "left_anti"), terms), terms))
    chosen = reduce(DataFrame.unionByName, chosen)
    return levels.join(chosen, "symbol").select(
        "symbol", "d", "w", "constant", "model.phi", "model.theta", "model.mu", "model.variance")


def _fits(levels: DataFrame, terms: int) -> DataFrame:
    """``symbol, p, q, constant, model`` for every order that a series is long enough for."""
    each = F.sequence(F.lit(0), F.lit(terms))
    orders = levels.select("*", F.explode(each).alias("p")).select("*", F.explode(each).alias("q")).select(
        "*", F.explode(F.when(F.col("d") == 2, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))).alias("constant"))
    orders = orders.where(F.size("w") - 2 > F.greatest(3 * (F.col("p") + F.col("q")), F.lit(2)) + F.col("constant"))
    # Few rows, each of much work: spread over all cores whatever their size.
    cores = levels.sparkSession.sparkContext.defaultParallelism
    return orders.repartition(cores, "symbol", "p", "q", "constant").select(
        "symbol", "p", "q", "constant", F.pandas_udf(_fit, MODEL)("w", "p", "q", "constant").alias("model"))


def _simplest(fits: DataFrame, most: int, fitted: int | None = None) -> DataFrame:
    """``symbol, constant, model``: the smallest model with up to ``most`` coefficients of a kind that no similar one beats.

    With ``fitted``, the number of coefficients of a kind that ``fits`` go up to, a series only gets a
    row if models with more coefficients can't change the choice.
    """
    size = F.col("p") + F.col("q") + F.col("constant")
    one = F.struct(size.alias("size"), "model.aicc", "p", "q", "constant", "model")
    # Not a filter on the rows: Spark would run it before it deals them out, and so fit every model twice.
    models = fits.groupBy("symbol").agg(F.collect_list(F.when(~F.isnan("model.aicc"), one)).alias("models"))

    def unbeaten(one: Column) -> Column:
        similar = F.filter("models", lambda other: (F.abs(other["p"] - one["p"]) <= 1) & (F.abs(other["q"] - one["q"]) <= 1))
        best = F.array_min(F.transform(similar, lambda other: other["aicc"]))
        return (one["p"] <= among) & (one["q"] <= among) & (one["aicc"] <= best + NEARLY_BEST)

    among = most if fitted is None else fitted
    chosen = models.select("symbol", F.array_min(F.filter("models", unbeaten)).alias("one")).where("one is not null")
    if fitted is not None:
        # Every model of up to this size was fitted, and so was all that may beat the chosen one.
        chosen = chosen.where((F.col("one.size") <= fitted) & (F.greatest("one.p", "one.q") <= most))
    return chosen.select("symbol", (F.col("one.constant") == 1).alias("constant"), "one.model")


def forecast_ranges(models: DataFrame, series: DataFrame, horizon: int = 10) -> DataFrame:
    """Add to ``models`` the arrays ``forecast`` and ``error``: values past the end of ``series (symbol, train)``
    and their standard errors."""
    last = [F.element_at("train", -1), F.element_at("train", -1) - F.try_element_at("train", F.lit(-2))]
    ahead = _ahead(horizon)("w", "phi", "theta", "mu", "variance", "d", last[0], F.coalesce(last[1], F.lit(0.0)))
    return models.join(series.select("symbol", "train"), "symbol").withColumn("ahead", ahead).select(
        *models.columns, "ahead.forecast", "ahead.error")


def _levelled(lag: int):
    """A function of series: how often each is differenced until it is level, and its finite values after that."""

    @F.pandas_udf("d int, w array<double>")
    def levelled(series: pd.Series) -> pd.DataFrame:
        rows = []
        for values in series:
            w, d = np.asarray([] if values is None else values, float), 0
            w = w[np.isfinite(w)]
            while d < 2 and not _is_level(w, lag):
                w, d = np.diff(w), d + 1
            rows.append((d, w))
        return pd.DataFrame(rows, columns=["d", "w"])

    return levelled


def _is_level(values: np.ndarray, lag: int) -> bool:
    """Whether a series is constant or keeps to one level: its KPSS statistic is below 0.463."""
    if not len(values) or values.min() == values.max():
        return len(values) > 0
    e = values - np.mean(values)
    spread = e @ e + 2 * sum((1 - k / (lag + 1)) * (e[k:] @ e[:-k]) for k in range(1, min(lag, len(e) - 1) + 1))
    return bool(spread > 0 and (np.cumsum(e) ** 2).sum() / len(e) / spread < 0.463)


def _recursion(theta: np.ndarray, series: np.ndarray) -> np.ndarray:
    """Solve ``out_t = series_t - sum theta_j out_(t-j)``. Axes: time, series, row; ``theta`` is terms by row."""
    out = np.array(series, float, order="C")
    # Rows past the last one that has a term are left alone: quick where rows with more terms come first.
    ends = [np.flatnonzero(one).max(initial=-1) + 1 for one in theta]
    terms = [(lag, theta[lag - 1, :end], list(out[:, :, :end])) for lag, end in enumerate(ends, 1) if end]
    for t in range(1, len(out)):
        for lag, one, rows in terms:
            if lag <= t:
                now = rows[t]
                now -= one * rows[t - lag]
    return out


def _less_past(phi: np.ndarray, series: np.ndarray) -> np.ndarray:
    """``series_t - sum phi_i series_(t-i)``, with zeros before the start. Axes: time, row."""
    out, steps = series.copy(), 1 + CACHED_VALUES // max(series.shape[1], 1)
    terms = [(lag, one) for lag, one in enumerate(phi, 1) if one.any()]
    for start in range(0, len(out), steps):
        for lag, one in terms:
            first = max(start, lag)
            now = out[first:start + steps]
            now -= one * series[first - lag:first - lag + len(now)]
    return out


def _errors(w: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Errors of each row's model, and the series that their derivatives by ``phi`` are the past values of."""
    terms = len(beta) // 2
    by_x = _recursion(beta[terms:-1], (w - beta[-1])[:, None])[:, 0]
    return _less_past(beta[:terms], by_x), by_x


def _slope_products(e: np.ndarray, by_x: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`_products` of the derivatives of ``-e`` by ``phi``, ``theta`` and ``mu`` with ``e``."""
    terms = len(beta) // 2
    by_e, by_one = np.moveaxis(_recursion(beta[terms:-1], np.stack([e, np.ones_like(e)], axis=1)), 1, 0)
    past = range(1, terms + 1)
    return _products([(by_x, past), (by_e, past), (_less_past(beta[:terms], by_one), [0])], e)


def _products(factors: list[tuple[np.ndarray, Sequence[int]]], target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over time of factor times factor, and of factor times ``target``, for each row.

    Factors are given as series and how many steps back each is read, with zeros before the start.
    """
    length, rows = target.shape
    size = sum(len(lags) for _, lags in factors) + 1
    sums = np.empty((rows, size, size))
    most = 1 + CACHED_VALUES // (size * max(length, 1))
    read = np.zeros((most, size, length))
    for start in range(0, rows, most):
        some, place = read[:rows - start], 0
        for series, lags in [*factors, (target, [0])]:
            values = np.ascontiguousarray(series[:, start:start + most].T)
            for lag in lags:
                some[:, place, lag:] = values[:, :max(length - lag, 0)]
                place += 1
        sums[start:start + most] = some @ some.transpose(0, 2, 1)
    return sums[:, :-1, :-1], sums[:, :-1, -1]


def _solve(square: np.ndarray, right: np.ndarray, free: np.ndarray, damping: np.ndarray | float = 1e-9) -> np.ndarray:
    """Least squares for each row from its :func:`_products`, over its ``free`` coefficients only."""
    free = free.T
    square, at = square * (free[:, :, None] & free[:, None]), np.arange(square.shape[1])
    square[:, at, at] += np.where(free, np.reshape(damping, (-1, 1)) * (square[:, at, at] + 1e-9), 1)
    return (np.linalg.solve(square, (right * free)[:, :, None])[:, :, 0] * free).T


def _stable(coefficients: np.ndarray) -> np.ndarray:
    """Whether ``1 - c_1 z - c_2 z^2 - ...`` has all its roots at ``LEAST_ROOT`` or further out, for each row."""
    c = coefficients * LEAST_ROOT ** np.arange(1, len(coefficients) + 1)[:, None]
    good = np.ones(c.shape[1], bool)
    for k in range(len(c) - 1, -1, -1):
        good &= np.abs(c[k]) < 1
        last = np.where(good, c[k], 0)
        c = (c[:k] + last * c[:k][::-1]) / (1 - last**2)
    return good


def fit_orders(w: np.ndarray, p: np.ndarray, q: np.ndarray, constant: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients (``phi``, ``theta`` and ``mu`` below one another) and sum of squared errors for each column of ``w``."""
    terms = max(int(p.max(initial=0)), int(q.max(initial=0)), 1)
    order = np.argsort(-q, kind="stable")
    w, p, q, constant = w.take(order, axis=1), p[order], q[order], constant[order]
    scale = np.where(w.std(axis=0) > 0, w.std(axis=0), np.maximum(np.abs(w).max(axis=0), 1e-300))
    w, place = w / scale, np.arange(terms)[:, None]
    free = np.concatenate([place < p, place < q, constant[None] > 0])
    mean = np.where(constant > 0, w.mean(axis=0), 0)
    x = w - mean
    long = min(20, len(w) // 4)
    shocks = _less_past(_solve(*_products([(x, range(1, long + 1))], x), np.ones((long, len(p)), bool)), x) if long else x
    past = range(1, terms + 1)
    first = _solve(*_products([(x, past), (shocks, past), (np.zeros_like(x), [0])], x), free)
    zeros = np.zeros_like(first)
    first[-1] = zeros[-1] = mean
    sound = _stable(first[:terms]) & _stable(-first[terms:-1])
    # Two starts for each row, side by side: the regression's coefficients, and none.
    beta = np.stack([np.where(sound, first, zeros), zeros], axis=2).reshape(len(first), -1)
    row, free = np.repeat(np.arange(len(p)), 2), np.repeat(free, 2, axis=1)
    e, by_x = _errors(w.take(row, axis=1), beta)
    square, right = _slope_products(e, by_x, beta)
    squares, damping, moving = (e**2).sum(axis=0), np.full(len(row), 1e-3), np.ones(len(row), bool)
    for _ in range(STEPS):
        at = np.flatnonzero(moving)
        if not len(at):
            break
        new = beta[:, at] + _solve(square[at], right[at], free[:, at], damping[at])
        allowed = np.flatnonzero(_stable(new[:terms]) & _stable(-new[terms:-1]))
        tried, new = at[allowed], new[:, allowed]
        e, by_x = _errors(w.take(row[tried], axis=1), new)
        sums = (e**2).sum(axis=0)
        better = sums < squares[tried]
        settled = better & (squares[tried] - sums < 1e-8 * squares[tried])
        up, on = tried[better], better & ~settled
        worse = np.setdiff1d(at, up, assume_unique=True)
        moving[tried[settled]] = False
        moving[worse[damping[worse] > 1e5]] = False
        damping[up] *= 0.2
        damping[worse] *= 8
        beta[:, up], squares[up] = new[:, better], sums[better]
        # Only models that go on from here need their derivatives.
        square[tried[on]], right[tried[on]] = _slope_products(e.compress(on, axis=1), by_x.compress(on, axis=1), new[:, on])
    best = np.arange(0, len(row), 2) + (squares[1::2] < squares[::2])
    back = np.argsort(order)
    beta, squares = beta[:, best], squares[best] * scale**2
    beta[-1] *= scale
    return beta[:, back], squares[back]


def _alike(series: pd.Series) -> Iterator[np.ndarray]:
    """Places of arrays that have the same length, so many at a time as fit in memory easily."""
    lengths = series.map(len).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield from np.array_split(rows, -(-len(rows) * max(int(length), 1) // ROW_VALUES))


def _fit(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for series, p, q, constant in batches:
        out = [None] * len(series)
        for at in _alike(series):
            orders = [column.to_numpy(np.int64)[at] for column in (p, q, constant)]
            w = np.stack([series.iloc[k] for k in at], axis=1).astype(float)
            beta, squares = fit_orders(w, *orders)
            terms, k, length = len(beta) // 2, sum(orders) + 1, len(w)
            aicc = length * np.log(np.maximum(squares / length, 1e-300)) + 2 * k * length / (length - k - 1)
            for i, row in enumerate(at):
                out[row] = (aicc[i], beta[:orders[0][i], i], beta[terms:terms + orders[1][i], i], beta[-1, i], squares[i] / length)
        yield pd.DataFrame(out, columns=["aicc", "phi", "theta", "mu", "variance"])


def _ahead(horizon: int):
    """A function of model columns: the forecast from the end of the series and its standard errors."""

    @F.pandas_udf("forecast array<double>, error array<double>")
    def ahead(w: pd.Series, phi: pd.Series, theta: pd.Series, mu: pd.Series, variance: pd.Series,
              d: pd.Series, last: pd.Series, last_step: pd.Series) -> pd.DataFrame:
        terms = max(max(map(len, kind), default=0) for kind in (phi, theta)) or 1
        beta = np.zeros((2 * terms + 1, len(w)))
        for k, (ar, ma, level) in enumerate(zip(phi, theta, mu)):
            beta[:len(ar), k], beta[terms:terms + len(ma), k], beta[-1, k] = ar, ma, level
        errors = [None] * len(w)
        for at in _alike(w):
            for k, e in zip(at, _errors(np.stack([w.iloc[k] for k in at], axis=1).astype(float), beta[:, at])[0].T):
                errors[k] = e
        rows = []
        for values, e, ar, ma, level, spread, differences, *ends in zip(w, errors, phi, theta, mu, variance, d, last, last_step):
            terms, e = max(len(ar), len(ma), 1), np.concatenate([e, np.zeros(horizon)])
            x, weights = np.concatenate([values - level, np.zeros(horizon)]), np.zeros(horizon + terms)
            weights[terms] = 1      # what one error adds to each later value
            for t in range(len(values), len(x)):
                x[t] = sum(c * x[t - 1 - i] for i, c in enumerate(ar)) + sum(c * e[t - 1 - j] for j, c in enumerate(ma))
            for h in range(1, horizon):
                weights[terms + h] = sum(c * weights[terms + h - 1 - i] for i, c in enumerate(ar)) + (ma[h - 1] if h <= len(ma) else 0)
            path, weights = x[len(values):] + level, weights[terms:]
            for end in ends[:differences][::-1]:
                path, weights = end + np.cumsum(path), np.cumsum(weights)
            rows.append((path, np.sqrt(spread * np.cumsum(weights**2))))
        return pd.DataFrame(rows, columns=["forecast", "error"])

    return ahead
