"""Simple exponential smoothing fitted to many series at once, called from a Pandas UDF."""

from __future__ import annotations

import numpy as np


def _ses_sse(y: np.ndarray, alphas: np.ndarray):
    """SSE of one-step forecasts and final level for each (series, alpha).

    ``y`` is (S, n); ``alphas`` is (S, K). Returns (sse, level), both (S, K).
    """
    level = np.repeat(y[:, :1], alphas.shape[1], axis=1)
    sse = np.zeros_like(level)
    for t in range(1, y.shape[1]):
        err = y[:, t:t + 1] - level
        sse += err * err
        level = level + alphas * err
    return sse, level


def fit_ses(y: np.ndarray, grid: int = 101, rounds: int = 3):
    """Fit alpha per row of ``y`` (S, n). Returns (alpha, level) arrays of length S."""
    s = y.shape[0]
    alphas = np.tile(np.linspace(0.0, 1.0, grid), (s, 1))
    width = 1.0 / (grid - 1)
    best_a = np.zeros(s)
    best_sse = np.full(s, np.inf)
    best_level = y[:, 0].copy()
    for _ in range(rounds):
        sse, level = _ses_sse(y, alphas)
        sse = np.where(np.isfinite(sse), sse, np.inf)
        idx = np.argmin(sse, axis=1)
        rows = np.arange(s)
        better = sse[rows, idx] < best_sse
        best_sse = np.where(better, sse[rows, idx], best_sse)
        best_a = np.where(better, alphas[rows, idx], best_a)
        best_level = np.where(better, level[rows, idx], best_level)
        lo = np.clip(best_a - width, 0.0, 1.0)
        hi = np.clip(best_a + width, 0.0, 1.0)
        alphas = lo[:, None] + (hi - lo)[:, None] * np.linspace(0.0, 1.0, 41)[None, :]
        width = width / 20.0
    return best_a, best_level
