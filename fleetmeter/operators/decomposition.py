"""Seasonal-trend decomposition by local regression, and ARMA models of the remainder, for many
histories at once.

Arrays are time-major: row t, column h is value t of history h. Every step is an elementwise operation
or a small linear system per history, so thousands of histories cost a few array passes, and a history's
result does not depend on which others are fitted with it. Missing values have weight 0."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Orders (autoregressive, moving-average) that compete by information criterion.
ORDERS = [(0, 0), (1, 0), (2, 0), (0, 1), (1, 1), (2, 1)]
LONG_ORDER = 8


@lru_cache(maxsize=8)
def _neighbourhoods(length: int, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every place the first of its `span` nearest places, and their tricube weights and distances."""
    span = min(span, length)
    at = np.arange(length)
    first = np.clip(at - span // 2, 0, length - span)
    distance = first[:, None] + np.arange(span) - at[:, None]
    reach = np.abs(distance).max(axis=1, keepdims=True) + 1
    return first, (1 - (np.abs(distance) / reach) ** 3) ** 3, distance


def loess(values: np.ndarray, weights: np.ndarray, span: int) -> np.ndarray:
    """Local linear regression over the `span` nearest places, weighted by distance and by `weights`."""
    first, kernel, distance = _neighbourhoods(len(values), span)
    weighted = weights * values
    s0, s1, s2, t0, t1 = (np.zeros(values.shape) for _ in range(5))
    for k in range(kernel.shape[1]):
        near, away = first + k, distance[:, k, None]
        w = kernel[:, k, None] * weights[near]
        y = kernel[:, k, None] * weighted[near]
        s0 += w
        s1 += w * away
        s2 += w * away**2
        t0 += y
        t1 += y * away
    spread = s0 * s2 - s1**2
    mean = np.divide(t0, s0, out=np.zeros(values.shape), where=s0 > 0)
    return np.divide(s2 * t0 - s1 * t1, spread, out=mean, where=spread > 1e-9 * s0 * s2)


@lru_cache(maxsize=8)
def trend_uncertainty(length: int, span: int) -> tuple[float, float]:
    """Parameters that `loess` spends per value, and the variance of its last value for values of variance 1."""
    _, kernel, distance = _neighbourhoods(length, span)
    s0, s1, s2 = ((kernel * distance**k).sum(axis=1, keepdims=True) for k in range(3))
    shares = kernel * (s2 - s1 * distance) / (s0 * s2 - s1**2)
    return float(shares[distance == 0].mean()), float((shares[-1] ** 2).sum())


def _seasonal(detrended: np.ndarray, weights: np.ndarray, slots: np.ndarray, period: int) -> np.ndarray:
    """Weighted mean of every slot (row) around their common mean; 0 for slots without values."""
    means, known = np.zeros((period, detrended.shape[1])), np.zeros((period, detrended.shape[1]))
    for slot in range(period):
        w = weights * (slots == slot)
        known[slot] = w.sum(axis=0)
        means[slot] = np.divide((w * detrended).sum(axis=0), known[slot], out=means[slot], where=known[slot] > 0)
    present = known > 0
    return (means - means.sum(axis=0) / np.maximum(present.sum(axis=0), 1)) * present


def _robustness(remainder: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Bisquare weights: 1 for small remainders, 0 beyond six times their median size."""
    size = np.abs(remainder)
    ordered = np.sort(np.where(present, size, np.inf), axis=0)
    middle = ordered[np.maximum(present.sum(axis=0) - 1, 0) // 2, np.arange(size.shape[1])]
    limit = 6 * np.where(np.isfinite(middle), middle, 0)
    return np.where(limit > 1e-9, np.clip(1 - (size / np.maximum(limit, 1e-9)) ** 2, 0, 1) ** 2, 1.0) * present


def decompose(values: np.ndarray, slots: np.ndarray, period: int, span: int, rounds: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trend, season of each slot, and remainder (0 where a value is missing).

    Trend and season are fitted in turn, `rounds` times; outliers then lose their weight and both are
    fitted once more."""
    present = np.isfinite(values)
    values = np.where(present, values, 0.0)
    trend, seasonal, weights = np.zeros(values.shape), None, present.astype(float)
    columns = np.arange(values.shape[1])
    for fitted in range(rounds + 1):
        if fitted == rounds:
            weights = _robustness(values - trend - seasonal[slots, columns], present)
        seasonal = _seasonal(values - trend, weights, slots, period)
        trend = loess(values - seasonal[slots, columns], weights, span)
    return trend, seasonal, (values - trend - seasonal[slots, columns]) * present


def _solve(regressors: list[np.ndarray], target: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Least-squares coefficients of every history, from the normal equations of all of them."""
    k, n = len(regressors), target.shape[1]
    if not k:
        return np.zeros((n, 0))
    left, right = np.empty((n, k, k)), np.empty((n, k, 1))
    for i, x in enumerate(regressors):
        weighted = x * weights
        right[:, i, 0] = (weighted * target).sum(axis=0)
        for j in range(i, k):
            left[:, i, j] = left[:, j, i] = (weighted * regressors[j]).sum(axis=0)
    # A trace of a ridge, for histories that do not vary.
    left[:, range(k), range(k)] += 1e-10 * left[:, range(k), range(k)].sum(axis=1, keepdims=True) + 1e-12
    return np.linalg.solve(left, right)[:, :, 0]


class ArmaFits:
    """The best ARMA model of every history of remainders, fitted by the method of Hannan and Rissanen.

    A long autoregression estimates the shocks; regressing on past values and past shocks then gives the
    coefficients of each order. `ar` (2 columns), `ma` (1), `following` (the next remainder, within the
    range of the past ones), `squares`, `n` and `aic` have a row per history."""

    def __init__(self, remainder: np.ndarray, present: np.ndarray, orders: list[tuple[int, int]] = ORDERS, long_order: int = LONG_ORDER):
        def lagged(x: np.ndarray, lag: int) -> np.ndarray:
            return np.vstack([np.zeros((lag, x.shape[1]), x.dtype), x[: len(x) - lag]])

        usable = present.copy()
        for lag in range(1, long_order + 1):
            usable &= lagged(present, lag)
        past = [lagged(remainder, lag) for lag in range(1, long_order + 1)]
        long = _solve(past, remainder, usable)
        shocks = (remainder - sum(x * long[:, k] for k, x in enumerate(past))) * usable
        sample = usable & lagged(usable, 1)
        self.n = sample.sum(axis=0)
        count, before = np.maximum(self.n, 1), lagged(shocks, 1)
        histories = remainder.shape[1]
        self.ar, self.ma, self.aic = np.zeros((histories, 2)), np.zeros((histories, 1)), np.full(histories, np.inf)
        self.squares, self.parameters = np.zeros(histories), np.zeros(histories, np.int64)
        for p, q in orders:
            inputs = [*past[:p], *[before][:q]]
            found = _solve(inputs, remainder, sample)
            error = (remainder - sum((x * found[:, k] for k, x in enumerate(inputs)), np.zeros(remainder.shape))) * sample
            squares = (error**2).sum(axis=0)
            aic = count * np.log(np.maximum(squares / count, 1e-12)) + 2 * (p + q)
            better = aic < self.aic
            self.ar[better], self.ma[better] = 0, 0
            self.ar[better, :p], self.ma[better, :q] = found[better, :p], found[better, p:]
            self.aic, self.squares = np.where(better, aic, self.aic), np.where(better, squares, self.squares)
            self.parameters[better] = p + q
        ahead = self.ar[:, 0] * remainder[-1] + self.ar[:, 1] * remainder[-2] + self.ma[:, 0] * shocks[-1]
        limit = np.abs(remainder).max(axis=0)
        self.following = np.clip(ahead, -limit, limit)
