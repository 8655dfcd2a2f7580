"""Decomposition and ARMA fits on made-up series whose parts are known, and against plain fits one by one."""

from __future__ import annotations

import numpy as np
import pytest

from fleetmeter.operators import arima
from fleetmeter.operators.decomposition import LONG_ORDER, ORDERS, ArmaFits, decompose, loess

PERIOD, SPAN, HISTORIES = 12, 45, 40


@pytest.fixture(scope="module")
def made_up():
    rng = np.random.default_rng(3)
    at = np.arange(240)
    trend, season = 50 + 12 * np.sin(at / 70), 8 * np.sin(2 * np.pi * np.arange(PERIOD) / PERIOD)
    values = trend[:, None] + season[at % PERIOD][:, None] + rng.normal(size=(240, HISTORIES))
    values[rng.random(values.shape) < 0.06] = 2.0  # dips
    values[rng.random(values.shape) < 0.02] = np.nan
    return values, np.broadcast_to((at % PERIOD)[:, None], values.shape), trend, season


def test_outliers_do_not_move_trend_and_season(made_up):
    values, slots, trend, season = made_up
    found_trend, found_season, remainder = decompose(values, slots, PERIOD, SPAN)
    trailing = np.array([np.nanmean(values[t - PERIOD : t], axis=0) for t in range(PERIOD, 240)])
    errors = np.abs(found_trend - trend[:, None]).mean(), np.abs(trailing - trend[PERIOD:, None]).mean()
    assert errors[0] < 0.6 and errors[0] < errors[1] / 4
    assert np.abs(found_season - season[:, None]).mean() < 0.4
    assert (remainder[np.isnan(values)] == 0).all()


def test_local_regression_matches_single_fits(made_up):
    values = np.nan_to_num(made_up[0])
    weights = np.random.default_rng(5).random(values.shape)
    found = loess(values, weights, 21)
    for at in (0, 5, 120, 236, 239):
        first = min(max(at - 10, 0), 219)
        x = np.arange(first, first + 21) - at
        kernel = (1 - (abs(x) / (abs(x).max() + 1)) ** 3) ** 3
        for h in range(3):
            root = np.sqrt(kernel * weights[first : first + 21, h])
            line = np.linalg.lstsq(np.column_stack([root, root * x]), root * values[first : first + 21, h], rcond=None)[0]
            assert found[at, h] == pytest.approx(line[0], abs=1e-8)


@pytest.mark.parametrize("ar,ma", [((0.6, 0.0), 0.0), ((0.5, -0.3), 0.4), ((0.0, 0.0), 0.6)])
def test_known_coefficients_are_recovered(ar, ma):
    shocks = np.random.default_rng(7).normal(size=(4000, 50))
    x = np.zeros(shocks.shape)
    for t in range(2, len(x)):
        x[t] = ar[0] * x[t - 1] + ar[1] * x[t - 2] + shocks[t] + ma * shocks[t - 1]
    order = (sum(c != 0 for c in ar), int(ma != 0))
    fits = ArmaFits(x, np.ones(x.shape, bool), orders=[order])
    assert np.abs(fits.ar - ar).mean() < 0.05 and np.abs(fits.ma - ma).mean() < 0.05
    free = ArmaFits(x, np.ones(x.shape, bool))
    assert (free.parameters >= sum(order)).mean() > 0.9  # no smaller order wins


def test_fits_of_many_histories_equal_fits_one_by_one(made_up):
    values, slots, _, _ = made_up
    known = np.isfinite(values)
    remainder = decompose(values, slots, PERIOD, SPAN)[2]
    fits = ArmaFits(remainder, known)
    for h in range(HISTORIES):
        r, ok = remainder[:, h], known[:, h]
        full = np.array([t >= LONG_ORDER and ok[t - LONG_ORDER : t + 1].all() for t in range(240)])
        rows = np.flatnonzero(full)
        past = lambda t: [r[t - k] for k in range(1, LONG_ORDER + 1)]
        long = np.linalg.lstsq(np.array([past(t) for t in rows]), r[rows], rcond=None)[0]
        shocks = np.zeros(240)
        shocks[rows] = r[rows] - np.array([past(t) for t in rows]) @ long
        rows = np.array([t for t in rows if full[t - 1]])
        best = (np.inf, 0.0)
        for p, q in ORDERS:
            inputs = lambda t: [*past(t)[:p], *[shocks[t - 1]][:q]]
            x = np.array([inputs(t) for t in rows]).reshape(len(rows), p + q)
            found = np.linalg.lstsq(x, r[rows], rcond=None)[0] if p + q else np.zeros(0)
            aic = len(rows) * np.log(((r[rows] - x @ found) ** 2).mean()) + 2 * (p + q)
            ahead = np.dot([r[239], r[238]][:p], found[:p]) + np.dot([shocks[239]][:q], found[p:])
            best = min(best, (aic, ahead))
        assert fits.aic[h] == pytest.approx(best[0], abs=1e-6)
        assert fits.following[h] == pytest.approx(np.clip(best[1], -abs(r).max(), abs(r).max()), abs=1e-7)


def test_forecasts_of_ordinary_windows_fall_inside_the_band():
    rng = np.random.default_rng(9)
    at = np.arange(1500)
    noise = np.zeros(1500)
    for t in range(1, 1500):
        noise[t] = 0.5 * noise[t - 1] + rng.normal()
    y = 50 + 10 * np.sin(at / 90) + 6 * np.sin(2 * np.pi * at / PERIOD) + 2 * noise
    ends = np.arange(240, 1500)
    fits = arima.fit_ends(y, at % PERIOD, ends)
    forecast, error, aic = fits[range(len(ends)), ends % PERIOD], fits[:, PERIOD], fits[:, PERIOD + 1]
    inside = np.abs(y[ends] - forecast) <= 1.96 * error
    assert 0.92 <= inside.mean() <= 0.98 and np.isfinite(aic).all()
    assert np.sqrt(np.mean((y[ends] - forecast) ** 2)) < 2.5  # the shocks alone have 2


def test_constant_and_unknown_histories():
    y, slots = np.full(300, 40.0), np.arange(300) % PERIOD
    assert arima.fit_ends(y, slots, np.array([300]))[0, :-1] == pytest.approx([40.0] * PERIOD + [0.0], abs=1e-3)
    assert np.isnan(arima.fit_ends(np.full(300, np.nan), slots, np.array([300]))).all()
