"""Model laws: the forecast equals the anomaly model's value for a window placed 15 s later,
the ARIMA-family fits are causal and banded, and injected dips are flagged."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fleetmeter.operators import arima, seasonal
from fleetmeter.operators.windows import WINDOW_COLUMNS

STEP = 15_000


def _series(spark, n=90, dips=(), gap_at=40, key=("d", "g")):
    """A made-up seasonal utilization series with one gap and optional dips."""
    rows, ws = [], 1_700_000_010_000 - 1_700_000_010_000 % STEP
    for i in range(n):
        ws += STEP * (3 if i == gap_at else 1)
        y = 55 + 30 * math.sin(2 * math.pi * i / 12) + (i * 7919 % 13) / 3
        if i in dips:
            y = 3.0
        rows.append((*key, ws, y, 100, 50, 10.0))
    df = spark.createDataFrame(rows, "deployment_id string, gpu_uuid string, window_start_ms long, "
                                     "avg_gpu_util double, gen_tokens_win long, prompt_tokens_win long, "
                                     "energy_joules_win double")
    return (df.withColumn("window_start", F.timestamp_millis("window_start_ms"))
              .withColumn("joules_per_1k_tokens", F.col("energy_joules_win") / F.col("gen_tokens_win") * 1000))


def test_forecast_equals_model_for_the_following_window(spark):
    w = _series(spark)
    fc = {r.window_start_ms: r.fc for r in seasonal.forecast(w).withColumn(
        "window_start_ms", F.unix_millis("window_start")).collect()}
    for t_ms in sorted(fc)[50:53] + sorted(fc)[38:41]:
        history = w.where(F.col("window_start_ms") <= t_ms)
        phantom = history.where(F.col("window_start_ms") == t_ms).withColumn(
            "window_start_ms", F.col("window_start_ms") + STEP).withColumn("avg_gpu_util", F.lit(1e9))
        scored = seasonal.detect_anomalies(history.unionByName(phantom.withColumn(
            "window_start", F.timestamp_millis("window_start_ms"))))
        (a,) = scored.where(F.unix_millis("window_start") == t_ms + STEP).select("anomaly").first()
        (e,) = fc[t_ms]
        assert math.isclose(a.forecast_value, e.forecast_value, rel_tol=1e-12)
        assert math.isclose(a.upper_bound, e.upper_bound, rel_tol=1e-12)


def test_warm_up_lengths(spark):
    w = _series(spark, n=40)
    rows = seasonal.detect_anomalies(w).orderBy("window_start").collect()
    assert all(r.anomaly.is_anomaly is None for r in rows[:30])
    fcs = seasonal.forecast(w).orderBy("window_start").collect()
    assert all(len(r.fc) == 0 for r in fcs[:36]) and all(len(r.fc) == 1 for r in fcs[36:])


def test_arima_laws_and_causality(spark):
    w = _series(spark, n=120, dips=(80, 100))
    full = {r.window_start: r.anomaly for r in arima.arima_anomalies(w).collect()}
    ordered = [full[k] for k in sorted(full)]
    assert all(a.is_anomaly is None for a in ordered[:30])
    for a in ordered[30:]:
        assert a.lower_bound <= a.forecast_value <= a.upper_bound
    assert ordered[80].is_anomaly and ordered[100].is_anomaly
    inside = [a for i, a in enumerate(ordered[30:], 30) if i not in (80, 81, 82, 100, 101, 102)]
    assert sum(not a.is_anomaly for a in inside) / len(inside) >= 0.85
    cut = sorted(full)[90]
    truncated = {r.window_start: r.anomaly for r in arima.arima_anomalies(w.where(F.col("window_start") <= cut)).collect()}
    assert all(truncated[k] == full[k] for k in truncated)


def test_arima_chunks_equal_one_pass(spark):
    w = _series(spark, n=100)
    whole = {r.window_start_ms: (r.a_forecast, r.f_forecast) for r in arima.fit_arima(w).collect()}
    chunked = {r.window_start_ms: (r.a_forecast, r.f_forecast)
               for r in arima.fit_arima(w, history=40, chunk_rows=45).collect()}
    narrow = {r.window_start_ms: (r.a_forecast, r.f_forecast) for r in arima.fit_arima(w, history=40).collect()}
    assert set(chunked) == set(whole)
    assert chunked == narrow


def test_window_columns(spark):
    assert seasonal.detect_anomalies(_series(spark, n=5)).columns[:4] == WINDOW_COLUMNS[:4]
