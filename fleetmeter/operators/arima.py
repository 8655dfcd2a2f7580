"""Seasonal-decomposition plus ARIMA-family model, refitted per GPU series on trailing history.

For each window the model is fitted on the ``history`` windows before it (for the forecast:
up to and including it) and only on those:

1. a seasonal-trend decomposition with period 12: the trend by local regression, a mean per slot as the
   season, both robust against outliers, the rest as the remainder;
2. an ARMA model of the remainder, its order chosen by information criterion;
3. forecast = last trend + season of the target slot + ARMA prediction; bounds are forecast -/+ z * the
   one-step error that the fit implies.

Distribution: Spark numbers each series' windows (a JVM window function), then splits every
series into chunks of ``chunk_rows`` windows. Each chunk also receives the ``history`` windows
before it as read-only context, so a chunk is fitted on its own, exactly, in one
``applyInPandas`` call whose input is bounded by chunk_rows + history rows, however long the
series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmeter import schema as S
from fleetmeter.operators.decomposition import LONG_ORDER, ArmaFits, decompose, trend_uncertainty
from fleetmeter.operators.seasonal import (ANOMALY_COLUMNS, FORECAST_COLUMNS, FORECAST_ELEMENT, FORECAST_MIN_TRAINING,
                                           MIN_TRAINING, PERIOD, Z_95)

HISTORY = 240
CHUNK_ROWS = 1024
TREND_SPAN = 45
#: Histories that are fitted at once.
FITTED_AT_ONCE = 512
STEP_MS = S.WINDOW_SECONDS * 1000

_OUT = T.StructType([
    T.StructField("deployment_id", T.StringType()),
    T.StructField("gpu_uuid", T.StringType()),
    T.StructField("window_start_ms", T.LongType()),
    T.StructField("a_forecast", T.DoubleType()),
    T.StructField("a_rmse", T.DoubleType()),
    T.StructField("f_forecast", T.DoubleType()),
    T.StructField("f_rmse", T.DoubleType()),
    T.StructField("f_aic", T.DoubleType()),
])


def fit_ends(y: np.ndarray, slots: np.ndarray, ends: np.ndarray, history: int = HISTORY) -> np.ndarray:
    """A model of the `history` values before each of `ends`: its forecast for each slot that the next
    value may fall into, the forecast's error, and the AIC. NaN where too few values are known."""
    padded = np.concatenate([np.full(history, np.nan), np.where(np.isfinite(y), y, np.nan)])
    padded_slots = np.concatenate([np.zeros(history, np.int64), slots])
    out = np.full((len(ends), PERIOD + 2), np.nan)
    per_value, at_end = trend_uncertainty(history, TREND_SPAN)
    for start in range(0, len(ends), FITTED_AT_ONCE):
        part = slice(start, start + FITTED_AT_ONCE)
        places = ends[part] + np.arange(history)[:, None]
        values, known = padded[places], np.isfinite(padded[places])
        trend, season, remainder = decompose(values, padded_slots[places], PERIOD, TREND_SPAN)
        fits = ArmaFits(remainder, known)
        forecast = trend[-1] + season + fits.following
        # Fitted parameters make past errors smaller than new ones; the trend's own error adds to those.
        freedom = np.maximum(fits.n * (1 - per_value) - PERIOD - fits.parameters, 1)
        error = np.sqrt(fits.squares / freedom * (1 + at_end))
        enough = (fits.n > 2) & (known.sum(axis=0) >= PERIOD + LONG_ORDER)
        out[part] = np.where(enough, np.vstack([forecast, error, fits.aic + 2 * PERIOD]), np.nan).T
    return out


_FITTED = ["a_forecast", "a_rmse", "f_forecast", "f_rmse", "f_aic"]


def _fit_chunk(pdf: pd.DataFrame, passthrough: list[str], history: int = HISTORY) -> pd.DataFrame:
    pdf = pdf.sort_values("n_before", kind="stable")
    y = pdf["avg_gpu_util"].to_numpy(dtype=float)
    slots = (pdf["window_start_ms"].to_numpy(dtype=np.int64) // STEP_MS) % PERIOD
    before = pdf["n_before"].to_numpy(dtype=np.int64)
    own = np.flatnonzero(~pdf["_halo"].to_numpy(dtype=bool))
    fitted = np.full((len(own), 5), np.nan)
    judged, foreseen = before[own] >= MIN_TRAINING, before[own] >= FORECAST_MIN_TRAINING
    # The forecast made at one window and the verdict on the next share a fit.
    ends = np.unique(np.concatenate([own[judged], own[foreseen] + 1]))
    fits = fit_ends(y, slots, ends, history)
    at = np.searchsorted(ends, own[judged])
    fitted[judged, 0:2] = np.column_stack([fits[at, slots[own[judged]]], fits[at, PERIOD]])
    at = np.searchsorted(ends, own[foreseen] + 1)
    fitted[foreseen, 2:5] = np.column_stack([fits[at, (slots[own[foreseen]] + 1) % PERIOD], fits[at, PERIOD:]])
    out = pdf.iloc[own][["deployment_id", "gpu_uuid", "window_start_ms", *passthrough]].reset_index(drop=True)
    for j, name in enumerate(_FITTED):
        out[name] = fitted[:, j]
    return out


def fit_arima(windows: DataFrame, history: int = HISTORY, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Adds the ARIMA-family anomaly and forecast fits to every window row.

    Each window row goes to its own chunk and, when it is among the last `history` rows of that
    chunk, also to the next chunk as read-only context (one pass, a generator instead of a
    union). The fitted chunk carries every input column through, so nothing is joined back."""
    key = list(S.SERIES_KEY)
    w = Window.partitionBy(*key).orderBy("window_start_ms")
    numbered = (windows.withColumn("n_before", (F.row_number().over(w) - 1).cast("long"))
                .withColumn("_next_ws", F.lead("window_start_ms").over(w))
                .withColumn("_next_y", F.lead("avg_gpu_util").over(w)))
    passthrough = [c for c in numbered.columns if c not in (*key, "window_start_ms")]
    chunk = F.floor(F.col("n_before") / chunk_rows)
    in_tail = F.pmod("n_before", F.lit(chunk_rows)) >= chunk_rows - history
    copies = F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spread = (numbered.select("*", F.explode(copies).alias("_shift"))
              .withColumn("_chunk", chunk + F.col("_shift"))
              .withColumn("_halo", F.col("_shift") == 1).drop("_shift"))
    schema = T.StructType([numbered.schema[c] for c in [*key, "window_start_ms", *passthrough]]
                          + [f for f in _OUT.fields if f.name in _FITTED])
    # A fixed number of partitions: the rows are few, but each costs a fit.
    parts = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return spread.repartition(parts, *key, "_chunk").groupBy(*key, "_chunk").applyInPandas(lambda pdf: _fit_chunk(pdf, passthrough, history), schema)


def arima_anomalies(windows: DataFrame, z: float = Z_95) -> DataFrame:
    f = fit_arima(windows)
    ok = F.col("a_forecast").isNotNull() & F.col("a_rmse").isNotNull()
    lo = F.col("a_forecast") - z * F.col("a_rmse")
    hi = F.col("a_forecast") + z * F.col("a_rmse")
    y = F.col("avg_gpu_util")
    anomaly = F.struct(F.when(ok & ~F.isnan(y), (y < lo) | (y > hi)).alias("is_anomaly"),
                       F.when(ok, F.col("a_forecast")).alias("forecast_value"),
                       F.when(ok, lo).alias("lower_bound"), F.when(ok, hi).alias("upper_bound"))
    return f.withColumn("anomaly", anomaly).select(*ANOMALY_COLUMNS)


def arima_forecast(windows: DataFrame, z: float = Z_95) -> DataFrame:
    f = fit_arima(windows)
    rmse = F.col("f_rmse")
    actual = F.when(F.col("_next_ws") == F.col("window_start_ms") + STEP_MS, F.col("_next_y"))
    element = F.struct(
        F.col("f_forecast").alias("forecast_value"),
        (F.col("f_forecast") - z * rmse).alias("lower_bound"),
        (F.col("f_forecast") + z * rmse).alias("upper_bound"),
        actual.alias("actual_value"),
        rmse.alias("rmse"),
        F.col("f_aic").alias("aic"))
    empty = F.array().cast(T.ArrayType(FORECAST_ELEMENT))
    fc = F.when(F.col("f_forecast").isNotNull(), F.array(element)).otherwise(empty)
    return f.withColumn("fc", fc).select(*FORECAST_COLUMNS)
