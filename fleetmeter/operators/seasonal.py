"""Causal seasonal model on window utilization, written wholly as window functions.

Per series, in window order, for value y:

* trend: mean y of the ``period`` preceding windows (NULL with fewer);
* seasonal: mean of (y - trend) over the last ``seasonal_depth`` preceding windows in the same
  slot (slot = window number mod ``period``) whose trend exists, 0 if none;
* residual r = y - trend - seasonal;
* phi: lag-1 autocorrelation of r over consecutive pairs inside the ``history`` preceding
  windows, clamped to +-0.99, 0 when undefined;
* forecast = trend + seasonal + phi * previous r; rmse over the ``history`` preceding errors;
* bounds forecast -/+ z * rmse, and an anomaly verdict once ``min_training`` windows precede.

Distribution: one hash shuffle on the series key. Every later window specification partitions
on the series key plus at most the slot, which the existing hash partitioning already
satisfies, so the further steps only re-sort inside tasks. A series has at most one window per
15 s (5,760 a day) however many raw rows it had, so a partition stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmeter import schema as S
from fleetmeter.functions.columns import clamp, ratio

Z_95 = 1.959964
PERIOD = 12
SEASONAL_DEPTH = 20
HISTORY = 240
MIN_TRAINING = 30
FORECAST_MIN_TRAINING = 36

ANOMALY_TYPE = T.StructType([
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("forecast_value", T.DoubleType()),
    T.StructField("lower_bound", T.DoubleType()),
    T.StructField("upper_bound", T.DoubleType()),
])
FORECAST_ELEMENT = T.StructType([
    T.StructField("forecast_value", T.DoubleType()),
    T.StructField("lower_bound", T.DoubleType()),
    T.StructField("upper_bound", T.DoubleType()),
    T.StructField("actual_value", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("aic", T.DoubleType()),
])


def fit_seasonal(windows: DataFrame, key: Sequence[str] = S.SERIES_KEY, value: str = "avg_gpu_util",
                 order: str = "window_start_ms", step_ms: int = S.WINDOW_SECONDS * 1000,
                 period: int = PERIOD, seasonal_depth: int = SEASONAL_DEPTH, history: int = HISTORY,
                 seasonal: bool = True) -> DataFrame:
    """Adds the model columns to every window row.

    Added: n_before (windows preceding in the series), slot, trend, seasonal, residual, phi,
    forecast, rmse, n_errors, and the one-step-ahead values for a window placed directly after
    this one (next_trend, next_seasonal, next_phi, next_forecast, next_rmse, next_n_errors,
    next_actual) and next_seasonal_by_slot, the seasonal terms of the slots 0 to period - 1 that a
    window after this one would have."""
    key = list(key)
    y = F.col(value)
    w = Window.partitionBy(*key).orderBy(order)

    def frame(lo: int, hi: int):
        return w.rowsBetween(lo, hi)

    df = windows.withColumn("slot", F.pmod(F.floor(F.col(order) / step_ms), F.lit(period)).cast("int"))
    # Step 1: trend of this window and of the window that would follow it.
    df = (df.withColumn("n_before", (F.row_number().over(w) - 1).cast("long"))
            .withColumn("trend", F.when(F.count(F.lit(1)).over(frame(-period, -1)) == period,
                                        F.avg(y).over(frame(-period, -1))))
            .withColumn("next_trend", F.when(F.count(F.lit(1)).over(frame(-(period - 1), 0)) == period,
                                             F.avg(y).over(frame(-(period - 1), 0))))
            .withColumn("_d", y - F.col("trend"))
            .withColumn("_next_ws", F.lead(order).over(w))
            .withColumn("_next_y", F.lead(value).over(w)))
    if seasonal:
        # Step 2: per slot, the mean detrended value of its last `seasonal_depth` windows up to
        # and including each row (NULL trends are a prefix of each slot, so avg skips only them).
        ws = Window.partitionBy(*key, "slot").orderBy(order)
        df = df.withColumn("_seas_incl", F.avg("_d").over(ws.rowsBetween(-(seasonal_depth - 1), 0)))
        # Step 3: back in series order, carry each slot's latest value forward. A window's own
        # seasonal term is its slot's value before it; the following window's is the next slot's.
        before = frame(Window.unboundedPreceding, -1)
        carried = F.array(*[
            F.last(F.when(F.col("slot") == k, F.col("_seas_incl")), ignorenulls=True).over(before)
            for k in range(period)])
        df = df.withColumn("_seas_by_slot", carried)
        seas = F.coalesce(F.element_at("_seas_by_slot", F.col("slot") + 1), F.lit(0.0))
        next_seas = F.coalesce(
            F.element_at("_seas_by_slot", F.pmod(F.col("slot") + 1, F.lit(period)) + 1), F.lit(0.0))
        after = F.transform("_seas_by_slot", lambda x, k: F.coalesce(
            F.when(k == F.col("slot"), F.col("_seas_incl")).otherwise(x), F.lit(0.0)))
        df = (df.withColumn("seasonal", seas).withColumn("next_seasonal", next_seas)
              .withColumn("next_seasonal_by_slot", after))
    else:
        df = df.withColumn("seasonal", F.lit(0.0)).withColumn("next_seasonal", F.lit(0.0)).withColumn(
            "next_seasonal_by_slot", F.array_repeat(F.lit(0.0), period))

    # Step 4: residual and its lag-1 autocorrelation over pairs inside the history.
    r = F.col("residual")
    df = (df.withColumn("residual", y - F.col("trend") - F.col("seasonal"))
            .withColumn("_lag_r", F.lag("residual").over(w))
            .withColumn("_p", r * F.col("_lag_r"))
            .withColumn("_q", F.when(r.isNotNull() & F.col("_lag_r").isNotNull(),
                                     F.col("_lag_r") * F.col("_lag_r"))))

    def phi(lo: int, hi: int) -> Column:
        est = ratio(F.sum("_p").over(frame(lo, hi)), F.sum("_q").over(frame(lo, hi)))
        return clamp(F.coalesce(est, F.lit(0.0)), -0.99, 0.99)

    df = (df.withColumn("phi", phi(-(history - 1), -1))
            .withColumn("next_phi", phi(-(history - 2), 0))
            .withColumn("forecast", F.col("trend") + F.col("seasonal")
                        + F.col("phi") * F.coalesce(F.col("_lag_r"), F.lit(0.0)))
            .withColumn("next_forecast", F.col("next_trend") + F.col("next_seasonal")
                        + F.col("next_phi") * F.coalesce(r, F.lit(0.0)))
            .withColumn("_e2", F.pow(y - F.col("forecast"), 2)))
    # Step 5: root mean square of the one-step errors inside the history.
    df = (df.withColumn("rmse", F.sqrt(F.avg("_e2").over(frame(-history, -1))))
            .withColumn("n_errors", F.count("_e2").over(frame(-history, -1)))
            .withColumn("next_rmse", F.sqrt(F.avg("_e2").over(frame(-(history - 1), 0))))
            .withColumn("next_n_errors", F.count("_e2").over(frame(-(history - 1), 0)))
            .withColumn("next_actual", F.when(F.col("_next_ws") == F.col(order) + step_ms, F.col("_next_y"))))
    return df.drop("_d", "_seas_incl", "_seas_by_slot", "_lag_r", "_p", "_q", "_e2", "_next_ws", "_next_y")


def anomaly_struct(value: str = "avg_gpu_util", min_training: int = MIN_TRAINING, z: float = Z_95) -> Column:
    """The anomaly verdict struct; all fields NULL during warm-up or without a fit."""
    y = F.col(value)
    ok = (F.col("n_before") >= min_training) & F.col("forecast").isNotNull() & F.col("rmse").isNotNull()
    lower = F.col("forecast") - z * F.col("rmse")
    upper = F.col("forecast") + z * F.col("rmse")
    return F.struct(
        F.when(ok, (y < lower) | (y > upper)).alias("is_anomaly"),
        F.when(ok, F.col("forecast")).alias("forecast_value"),
        F.when(ok, lower).alias("lower_bound"),
        F.when(ok, upper).alias("upper_bound"),
    )


def forecast_array(min_training: int = FORECAST_MIN_TRAINING, z: float = Z_95) -> Column:
    """One-element forecast array for the window 15 s later; empty during warm-up."""
    rmse = F.col("next_rmse")
    mse = rmse * rmse
    aic = F.when(rmse > 0, F.col("next_n_errors") * F.log(mse) + 4.0)
    element = F.struct(
        F.col("next_forecast").alias("forecast_value"),
        (F.col("next_forecast") - z * rmse).alias("lower_bound"),
        (F.col("next_forecast") + z * rmse).alias("upper_bound"),
        F.col("next_actual").alias("actual_value"),
        rmse.alias("rmse"),
        aic.alias("aic"),
    )
    empty = F.array().cast(T.ArrayType(FORECAST_ELEMENT))
    return F.when(F.col("n_before") >= min_training, F.array(element)).otherwise(empty)


ANOMALY_COLUMNS = ["deployment_id", "gpu_uuid", "window_start", "avg_gpu_util", "gen_tokens_win",
                   "prompt_tokens_win", "joules_per_1k_tokens", "anomaly"]
FORECAST_COLUMNS = ["deployment_id", "gpu_uuid", "window_start", "avg_gpu_util", "fc"]


def detect_anomalies(windows: DataFrame, min_training: int = MIN_TRAINING, seasonal: bool = True,
                     m: int = PERIOD, confidence_z: float = Z_95) -> DataFrame:
    """Window rows with the causal seasonal anomaly verdict on mean utilization."""
    fitted = fit_seasonal(windows, period=m, seasonal=seasonal)
    return fitted.withColumn("anomaly", anomaly_struct(min_training=min_training, z=confidence_z)).select(
        *ANOMALY_COLUMNS)


def forecast(windows: DataFrame, min_training: int = FORECAST_MIN_TRAINING, seasonal: bool = True,
             m: int = PERIOD, confidence_z: float = Z_95) -> DataFrame:
    """Per window, the one-step-ahead utilization forecast with bounds and fit statistics."""
    fitted = fit_seasonal(windows, period=m, seasonal=seasonal)
    return fitted.withColumn("fc", forecast_array(min_training, confidence_z)).select(*FORECAST_COLUMNS)


def decompose(windows: DataFrame, m: int = PERIOD) -> DataFrame:
    """Trend, seasonal and residual parts of each window's utilization, from history only."""
    fitted = fit_seasonal(windows, period=m)
    return fitted.select("deployment_id", "gpu_uuid", "window_start", "avg_gpu_util", "trend",
                         "seasonal", F.col("residual"))
