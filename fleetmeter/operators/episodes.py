"""What the monitor says about a GPU over time: waste episodes, a window-by-window timeline, and the
calibrated risk that the next window is idle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetmeter import schema as S
from fleetmeter.functions.columns import epoch_ms_to_timestamp, ratio
from fleetmeter.operators import rules
from fleetmeter.operators.seasonal import FORECAST_MIN_TRAINING, HISTORY, anomaly_struct, fit_seasonal

WINDOW_MS = S.WINDOW_SECONDS * 1000


def _series(order: str = "window_start_ms") -> WindowSpec:
    return Window.partitionBy(*S.SERIES_KEY).orderBy(order)


def waste_episodes(windows: DataFrame, usd_per_hour: float = 0.8508) -> DataFrame:
    """Longest runs of adjacent windows of a series that are all idle, or all busy without useful work.

    Adjacent flagged windows share the difference of window number and rank, which names the run."""
    flag = F.when(rules.is_idle(), F.lit(rules.IDLE_WINDOW)).when(rules.is_high_util_waste(), F.lit(rules.WASTE_HIGH_UTIL))
    flagged = windows.withColumn("condition_flag", flag).where("condition_flag is not null")
    rank = F.row_number().over(Window.partitionBy(*S.SERIES_KEY, "condition_flag").orderBy("window_start_ms"))
    runs = flagged.withColumn("run", F.col("window_start_ms") / WINDOW_MS - rank).groupBy(*S.SERIES_KEY, "condition_flag", "run").agg(
        F.min("window_start_ms").alias("first"), F.max("window_start_ms").alias("last"),
        F.count(F.lit(1)).alias("windows"), F.sum("energy_joules_win").alias("energy_joules"))
    # An idle window gets the action of an idle-waste alert.
    action = rules.recommend(F.when(F.col("condition_flag") == rules.IDLE_WINDOW, F.lit(rules.IDLE_WASTE)).otherwise(F.col("condition_flag")))
    return runs.select(
        *S.SERIES_KEY, epoch_ms_to_timestamp("first").alias("start_ts"), epoch_ms_to_timestamp(F.col("last") + WINDOW_MS).alias("end_ts"),
        "condition_flag", "windows", "energy_joules",
        (F.col("windows") * S.WINDOW_SECONDS / 3600.0 * usd_per_hour).alias("gpu_cost_usd"), action.alias("recommended_action"))


def timeline(windows: DataFrame) -> DataFrame:
    """Every window with its idle, waste and alert verdicts, and whether the window 15 s earlier
    predicted it to be idle."""
    fitted = fit_seasonal(windows).withColumn("anomaly", anomaly_struct())
    risk = F.when((F.col("n_before") >= FORECAST_MIN_TRAINING) & (F.col("next_forecast") < 20), F.col("window_start_ms") + WINDOW_MS)
    warned = F.lag("warned_ms").over(_series()) == F.col("window_start_ms")
    return fitted.withColumn("warned_ms", risk).select(
        *S.SERIES_KEY, "window_start", "avg_gpu_util", "joules_per_1k_tokens", rules.is_idle().alias("idle"),
        rules.is_high_util_waste().alias("busy_waste"),
        F.when(F.col("anomaly.is_anomaly"), rules.efficiency_flag(F.col("anomaly"), F.col("avg_gpu_util"))).alias("efficiency_flag"),
        F.coalesce(warned, F.lit(False)).alias("predicted_idle"))


def calibrated_idle_risk(windows: DataFrame, idle_below: float = 20.0, history: int = HISTORY) -> DataFrame:
    """For every forecast, the share of the series' latest `history` forecast errors that would take it
    below `idle_below`; NULL before the first error is known.

    The frame runs over the number of errors known before a row, so gaps do not shorten the history."""
    made = fit_seasonal(windows).where(F.col("n_before") >= FORECAST_MIN_TRAINING).select(
        *S.SERIES_KEY, "window_start", "window_start_ms", "next_forecast", "next_actual",
        (F.col("next_actual") - F.col("next_forecast")).alias("error"))
    known = F.count("error").over(_series().rowsBetween(Window.unboundedPreceding, -1))
    past = F.collect_list("error").over(_series("known").rangeBetween(-history, -1))
    idle = F.size(F.filter("past", lambda e: F.round(F.col("next_forecast") + e, 6) < idle_below))
    return made.withColumn("known", known).withColumn("past", past).select(
        *S.SERIES_KEY, "window_start", F.col("next_forecast").alias("predicted_util"),
        ratio(idle, F.size("past")).alias("idle_risk"), (F.col("next_actual") < idle_below).alias("was_idle"))
