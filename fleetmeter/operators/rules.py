"""Business rules over windows and model output: alerts, capacity risk, waste, remediation and
idle events. All are projections and filters, fused into the scan's whole-stage code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter import schema as S
from fleetmeter.functions.columns import utc_datetime_text
from fleetmeter.operators.windows import useful_work

IDLE_WASTE = "IDLE_WASTE"
SATURATION = "SATURATION"
OK = "OK"
PREDICTED_IDLE = "PREDICTED_IDLE"
WASTE_HIGH_UTIL = "WASTE_HIGH_UTIL"
IDLE_WINDOW = "IDLE_WINDOW"

# Recommended action per condition flag, and the fallback for any other flag.
ACTIONS = {
    IDLE_WASTE: "Consolidate or scale down: GPU allocated but idle",
    SATURATION: "Scale out or rate-limit: GPU saturated, latency at risk",
    WASTE_HIGH_UTIL: "Raise batch concurrency or right-size the model: high util, low useful throughput",
}
DEFAULT_ACTION = "Review deployment"

# Illustrative monthly GPU price (USD) and the share of it reclaimable per condition.
GPU_USD_PER_MONTH = 621.0
RECLAIMABLE_SHARE = {IDLE_WASTE: 0.40, WASTE_HIGH_UTIL: 0.25}


def efficiency_flag(anomaly: Column, util: Column) -> Column:
    """The verdict of an anomalous window by the side of the expected band it is on."""
    return (F.when(util < anomaly["lower_bound"], F.lit(IDLE_WASTE))
             .when(util > anomaly["upper_bound"], F.lit(SATURATION))
             .otherwise(F.lit(OK)))


def alerts(anomalies: DataFrame) -> DataFrame:
    """Anomalous windows as efficiency verdicts: below the band is idle waste, above is
    saturation (strict comparisons); NULL and false verdicts are left out."""
    a = F.col("anomaly")
    return anomalies.where(a["is_anomaly"]).select(
        "deployment_id", "gpu_uuid", "window_start", "avg_gpu_util",
        a["is_anomaly"].alias("is_anomaly"),
        a["forecast_value"].alias("expected_util"),
        a["lower_bound"].alias("lower_bound"),
        a["upper_bound"].alias("upper_bound"),
        efficiency_flag(a, F.col("avg_gpu_util")).alias("efficiency_flag"),
    )


def capacity_risk(forecasts: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Windows whose forecast for the next window is below `threshold` (strict). window_start
    is the window forecast from."""
    first = F.try_element_at("fc", F.lit(1))["forecast_value"]
    return forecasts.where(first < threshold).select(
        "deployment_id", "gpu_uuid", "window_start", first.alias("predicted_util"),
        F.lit(PREDICTED_IDLE).alias("risk_flag"))


def is_high_util_waste(min_util: float = 90.0, max_tokens: int = 1000, min_gen_share: float = 0.3) -> Column:
    """Busy (util >= min_util) yet little useful work. Kept in product form so that a busy window
    with zero tokens qualifies."""
    useful = F.col("prompt_tokens_win") + F.col("gen_tokens_win")
    return ((F.col("avg_gpu_util") >= min_util) & (useful <= max_tokens)
            & (F.col("gen_tokens_win") >= F.lit(min_gen_share) * useful))


def is_idle(threshold: float = 25.0) -> Column:
    return F.col("avg_gpu_util") < threshold


def high_util_waste(windows: DataFrame, min_util: float = 90.0, max_tokens: int = 1000,
                    min_gen_share: float = 0.3, size_s: int = S.WINDOW_SECONDS) -> DataFrame:
    """Windows where the GPU looks busy but does little useful token work."""
    return useful_work(windows.where(is_high_util_waste(min_util, max_tokens, min_gen_share)), size_s).select(
        "deployment_id", "gpu_uuid", "window_start", "avg_gpu_util", "gen_tokens_win",
        "prompt_tokens_win", "useful_tokens_win", "useful_tokens_per_sec",
        F.lit(WASTE_HIGH_UTIL).alias("waste_flag"))


def recommend(flag: Column) -> Column:
    expr = None
    for k, v in ACTIONS.items():
        expr = (F.when(flag == k, F.lit(v)) if expr is None else expr.when(flag == k, F.lit(v)))
    return expr.otherwise(F.lit(DEFAULT_ACTION))


def reclaimable(flag: Column, usd_per_month: float = GPU_USD_PER_MONTH) -> Column:
    """Monthly reclaimable spend for the condition: a rate repeated on each row, never a sum."""
    expr = None
    for k, share in RECLAIMABLE_SHARE.items():
        v = F.lit(usd_per_month * share)
        expr = F.when(flag == k, v) if expr is None else expr.when(flag == k, v)
    return expr.otherwise(F.lit(0.0))


def conditions(alert_rows: DataFrame, waste_rows: DataFrame) -> DataFrame:
    """UNION ALL of alerts and waste under a common condition_flag; a window may appear twice."""
    cols = ["deployment_id", "gpu_uuid", "window_start"]
    return alert_rows.select(*cols, F.col("efficiency_flag").alias("condition_flag")).unionByName(
        waste_rows.select(*cols, F.col("waste_flag").alias("condition_flag")))


def remediation(condition_rows: DataFrame, usd_per_month: float = GPU_USD_PER_MONTH) -> DataFrame:
    flag = F.col("condition_flag")
    return condition_rows.select(
        "deployment_id", "gpu_uuid", "window_start", "condition_flag",
        recommend(flag).alias("recommended_action"),
        reclaimable(flag, usd_per_month).alias("est_reclaimable_usd_per_mo"))


def idle_events(windows: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Windows under `threshold` mean utilization with a one-sentence summary; needs no model."""
    summary = F.concat(
        F.lit("GPU efficiency event: deployment="), F.col("deployment_id"),
        F.lit(" avg_util="), F.format_string("%.2f", F.col("avg_gpu_util")),
        F.lit(" window="), utc_datetime_text(F.unix_seconds("window_start")),
        F.lit(" -- idle-but-allocated GPU; recommend a remediation."))
    return windows.where(is_idle(threshold)).select(
        "deployment_id", "gpu_uuid", "window_start", F.lit(IDLE_WINDOW).alias("event_type"),
        summary.alias("summary"))
