"""Fleet rollups over windows: hourly view, per-model efficiency, waste fraction, spend and unit
cost. Every rollup starts from per-window rows (15x fewer than raw rows) and aggregates with
map-side partial aggregation; distinct GPU counts are two-level groupBys instead of a
``countDistinct`` expand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter import schema as S
from fleetmeter.functions.columns import epoch_ms_to_timestamp, ratio, utc_hour_start_ms
from fleetmeter.operators.rules import is_high_util_waste, is_idle
from fleetmeter.operators.windows import energy_kpi

USD_PER_GPU_HOUR = 0.8508
HOURS_PER_MONTH = 730


def _flagged(windows: DataFrame) -> DataFrame:
    return (windows.withColumn("_idle", is_idle().cast("long"))
            .withColumn("_waste", is_high_util_waste().cast("long"))
            .withColumn("_useful", F.col("gen_tokens_win") + F.col("prompt_tokens_win")))


def fleet_hourly_rollup(windows: DataFrame) -> DataFrame:
    """Per deployment and UTC hour: GPUs, windows, utilization, energy, tokens, J/1k, idle and
    waste windows."""
    per_gpu = (_flagged(windows)
               .withColumn("_hour_ms", utc_hour_start_ms("window_start_ms"))
               .groupBy("deployment_id", "_hour_ms", "gpu_uuid").agg(
                   F.count(F.lit(1)).alias("windows"),
                   F.sum("avg_gpu_util").alias("_util_sum"),
                   F.sum("energy_joules_win").alias("energy_joules"),
                   F.sum("gen_tokens_win").alias("gen_tokens"),
                   F.sum("_useful").alias("useful_tokens"),
                   F.sum("_idle").alias("idle_windows"),
                   F.sum("_waste").alias("waste_windows")))
    out = per_gpu.groupBy("deployment_id", "_hour_ms").agg(
        F.sum("windows").alias("windows"),
        F.count(F.lit(1)).alias("gpus"),
        (F.sum("_util_sum") / F.sum("windows")).alias("avg_gpu_util"),
        F.sum("energy_joules").alias("energy_joules"),
        F.sum("gen_tokens").alias("gen_tokens"),
        F.sum("useful_tokens").alias("useful_tokens"),
        F.sum("idle_windows").alias("idle_windows"),
        F.sum("waste_windows").alias("waste_windows"))
    return out.select(
        "deployment_id", epoch_ms_to_timestamp("_hour_ms").alias("hour_start"), "windows", "gpus",
        "avg_gpu_util", "energy_joules", "gen_tokens", "useful_tokens",
        energy_kpi("energy_joules", "gen_tokens").alias("joules_per_1k_tokens"),
        "idle_windows", "waste_windows")


def model_fleet_efficiency(model_windows: DataFrame, specs: DataFrame) -> DataFrame:
    """Per served model (as written): windows, energy, tokens, J/1k generated and useful, and
    whether the model id is in the catalogue. `model_windows` are windows keyed by
    (model_id, deployment_id, gpu_uuid)."""
    per_model = model_windows.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("energy_joules_win").alias("energy_joules"),
        F.sum("gen_tokens_win").alias("gen_tokens"),
        F.sum(F.col("gen_tokens_win") + F.col("prompt_tokens_win")).alias("useful_tokens"))
    # A semi-join membership flag: distinct catalogue ids; both sides are one row per model.
    catalogue = specs.select("model_id").distinct().withColumn("in_catalogue", F.lit(True))
    return per_model.join(catalogue, "model_id", "left").select(
        "model_id", "windows", "energy_joules", "gen_tokens", "useful_tokens",
        energy_kpi("energy_joules", "gen_tokens").alias("j_per_1k_gen"),
        energy_kpi("energy_joules", "useful_tokens").alias("j_per_1k_useful"),
        F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"))


def ttft_p95_hourly(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p95 of positive TTFT per deployment and UTC hour (rank error <= 1/accuracy)
    with a mergeable quantile sketch, so no group is ever gathered in one place."""
    positive = records.where(F.col("ttft_seconds") > 0)
    out = positive.groupBy("deployment_id", utc_hour_start_ms("ts").alias("_hour_ms")).agg(
        F.count(F.lit(1)).alias("n_positive"),
        F.percentile_approx("ttft_seconds", 0.95, accuracy).alias("ttft_p95_approx"))
    return out.select("deployment_id", epoch_ms_to_timestamp("_hour_ms").alias("hour_start"),
                      "n_positive", "ttft_p95_approx")


def interval_coverage(anomalies: DataFrame) -> DataFrame:
    """Share of scored windows inside the model's band, per deployment (calibration monitor)."""
    v = F.col("anomaly")["is_anomaly"]
    out = anomalies.groupBy("deployment_id").agg(
        F.count(v).alias("scored_windows"), F.count_if(~v).alias("inside_windows"))
    return out.withColumn("coverage", ratio("inside_windows", "scored_windows"))


def forecast_backtest(forecasts: DataFrame) -> DataFrame:
    """Accuracy of one-step forecasts against the next window, per deployment."""
    first = F.try_element_at("fc", F.lit(1))
    rows = forecasts.select("deployment_id", first.alias("f")).where(F.col("f")["actual_value"].isNotNull())
    err = F.col("f")["actual_value"] - F.col("f")["forecast_value"]
    inside = ((F.col("f")["lower_bound"] <= F.col("f")["actual_value"])
              & (F.col("f")["actual_value"] <= F.col("f")["upper_bound"]))
    return rows.groupBy("deployment_id").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(inside.cast("double")).alias("band_coverage"))


def wasted_fraction(windows: DataFrame) -> DataFrame:
    """Per deployment: idle or busy-without-work windows over all its GPU windows (F)."""
    out = _flagged(windows).groupBy("deployment_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("_idle").alias("idle_windows"),
        F.sum("_waste").alias("waste_windows"))
    return out.withColumn("wasted_fraction",
                          (F.col("idle_windows") + F.col("waste_windows")) / F.col("windows"))


def reclaimable_spend(windows: DataFrame, usd_per_hour: float = USD_PER_GPU_HOUR,
                      hours_per_month: int = HOURS_PER_MONTH) -> DataFrame:
    """Monthly spend a deployment could reclaim: price x hours x F, per GPU and for its GPUs."""
    per_gpu = _flagged(windows).groupBy("deployment_id", "gpu_uuid").agg(
        F.count(F.lit(1)).alias("windows"), F.sum("_idle").alias("idle"), F.sum("_waste").alias("waste"))
    per_dep = per_gpu.groupBy("deployment_id").agg(
        F.sum("windows").alias("windows"), F.sum("idle").alias("idle"), F.sum("waste").alias("waste"),
        F.count(F.lit(1)).alias("gpus"))
    frac = (F.col("idle") + F.col("waste")) / F.col("windows")
    per_gpu_month = F.lit(usd_per_hour) * F.lit(hours_per_month) * F.col("wasted_fraction")
    return (per_dep.withColumn("wasted_fraction", frac)
            .withColumn("usd_per_gpu_month", per_gpu_month)
            .withColumn("usd_per_month", F.col("usd_per_gpu_month") * F.col("gpus"))
            .select("deployment_id", "wasted_fraction", "gpus", "usd_per_gpu_month", "usd_per_month"))


def unit_cost(windows: DataFrame, usd_per_hour: float = USD_PER_GPU_HOUR,
              size_s: int = S.WINDOW_SECONDS) -> DataFrame:
    """Observed USD per million useful tokens per deployment from windowed GPU time."""
    out = windows.groupBy("deployment_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum(F.col("prompt_tokens_win") + F.col("gen_tokens_win")).alias("useful_tokens"))
    return (out.withColumn("gpu_hours", F.col("windows") * size_s / 3600.0)
            .withColumn("usd", F.col("gpu_hours") * usd_per_hour)
            .withColumn("usd_per_1m_useful_tokens", ratio("usd", "useful_tokens") * 1e6)
            .select("deployment_id", "windows", "gpu_hours", "useful_tokens", "usd", "usd_per_1m_useful_tokens"))
