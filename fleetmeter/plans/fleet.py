"""Fleet views, economics and data-quality jobs over stored telemetry.

Each public function takes (spark, root), where root is the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.operators import quality, rollups, seasonal, windows as W
from fleetmeter.plans.monitor import _telemetry, windows
from fleetmeter.sources.tables import read_table


def fleet_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollups.fleet_hourly_rollup(windows(spark, root))


def model_fleet_efficiency(spark: SparkSession, root: str) -> DataFrame:
    model_windows = W.window_metrics(_telemetry(spark, root), key=("model_id", "deployment_id", "gpu_uuid"))
    return rollups.model_fleet_efficiency(model_windows, read_table(spark, root, "model_specs"))


def ttft_p95_hourly_approx(spark: SparkSession, root: str) -> DataFrame:
    return rollups.ttft_p95_hourly(W.dedup_records(_telemetry(spark, root)))


def anomaly_interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    return rollups.interval_coverage(seasonal.detect_anomalies(windows(spark, root)))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return rollups.forecast_backtest(seasonal.forecast(windows(spark, root)))


def wasted_fraction(spark: SparkSession, root: str) -> DataFrame:
    return rollups.wasted_fraction(windows(spark, root))


def deployment_reclaimable_spend(spark: SparkSession, root: str) -> DataFrame:
    return rollups.reclaimable_spend(windows(spark, root))


def deployment_unit_cost(spark: SparkSession, root: str) -> DataFrame:
    return rollups.unit_cost(windows(spark, root))


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.range_violations(_telemetry(spark, root))


def counter_decreases(spark: SparkSession, root: str) -> DataFrame:
    return W.counter_decreases(_telemetry(spark, root))


def power_load_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.power_tracks_load(W.dedup_records(_telemetry(spark, root)))


def reset_aware_window_deltas(spark: SparkSession, root: str) -> DataFrame:
    return W.reset_aware_deltas(_telemetry(spark, root))
