"""Data-quality checks on telemetry: physical ranges and power tracking load. Each is one
aggregation per deployment with conditional counts, so it runs in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions.columns import is_outside

# Physical ranges: utilization 0-100 %, power 0-90 W, KV-cache use 0-1 (all inclusive).
UTIL_RANGE = (0.0, 100.0)
POWER_RANGE = (0.0, 90.0)
KV_RANGE = (0.0, 1.0)


def range_violations(telemetry: DataFrame) -> DataFrame:
    """Counts of values outside their physical ranges (NaN counts, NULL does not)."""
    req = (F.col("num_requests_running") < 0) | (F.col("num_requests_waiting") < 0)
    return telemetry.groupBy("deployment_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(is_outside("gpu_util_pct", *UTIL_RANGE)).alias("util_out"),
        F.count_if(is_outside("power_watts", *POWER_RANGE)).alias("power_out"),
        F.count_if(is_outside("kv_cache_usage_perc", *KV_RANGE)).alias("kv_out"),
        F.count_if(req).alias("requests_out"))


def power_tracks_load(records: DataFrame, high: float = 80.0, low: float = 20.0) -> DataFrame:
    """Mean power above `high` % utilization must exceed mean power below `low` %."""
    util = F.col("gpu_util_pct")
    out = records.groupBy("deployment_id").agg(
        F.avg(F.when(util > high, F.col("power_watts"))).alias("high_util_power"),
        F.avg(F.when(util < low, F.col("power_watts"))).alias("low_util_power"))
    return out.withColumn("passes", F.col("high_util_power") > F.col("low_util_power"))
