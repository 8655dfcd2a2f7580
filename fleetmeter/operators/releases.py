"""What releasing quiet GPUs would have saved, replayed over stored windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter import schema as S
from fleetmeter.operators.windows import window_metrics

WINDOW_MS = S.WINDOW_SECONDS * 1000
WINDOWS_PER_MINUTE = 60 // S.WINDOW_SECONDS


def scale_to_zero_replay(telemetry: DataFrame, usd_per_hour: float, hold_minutes: Sequence[int] = (1, 2, 5, 10),
                         quiet_below: float = 25.0) -> DataFrame:
    """Per deployment and waiting time: releases, wake-ups, and the GPU-hours, energy and money saved.

    A GPU is quiet in a window of low utilization without a running request. Once it has been quiet for
    the waiting time, its further quiet windows count as released; a busy window right after them is a
    wake-up. All waiting times are read from one number per window, its place in the quiet stretch."""
    windows = window_metrics(telemetry, extra={"running": F.max("num_requests_running")})
    series = Window.partitionBy(*S.SERIES_KEY).orderBy("window_start_ms")
    start = F.col("window_start_ms")
    quiet = windows.withColumn("quiet", F.coalesce((F.col("avg_gpu_util") < quiet_below) & (F.col("running") <= 0), F.lit(False)))
    goes_on = F.coalesce(F.lag("quiet").over(series) & (F.lag(start).over(series) == start - WINDOW_MS), F.lit(False))
    wakes = F.coalesce(~F.lead("quiet").over(series) & (F.lead(start).over(series) == start + WINDOW_MS), F.lit(False))
    marked = quiet.withColumn("first", F.when(F.col("quiet") & ~goes_on, start)).withColumn("wakes", F.col("quiet") & wakes)
    place = (start - F.max("first").over(series)) / WINDOW_MS + 1
    placed = marked.select("deployment_id", "energy_joules_win", "wakes", F.when(F.col("quiet"), place).alias("place"),
                           F.explode(F.array(*[F.lit(m) for m in hold_minutes])).alias("hold_minutes"))
    held = F.col("hold_minutes") * WINDOWS_PER_MINUTE
    released = F.col("place") > held
    return placed.groupBy("deployment_id", "hold_minutes").agg(
        (F.count(F.lit(1)) * S.WINDOW_SECONDS / 3600.0).alias("gpu_hours"),
        F.count_if(F.col("place") == held + 1).alias("releases"),
        F.count_if(released & F.col("wakes")).alias("wake_ups"),
        (F.count_if(released) * S.WINDOW_SECONDS / 3600.0).alias("released_gpu_hours"),
        F.coalesce(F.sum(F.when(released, F.col("energy_joules_win"))), F.lit(0.0)).alias("saved_joules"),
    ).withColumn("saved_usd", F.col("released_gpu_hours") * usd_per_hour)
