"""Record-level jobs over stored telemetry: dedup, the raw JSON lake and keyed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.plans.monitor import _telemetry
from fleetmeter.session import job_dir
from fleetmeter.sources.lake import write_lake
from fleetmeter.sources.records import merge_distinct, to_keyed_records


def telemetry_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each scrape record once; merged into the deduplicated table so a rerun adds nothing."""
    return merge_distinct(spark, _telemetry(spark, root), f"{job_dir(spark, 'telemetry_dedup', root)}/telemetry")


def raw_telemetry_lake(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row (repeats included) archived to the hourly JSON lake, read back."""
    path = f"{job_dir(spark, 'raw_telemetry_lake', root)}/lake/telemetry"
    return write_lake(_telemetry(spark, root), path, F.floor(F.col("ts") / 1000))


def keyed_telemetry_records(spark: SparkSession, root: str) -> DataFrame:
    return to_keyed_records(_telemetry(spark, root))
