"""Telemetry records as stored rows, topic messages and deduplicated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmeter import schema as S
from fleetmeter.session import path_exists
from fleetmeter.sources.lake import LAKE_PARTITIONS, with_lake_partitions


def to_keyed_records(df: DataFrame, key: str = "deployment_id") -> DataFrame:
    """Rows as (msg_key, msg_value) messages for any key/value sink; NULL fields stay as JSON null."""
    value = F.to_json(F.struct(*[F.col(c) for c in S.TELEMETRY_COLUMNS]), {"ignoreNullFields": "false"})
    return df.select(F.col(key).alias("msg_key"), value.alias("msg_value"))


def merge_distinct(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Merges the distinct records into the deduplicated table at `path`, so that a rerun adds no
    rows. The table is partitioned by UTC event date and hour; only the dates and
    hours of the new records are read for the comparison."""
    # One hash shuffle on (hour, series) serves the dedup (repeats share all of these) and
    # leaves each task a few hour folders to write, with hot deployments split by GPU.
    staged = (with_lake_partitions(records.select(*S.TELEMETRY_COLUMNS), F.floor(F.col("ts") / 1000))
              .repartition(*LAKE_PARTITIONS, *S.SERIES_KEY).dropDuplicates())
    cols = [*S.TELEMETRY_COLUMNS, *LAKE_PARTITIONS]
    if path_exists(spark, path):
        touched = staged.select(*LAKE_PARTITIONS).distinct().collect()
        existing = spark.read.schema(_with_partitions_last(staged)).parquet(path)
        for c in LAKE_PARTITIONS:
            existing = existing.where(F.col(c).isin(sorted({r[c] for r in touched})))
        cond = [staged[c].eqNullSafe(existing[c]) for c in cols]
        staged = staged.join(existing, cond, "left_anti")
    staged.write.mode("append").partitionBy(*LAKE_PARTITIONS).parquet(path)
    return spark.read.schema(_with_partitions_last(staged)).parquet(path).select(*S.TELEMETRY_COLUMNS)


def _with_partitions_last(df: DataFrame) -> T.StructType:
    fields = [f for f in df.schema.fields if f.name not in LAKE_PARTITIONS]
    fields += [f for f in df.schema.fields if f.name in LAKE_PARTITIONS]
    return T.StructType(fields)
