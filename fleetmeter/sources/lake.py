"""Sinks: materialized tables and the hourly-partitioned JSON lake."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmeter.functions.columns import utc_date_text, utc_hour_of_day

T_ = TypeVar("T_")

LAKE_MAX_RECORDS_PER_FILE = 1000
LAKE_PARTITIONS = ("event_date", "event_hour")


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
                fmt: str = "parquet") -> DataFrame:
    """Writes `df` to `path` (replacing it on rerun) and returns the table read back, which
    also cuts the lineage for the steps that read it."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).schema(_read_schema(df, partition_by)).load(path).select(*df.columns)


def concurrently(*calls: Callable[[], T_]) -> list[T_]:
    """Runs independent writes as concurrent Spark jobs (one driver thread each) and returns
    their results in order; the first failure is raised after all have finished."""
    with ThreadPoolExecutor(max_workers=len(calls)) as pool:
        futures = [pool.submit(c) for c in calls]
        wait(futures)
        return [f.result() for f in futures]


def _read_schema(df: DataFrame, partition_by: Sequence[str]) -> T.StructType:
    fields = [f for f in df.schema.fields if f.name not in partition_by]
    fields += [f for f in df.schema.fields if f.name in partition_by]
    return T.StructType(fields)


def with_lake_partitions(df: DataFrame, epoch_seconds: Column) -> DataFrame:
    """Adds event_date ('yyyy-MM-dd') and event_hour (0-23) of an instant, in UTC."""
    return df.withColumn("event_date", utc_date_text(epoch_seconds)).withColumn(
        "event_hour", utc_hour_of_day(epoch_seconds))


def write_lake(df: DataFrame, path: str, epoch_seconds: Column,
               max_records_per_file: int = LAKE_MAX_RECORDS_PER_FILE, mode: str = "overwrite") -> DataFrame:
    """Archives rows as gzipped JSON files partitioned by UTC date and hour, at most
    `max_records_per_file` records per file. Returns the lake's rows read back."""
    staged = with_lake_partitions(df, epoch_seconds)
    (staged.write.mode(mode).partitionBy(*LAKE_PARTITIONS)
        .option("maxRecordsPerFile", max_records_per_file)
        .option("ignoreNullFields", "false")
        .option("compression", "gzip")
        .json(path))
    return read_lake(df.sparkSession, path, staged.schema)


def read_lake(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a lake written by `write_lake` with its declared schema (partition columns last)."""
    ordered = _read_schema_from(schema)
    return spark.read.schema(ordered).json(path).select(*[f.name for f in schema.fields])


def _read_schema_from(schema: T.StructType) -> T.StructType:
    fields = [f for f in schema.fields if f.name not in LAKE_PARTITIONS]
    fields += [f for f in schema.fields if f.name in LAKE_PARTITIONS]
    return T.StructType(fields)
