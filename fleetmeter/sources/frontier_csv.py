"""Frontier CSV files: a header row, seven columns per run, an empty field for NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRONTIER_CSV_SCHEMA = T.StructType([
    T.StructField("concurrency", T.IntegerType()),
    T.StructField("power_w", T.DoubleType()),
    T.StructField("useful_tok_s", T.DoubleType()),
    T.StructField("gen_tok_s", T.DoubleType()),
    T.StructField("j_per_1k", T.LongType()),
    T.StructField("j_per_1k_gen_only", T.LongType()),
    T.StructField("j_per_1k_counter", T.LongType()),
])


def write_frontier(frontier: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One folder per run (run_id=...), each with a headed CSV ordered by concurrency."""
    (frontier.repartition("run_id").sortWithinPartitions("run_id", "concurrency")
        .write.mode(mode).partitionBy("run_id")
        .option("header", "true").option("nullValue", "").option("emptyValue", "")
        .csv(path))


def write_reports(reports: DataFrame, path: str) -> None:
    """One headed CSV per run, with run_id as a column; an empty field for NULL. The folders are named
    by a hash of the run_id, which may hold any characters."""
    (reports.withColumn("report", F.sha1(F.coalesce("run_id", F.lit("")).cast("binary")))
        .repartition("report").sortWithinPartitions("report", "concurrency")
        .write.mode("overwrite").partitionBy("report").option("header", "true").option("nullValue", "").csv(path))


def read_frontier(spark: SparkSession, path: str) -> DataFrame:
    """Reads frontier CSV written by `write_frontier`; an empty field is NULL."""
    schema = T.StructType([*FRONTIER_CSV_SCHEMA.fields, T.StructField("run_id", T.StringType())])
    df = spark.read.schema(schema).option("header", "true").option("nullValue", "").csv(path)
    return df.select("run_id", *[F.col(f.name) for f in FRONTIER_CSV_SCHEMA.fields])
