"""Scans of the stored tables.

Every table is read with its declared schema, so no job pays for schema inference and a drifted
file fails loudly instead of silently changing types. Parquet scans prune columns and push
filters down on their own once the plan above them is declarative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter import schema as S

_SCHEMAS = {
    "gpu_telemetry": S.TELEMETRY_SCHEMA,
    "telemetry_messages": S.MESSAGE_SCHEMA,
    "metric_scrapes": S.SCRAPE_SCHEMA,
    "sweep_samples": S.SWEEP_SCHEMA,
    "sweep_frontiers": S.FRONTIER_SCHEMA,
    "model_specs": S.SPECS_SCHEMA,
    "sweep_reports": S.FRONTIER_SCHEMA,
    "gpu_products": S.PRODUCTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Batch scan of table `name` under folder `root`."""
    reader = spark.read.format(fmt)
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.load(table_path(root, name) if fmt == "parquet" else f"{root.rstrip('/')}/{name}")


def read_archive(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Sweep archives stored as (gzipped) JSON lines, one run per file. Lines without a run_id take
    the file name without extensions."""
    df = spark.read.schema(S.SWEEP_SCHEMA).json(paths)
    name = F.col("_metadata.file_name")
    run_id = F.regexp_replace(name, r"(\.jsonl?)?(\.gz)?$", "")
    return df.select(F.coalesce("run_id", run_id).alias("run_id"), *S.TELEMETRY_COLUMNS)


def write_archive(samples: DataFrame, path: str) -> str:
    """Writes one gzipped JSON-lines file per run under `path`, replacing what is there.

    The run's folder is named by a hash, since a run_id may hold any characters; every line carries
    the run_id itself. Returns the path."""
    archived = samples.withColumn("archive", F.sha1(F.coalesce("run_id", F.lit("")).cast("binary")))
    (archived.repartition("archive").write.mode("overwrite").partitionBy("archive")
        .option("compression", "gzip").json(path))
    return path


def for_deployments(df: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Rows of the deployments in `ids`, all rows when it is None; pushed down to the scan."""
    return df if ids is None else df.where(F.col("deployment_id").isin(list(ids)))
