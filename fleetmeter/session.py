"""Session construction and the shared output folder.

Jobs that materialize tables write under one root folder. On a cluster that root is the shared
checkpoint folder the cluster names in ``spark.checkpoint.dir`` (or an explicit
``fleetmeter.output.dir``); a local session without either gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "fleetmeter.output.dir"


def build_session(master: str = "local[*]", app: str = "fleetmeter", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew handling, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    return spark.conf.get("spark.checkpoint.dir", None) or None


def output_root(spark: SparkSession) -> str:
    """Root folder for materialized tables, read from the session.

    Only a local session with nothing configured gets a new folder, which is then recorded as
    the session's checkpoint folder so that later calls agree.
    """
    root = _configured_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (a shared folder) or fleetmeter.output.dir before running jobs "
            "that write tables on a cluster")
    root = tempfile.mkdtemp(prefix="fleetmeter-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one job's tables for one input dataset; reruns on the same input share it."""
    place = source.rstrip("/") if ":/" in source else os.path.abspath(source)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{output_root(spark)}/fleetmeter/{tag}/{job}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its file system (local, HDFS or object store)."""
    files, p = _file_system(spark, path)
    return files.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists and is a folder."""
    files, p = _file_system(spark, path)
    return files.exists(p) and files.getFileStatus(p).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Makes the folder `path` and those above it, where they are missing."""
    files, p = _file_system(spark, path)
    files.mkdirs(p)


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Moves `path` to the name `to`, which must be free."""
    files, p = _file_system(spark, path)
    if not files.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(to)):
        raise OSError(f"{path} could not be renamed to {to}")


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p
