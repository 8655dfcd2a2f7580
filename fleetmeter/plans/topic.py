"""Jobs over the telemetry topic as stored messages. Each public function takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter import schema as S
from fleetmeter.functions.columns import MS_PER_HOUR
from fleetmeter.functions.rows import keep_rows
from fleetmeter.operators.arrivals import late_arrivals as _late_arrivals
from fleetmeter.operators.drift import topic_schemas
from fleetmeter.operators.history import HourlyHistory
from fleetmeter.session import job_dir
from fleetmeter.sources.lake import materialize
from fleetmeter.sources.messages import conform, decode_messages, quarantine
from fleetmeter.sources.tables import read_table
from fleetmeter.sources.versions import LOAD


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telemetry_messages")


def conform_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return conform(_messages(spark, root))


def quarantine_messages(spark: SparkSession, root: str) -> DataFrame:
    return quarantine(_messages(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return _late_arrivals(conform(_messages(spark, root)))


def topic_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return topic_schemas(_messages(spark, root))


def hourly_history_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Takes the topic's messages into the hourly history, one load per hour of publication, and lists
    what each load changed."""
    base = job_dir(spark, "hourly_history_refresh", root)
    decoded = decode_messages(_messages(spark, root))
    conformed = keep_rows(decoded, F.col("reason").isNull(), ["publish_ts", *S.TELEMETRY_COLUMNS])
    load = F.floor(F.unix_millis("publish_ts") / MS_PER_HOUR)
    # Decoded once; each load then reads its own folder.
    loads = materialize(conformed.select(*S.TELEMETRY_COLUMNS, load.alias("load")), f"{base}/loads", ["load"])
    hours = loads.groupBy("load").agg(F.collect_set(F.floor(F.col("ts") / MS_PER_HOUR)).alias("hours")).orderBy("load").collect()
    history = HourlyHistory(spark, base)
    for row in hours:
        history.refresh(loads.where(F.col("load") == row["load"]), row["load"], row["hours"])
    return history.history.versions().select(
        F.timestamp_millis(F.col(LOAD) * MS_PER_HOUR).alias("load_hour"), "deployment_id", "hour_start", "new_records",
        "windows", "energy_joules", "useful_tokens", "joules_per_1k_tokens")
