"""Hourly efficiency history that is kept current load by load.

A load adds its new records to a table partitioned by event hour, and then recomputes only the
deployments and hours that these records fall into. Both tables keep their loads apart, so a load that
is repeated changes nothing, and the history shows what each load changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmeter import schema as S
from fleetmeter.functions.columns import MS_PER_HOUR
from fleetmeter.operators.rollups import fleet_hourly_rollup
from fleetmeter.operators.windows import window_metrics
from fleetmeter.sources.versions import LOAD, VersionedTable

HOUR = "event_hour"
_RECORDS = T.StructType([*S.TELEMETRY_SCHEMA, T.StructField(HOUR, T.LongType())])


class HourlyHistory:
    """The record and history tables under `base`."""

    def __init__(self, spark: SparkSession, base: str):
        empty = spark.createDataFrame([], S.TELEMETRY_SCHEMA)
        rollup = fleet_hourly_rollup(window_metrics(empty)).schema
        schema = T.StructType([*rollup, T.StructField("new_records", T.LongType()), T.StructField(HOUR, T.LongType())])
        self.records = VersionedTable(spark, f"{base}/records", _RECORDS, S.TELEMETRY_COLUMNS, [HOUR])
        self.history = VersionedTable(spark, f"{base}/history", schema, ["deployment_id", "hour_start"], [HOUR])

    def refresh(self, records: DataFrame, number: int, hours: Sequence[int]) -> None:
        """Takes load `number` of telemetry records, whose event hours (since 1970) are `hours`."""
        if self.history.has(number):
            return
        touched = F.col(HOUR).isin(list(hours))
        arrived = records.select(*S.TELEMETRY_COLUMNS).dropDuplicates().withColumn(HOUR, F.floor(F.col("ts") / MS_PER_HOUR))
        known = self.records.versions(before=number, where=touched)
        self.records.load(arrived.join(known, [arrived[c].eqNullSafe(known[c]) for c in arrived.columns], "left_anti"), number)

        stored = self.records.versions(before=number + 1, where=touched)
        changed = stored.where(F.col(LOAD) == number).groupBy("deployment_id", HOUR).agg(F.count(F.lit(1)).alias("new_records"))
        rollup = fleet_hourly_rollup(window_metrics(stored.join(changed, ["deployment_id", HOUR], "left_semi"), dedup=False))
        rollup = rollup.withColumn(HOUR, F.floor(F.unix_millis("hour_start") / MS_PER_HOUR))
        self.history.load(rollup.join(changed, ["deployment_id", HOUR]), number)
