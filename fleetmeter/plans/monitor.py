"""Monitoring jobs over stored telemetry: windows, model verdicts, rules and the whole chain.

Each public function takes (spark, root), where root is the folder holding the tables, and
returns a DataFrame. Jobs whose purpose includes writing a table write it under the session's
output folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.operators import rules, seasonal
from fleetmeter.operators.windows import WINDOW_COLUMNS, window_metrics, window_useful_work
from fleetmeter.session import job_dir
from fleetmeter.sources.lake import concurrently, materialize, write_lake
from fleetmeter.sources.tables import read_table


def _telemetry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gpu_telemetry")


def windows(spark: SparkSession, root: str) -> DataFrame:
    """Window rows including the integer window_start_ms the models order by."""
    return window_metrics(_telemetry(spark, root))


def window_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return windows(spark, root).select(*WINDOW_COLUMNS)


def window_useful_work_job(spark: SparkSession, root: str) -> DataFrame:
    return window_useful_work(windows(spark, root))


def efficiency_anomalies(spark: SparkSession, root: str) -> DataFrame:
    out = seasonal.detect_anomalies(windows(spark, root))
    return materialize(out, f"{job_dir(spark, 'efficiency_anomalies', root)}/anomalies")


def efficiency_alerts(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "efficiency_alerts", root)
    out = materialize(rules.alerts(seasonal.detect_anomalies(windows(spark, root))), f"{base}/alerts")
    write_lake(out, f"{base}/lake/alerts", F.unix_seconds("window_start"))
    return out


def utilization_forecast(spark: SparkSession, root: str) -> DataFrame:
    out = seasonal.forecast(windows(spark, root))
    return materialize(out, f"{job_dir(spark, 'utilization_forecast', root)}/forecast")


def capacity_risk(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "capacity_risk", root)
    out = materialize(rules.capacity_risk(seasonal.forecast(windows(spark, root))), f"{base}/capacity_risk")
    write_lake(out, f"{base}/lake/capacity_risk", F.unix_seconds("window_start"))
    return out


def utilization_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return seasonal.decompose(windows(spark, root))


def high_util_waste(spark: SparkSession, root: str) -> DataFrame:
    out = rules.high_util_waste(windows(spark, root))
    return materialize(out, f"{job_dir(spark, 'high_util_waste', root)}/waste")


def remediation_actions(spark: SparkSession, root: str) -> DataFrame:
    w = windows(spark, root)
    cond = rules.conditions(rules.alerts(seasonal.detect_anomalies(w)), rules.high_util_waste(w))
    return materialize(rules.remediation(cond), f"{job_dir(spark, 'remediation_actions', root)}/remediation")


def busy_waste_remediation(spark: SparkSession, root: str) -> DataFrame:
    """Which GPUs looked busy but did little useful work, and what to do about it."""
    w = windows(spark, root)
    cond = rules.high_util_waste(w).select(
        "deployment_id", "gpu_uuid", "window_start", F.col("waste_flag").alias("condition_flag"))
    return rules.remediation(cond)


def idle_window_events(spark: SparkSession, root: str) -> DataFrame:
    out = rules.idle_events(windows(spark, root))
    return materialize(out, f"{job_dir(spark, 'idle_window_events', root)}/events")


def fleet_monitor_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The whole monitoring chain in batch. Windows are computed once and written; the model is
    fitted once and both the anomaly and the forecast tables are projections of that fit.
    Every table is overwritten, so a rerun over the same input leaves them unchanged."""
    base = job_dir(spark, "fleet_monitor_backfill", root)
    win = materialize(windows(spark, root), f"{base}/windows")
    fit = materialize(seasonal.fit_seasonal(win), f"{base}/model_fit")
    # Tables that do not read each other are written as concurrent jobs.
    anomalies, fc, waste = concurrently(
        lambda: materialize(fit.withColumn("anomaly", seasonal.anomaly_struct()).select(*seasonal.ANOMALY_COLUMNS),
                            f"{base}/anomalies"),
        lambda: materialize(fit.withColumn("fc", seasonal.forecast_array()).select(*seasonal.FORECAST_COLUMNS),
                            f"{base}/forecast"),
        lambda: materialize(rules.high_util_waste(win), f"{base}/waste"))
    alert_rows, risk = concurrently(
        lambda: materialize(rules.alerts(anomalies), f"{base}/alerts"),
        lambda: materialize(rules.capacity_risk(fc), f"{base}/capacity_risk"))
    remediation, _, _ = concurrently(
        lambda: materialize(rules.remediation(rules.conditions(alert_rows, waste)), f"{base}/remediation"),
        lambda: write_lake(alert_rows, f"{base}/lake/alerts", F.unix_seconds("window_start")),
        lambda: write_lake(risk, f"{base}/lake/capacity_risk", F.unix_seconds("window_start")))
    return remediation
