"""What the monitor's tables hold: recommended actions, forecast accuracy, and the tables of the whole chain."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from fleetmeter.operators import rules
from fleetmeter.operators.windows import dedup_records, window_metrics
from fleetmeter.plans import fleet, monitor
from fleetmeter.session import job_dir

from comparing import _close, _norm, _sort_key, data_dir

ADVICE = {
    "IDLE_WASTE": ("Consolidate or scale down: GPU allocated but idle", 248.4),
    "SATURATION": ("Scale out or rate-limit: GPU saturated, latency at risk", 0.0),
    "WASTE_HIGH_UTIL": ("Raise batch concurrency or right-size the model: high util, low useful throughput", 155.25),
}
KEY = ("deployment_id", "gpu_uuid", "window_start")


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def same(a, b):
    assert len(a) == len(b) > 0
    assert all(_close(x, y) for x, y in zip(a, b)), next((x, y) for x, y in zip(a, b) if not _close(x, y))


def advised(alerts, waste):
    flags = [(*(r[c] for c in KEY), r["efficiency_flag"]) for r in alerts.collect()]
    flags += [(*(r[c] for c in KEY), r["waste_flag"]) for r in waste.collect()]
    return sorted((tuple(_norm(v) for v in (*f, *ADVICE[f[3]])) for f in flags), key=_sort_key)


def test_actions_and_spend_of_every_condition(spark):
    root = data_dir("sf0.01")
    found = rows(monitor.remediation_actions(spark, root))
    same(found, advised(monitor.efficiency_alerts(spark, root), monitor.high_util_waste(spark, root)))
    assert {"IDLE_WASTE", "SATURATION"} <= {r[3] for r in found}


def test_unknown_conditions_are_to_be_reviewed(spark):
    made = spark.createDataFrame([("d", "g", flag) for flag in ("OTHER", None, "SATURATION")], "deployment_id string, gpu_uuid string, condition_flag string")
    found = rules.remediation(made.withColumn("window_start", F.current_timestamp())).collect()
    assert [(r["recommended_action"], r["est_reclaimable_usd_per_mo"]) for r in found] == [
        ("Review deployment", 0.0), ("Review deployment", 0.0), ADVICE["SATURATION"]]


def test_forecast_accuracy_matches_a_plain_count(spark):
    root = data_dir("sf0.01")
    errors = defaultdict(list)
    for r in monitor.utilization_forecast(spark, root).collect():
        for f in r["fc"]:
            if f["actual_value"] is not None:
                errors[r["deployment_id"]].append((f["actual_value"] - f["forecast_value"], f["lower_bound"] <= f["actual_value"] <= f["upper_bound"]))
    wanted = [(d, len(e), sum(abs(x) for x, _ in e) / len(e), math.sqrt(sum(x * x for x, _ in e) / len(e)), sum(i for _, i in e) / len(e))
              for d, e in errors.items()]
    same(rows(fleet.forecast_backtest(spark, root)), sorted(wanted, key=_sort_key))


@pytest.mark.parametrize("run", ["first", "again"])
def test_every_table_of_the_chain_equals_its_own_job(spark, run):
    root = data_dir("sf0.01")
    monitor.fleet_monitor_backfill(spark, root)
    base = job_dir(spark, "fleet_monitor_backfill", root)
    for table, job in {"anomalies": monitor.efficiency_anomalies, "forecast": monitor.utilization_forecast, "waste": monitor.high_util_waste,
                       "alerts": monitor.efficiency_alerts, "capacity_risk": monitor.capacity_risk, "remediation": monitor.remediation_actions}.items():
        same(rows(spark.read.parquet(f"{base}/{table}")), rows(job(spark, root)))
    assert spark.read.json(f"{base}/lake/alerts").count() == spark.read.parquet(f"{base}/alerts").count()
