"""Jobs that fit per-series models in Python workers or call a text model. Each public
function takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.operators import arima, rules
from fleetmeter.operators.enrich import ReplyStore, enrich_with_model, rule_based_model
from fleetmeter.plans.monitor import windows
from fleetmeter.session import job_dir
from fleetmeter.sources.lake import materialize


def arima_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return arima.arima_anomalies(windows(spark, root))


def arima_forecast(spark: SparkSession, root: str) -> DataFrame:
    return arima.arima_forecast(windows(spark, root))


def llm_remediation_text(spark: SparkSession, root: str, predict=rule_based_model, system_prompt: str = "") -> DataFrame:
    """Idle-window events joined to a text model's advice; persisted, since a rerun of a task
    would call the model again. The local rule-based model needs no `system_prompt`."""
    out = enrich_with_model(rules.idle_events(windows(spark, root)), predict, system_prompt)
    return materialize(out, f"{job_dir(spark, 'llm_remediation_text', root)}/remediations")


def remediation_text_store(spark: SparkSession, root: str, predict=rule_based_model) -> DataFrame:
    """The text model's advice for every idle event, from a store that asks for each summary once.

    One run per day of events, as a daily schedule would make them."""
    base = job_dir(spark, "remediation_text_store", root)
    events = materialize(rules.idle_events(windows(spark, root)).select("summary", F.to_date("window_start").alias("day")), f"{base}/events")
    store = ReplyStore(spark, f"{base}/replies")
    for (day,) in events.select("day").distinct().orderBy("day").collect():
        store.ask(events.where(F.col("day") <= F.lit(day)), predict, day)
    counts = events.groupBy("summary").agg(F.count(F.lit(1)).alias("events"))
    return store.replies().join(counts, "summary").select("summary", "events", "asked_on", "recommendation")
