"""Scrape ingestion jobs over stored exposition text. Each public function takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.operators.latency import request_latency, server_histograms
from fleetmeter.operators.scrapes import DEFAULT_GPU_MODEL, explode_samples, scrape_to_telemetry as _to_records
from fleetmeter.session import job_dir
from fleetmeter.sources.lake import materialize
from fleetmeter.sources.tables import read_table


def scrape_samples(spark: SparkSession, root: str) -> DataFrame:
    return explode_samples(read_table(spark, root, "metric_scrapes"))


def scrape_to_telemetry(spark: SparkSession, root: str, gpu_model: str = DEFAULT_GPU_MODEL) -> DataFrame:
    """Scrape passes to telemetry records, written to the telemetry table and read back."""
    records = _to_records(read_table(spark, root, "metric_scrapes"), gpu_model)
    return materialize(records, f"{job_dir(spark, 'scrape_to_telemetry', root)}/telemetry")


def request_latency_slo(spark: SparkSession, root: str) -> DataFrame:
    scraped = server_histograms(read_table(spark, root, "metric_scrapes"))
    return request_latency(materialize(scraped, f"{job_dir(spark, 'request_latency_slo', root)}/histograms"))
