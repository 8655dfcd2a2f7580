"""Request latency from the histograms that model servers publish.

The servers' counters cover every request since the server started, so the last scrape of a server
run describes all of its requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.functions.columns import ratio
from fleetmeter.operators.scrapes import PASS_KEY, _parse_value, explode_samples
from fleetmeter.operators.windows import with_previous

SERVER = ["deployment_id", "model_id"]
INFINITE = float("inf")
HISTOGRAMS = {
    "ttft": "vllm:time_to_first_token_seconds",
    "token": "vllm:time_per_output_token_seconds",
    "e2e": "vllm:e2e_request_latency_seconds",
}


def server_histograms(scrapes: DataFrame) -> DataFrame:
    """Per scrape of a model server: deployment_id, model_id, ts, requests (answered since its start) and, for
    each of `HISTOGRAMS`, its buckets (le, total) by rising le. Lines that differ in other labels are added up."""
    count = f"{HISTOGRAMS['ttft']}_count"
    buckets = {name: f"{metric}_bucket" for name, metric in HISTOGRAMS.items()}
    le = _parse_value(F.col("labels")["le"])
    samples = (explode_samples(scrapes.where("source = 'vllm'"))
               .where(F.col("metric").isin(count, *buckets.values()) & ~F.isnan("value") & (F.abs("value") < INFINITE))
               .withColumn("le", F.when(F.col("metric") != count, le)))
    totals = (samples.where((F.col("metric") == count) | (F.col("le").isNotNull() & ~F.isnan("le")))
              .groupBy(*PASS_KEY, "metric", "le").agg(F.sum("value").alias("total")))
    return totals.groupBy(*PASS_KEY).agg(
        F.max(F.when(F.col("metric") == count, F.col("total"))).alias("requests"),
        *[F.sort_array(F.collect_list(F.when(F.col("metric") == metric, F.struct("le", "total")))).alias(name)
          for name, metric in buckets.items()]).where("requests is not null")


def _bucket(buckets: Column, le: float) -> Column:
    return F.get(F.filter(buckets, lambda b: b["le"] == le), F.lit(0))["total"]


def histogram_quantile(buckets: Column, q: float) -> Column:
    """The `q` quantile, linear inside its bucket; in the last, open bucket it is the greatest finite bound."""
    wanted = _bucket(buckets, INFINITE) * q
    place = F.array_position(F.transform(buckets, lambda b: b["total"] >= wanted), True).cast("int")
    own, below = F.get(buckets, place - 1), F.get(buckets, place - 2)
    low, under = F.coalesce(below["le"], F.lit(0.0)), F.coalesce(below["total"], F.lit(0.0))
    inside = low + (own["le"] - low) * ratio(wanted - under, own["total"] - under)
    return F.when(wanted > 0, F.when(own["le"] == INFINITE, below["le"]).otherwise(inside))


def request_latency(scraped: DataFrame, target_s: float = 1.0, q: float = 0.95) -> DataFrame:
    """One row per run of a model server, from `server_histograms` (a stored table, read several times).

    A run starts where the request count falls. Only the first scrapes of runs are put in order to
    find where each run ends, so a server with very many scrapes is never one task."""
    counted = with_previous(scraped.select(*SERVER, "ts", "requests", F.col("ts").alias("at")), SERVER, ["requests", "at"])
    firsts = counted.where("previous_requests is null or requests < previous_requests")
    ends = F.lead("previous_at").over(Window.partitionBy(*SERVER).orderBy("ts"))
    latest = scraped.groupBy(*SERVER).agg(F.max("ts").alias("latest"))
    runs = (firsts.select(*SERVER, F.col("ts").alias("first_ts"), ends.alias("end")).join(latest, SERVER)
            .select(*SERVER, "first_ts", F.coalesce("end", "latest").alias("ts")))
    return runs.join(scraped, [*SERVER, "ts"]).select(
        *SERVER, "first_ts", F.col("ts").alias("last_ts"), "requests",
        ratio(_bucket(F.col("ttft"), target_s), _bucket(F.col("ttft"), INFINITE)).alias("ttft_slo_share"),
        *[histogram_quantile(F.col(name), q).alias(f"{name}_p95_s") for name in HISTOGRAMS])
