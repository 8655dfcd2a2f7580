"""Free-text remediation advice per idle event from a caller-supplied text model.

Each event summary is sent to `predict` (a function from a list of prompts to a list of
replies) in Arrow batches with ``mapInPandas``, which is the lateral join of every event row to
the model's reply. Only the generic event summary leaves the cluster. Because a retried task
calls the model again, callers should persist the result (the job does) rather than recompute
it.

`ReplyStore` goes further: it keeps every reply in a lasting table and asks the model only for
summaries that are not there yet.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmeter.session import path_exists
from fleetmeter.sources.versions import publish

OUTPUT_SCHEMA = T.StructType([
    T.StructField("deployment_id", T.StringType()),
    T.StructField("gpu_uuid", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("recommendation", T.StringType()),
])

_UTIL = re.compile(r"avg_util=([0-9.]+)")


def rule_based_model(prompts: list[str]) -> list[str]:
    """A deterministic local stand-in for a hosted text model: one recommendation per prompt,
    scaled by the utilization the summary reports."""
    out = []
    for p in prompts:
        m = _UTIL.search(p or "")
        util = float(m.group(1)) if m else None
        if util is None:
            out.append("Review the deployment's allocation against its recent load.")
        elif util < 5:
            out.append(f"Release or consolidate this GPU: it averaged {util:.2f}% utilization; "
                       "scale the deployment down by one replica.")
        else:
            out.append(f"Consolidate onto fewer GPUs: utilization averaged {util:.2f}%; "
                       "lower the replica floor or share the GPU with another model.")
    return out


def enrich_with_model(events: DataFrame, predict: Callable[[list[str]], list[str]], system_prompt: str) -> DataFrame:
    """Adds `recommendation` to every event row (event_type and summary required).

    A prompt is the caller's `system_prompt` followed by the event summary, or the summary alone
    when it is empty."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            prompts = [f"{system_prompt}\n\n{s}" if system_prompt else s for s in pdf["summary"].tolist()]
            replies = predict(prompts) if prompts else []
            yield pd.DataFrame({
                "deployment_id": pdf["deployment_id"], "gpu_uuid": pdf["gpu_uuid"],
                "window_start": pdf["window_start"], "event_type": pdf["event_type"],
                "recommendation": replies,
            })

    return events.select("deployment_id", "gpu_uuid", "window_start", "event_type", "summary").mapInPandas(
        apply, OUTPUT_SCHEMA)


class ReplyStore:
    """A lasting table of model replies: summary, asked_on, recommendation.

    Summaries go to the model in batches of about `batch_size`, each of which is committed as a whole. A
    run that fails loses its unfinished batch; the next one asks only for what is still missing."""

    SCHEMA = T.StructType([T.StructField("summary", T.StringType()), T.StructField("asked_on", T.DateType()),
                           T.StructField("recommendation", T.StringType())])

    def __init__(self, spark: SparkSession, path: str, batch_size: int = 10_000):
        self.spark, self.path, self.batch_size = spark, path, batch_size

    def replies(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).option("recursiveFileLookup", True).parquet(self.path)

    def ask(self, events: DataFrame, predict: Callable[[list[str]], list[str]], asked_on: dt.date) -> None:
        """Makes sure that every `summary` of `events` has a reply."""
        def reply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                prompts = pdf["summary"].tolist()
                yield pd.DataFrame({"summary": prompts, "recommendation": predict(prompts) if prompts else []})

        missing = events.select("summary").distinct().join(self.replies().select("summary"), "summary", "left_anti").persist()
        try:
            batches = -(-missing.count() // self.batch_size)
            for batch in range(batches):
                answered = missing.where(F.pmod(F.xxhash64("summary"), F.lit(batches)) == batch).mapInPandas(reply, "summary string, recommendation string")
                publish(answered.select("summary", F.lit(asked_on).alias("asked_on"), "recommendation"), f"{self.path}/batch-{uuid.uuid4().hex}")
        finally:
            missing.unpersist()
