"""The topic stream over several micro-batches, and over tables stored as folders of part files.

The telemetry records here are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from fleetmeter import schema as S
from fleetmeter.operators.scrapes import explode_samples, scrape_to_telemetry

HOUR_MS = 3_600_000
T0 = 1_793_577_600_000


def record(ts: int, **changes) -> str:
    values = {f.name: "x" if f.dataType.simpleString() == "string" else 1 for f in S.TELEMETRY_SCHEMA}
    return json.dumps(values | {"ts": ts} | changes)


def messages(spark, values: list[str | None], first: int = 0):
    rows = [(0, first + k, "x", v, None) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, S.MESSAGE_SCHEMA)


def scrapes(spark, body: str):
    return spark.createDataFrame([("d", "m", T0, "dcgm", body)], S.SCRAPE_SCHEMA)


def test_very_long_label_values(spark):
    body = 'A{UUID="GPU-a",note="' + "x" * 100_000 + '"} 1\nB{note="' + '\\"' * 50_000 + '"} 2'
    found = explode_samples(scrapes(spark, body)).select("metric", F.length(F.col("labels")["note"]).alias("n")).collect()
    assert sorted(map(tuple, found)) == [("A", 100_000), ("B", 50_000)]


@pytest.mark.parametrize("body,device", [('A{UUID="GPU-a"} 1\nB{UUID="GPU-b"} NaN', "GPU-a"),
                                         ('B{UUID="GPU-b"} NaN\nA{UUID="GPU-a"} 1', "GPU-a"), ('B{UUID="GPU-b"} NaN', "GPU-unknown")])
def test_device_id_ignores_samples_without_a_finite_value(spark, body, device):
    assert scrape_to_telemetry(scrapes(spark, body)).first()["gpu_uuid"] == device
