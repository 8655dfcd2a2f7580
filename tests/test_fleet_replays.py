"""Releases of quiet GPUs, request latency per server run, and topic schemas, against plain Python."""

from __future__ import annotations

import json
import math

import pytest

from fleetmeter import schema as S
from fleetmeter.operators.drift import topic_schemas
from fleetmeter.operators.latency import request_latency, server_histograms
from fleetmeter.plans import topic
from fleetmeter.operators.releases import scale_to_zero_replay

from comparing import data_dir

# A made-up telemetry record for the test.
RECORD = {"deployment_id": "d", "model_id": "m", "gpu_uuid": "g", "gpu_model": "X", "ts": 0, "gpu_util_pct": 5.0, "energy_mj": 0,
          "prompt_tokens_total": 0, "generation_tokens_total": 0, "num_requests_running": 0}


def _replayed(rows, holds=(1, 2, 5, 10)):
    """The same replay, one GPU after the other."""
    windows = {}
    for r in {tuple(sorted((k, repr(v)) for k, v in r.items())): r for r in rows}.values():
        windows.setdefault((r["deployment_id"], r["gpu_uuid"], r["ts"] // 15000), []).append(r)
    out = {}
    quiet = {k: sum(r["gpu_util_pct"] for r in v) / len(v) < 25 and max(r["num_requests_running"] for r in v) <= 0 for k, v in windows.items()}
    for (d, g, w), v in sorted(windows.items()):
        place = 0
        while quiet.get((d, g, w - place), False):
            place += 1
        energy = (max(r["energy_mj"] for r in v) - min(r["energy_mj"] for r in v)) / 1000
        for h in holds:
            t = out.setdefault((d, h), [0, 0, 0, 0, 0.0])
            t[0] += 1
            t[1] += place == 4 * h + 1
            t[2] += place > 4 * h and quiet.get((d, g, w + 1)) is False
            t[3] += place > 4 * h
            t[4] += energy if place > 4 * h else 0
    return out


def _check_replay(df, want):
    got = {(r["deployment_id"], r["hold_minutes"]): r for r in df.collect()}
    assert got.keys() == want.keys()
    for k, (n, releases, wakes, released, joules) in want.items():
        r = got[k]
        assert (r["releases"], r["wake_ups"]) == (releases, wakes), k
        assert math.isclose(r["gpu_hours"], n / 240) and math.isclose(r["released_gpu_hours"], released / 240)
        assert math.isclose(r["saved_joules"], joules, abs_tol=1e-6) and math.isclose(r["saved_usd"], released / 240 * 0.8508)


def test_replay_with_a_gap_a_wake_up_and_a_running_request(spark):
    def gpu(name, quiet):
        return [{**RECORD, "gpu_uuid": name, "ts": 15000 * w + s, "energy_mj": 1000 * w + s, "num_requests_running": 0 if q == "q" else 1}
                for w, q in enumerate(quiet) if q != "-" for s in (0, 9000)]
    rows = gpu("wakes", "qqqqqqqqqqb") + gpu("gap", "qqqqq-qqqqqqb") + gpu("ends", "bqqqqq")
    df = spark.createDataFrame([tuple(r.get(c) for c in S.TELEMETRY_COLUMNS) for r in rows], S.TELEMETRY_SCHEMA)
    want = _replayed(rows)
    assert want["d", 1][1:4] == [4, 2, 6 + 1 + 2 + 1] and want["d", 2][1:4] == [1, 1, 2] and want["d", 5][1:4] == [0, 0, 0]
    _check_replay(scale_to_zero_replay(df, 0.8508), want)


def _body(count, buckets, more=""):
    lines = [f'vllm:time_to_first_token_seconds_count{{m="a"}} {count}']
    lines += [f'vllm:time_to_first_token_seconds_bucket{{m="a",le="{le}"}} {n}' for le, n in buckets.items()]
    return "\n".join(lines) + "\n" + more


def test_latency_per_server_run(spark):
    # Made-up histograms: two runs of one server, and one server whose slowest requests pass every bound.
    second = 'vllm:time_to_first_token_seconds_bucket{m="b",le="1"} 10\nvllm:time_to_first_token_seconds_bucket{m="b",le="+Inf"} 10'
    rows = [("a", "m", 1, _body(50, {"0.5": 50, "1.0": 50, "+Inf": 50})),
            ("a", "m", 3_700_000, _body(100, {"0.5": 50, "1.0": 90, "2.0": 100, "+Inf": 100})),
            ("a", "m", 3_800_000, _body(5, {"1.0": 0, "+Inf": 0})),
            ("a", "m", 9_000_000, _body(90, {"0.5": 80, "1.0": 90, "+Inf": 90}, second)),
            ("a", "m", 9_500_000, "up 1"),
            ("b", "m", 5, _body(10, {"1.0": 1, "4.0": 2, "+Inf": 10})), ("c", "m", 5, _body(10, {"1.0": 1}))]
    df = spark.createDataFrame([{"deployment_id": d, "model_id": m, "ts": t, "source": "vllm", "body": b} for d, m, t, b in rows], S.SCRAPE_SCHEMA)
    got = {(r[0], r[2]): tuple(r[3:]) for r in request_latency(server_histograms(df)).collect()}
    assert got == {
        ("a", 1): (3_700_000, 100.0, 0.9, pytest.approx(1.5), None, None),
        ("a", 3_800_000): (9_000_000, 90.0, 1.0, pytest.approx(0.5 + 0.5 * 15 / 20), None, None),
        ("b", 5): (5, 10.0, 0.1, 4.0, None, None), ("c", 5): (5, 10.0, None, None, None, None)}


def test_schemas_name_fields_and_types(spark):
    base = {k: v for k, v in RECORD.items() if k != "ts"}
    values = [json.dumps(RECORD), json.dumps(dict(reversed(RECORD.items())), indent=1), json.dumps({**base, "é": [1], "Z": {"a": 1}}),
              '{"a": 1.0, "b": 12345678901234567890, "c": 1e3, "d": true, "e": null, "f": -4}', "{}", "[1]", None, "x"]
    df = spark.createDataFrame([(0, i, "d", v, None) for i, v in enumerate(values)], S.MESSAGE_SCHEMA)
    got = {r["schema_text"]: r for r in topic_schemas(df).collect()}
    kinds = {int: "integer", float: "number", str: "string"}
    text = ",".join(f"{k}:{kinds[type(v)]}" for k, v in sorted(RECORD.items()))
    assert (got[text]["messages"], got[text]["conforming_messages"], got[text]["missing_fields"]) == (2, 2, [])
    (drifted,) = [r for t, r in got.items() if "é:array" in t]
    assert drifted["schema_text"].startswith("Z:object,") and drifted["unknown_fields"] == ["Z", "é"] and drifted["missing_fields"] == ["ts"]
    assert "a:number,b:integer,c:number,d:boolean,e:null,f:integer" in got
    assert got[""]["missing_fields"] == sorted(S.REQUIRED_FIELDS) and len(got) == 4


def test_schemas_add_up_to_all_decodable_messages(spark):
    root = data_dir("odd")
    rows = topic.topic_schema_drift(spark, root).collect()
    bad = topic.quarantine_messages(spark, root).where("reason = 'not_json'").count()
    total = spark.read.parquet(f"{root}/telemetry_messages.parquet").count()
    assert sum(r["messages"] for r in rows) == total - bad
    assert sum(r["conforming_messages"] for r in rows) == topic.conform_telemetry(spark, root).count()
