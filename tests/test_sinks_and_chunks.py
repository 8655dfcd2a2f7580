"""Frontier CSV round trip (NULL as an empty field), the chunked previous-row scan across
chunk boundaries and gaps, and sweep phases computed over many small chunks."""

from __future__ import annotations

import os
import tempfile

import pytest
from fleetmeter.operators.windows import with_previous
from fleetmeter.sources.frontier_csv import read_frontier, write_frontier


def test_frontier_csv_round_trip(spark):
    rows = [("run-a", 1, 48.1, 19.9, 17.9, 2417, 2681, 2587), ("run-a", 32, 72.0, 541.4, 488.1, 133, 148, None),
            ("run b", 2, 51.8, 38.9, 35.1, 1331, 1476, 1397)]
    df = spark.createDataFrame(rows, "run_id string, concurrency int, power_w double, useful_tok_s double, "
                                     "gen_tok_s double, j_per_1k long, j_per_1k_gen_only long, j_per_1k_counter long")
    path = os.path.join(tempfile.mkdtemp(prefix="frontier-"), "csv")
    write_frontier(df, path)
    assert sorted(read_frontier(spark, path).collect()) == sorted(df.collect())
    run_dirs = sorted(d for d in os.listdir(path) if d.startswith("run_id="))
    assert len(run_dirs) == 2
    lines = []
    for d in run_dirs:
        for f in os.listdir(os.path.join(path, d)):
            if f.endswith(".csv"):
                with open(os.path.join(path, d, f)) as fh:
                    lines.append(fh.read().splitlines())
    assert all(f[0].startswith("concurrency,power_w") for f in lines)
    assert any(line.endswith(",") for f in lines for line in f[1:])   # NULL counter value: empty field


def test_previous_value_crosses_chunks_and_gaps(spark):
    hour = 3_600_000
    data = [("d", "g", t, v) for t, v in [(10, 5), (hour - 1, 7), (hour + 5, 3), (5 * hour, 9), (5 * hour, 2),
                                          (5 * hour + 1, 4)]]
    df = spark.createDataFrame(data, "deployment_id string, gpu_uuid string, ts long, value long")
    got = sorted((r.ts, r.value, r.previous_value)
                 for r in with_previous(df, ["deployment_id", "gpu_uuid"], ["value"]).collect())
    assert got == [(10, 5, None), (hour - 1, 7, 5), (hour + 5, 3, 7), (5 * hour, 2, 3), (5 * hour, 9, 2),
                   (5 * hour + 1, 4, 9)]


def test_concurrent_writes_return_in_order_and_raise_after_all_finish(spark, tmp_path):
    from fleetmeter.sources.lake import concurrently, materialize

    df = spark.range(5)
    first, second = concurrently(lambda: materialize(df, str(tmp_path / "a")).count(),
                                 lambda: materialize(df.selectExpr("id * 2 AS id"), str(tmp_path / "b")).count())
    assert (first, second) == (5, 5)

    def fail():
        raise ValueError("made-up failure for the test")

    with pytest.raises(ValueError):
        concurrently(fail, lambda: materialize(df, str(tmp_path / "c")))
    assert spark.read.parquet(str(tmp_path / "c")).count() == 5
