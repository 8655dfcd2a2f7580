"""Archives, results reports, medians and the timeline's filters."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import statistics
from fleetmeter.plans import sweeps
from fleetmeter.sources.tables import read_archive, write_archive

from comparing import data_dir


def test_archives_hold_one_gzipped_file_per_run_and_read_back_unchanged(spark, tmp_path):
    samples = spark.read.parquet(f"{data_dir('sf0.001')}/sweep_samples.parquet").limit(3)
    ids = ["a/b c=%41:é\"\n", "", " x "]
    rows = [(i, *r[1:]) for i in ids for r in samples.collect()]
    made = spark.createDataFrame(rows, samples.schema)
    path = write_archive(made, str(tmp_path / "archive"))
    files = glob.glob(f"{path}/*/*.json.gz")
    assert len(files) == len(ids)
    assert sorted(len(gzip.open(f).readlines()) for f in files) == [3, 3, 3]
    back = read_archive(spark, path)
    assert back.columns == made.columns
    assert sorted(map(repr, back.collect())) == sorted(map(repr, made.collect()))


def test_archive_report_extends_the_frontier_by_idle_points(spark):
    root = data_dir("odd")
    report = {(r["run_id"], r["concurrency"]): r for r in sweeps.sweep_archive_report(spark, root).collect()}
    frontier = sweeps.sweep_frontier(spark, root).collect()
    idle = [r for r in sweeps.idle_power_baseline(spark, root).collect() if r["idle_rows"]]
    assert frontier and idle and len(report) == len(frontier) + len(idle)
    for f in frontier:
        r = report[f["run_id"], f["concurrency"]]
        assert all(r[c] == f[c] for c in ("power_w", "useful_tok_s", "j_per_1k", "j_per_1k_counter"))
        if f["useful_tok_s"]:
            assert abs(r["usd_per_1m_useful_tokens"] - 0.8508 / (f["useful_tok_s"] * 3600) * 1e6) < 0.0051
    for i in idle:
        r = report[i["run_id"], 0]
        assert (r["power_w"], r["gpu_util_pct"], r["useful_tok_s"], r["j_per_1k"]) == (i["idle_power_w"], round(i["idle_util"]), 0.0, None)
