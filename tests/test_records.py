"""Record jobs: keyed messages and the JSON lake round-trip exactly, dedup merges are
idempotent, reset-aware deltas and counter decreases match a brute-force pass, and the
approximate TTFT percentile keeps its rank-error promise."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from fleetmeter import schema as S
from fleetmeter.operators.windows import COUNTERS, counter_decreases, reset_aware_deltas, window_metrics, with_previous
from fleetmeter.plans import fleet, monitor, records
from fleetmeter.sources.lake import write_lake
from fleetmeter.sources.tables import read_table

from comparing import _close, _norm, _sort_key, data_dir


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def test_keyed_records_round_trip(spark):
    root = data_dir("odd")
    tel = read_table(spark, root, "gpu_telemetry")
    msgs = records.keyed_telemetry_records(spark, root).collect()
    assert len(msgs) == tel.count()
    back = []
    for m in msgs:
        d = json.loads(m.msg_value)
        assert m.msg_key == d["deployment_id"] and list(d) == S.TELEMETRY_COLUMNS
        back.append(tuple(float("nan") if v == "NaN" else v for v in d.values()))
    want = _rows(tel)
    got = sorted((tuple(_norm(v) for v in r) for r in back), key=_sort_key)
    assert all(_close(a, b) for a, b in zip(got, want))


def test_lake_round_trip(spark):
    root = data_dir("odd")
    lake = records.raw_telemetry_lake(spark, root)
    tel = read_table(spark, root, "gpu_telemetry")
    assert lake.count() == tel.count()
    assert all(_close(a, b) for a, b in zip(_rows(lake.select(*S.TELEMETRY_COLUMNS)), _rows(tel)))
    hours = lake.select("event_date", "event_hour", (F.floor(F.col("ts") / 3_600_000) % 24).alias("h")).distinct()
    assert hours.where(F.col("event_hour") != F.col("h")).count() == 0


def test_dedup_merge_is_idempotent(spark):
    root = data_dir("sf0.001")
    first = records.telemetry_dedup(spark, root).count()
    assert records.telemetry_dedup(spark, root).count() == first
    assert first == read_table(spark, root, "gpu_telemetry").distinct().count()


def _brute_force(pdf, counter):
    out = []
    for _, g in pdf.sort_values(["ts", counter]).groupby(["deployment_id", "gpu_uuid"]):
        prev = None
        for ts, v in zip(g["ts"], g[counter]):
            out.append((g["deployment_id"].iat[0], g["gpu_uuid"].iat[0], ts, v, prev))
            prev = v
    return out


def test_reset_aware_deltas_and_decreases_match_brute_force(spark):
    root = data_dir("odd")
    tel = read_table(spark, root, "gpu_telemetry")
    pdf = tel.select("deployment_id", "gpu_uuid", "ts", "energy_mj", "prompt_tokens_total",
                     "generation_tokens_total").toPandas()
    sums, decreases = {}, set()
    for counter in ("energy_mj", "prompt_tokens_total", "generation_tokens_total"):
        for dep, gpu, ts, v, prev in _brute_force(pdf, counter):
            inc = 0 if prev is None else (v - prev if v >= prev else v)
            key = (dep, gpu, ts - ts % 15000, counter)
            sums[key] = sums.get(key, 0) + inc
            if prev is not None and v < prev:
                decreases.add((dep, gpu, ts, counter, prev, v))
    got = reset_aware_deltas(tel).withColumn("ws", F.unix_millis("window_start")).collect()
    assert len(got) == len({k[:3] for k in sums})
    for r in got:
        assert r.gen_tokens_win == sums[(r.deployment_id, r.gpu_uuid, r.ws, "generation_tokens_total")]
        assert r.prompt_tokens_win == sums[(r.deployment_id, r.gpu_uuid, r.ws, "prompt_tokens_total")]
        assert math.isclose(r.energy_joules_win, sums[(r.deployment_id, r.gpu_uuid, r.ws, "energy_mj")] / 1000.0)
    found = {tuple(r) for r in counter_decreases(tel).collect()}
    assert found == decreases and decreases


def test_ttft_p95_rank_error(spark):
    root = data_dir("odd")
    got = fleet.ttft_p95_hourly_approx(spark, root).withColumn("h", F.unix_millis("hour_start")).collect()
    pdf = read_table(spark, root, "gpu_telemetry").distinct().where("ttft_seconds > 0").select(
        "deployment_id", "ts", "ttft_seconds").toPandas()
    pdf["h"] = pdf["ts"] - pdf["ts"] % 3_600_000
    groups = {k: g["ttft_seconds"].to_numpy() for k, g in pdf.groupby(["deployment_id", "h"])}
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.deployment_id, r.h)]
        n = len(vals)
        assert r.n_positive == n
        assert (vals <= r.ttft_p95_approx).sum() >= 0.94 * n
        assert (vals < r.ttft_p95_approx).sum() <= 0.96 * n


def test_backfill_returns_remediation_rows(spark):
    root = data_dir("sf0.001")
    assert monitor.fleet_monitor_backfill(spark, root).count() == monitor.remediation_actions(spark, root).count()


def test_lake_files_are_compressed(spark, tmp_path):
    rows = spark.range(2500).select(F.lit("d").alias("deployment_id"), (F.col("id") + 1_700_000_000).alias("s")).coalesce(1)
    assert write_lake(rows, str(tmp_path / "lake"), F.col("s")).count() == 2500
    files = [f for f in tmp_path.glob("lake/*/*/*") if f.name.startswith("part-")]
    assert len(files) == 3 and all(f.name.endswith(".json.gz") for f in files)


def _wide_telemetry(spark, parts):
    """Telemetry of six series over a few hours, in `parts` partitions."""
    values = {"deployment_id": F.col("id") % 2, "gpu_uuid": F.col("id") % 3, "ts": F.col("id") * 5000}
    return spark.range(0, 4000, 1, parts).select(*[
        values.get(f.name, F.col("id") if f.name in COUNTERS else F.lit(1)).cast(f.dataType).alias(f.name) for f in S.TELEMETRY_SCHEMA.fields])


def test_windows_spread_with_the_input(spark):
    assert [window_metrics(_wide_telemetry(spark, parts)).rdd.getNumPartitions() for parts in (2, 6)] == [32, 96]


def test_counter_decreases_spread_with_the_input(spark):
    assert [counter_decreases(_wide_telemetry(spark, parts)).rdd.getNumPartitions() for parts in (2, 6)] == [32, 96]


def test_previous_counters_spread_with_the_input(spark):
    assert [with_previous(_wide_telemetry(spark, parts), S.SERIES_KEY).rdd.getNumPartitions() for parts in (2, 6)] == [32, 96]


def test_previous_counters_spread_a_dense_series(spark):
    rows = spark.range(0, 7200, 1, 2).select(
        *[(F.col("id") % 1).alias(k) for k in S.SERIES_KEY], (F.col("id") * 500).alias("ts"), *[F.col("id").alias(c) for c in COUNTERS])
    found = with_previous(rows, S.SERIES_KEY).withColumn("part", F.spark_partition_id()).toPandas()
    assert found["part"].value_counts().max() < 7200 / 4
    found = found.sort_values("ts")
    for c in COUNTERS:
        assert found[f"previous_{c}"].isna().tolist() == [True] + [False] * 7199
        assert found[f"previous_{c}"].tolist()[1:] == found[c].tolist()[:-1]
