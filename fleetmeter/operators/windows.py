"""Tumbling-window aggregates of GPU telemetry.

A window is one GPU series (deployment_id, gpu_uuid) and one epoch-aligned, half-open 15 s
interval. The aggregation is a single ``groupBy`` whose grouping key includes the window, so a
series holding a large share of the rows still spreads over many tasks, and the partial
(map-side) aggregate shrinks the shuffle to about one row per window per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter import schema as S
from fleetmeter.functions.columns import epoch_ms_to_timestamp, ratio, window_start_ms
from fleetmeter.functions.partitioning import spread_by

COUNTERS = ("energy_mj", "prompt_tokens_total", "generation_tokens_total")


def dedup_records(df: DataFrame, columns: Sequence[str] = S.TELEMETRY_COLUMNS) -> DataFrame:
    """Drop exact repeats (at-least-once redeliveries). Spark groups NULL with NULL and NaN with
    NaN, which is the equality the record contract asks for."""
    return df.select(*columns).dropDuplicates()


def window_gauges_and_counters(size_s: int = S.WINDOW_SECONDS) -> list[Column]:
    """Aggregates of one window: mean utilization and max-minus-min counter deltas.

    Max minus min ignores the increment between windows and a reset inside the window; that is
    the monitoring definition (``reset_aware_deltas`` is the exact alternative)."""
    gen, prompt, energy = (F.col(c) for c in ("generation_tokens_total", "prompt_tokens_total", "energy_mj"))
    return [
        F.avg("gpu_util_pct").alias("avg_gpu_util"),
        (F.max(gen) - F.min(gen)).alias("gen_tokens_win"),
        (F.max(prompt) - F.min(prompt)).alias("prompt_tokens_win"),
        ((F.max(energy) - F.min(energy)) / 1000.0).alias("energy_joules_win"),
    ]


def energy_kpi(energy: str | Column = "energy_joules_win", tokens: str | Column = "gen_tokens_win") -> Column:
    """Joules per 1000 tokens; NULL when no token was produced (energy spent on nothing)."""
    return ratio(energy, tokens) * 1000


def window_metrics(telemetry: DataFrame, size_s: int = S.WINDOW_SECONDS, dedup: bool = True,
                   key: Sequence[str] = S.SERIES_KEY, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per series and window, keeping the integer ``window_start_ms`` used by the models.
    `extra` names further aggregates of a window's rows, which follow the columns below.

    Columns: key..., window_start_ms, window_start, avg_gpu_util, gen_tokens_win,
    prompt_tokens_win, energy_joules_win, joules_per_1k_tokens."""
    size_ms = size_s * 1000
    rows = telemetry.withColumn("window_start_ms", window_start_ms("ts", size_ms))
    if dedup:
        # One hash shuffle on (series, window) serves both the exact-repeat removal and the
        # window aggregate: repeats share their window, and a hot series still spreads over
        # tasks window by window.
        rows = spread_by(rows.select(*S.TELEMETRY_COLUMNS, "window_start_ms"), *key, "window_start_ms")
        rows = rows.dropDuplicates()
    out = rows.groupBy(*key, "window_start_ms").agg(
        *window_gauges_and_counters(size_s), *[c.alias(n) for n, c in (extra or {}).items()])
    return out.select(
        *key,
        "window_start_ms",
        epoch_ms_to_timestamp("window_start_ms").alias("window_start"),
        "avg_gpu_util",
        "gen_tokens_win",
        "prompt_tokens_win",
        "energy_joules_win",
        energy_kpi().alias("joules_per_1k_tokens"),
        *(extra or {}),
    )


WINDOW_COLUMNS = ["deployment_id", "gpu_uuid", "window_start", "avg_gpu_util", "gen_tokens_win",
                  "prompt_tokens_win", "energy_joules_win", "joules_per_1k_tokens"]


def window_efficiency(telemetry: DataFrame, size_s: int = S.WINDOW_SECONDS) -> DataFrame:
    """Per GPU series and 15 s window: mean utilization, counter deltas and J per 1k tokens."""
    return window_metrics(telemetry, size_s).select(*WINDOW_COLUMNS)


def useful_work(windows: DataFrame, size_s: int = S.WINDOW_SECONDS) -> DataFrame:
    """Useful tokens (prompt + generation) and their rate over the nominal window length."""
    useful = F.col("prompt_tokens_win") + F.col("gen_tokens_win")
    return windows.withColumn("useful_tokens_win", useful).withColumn(
        "useful_tokens_per_sec", F.col("useful_tokens_win") / float(size_s))


def window_useful_work(windows: DataFrame, size_s: int = S.WINDOW_SECONDS) -> DataFrame:
    """Per window useful work, J per 1k useful tokens and the prompt (prefill) share."""
    w = useful_work(windows, size_s)
    return w.select(
        "deployment_id", "gpu_uuid", "window_start", "useful_tokens_win", "useful_tokens_per_sec",
        energy_kpi("energy_joules_win", "useful_tokens_win").alias("joules_per_1k_useful"),
        ratio("prompt_tokens_win", "useful_tokens_win").alias("prefill_share"),
    )


# ---------------------------------------------------------------------------------------------
# Sequential (row-to-previous-row) logic over a series, distributed by time chunks.
# ---------------------------------------------------------------------------------------------

def with_previous(df: DataFrame, key: Sequence[str], counters: Sequence[str] = COUNTERS, chunk_ms: int = 60_000) -> DataFrame:
    """Adds ``previous_<counter>`` for each of `counters`: its value in the preceding row of the same
    `key`, rows of equal ``ts`` being in order of the counter.

    A plain ``lag`` over ``partitionBy(key)`` runs each key in one task, which breaks when one
    series holds a large share of the data. Here the windows run per key and chunk of a minute, after one
    shuffle for all counters; the first row of a chunk takes the last value of the key's previous
    non-empty chunk from a smaller per-chunk table (one row per key and minute). Minutes are many even
    where few series report densely, so tasks get about equal shares of the rows.
    """
    chunked = spread_by(df.withColumn("_chunk", F.floor(F.col("ts") / chunk_ms)), *key, "_chunk")
    local = chunked.select("*", *[F.lag(c).over(Window.partitionBy(*key, "_chunk").orderBy("ts", c)).alias(f"_local_{c}") for c in counters])
    last_of_chunk = chunked.groupBy(*key, "_chunk").agg(*[F.max_by(c, F.struct("ts", c)).alias(f"_last_{c}") for c in counters])
    wc = Window.partitionBy(*key).orderBy("_chunk")
    carry = last_of_chunk.select(*key, "_chunk", *[F.lag(f"_last_{c}").over(wc).alias(f"_carry_{c}") for c in counters])
    return local.join(carry, [*key, "_chunk"], "left").select(
        *df.columns, *[F.coalesce(f"_local_{c}", f"_carry_{c}").alias(f"previous_{c}") for c in counters])


def counter_decreases(telemetry: DataFrame) -> DataFrame:
    """Every decrease of a cumulative counter within a GPU series (resets, mixed GPUs)."""
    key = list(S.SERIES_KEY)
    rows = with_previous(telemetry.select(*key, "ts", *COUNTERS), key)
    fallen = [F.when(F.col(c) < F.col(f"previous_{c}"), F.struct(
        F.lit(c).alias("counter"), F.col(f"previous_{c}").alias("previous_value"), F.col(c).alias("value"))) for c in COUNTERS]
    return rows.select(*key, "ts", F.explode(F.array_compact(F.array(*fallen))).alias("_fall")).select(*key, "ts", "_fall.*")


def reset_aware_deltas(telemetry: DataFrame, size_s: int = S.WINDOW_SECONDS) -> DataFrame:
    """Window counter deltas that count increments across window edges and survive resets.

    Each row's increment is value - previous (or value itself after a drop, as the counter
    restarted from 0); a window sums its rows' increments. Exact repeats add 0, so no dedup
    pass is needed."""
    key = list(S.SERIES_KEY)

    def increase(counter: str) -> Column:
        value, previous = F.col(counter), F.col(f"previous_{counter}")
        return F.sum(F.when(previous.isNull(), F.lit(0)).when(value >= previous, value - previous).otherwise(value))

    rows = with_previous(telemetry.select(*key, "ts", *COUNTERS), key)
    per_window = rows.groupBy(*key, window_start_ms("ts", size_s * 1000).alias("window_start_ms")).agg(
        increase("generation_tokens_total").alias("gen_tokens_win"), increase("prompt_tokens_total").alias("prompt_tokens_win"),
        (increase("energy_mj") / 1000.0).alias("energy_joules_win"))
    return per_window.select(
        *key, epoch_ms_to_timestamp("window_start_ms").alias("window_start"), "gen_tokens_win", "prompt_tokens_win",
        "energy_joules_win").withColumn("joules_per_1k_tokens", energy_kpi())
