"""Analysis of published frontiers: hardware efficiency, batching span, sanity flags, unit cost,
run comparison and the counter-versus-power method offset.

Frontier tables hold one row per run and concurrency, so every operator is keyed by run_id; the
specification table is a small dimension that Spark broadcasts when its measured size is under
the broadcast threshold, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.functions.columns import ratio

DEFAULT_TDP_W = 72.0
USD_PER_GPU_HOUR = 0.8508


def with_specs(frontier: DataFrame, specs: DataFrame) -> DataFrame:
    """Looks up parameter count and hardware peaks by exact model id (left join)."""
    return frontier.join(specs, "model_id", "left")


def mfu_mbu(frontier: DataFrame, specs: DataFrame) -> DataFrame:
    """J per token, model FLOP utilization and memory-bandwidth utilization per frontier point,
    from the given (rounded) values; half-even rounding."""
    f = with_specs(frontier, specs)
    mfu = F.lit(2.0) * F.col("n_params") * F.col("useful_tok_s") / F.col("peak_flops") * 100
    mbu = (F.col("bytes_per_param") * F.col("n_params") * F.col("gen_tok_s")
           / (F.col("concurrency") * F.col("peak_bw")) * 100)
    return f.select(
        "run_id", "concurrency",
        F.bround(F.col("j_per_1k") / 1000, 3).alias("j_per_token"),
        F.bround(mfu, 2).alias("mfu_pct"),
        F.bround(mbu, 1).alias("mbu_pct"))


def frontier_summary(frontier: DataFrame, specs: DataFrame) -> DataFrame:
    """Per run: batching span (J/1k at the lowest over the highest concurrency, unrounded) and
    the range of MFU and MBU."""
    eff = mfu_mbu(frontier, specs)
    rows = frontier.select("run_id", "concurrency", "j_per_1k").join(eff, ["run_id", "concurrency"])
    c = F.col("concurrency")
    return rows.groupBy("run_id").agg(
        F.min(c).alias("lowest_concurrency"),
        F.max(c).alias("highest_concurrency"),
        ratio(F.min_by("j_per_1k", c).cast("double"), F.max_by("j_per_1k", c)).alias("batching_span"),
        F.min("mfu_pct").alias("min_mfu_pct"),
        F.max("mfu_pct").alias("max_mfu_pct"),
        F.min("mbu_pct").alias("min_mbu_pct"),
        F.max("mbu_pct").alias("max_mbu_pct"))


def frontier_curve(frontier: DataFrame) -> DataFrame:
    """Points of each run in order of useful throughput (ties by concurrency)."""
    w = Window.partitionBy("run_id").orderBy("useful_tok_s", "concurrency")
    return frontier.select("run_id", F.row_number().over(w).alias("point_order"), "concurrency",
                           "useful_tok_s", "j_per_1k")


def frontier_sanity(frontier: DataFrame, tdp_w: float = DEFAULT_TDP_W) -> DataFrame:
    """Flags (never drops) points outside the power envelope or whose J/1k fails to fall
    against the run's next lower concurrency."""
    w = Window.partitionBy("run_id").orderBy("concurrency")
    return frontier.select(
        "run_id", "concurrency",
        (F.col("power_w") <= tdp_w).alias("power_within_envelope"),
        (F.col("j_per_1k") < F.lag("j_per_1k").over(w)).alias("j_falls"))


def unit_cost(frontier: DataFrame, usd_per_hour: float = USD_PER_GPU_HOUR) -> DataFrame:
    """USD per million useful tokens from the given (rounded) throughput, 2 decimals."""
    per_1m = ratio(F.lit(usd_per_hour), F.col("useful_tok_s") * 3600) * 1e6
    return frontier.select("run_id", "concurrency", "useful_tok_s",
                           F.bround(per_1m, 2).alias("usd_per_1m_useful_tokens"))


def compare_frontiers(frontier: DataFrame, base_run: str | None = None) -> DataFrame:
    """Every other run against `base_run`, concurrency by concurrency: percent change in J/1k.

    Without `base_run` the least run_id is the base. The base side holds at most one row per
    concurrency level, so the equi-join on concurrency is a broadcast-sized join."""
    if base_run is None:
        chosen = frontier.agg(F.min("run_id").alias("_base_id"))
    else:
        chosen = frontier.sparkSession.createDataFrame([(base_run,)], "_base_id string")
    base = (frontier.join(chosen, frontier["run_id"] == chosen["_base_id"])
            .select("_base_id", "concurrency", F.col("useful_tok_s").alias("base_useful_tok_s"),
                    F.col("j_per_1k").alias("base_j_per_1k")))
    other = frontier.select(F.col("run_id").alias("other_run_id"), "concurrency",
                            F.col("useful_tok_s").alias("other_useful_tok_s"),
                            F.col("j_per_1k").alias("other_j_per_1k"))
    joined = other.join(base, "concurrency").where(F.col("other_run_id") != F.col("_base_id"))
    delta = ratio(F.col("other_j_per_1k") - F.col("base_j_per_1k"), "base_j_per_1k") * 100
    return joined.select("other_run_id", "concurrency", "base_useful_tok_s", "base_j_per_1k",
                         "other_useful_tok_s", "other_j_per_1k", F.bround(delta, 0).alias("delta_pct"))


def method_offset(frontier: DataFrame) -> DataFrame:
    """How far the counter method sits above the power method, per point and as a run median."""
    rows = frontier.where(F.col("j_per_1k_counter").isNotNull()).select(
        "run_id", "concurrency",
        F.bround(ratio(F.col("j_per_1k_counter") - F.col("j_per_1k"), "j_per_1k") * 100, 1).alias("offset_pct"))
    # Median as the mean of the two middle values (one value when the count is odd): the lower
    # middle of x and of -x, averaged, which is exact rather than interpolated.
    lower_mid = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY offset_pct)")
    upper_mid = -F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY -offset_pct)")
    med = rows.groupBy("run_id").agg(((lower_mid + upper_mid) / 2).alias("run_median_offset_pct"))
    return rows.join(med, "run_id").select("run_id", "concurrency", "offset_pct", "run_median_offset_pct")
