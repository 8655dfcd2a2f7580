"""Mixing documents of several sources to target shares by balanced sampling.

Every document of a source gets the same expected number of copies, target / source size. The whole
part is taken outright; the fraction is an inclusion probability, and the cube method turns these
probabilities into choices while it keeps the source's word total and document count: it moves the
probabilities of three documents at a time along the direction that changes neither, until one of
them is 0 or 1. This flight runs in chunks of a source; the few undecided documents of all chunks fly
again together, until one small landing problem per source remains."""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Sequence
from itertools import cycle, islice, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmeter.llm.tables import stored

CHUNK = 2000
_EDGE = 1e-9


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sources: Sequence[str | None]) -> list[float]:
    """Weights 1, 2, 3, repeating."""
    return list(islice(cycle([1.0, 2.0, 3.0]), len(sources)))


def source_targets(sizes: Sequence[int], weights: Sequence[float], most_copies: float = 3) -> list[float]:
    """Splits the sum of `sizes` by weight; no target exceeds `most_copies` times its size, and what
    is cut off goes to the others by weight."""
    targets, left = [0.0] * len(sizes), float(sum(sizes))
    open_ = [k for k, w in enumerate(weights) if w > 0]
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if weights[k] * unit > most_copies * sizes[k]]
        for k in full or open_:
            targets[k] = most_copies * float(sizes[k]) if full else weights[k] * unit
        if not full:
            break
        left -= sum(targets[k] for k in full)
        open_ = [k for k in open_ if k not in full]
    return targets


def flight(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Chances after the flight phase: all but at most two are 0 or 1; the sums of the chances and of
    chances times sizes are unchanged."""
    chances, draws = chances.astype(float).copy(), iter(rng.random(len(chances) + 3))
    waiting = iter(np.flatnonzero((chances > _EDGE) & (chances < 1 - _EDGE)))
    pool = list(islice(waiting, 3))
    while len(pool) > 1:
        s = [float(sizes[k]) for k in pool]
        move = [s[1] - s[2], s[2] - s[0], s[0] - s[1]] if len(pool) == 3 else [0.0, 0.0]
        if not any(move):
            if s[0] != s[1]:
                break
            move = [1.0, -1.0, 0.0][: len(pool)]
        up = min(((1 - chances[k]) if m > 0 else chances[k]) / abs(m) for k, m in zip(pool, move) if m)
        down = min((chances[k] if m > 0 else (1 - chances[k])) / abs(m) for k, m in zip(pool, move) if m)
        step = up if next(draws) * (up + down) < down else -down
        for k, m in zip(pool, move):
            chances[k] += step * m
            if chances[k] < _EDGE or chances[k] > 1 - _EDGE:
                chances[k] = round(chances[k])
        pool = [k for k in pool if 0 < chances[k] < 1]
        pool += islice(waiting, 3 - len(pool))
    return chances


def landing(chances: np.ndarray, sizes: np.ndarray, repairs: int = 20) -> np.ndarray:
    """Decides the few chances that a flight leaves so that the total size changes least, then
    reverses single decisions while that brings the total closer."""
    open_ = np.flatnonzero((chances > 0) & (chances < 1))
    goal = (chances[open_] * sizes[open_]).sum()
    best = min(product((0.0, 1.0), repeat=len(open_)), key=lambda c: (abs((np.array(c) * sizes[open_]).sum() - goal), c))
    chances = chances.copy()
    chances[open_] = best
    missing = goal - (chances[open_] * sizes[open_]).sum()
    for _ in range(repairs):
        gains = np.where(chances == 1, -sizes, sizes)
        turned = np.abs(missing - gains).argmin()
        if abs(missing - gains[turned]) >= abs(missing) - 0.5:
            break
        missing -= gains[turned]
        chances[turned] = 1 - chances[turned]
    return chances


def _flown(last: bool):
    def fly(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # Large documents fly first, so that those left to the landing are small.
        rows = rows.sort_values(["total", "doc_id", "size"], ascending=[False, True, True], kind="stable")
        sizes = rows["total"].to_numpy(float)
        chances = flight(rows["chance"].to_numpy(float), sizes, np.random.default_rng(zlib.crc32(repr(key).encode())))
        return rows.assign(chance=landing(chances, sizes) if last else chances)
    return fly


def mix_sources(docs: DataFrame, weights: Callable[[Sequence[str | None]], Sequence[float]] = cycling_weights,
                most_copies: int = 3) -> DataFrame:
    """One row per row of `docs (doc_id, text, source, ...)`: doc_id, source, size (words),
    source_size, target (words, of the source), copies, taken (size times copies).

    The mix has as many words as `docs`. `weights` gives one weight per source, the sources ordered
    by code point with null last. Every copy count is the floor or the ceiling of target / source_size, so
    at most `most_copies`, and the choice is the same in every run. A null text has size 0. Rows
    equal in doc_id, source and size are taken alike. Other columns are ignored. One row per source
    reaches Spark's driver: sources are what a mix names weights for."""
    measured = stored(docs.select("doc_id", "source", word_count("text").alias("size"))
                      .groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")), "sizes")
    totals = measured.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")), F.count(F.lit(1))).collect()
    totals.sort(key=lambda r: (r[0] is None, r[0] or ""))
    targets = source_targets([r[1] for r in totals], weights([r[0] for r in totals]), most_copies)
    plan = []
    for (source, size, units), target in zip(totals, targets):
        share = target / size if size else 0.0
        whole = math.floor(share + _EDGE)
        plan.append((source, size, target, whole, max(0.0, share - whole), math.ceil(units / CHUNK)))
    fields = [docs.select("source").schema[0], *(T.StructField(n, t) for n, t in (
        ("source_size", T.LongType()), ("target", T.DoubleType()), ("whole", T.LongType()), ("chance", T.DoubleType()), ("chunks", T.LongType())))]
    plan_rows = docs.sparkSession.createDataFrame(plan, T.StructType(fields)).withColumnRenamed("source", "s")
    units = (measured.join(F.broadcast(plan_rows), F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .withColumn("total", F.col("size") * F.col("rows")))

    decided, level, chunks = [], 0, max([p[5] for p in plan], default=1)
    while True:
        last = chunks <= 1
        part = F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), F.greatest("chunks", F.lit(1).cast("long")))
        units = units.withColumn("part", part)
        flown = stored(units.groupBy("source", "part").applyInPandas(_flown(last), units.schema), "flight")
        units = units.drop("part")
        if last:
            decided.append(flown)
            break
        decided.append(flown.where("chance in (0, 1)"))
        # At most two documents of a chunk stay undecided.
        units = flown.where("chance not in (0, 1)").drop("part").withColumn("chunks", F.ceil(2 * F.col("chunks") / CHUNK))
        chunks, level = math.ceil(2 * chunks / CHUNK), level + 1
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    copies = F.col("whole") + F.col("chance").cast("long")
    return (result.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")))
