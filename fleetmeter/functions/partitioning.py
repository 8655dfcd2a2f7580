"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, streams: bool = True) -> DataFrame:
    """Spreads CPU-heavy parsing over every core.

    A batch input with fewer partitions than the cluster has cores is round-robin
    repartitioned; one that already has enough (the large case) is left alone, so no shuffle.
    A stream's micro-batch is repartitioned when `streams` is true, since file streams over a
    few files arrive as a few partitions; pass False for sources that are already wide."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(cores) if streams else df
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def spread_by(df: DataFrame, *columns: str, parts: int = 16) -> DataFrame:
    """Partitions rows by the hash of `columns`, `parts` times as finely as the input, so that what a task
    sorts or groups does not grow with the table. `df` should be a scan with narrow steps only, since
    its partitions are counted; a stream keeps the session's number of partitions."""
    return df.repartition(*columns) if df.isStreaming else df.repartition(parts * max(1, df.rdd.getNumPartitions()), *columns)
