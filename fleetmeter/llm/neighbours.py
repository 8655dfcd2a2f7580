"""Passing over a table in id order together with each row's successor."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.tables import slices


def map_with_next(docs: DataFrame, prepare: Callable[[str], Any], combine: Callable[[Any, Any], tuple],
                  columns: str) -> DataFrame:
    """`combine(this, next)` for every row of `docs (doc_id long, text string, ...)`, as the given
    columns after doc_id.

    `prepare` turns a text (null: empty) into what `combine` takes, once per row. The successor has
    the next doc_id, after the last the first; rows with equal ids follow each other by text, null ids
    come first. The texts are shuffled once: rows go to ranges of ids, and the first row of a range is
    also sent to the range before it. Only the ranges' first ids pass through Spark's driver."""
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("order"),
                       F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = 8 * partitions
    cuts = docs.agg(F.percentile_approx("order", [k / ranges for k in range(ranges)], 10 * ranges)).first()[0]
    cuts = sorted(set(cuts or []))
    firsts = np.array(cuts, np.int64)  # percentile_approx returns values of the column
    if len(firsts):
        firsts[0] = docs.agg(F.min("order")).first()[0]

    @F.pandas_udf("array<struct<range:int,after:boolean>>")
    def places(order: pd.Series) -> pd.Series:
        here = np.searchsorted(firsts, order.to_numpy(), side="right") - 1
        starts = firsts[here] == order.to_numpy()
        return pd.Series([[{"range": h, "after": False}, {"range": (h - 1) % len(firsts), "after": True}] if s
                          else [{"range": h, "after": False}] for h, s in zip(here.tolist(), starts.tolist())])

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in slices(batches, 128):
            out = []
            for row in batch.to_pylist():
                place = row["range"]
                if held and held[0] != place:
                    held = None
                if row["after"] and not held:
                    continue  # the successor has been used
                ready = prepare(row["text"])
                if held:
                    out.append((held[1], *combine(held[2], ready)))
                held = None if row["after"] else (place, row["doc_id"], ready)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*out), types)], names=names)

    from pyspark.sql.pandas.types import to_arrow_schema
    schema = spark.createDataFrame([], f"doc_id long, {columns}").schema
    arrow = to_arrow_schema(schema)
    names, types = arrow.names, arrow.types
    placed = docs.select("order", "doc_id", "text", F.explode(places("order")).alias("p")).select("order", "doc_id", "text", "p.*")
    return (placed.repartition(partitions, "range").sortWithinPartitions("range", "after", "order", "text")
            .mapInArrow(combined, schema))
