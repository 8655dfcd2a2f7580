"""Removal of lines that many documents share (licences, navigation, boilerplate)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.tables import slices, stored


def line_keys(text: bytes | None, min_length: int = 1) -> list[int | None]:
    """A signed 64-bit hash per line of a UTF-8 text, white space at the ends and ASCII case aside;
    None for lines with fewer than `min_length` code points."""
    keys = []
    for line in (text or b"").lower().split(b"\n"):
        line = line.strip()
        long_enough = len(line) >= 4 * min_length or len(line.decode("utf-8", "replace")) >= min_length
        keys.append(xxhash.xxh3_64_intdigest(line) - 2**63 if long_enough else None)
    return keys


def _keyed(min_length: int):
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = [line_keys(t, min_length) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("h"), batch.column("g"), pa.array(keys, pa.list_(pa.int64()))],
                                             names=["h", "g", "keys"])
    return keyed


def _without(text: pd.Series, places: pd.Series) -> pd.Series:
    def kept(t, gone):
        if t is None or gone is None:
            return None
        lines = np.array(t.split("\n"), object)
        return "\n".join(np.delete(lines, gone))
    return pd.Series([kept(t, g) for t, g in zip(text, places)], dtype=object)


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """The rows of `docs (text string, ...)` with `text` lacking every line that occurs in at least
    `min_documents` rows, plus n_lines (before) and n_dropped.

    Lines end at a newline and are compared without white space at their ends and without ASCII
    case; lines shorter than `min_length` code points always stay. What stays keeps its order. A null
    text counts as one empty line and stays null. Repeated rows count as separate documents. All
    other columns pass through, except that input columns named n_lines or n_dropped are replaced.

    Lines travel as 64-bit hashes; whole texts are shuffled once, to meet the positions to drop."""
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # Two hashes of the whole row find it again, whatever its ids are.
    rows = docs.select(F.xxhash64(*others).alias("h"), F.hash(*others).alias("g"), F.struct(*others).alias("row"))
    keys = stored(rows.select("h", "g", F.col("row.text").cast("binary").alias("text"))
                  .mapInArrow(_keyed(min_length), "h long, g int, keys array<long>"), "line_keys")
    frequent = stored(keys.select(F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
                      .groupBy("key").count().where(F.col("count") >= min_documents).select("key"), "repeated_lines")
    places = stored(keys.select("h", "g", F.posexplode("keys").alias("place", "key")).where("key is not null")
                    .join(frequent, "key", "left_semi")
                    .groupBy("h", "g").agg(F.collect_set("place").alias("places")), "line_places")
    text = F.col("row.text")
    shortened = F.pandas_udf(_without, "string")(F.when(F.col("places").isNotNull(), text), F.col("places"))
    return (rows.join(places, ["h", "g"], "left")
            .select(*[F.when(F.col("places").isNull(), text).otherwise(shortened).alias(c) if c == "text" else F.col("row")[c].alias(c)
                      for c in others],
                    F.coalesce(F.size(F.split(text, "\n", -1)), F.lit(1)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"))
            .withColumn("n_lines", F.greatest("n_lines", F.lit(1).cast("long")))
            .withColumn("n_dropped", F.greatest("n_dropped", F.lit(0).cast("long"))))
