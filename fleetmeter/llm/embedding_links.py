"""Near-duplicate embeddings through a pivot-permutation index.

Reference points are fixed random directions, enough of them that the average inverted list stays
short however many vectors there are. A vector is described by its `NEAREST` nearest reference
points, and the inverted lists are kept per pair of these, so two vectors meet in a list exactly when
they share at least two. The cosine, in double precision, decides every meeting. For unrelated
directions of 64 dimensions, two vectors at cosine 0.98 share two of six pivots in over 99.9% of
cases.

Equal vectors are one node with a weight. A long list is cut into blocks that are compared block by
block, each task giving counts and one edge per vector instead of all pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.components import connected_components
from fleetmeter.llm.tables import slices, stored, with_representative

NEAREST = 6
LIST_LENGTH = 16
BLOCK = 256
_PAIRS = np.array(list(combinations(range(NEAREST), 2)))


def pivot_count(vectors: int) -> int:
    """Reference points for which lists of `vectors` vectors have about `LIST_LENGTH` entries."""
    return min(8192, max(2 * NEAREST, math.ceil(math.sqrt(2 * len(_PAIRS) * vectors / LIST_LENGTH))))


@lru_cache(maxsize=4)
def _pivots(count: int, dimensions: int) -> np.ndarray:
    directions = np.random.default_rng(dimensions).normal(size=(count, dimensions)).astype(np.float32)
    return directions / np.linalg.norm(directions, axis=1, keepdims=True)


def nearest_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Ascending numbers of the `NEAREST` nearest of `count` reference points, per row."""
    likeness = vectors.astype(np.float32) @ _pivots(count, vectors.shape[1]).T
    return np.sort(np.argpartition(-likeness, NEAREST - 1, axis=1)[:, :NEAREST], axis=1).astype(np.int32)


def _described(count: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            unit, pivots, digests = ([None] * batch.num_rows for _ in range(3))
            by_length: dict[int, list[int]] = {}
            for k, values in enumerate(batch.column("embedding").to_pylist()):
                if values and None not in values:
                    vector = np.array(values, np.float64)
                    scale = np.abs(vector).max()
                    if 0 < scale < np.inf:
                        vector = vector / scale  # keeps squares of very large and very small values in range
                        unit[k] = vector / np.linalg.norm(vector)
                        digests[k] = xxhash.xxh3_128_digest((np.array(values, np.float64) + 0.0).tobytes())
                        by_length.setdefault(len(values), []).append(k)
            for rows in by_length.values():
                for k, near in zip(rows, nearest_pivots(np.stack([unit[r] for r in rows]), count)):
                    pivots[k] = near
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([None if u is None else u.tobytes() for u in unit], pa.binary()),
                 pa.array(digests, pa.binary()), pa.array(pivots, pa.list_(pa.int32()))],
                names=["vec_id", "label", "unit", "digest", "pivots"])
    return describe


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with the same `key` in a sorted partition."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        keys = rest.column(key).to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else []
        for start, end in zip(starts, starts[1:]):
            if end - start > 1:
                yield rest.slice(start, end - start)
        rest = rest.slice(starts[-1]) if len(starts) else None
    if rest is not None and rest.num_rows > 1:
        yield rest


def _linked(cosine: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "task"):
            unit = group.column("unit").to_pylist()
            unit = np.frombuffer(b"".join(unit), np.float64).reshape(len(unit), -1)
            near = unit @ unit.T >= cosine
            block = group.column("block").to_numpy()
            if block.min() < block.max():
                near &= block[:, None] != block
            np.fill_diagonal(near, False)
            a, b = np.nonzero(near)
            if not len(a):
                continue
            ids, copies = group.column("vec_id").to_numpy(), group.column("copies").to_numpy()
            pivots = np.array(group.column("pivots").to_pylist(), np.int32)
            # A pair meets in a list for every two shared pivots; the list of the first two counts it.
            shared = (pivots[a][:, :, None] == pivots[b][:, None, :]).any(axis=2)
            first = shared.argmax(axis=1)
            shared[np.arange(len(a)), first] = False
            second = shared.argmax(axis=1)
            here = group.column("pair")[0].as_py()
            counted = (pivots[a, first].astype(np.int64) << 32 | pivots[a, second]) == here
            links = np.bincount(a[counted], copies[b[counted]], minlength=len(ids)).astype(np.int64)
            least = ids.copy()
            while True:
                lower = np.minimum(least, np.where(near, least, np.iinfo(np.int64).max).min(axis=1))
                if (lower == least).all():
                    break
                least = lower
            rows = near.any(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(least[rows]), pa.array(links[rows])],
                                             names=["a", "b", "links"])
    return link


def linked_embeddings(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per row of `vectors (vec_id long, embedding array, label, ...)`: vec_id, n_links,
    component_id, kept.

    Vectors link when their labels are equal, their lengths are equal and their cosine reaches
    `cosine`. `n_links` counts the other rows linked directly, `component_id` is the smallest vec_id
    reachable over links, `kept` whether it is the row's own. Rows with a null label, a null, empty
    or zero vector, or null or non-finite components link with nothing. A row without a vec_id is
    kept and has no links or component. Other columns are ignored."""
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    label = vectors.schema["label"].dataType.simpleString()
    described = stored(vectors.mapInArrow(
        _described(pivot_count(largest)),
        f"vec_id long, label {label}, unit binary, digest binary, pivots array<int>"), "described_vectors")
    members = described.select("vec_id", "label", F.when(F.col("vec_id").isNotNull(), F.col("digest")).alias("digest"))
    members = stored(with_representative(members, "vec_id", ["label", "digest"]), "vector_members")

    nodes = stored(members.where("vec_id = rep and label is not null and digest is not null").select("vec_id", "copies").distinct()
                   .join(described.dropDuplicates(["vec_id"]), "vec_id"), "vector_nodes")
    pair = F.explode(F.array(*[F.shiftleft(F.col("pivots")[int(i)].cast("long"), 32).bitwiseOR(F.col("pivots")[int(j)].cast("long"))
                               for i, j in _PAIRS]))
    listed = nodes.select("vec_id", "label", F.octet_length("unit").alias("size"), pair.alias("pair"))
    listed = listed.select("vec_id", "pair", F.xxhash64("label", "size", "pair").alias("list"))
    lengths = stored(listed.groupBy("list").count().where("count > 1")
                     .select("list", F.ceil(F.col("count") / BLOCK).alias("blocks")), "list_lengths")
    placed = (listed.join(lengths, "list")
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("vec_id", "pair", "block", F.xxhash64("list", F.least("block", "other"), F.greatest("block", "other")).alias("task")))
    found = stored(placed.join(nodes.select("vec_id", "copies", "unit", "pivots"), "vec_id")
                   .repartition("task").sortWithinPartitions("task")
                   .mapInArrow(_linked(cosine), "a long, b long, links long"), "vector_links")
    components = connected_components(found)
    counts = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    graph = stored(counts.join(components, "node", "left").withColumnRenamed("node", "rep"), "vector_graph")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("digest").isNotNull()
    return (members.join(graph, "rep", "left")
            .select("vec_id",
                    F.when(usable, F.col("copies") - 1 + F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
                    F.when(usable, F.coalesce("component", "rep")).otherwise(F.col("vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
