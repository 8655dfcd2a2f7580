"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

A document is the set of its distinct shingles (runs of `WORDS` words; a shorter document is one
shingle). Every set gets `SAMPLES` MinHash values for its bands. Further samples, one minimum per range
of hashes, are folded into an odd sketch, a bitmap in which each sample flips one bit: two sketches differ in few bits exactly when the sets are very
similar, so the population count of their XOR estimates high similarities closely. Documents that
agree on a band of MinHash values are candidates; the sketches drop the unlikely ones, and the full
sets decide the rest.

Work per group of similar documents stays near linear: equal sets are one node, and members of a
band's bucket are first compared with the bucket's centre, the member that meets most documents. The
first bands come first, then all bands for members still outside the centre's component. That joins
large groups, whose original or most typical copy is the centre. What is left apart is compared only
where two sets share one of their rarest shingles, as every pair at the similarity does, so no link
between candidates is lost. With 32 bands of 4 values, a pair at similarity 0.75 is missed as a
candidate with a chance of about 5 in a million."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.llm.components import connected_components
from fleetmeter.llm.tables import slices, stored, with_representative

WORDS = 5
BANDS, BAND_ROWS = 32, 4
SAMPLES = BANDS * BAND_ROWS
#: Bands of the first comparisons, which join most groups.
FIRST_BANDS = 4
#: Ranges of hashes sampled for the odd sketch, and its bits.
BINS, SKETCH_BITS = 512, 1024
#: Sketches may differ by this many standard deviations more than expected before a pair is dropped.
DEVIATIONS = 3.5

_RNG = np.random.default_rng(20240229)
_FACTORS = _RNG.integers(0, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, SAMPLES, dtype=np.uint32)
_ODD = _RNG.integers(0, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word runs of a UTF-8 text, ASCII case and white space aside."""
    found = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes(), seed=len(found))][: len(found)], np.uint64)
    runs = np.zeros(len(found) - words + 1, np.uint64)
    for k in range(words):
        runs = runs * _ODD[0] + hashes[k : len(found) - words + 1 + k]
    return np.unique(_mixed(runs))


def minhashes(items: np.ndarray) -> np.ndarray:
    """`SAMPLES` minima of the set's hashes, each under its own linear map; the set is not empty."""
    items = (items >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for start in range(0, len(items), 512):
        values = items[start : start + 512, None] * _FACTORS
        values += _SHIFTS
        np.minimum(least, values.min(axis=0), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band for rows of MinHash values."""
    rows = samples.astype(np.uint64).reshape(len(samples), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(BAND_ROWS):
        keys = _mixed(keys * _ODD[1] + rows[:, :, k])
    return keys.view(np.int64)


def odd_sketch(items: np.ndarray) -> tuple[np.ndarray, int]:
    """Parity bitmap of a set, as 64-bit integers, and the number of samples folded into it.

    The samples are the smallest hash of each of `BINS` equal ranges, so a set of few items is
    sampled almost whole."""
    ranges = items >> np.uint64(64 - BINS.bit_length() + 1)
    samples = items[np.flatnonzero(np.concatenate([[True], ranges[1:] != ranges[:-1]]))] if len(items) else items
    parity = np.bincount((_mixed(samples) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64), len(samples)


def most_differing_bits(samples, similarity: float, lib=np):
    """The XOR population count that two sketches of `samples` samples together hardly exceed at this
    Jaccard similarity; `lib` has exp and sqrt for `samples` (numpy, or Spark's functions for a column)."""
    fill = samples / (2 * BINS)
    # A range where the smallest items differ counts twice if both sets have items in it.
    odds = (1 - similarity) * (1 + fill)
    ranges = samples / (2 * similarity + odds)
    load = 2 * ranges * odds / SKETCH_BITS
    # Deviations come from the choice of samples, less so the more of a set is sampled, and from shared bits.
    sampling = 4 * fill * fill * ranges * similarity * (1 - similarity) * lib.exp(-2 * load)
    sharing = SKETCH_BITS / 4 * (1 - (1 + 2 * load) * lib.exp(-2 * load))
    return SKETCH_BITS / 2 * (1 - lib.exp(-load)) + DEVIATIONS * lib.sqrt(sampling + sharing) + 1 + 40 / (samples + 20)


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [shingles(t) for t in batch.column("text").to_pylist()]
        sketches = [odd_sketch(s) for s in sets]
        samples = np.stack([minhashes(s) if len(s) else np.zeros(SAMPLES, np.uint32) for s in sets])
        yield pa.RecordBatch.from_arrays([
            batch.column("node"), batch.column("doc_id"), batch.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            _lists(band_keys(samples)), _lists(np.stack([s for s, _ in sketches])), pa.array([n for _, n in sketches], pa.int64())],
            names=["node", "doc_id", "text_hash", "n_shingles", "digest", "bands", "sketch", "samples"])


def _as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [shingles(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"),
             pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)], dtype=np.int32),
                                      np.concatenate(sets).view(np.int64))], names=["node", "items"])


def near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """One row per row of `docs (doc_id long, text string, ...)`: doc_id, n_shingles, component_id, kept,
    text_hash (Spark's xxhash64 of the text, which tells rows with a repeated doc_id apart).

    `component_id` is the smallest doc_id reachable over links of at least `similarity` (Jaccard, on
    full shingle sets), `kept` whether it is the row's own. A null or blank text has no shingles and
    links with nothing. A row without a doc_id has no component and is kept. Rows that repeat a
    doc_id are each judged by their own text. Other columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                        F.xxhash64("text").alias("text_hash"))
    # Every row is a node of its own, since different texts may share a doc_id.
    signed = stored(texts.withColumn("node", F.monotonically_increasing_id()).mapInArrow(
        _sign, "node long, doc_id long, text_hash long, n_shingles long, digest binary, bands array<long>, sketch array<long>, samples long"), "signatures")
    own = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "node")).alias("own")
    members = with_representative(signed.select("doc_id", "text_hash", "n_shingles", "digest", "node", own), "own", ["digest"])
    members = stored(members.select("doc_id", "text_hash", "n_shingles", "node", F.col("rep.node").alias("rep"), F.col("rep.doc_id").alias("rep_id")), "members")

    classes = members.where("node = rep").select("node")
    nodes = stored(signed.where("n_shingles > 0").join(classes, "node", "left_semi")
                   .select("node", "doc_id", "text_hash", "bands", "sketch", "samples"), "nodes")
    banded = _bucket_members(nodes)
    # The ids grow with the table, so the texts are shuffled to meet them at any size.
    compared = stored(nodes.join(banded.select("node").distinct(), "node", "left_semi")
                      .select("node", "doc_id", "text_hash", "sketch", "samples"), "compared")
    sketches = compared.select("node", "sketch", "samples")
    sets = stored(texts.join(compared.select("node", "doc_id", "text_hash").hint("merge"), ["doc_id", "text_hash"])
                  .select("node", "text").mapInArrow(_as_sets, "node long, items array<long>"), "shingle_sets")
    found = tested = None
    for pairs in (_starts, _between, _rest):
        links = _likely(pairs(banded, sets, found, similarity), sketches, similarity)
        if found is not None:
            links = links.join(tested, ["a", "b"], "left_anti")
        links = stored(links, "candidates")
        tested = links if tested is None else tested.union(links)
        if found is None or not links.isEmpty():
            links = _confirmed(links, sets, similarity)
            if found is not None:
                links = links.union(found.select(F.col("node").alias("a"), F.col("component").alias("b")))
            found = stored(connected_components(links), "components")
    smallest = stored(found.join(nodes.select("node", "doc_id"), "node").groupBy("component").agg(F.min("doc_id").alias("smallest")), "smallest_ids")
    named = stored(found.join(smallest, "component").select(F.col("node").alias("rep"), "smallest"), "named_components")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "rep_id"))
    return (members.join(named, "rep", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), "text_hash")
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"), "text_hash"))


def _near(similarity: float) -> Column:
    """Whether a_sketch and b_sketch leave the similarity possible."""
    counts = [F.bit_count(F.col("a_sketch")[k].bitwiseXOR(F.col("b_sketch")[k])) for k in range(SKETCH_BITS // 64)]
    return sum(counts[1:], counts[0]) <= most_differing_bits(F.col("a_samples") + F.col("b_samples"), similarity, F)


def _likely(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sketches leave the similarity possible."""
    left, right = (sketches.select(F.col("node").alias(c), F.col("sketch").alias(f"{c}_sketch"), F.col("samples").alias(f"{c}_samples")) for c in "ab")
    return (pairs.join(left, "a").join(right, "b")
            .where(_near(similarity))
            .select("a", "b"))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """node, band, k (the band's number) and weight, wherever another document has the same band.

    `weight` counts the documents that the node meets in all its buckets. The original of many copies has the most
    common bands, hence the greatest weight. Most bands belong to one document only, so the comparisons read this small table."""
    banded = nodes.select("node", F.posexplode("bands").alias("k", "band"))
    shared = stored(banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "shared_bands")
    weight = F.sum("size").over(Window.partitionBy("node"))
    return stored(banded.join(shared, "band").select("node", "k", "band", weight.alias("weight")), "bucket_members")


def _pairs(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _starts(banded: DataFrame, sets: DataFrame, found: None, similarity: float) -> DataFrame:
    """Every member of a bucket of the first bands with the bucket's centre, its member of greatest weight."""
    banded = banded.where(F.col("k") < FIRST_BANDS)
    centres = stored(banded.groupBy("band").agg(F.max(F.struct("weight", "node")).alias("top"))
                     .select("band", F.col("top.node").alias("centre")), "centres")
    return banded.join(centres, "band").where("centre != node").select(*_pairs("centre", "node")).distinct()


def _mixed_buckets(banded: DataFrame, found: DataFrame) -> DataFrame:
    """node, component, centre and main, the centre's component, for all members of buckets with several components."""
    placed = stored(banded.join(found, "node", "left")
                    .select("node", "band", "weight", F.coalesce("component", "node").alias("component")), "placed")
    mixed = stored(placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                              F.max(F.struct("weight", "node", "component")).alias("top"))
                   .where("least < most").select("band", F.col("top.node").alias("centre"), F.col("top.component").alias("main")), "mixed_buckets")
    return placed.join(mixed, "band").select("node", "component", "centre", "main")


def _between(banded: DataFrame, sets: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """The centre of every bucket with the members outside its component."""
    return _mixed_buckets(banded, found).where("component != main").select(*_pairs("centre", "node")).distinct()


def _rest(banded: DataFrame, sets: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """Documents outside the component of a bucket's centre with those of other components that can reach the similarity.

    Every set is put in one order, rarest shingles first. Two sets have at most as many shingles in common as either
    has left from the first common one on, so that one must come early in both, the earlier the longer the other set is.
    Documents therefore meet by an early shingle and by length, and no pair at the similarity is lost. Members
    of a large group that share only its common text hardly ever meet: their own shingles come first."""
    percent = round(100 * similarity)
    members = stored(_mixed_buckets(banded, found).groupBy("node")
                     .agg(F.min("component").alias("component"), F.max(F.col("component") != F.col("main")).alias("outside")), "open_members")
    members = stored(sets.join(members, "node").withColumn("n", F.size("items")), "open_sets")
    items = members.select("node", "component", "outside", "n", F.explode("items").alias("item"))
    shared = stored(items.groupBy("item").agg(F.count(F.lit(1)).alias("found_in")).where("found_in > 1"), "shared_shingles")
    ordered = (items.join(shared, "item").groupBy("node", "component", "outside", "n")
               .agg(F.sort_array(F.collect_list(F.struct("found_in", "item"))).alias("shared")))
    # Shingles of one document only come first and meet nothing.
    alone = F.col("n") - F.size("shared")
    least = F.ceil(percent * F.col("n") / 100)
    early = F.slice("shared", 1, F.greatest(F.col("n") - least - alone + 1, F.lit(0)).cast("int"))
    left = F.col("n") - F.col("alone") - F.col("k")
    early = stored(ordered.select("node", "component", "outside", "n", alone.alias("alone"), F.posexplode(early).alias("k", "shingle"))
                   .select("node", "component", "outside", "n", F.col("shingle.item").alias("item"),
                           (F.floor((100 + percent) * left / percent) - F.col("n")).alias("longest")), "early_shingles")

    def length_class(n: Column) -> Column:
        return F.floor(25 * F.log(n))

    mine = early.where("outside").select("item", *[F.col(c).alias(f"a_{c}") for c in ("node", "component", "n", "longest")],
                                         F.explode(F.sequence(length_class(least), length_class(F.col("longest")))).alias("length"))
    other = early.select("item", *[F.col(c).alias(f"b_{c}") for c in ("node", "component", "n", "longest")],
                         length_class(F.col("n")).alias("length"))
    return (mine.join(other, ["item", "length"])
            .where("a_component != b_component and a_n <= b_longest and b_n <= a_longest")
            .select(*_pairs("a_node", "b_node")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    left, right = (sets.select(F.col("node").alias(c), F.col("items").alias(f"{c}_items")) for c in "ab")
    both = F.size(F.array_intersect("a_items", "b_items"))
    either = F.size("a_items") + F.size("b_items") - both
    # Whole per cent on both sides keep the comparison exact.
    return pairs.join(left, "a").join(right, "b").where(100 * both >= round(100 * similarity) * either).select("a", "b")
