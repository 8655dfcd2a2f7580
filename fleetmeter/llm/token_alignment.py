"""How two tokenizers cut the same texts: groups of tokens that end together, and which tokens overlap.

Both tokenizers cut a text's bytes without gaps, so an as-of merge finds the other side's token that
covers each token's start. The merges in both directions together give every overlap. Texts are
tokenized once; token ids are stored, and the overlaps of a batch are found again where its counts
are looked up, which is far less than shuffling them."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.tables import slices, stored
from fleetmeter.llm.vocabularies import byte_level_encoder, byte_level_tokens, piece_processor, piece_tokens

#: Ids of both vocabularies stay below this.
IDS = 1 << 16
LINK_COUNTS = ["n_best", "count_sum"]


def _widths(folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of every token, by id, of the byte-level and of the piece vocabulary."""
    first = np.zeros(IDS, np.int64)
    for token, number in byte_level_tokens(folder).items():
        first[number] = len(token)
    return first, np.array([len(p) for p in piece_tokens(folder)], np.int64)


def tokenize(texts: list[str | None], folder: str) -> tuple[list[list[int]], list[list[int]]]:
    """Ids by both tokenizers of a space and each text; none where either side's bytes differ from that."""
    spelled = {number: token for token, number in byte_level_tokens(folder).items()}
    encode, pieces = byte_level_encoder(folder, special=False), piece_tokens(folder)
    first = [encode(" " + t) if t else [] for t in texts]
    second = piece_processor(folder).encode([t or "" for t in texts], num_threads=1)
    for k, text in enumerate(texts):
        if text:
            whole = (" " + text).encode()
            if b"".join(map(spelled.__getitem__, first[k])) == whole == b"".join(map(pieces.__getitem__, second[k])):
                continue
        first[k] = second[k] = []
    return first, second


class Cuts:
    """The tokens of one side of a batch: ids, rows and places in the bytes of all its texts in a row."""

    def __init__(self, column: pa.Array, widths: np.ndarray):
        ids = [np.frombuffer(b, "<u2") for b in column.to_pylist()]
        self.counts = np.array([len(i) for i in ids], np.int64)
        self.ids = np.concatenate([np.empty(0, "<u2"), *ids]).astype(np.int64)
        self.rows = np.repeat(np.arange(len(ids)), self.counts)
        self.ends = np.cumsum(widths[self.ids])
        self.starts = self.ends - widths[self.ids]

    def frame(self, side: str) -> pd.DataFrame:
        return pd.DataFrame({"row": self.rows, "start": self.starts, side: self.ids, f"{side}_start": self.starts})


def overlaps(a: Cuts, b: Cuts) -> tuple[np.ndarray, np.ndarray]:
    """Row and id pair of every two tokens whose byte ranges overlap."""
    left, right = a.frame("a"), b.frame("b")
    under_a = pd.merge_asof(left, right, on="start", by="row")
    under_b = pd.merge_asof(right, left, on="start", by="row")
    under_b = under_b[under_b["a_start"] != under_b["b_start"]]  # those that start together are in the first
    both = pd.concat([under_a, under_b])
    return both["row"].to_numpy(), both["a"].to_numpy() * IDS + both["b"].to_numpy()


@lru_cache(maxsize=1)
def _written() -> list[str]:
    """Every id followed by a comma, then by a bar, then by a semicolon."""
    return [f"{k}{mark}" for mark in ",|;" for k in range(IDS)]


def groups(a: Cuts, b: Cuts) -> tuple[np.ndarray, list[str]]:
    """Number and text of every row's groups: `a1,a2|b1;a3|b2,b3`."""
    _, last_a, last_b = np.intersect1d(a.ends, b.ends, assume_unique=True, return_indices=True)
    written, codes = _written(), np.empty(len(a.ids) + len(b.ids), np.int64)
    # A group's A tokens come after all earlier groups, its B tokens after those.
    for side, last, before, mark in ((a, last_a, np.append(0, last_b + 1), 1), (b, last_b, np.append(last_a + 1, 0), 2)):
        at = np.arange(len(side.ids))
        ends_group = np.zeros(len(side.ids), np.int64)
        ends_group[last] = 1
        codes[at + before[np.cumsum(ends_group) - ends_group]] = side.ids + IDS * mark * ends_group
    bounds = [0, *np.cumsum(a.counts + b.counts).tolist()]
    listed = ["".join(map(written.__getitem__, codes[s:e].tolist()))[:-1] for s, e in zip(bounds, bounds[1:])]
    return np.bincount(a.rows[last_a], minlength=len(a.counts)), listed


def align_tokenizers(docs: DataFrame, tokenizer_folder: str | None = None, broadcast_pairs: int = 4_000_000) -> DataFrame:
    """One row per row of `docs (doc_id, text string, ...)`: doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups.

    A is the byte-level and B the piece vocabulary; both cut a space followed by the text. `n_links` are
    the pairs of an A and a B token that overlap. The count of a pair of ids is its number of links in all
    rows: `count_sum` adds up the counts of the row's links, and `n_best` are links whose count is the
    highest of their B id, ties included. `groups` lists the ids between places where tokens of both
    sides end, as `a1,a2|b1;a3|b2,b3`. Null and empty texts, and texts that a tokenizer does not give back
    byte for byte, have no tokens: zeros and an empty `groups`. Repeated rows count each time, and other
    columns are ignored. `tokenizer_folder` must exist on every executor (default: TOKENIZER_DIR).

    Counts of `broadcast_pairs` id pairs at a time are sent to the tasks; where there are more, the
    stored tokens are passed over again for the next ones."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "a", "b", *LINK_COUNTS]
    tokens_type = f"doc_id {id_type}, a binary, b binary, n_best long, count_sum long"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sides = [pa.array([np.array(ids, "<u2").tobytes() for ids in side], pa.binary())
                     for side in tokenize(batch.column("text").to_pylist(), folder)]
            none = pa.array(np.zeros(batch.num_rows, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *sides, none, none], names=names)

    def cuts(batch: pa.RecordBatch, widths: tuple[np.ndarray, np.ndarray]) -> tuple[Cuts, Cuts]:
        return Cuts(batch.column("a"), widths[0]), Cuts(batch.column("b"), widths[1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widths = _widths(folder)
        for batch in slices(batches):
            pairs, n = np.unique(overlaps(*cuts(batch, widths))[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(n, pa.int64())], names=["pair", "n"])

    def look_up(shared: Broadcast):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            widths, (known, counts, best) = _widths(folder), shared.value
            for batch in slices(batches):
                rows, pairs = overlaps(*cuts(batch, widths))
                place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                hit = known[place] == pairs
                sums = [batch.column(c).to_numpy().copy() for c in LINK_COUNTS]
                np.add.at(sums[0], rows[hit], best[place[hit]])
                np.add.at(sums[1], rows[hit], counts[place[hit]])
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:3]), *map(pa.array, sums)], names=names)
        return add

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widths = _widths(folder)
        for batch in slices(batches):
            a, b = cuts(batch, widths)
            n_groups, listed = groups(a, b)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(n, pa.int64()) for n in (a.counts, b.counts, n_groups, a.counts + b.counts - n_groups)),
                 *(batch.column(c) for c in LINK_COUNTS), pa.array(listed, pa.string())],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", *LINK_COUNTS, "groups"])

    tokens = stored(docs.select("doc_id", "text").mapInArrow(encode, tokens_type), "tokens")
    pairs = stored(tokens.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "token_pairs")
    highest = pairs.groupBy((F.col("pair") % IDS).alias("b")).agg(F.max("n").alias("highest"))  # a row per B id
    judged = pairs.withColumn("b", F.col("pair") % IDS).join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    parts = -(-pairs.count() // broadcast_pairs)
    for part in range(parts):
        table = judged.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toPandas().sort_values("pair")
        if len(table):
            shared = docs.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy(np.int64) for c in ("pair", "n", "best")))
            tokens = tokens.mapInArrow(look_up(shared), tokens_type)
            tokens = stored(tokens, "tokens") if part + 1 < parts else tokens
    return tokens.mapInArrow(describe, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
