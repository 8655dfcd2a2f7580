"""Packing tokenized documents into training sequences of a fixed length.

Only piece lengths are packed, in groups of some thousand pieces, so no task sees more than one
group. A best-fit packing is the first incumbent; where it uses more sequences than the token total
needs, a bin-completion search tries to save one: it takes the largest piece left, enumerates the
undominated ways to fill the rest of its sequence, and gives up a branch once the waste so far
rules out a better packing."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from operator import neg

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.tables import slices, stored
from fleetmeter.llm.vocabularies import byte_level_encoder

GROUP = 4000
#: Choices of a length after which the search for a smaller packing of a group ends.
SEARCH_STEPS = 20_000


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole sequences, after a shorter first piece if need be."""
    first = length % capacity or capacity
    return [(0, min(first, length)), *((s, capacity) for s in range(first, length, capacity))]


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pieces (numbers into `lengths`) by sequence: the largest first, each where least room remains."""
    packed: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some sequence has room r
    for piece in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        size = lengths[piece]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, len(packed)
            packed.append([])
        packed[sequence].append(piece)
        by_room[room - size].append(sequence)
        rooms |= 1 << (room - size)
    return packed


def least_sequences(lengths: list[int], capacity: int) -> int:
    """A number of sequences that no packing can go below.

    For any size k up to half a sequence: pieces that leave less than k room are alone; other pieces
    over half a sequence need one each, and what remains of those takes up pieces of k and more."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    total = np.cumsum(counts * np.arange(capacity + 1))
    number, half = np.cumsum(counts), capacity // 2
    k = np.arange(half + 1)
    large = number[capacity - k] - number[half]
    room = large * capacity - (total[capacity - k] - total[half])
    small = total[half] - total[np.maximum(k - 1, 0)]
    return int((number[capacity] - number[half] + np.maximum(0, -((room - small) // capacity))).max())


class _Fillings:
    """The undominated ways to fill a sequence from the pieces that remain: sets to which no other fits."""

    def __init__(self, counts: np.ndarray, budget: list[int]):
        sizes = np.flatnonzero(counts)[::-1]
        self.sizes, self.copies, self.budget = sizes.tolist(), counts[sizes].tolist(), budget
        self.rest = [*np.cumsum((sizes * counts[sizes])[::-1])[::-1].tolist(), 0]  # total length from each size on

    def of(self, room: int, at: int, left_out: int) -> Iterator[tuple[int, ...]]:
        """Fillings of `room` by sizes from number `at` on, the largest first. `left_out` is the smallest
        size of which a piece stays out; one that would still fit makes a filling dominated."""
        at = max(at, bisect_left(self.sizes, -room, key=neg))
        if at == len(self.sizes) and room < left_out:
            yield ()
        for place in range(at, len(self.sizes)):
            self.budget[0] -= 1
            if self.budget[0] < 0:
                return
            size, copies = self.sizes[place], self.copies[place]
            for times in range(min(copies, room // size), 0, -1):
                room_left, out = room - times * size, size if times < copies else left_out
                if room_left - self.rest[place + 1] >= out:
                    break  # whatever follows, a piece that stays out would fit
                for more in self.of(room_left, place + 1, out):
                    yield (*[size] * times, *more)
            left_out = size
            if room - self.rest[place + 1] >= left_out:
                return


def _dominated(counts: np.ndarray, filling: tuple[int, ...], waste: int) -> bool:
    """Whether a larger remaining length could take the place of one in the filling."""
    return waste > 0 and any(counts[size + 1 : size + waste + 1].any() for size in filling)


def complete(lengths: list[int], capacity: int, steps: int = SEARCH_STEPS) -> list[list[int]]:
    """Pieces by sequence: the best-fit packing, or the smallest one that the search finds.

    Every improvement is the packing to beat from then on. The search ends when no smaller packing can
    exist, or after `steps` choices of a length."""
    best = best_fit(lengths, capacity)
    bound, total = least_sequences(lengths, capacity) if lengths else 0, sum(lengths)
    if len(best) <= bound:
        return best
    counts, budget = np.bincount(lengths, minlength=capacity + 1), [steps]
    chosen: list[tuple[int, ...]] = []
    open_: list[tuple[Iterator, int, int]] = []  # fillings around the largest piece, that piece, waste before it

    def enter(wasted: int) -> None:
        largest = int(np.flatnonzero(counts)[-1])
        counts[largest] -= 1
        open_.append((_Fillings(counts, budget).of(capacity - largest, 0, capacity + 1), largest, wasted))

    enter(0)
    while open_ and budget[0] > 0 and len(best) > bound:
        choices, largest, wasted = open_[-1]
        if len(chosen) == len(open_):
            for size in chosen.pop()[1:]:
                counts[size] += 1
        filling = next(choices, None)
        if filling is None:
            counts[largest] += 1
            open_.pop()
            continue
        waste = capacity - largest - sum(filling)
        for size in filling:
            counts[size] -= 1
        chosen.append((largest, *filling))
        wasted += waste
        if wasted > (len(best) - 1) * capacity - total or _dominated(counts, filling, waste):
            continue
        if counts.any():
            enter(wasted)
            continue
        by_size: dict[int, list[int]] = {}
        for piece, size in enumerate(lengths):
            by_size.setdefault(size, []).append(piece)
        best = [[by_size[size].pop() for size in sequence] for sequence in chosen]
    return best


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None, capacity: int = 1024, end_id: int = 2,
                   search_steps: int = SEARCH_STEPS) -> DataFrame:
    """One row per piece of each row of `docs (doc_id, text string, ...)`: doc_id, piece, start,
    length, ids_crc32, sequence_id, offset.

    A document is its token ids followed by `end_id`; a null text has only that. Documents longer than
    `capacity` are cut into pieces of that length, the first of which may be shorter. Sequences are
    filled without gaps from offset 0. `ids_crc32` is the CRC-32 of the piece's ids as little-endian
    32-bit integers. Rows that repeat a doc_id are packed as documents of their own; other columns are
    ignored. `search_steps` bound the search for fewer sequences in each group of some thousand pieces.
    `tokenizer_folder` must exist on every executor (default: TOKENIZER_DIR)."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(folder)
        for batch in slices(batches):
            rows = []
            for number, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encode(text or ""), end_id], "<u4")
                rows += [(number, k, start, length, zlib.crc32(ids[start : start + length]))
                         for k, (start, length) in enumerate(cut(len(ids), capacity))]
            number, piece, start, length, crc = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(number)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        tokenize, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"), "pieces")
    groups = max(1, round(pieces.count() / GROUP))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], kind="stable").reset_index(drop=True)
        lengths = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, members in enumerate(complete(lengths, capacity, search_steps)):
            at = 0
            for piece in members:
                sequence[piece], offset[piece] = key[0] << 32 | number, at
                at += lengths[piece]
        return rows.drop(columns="part").assign(sequence_id=sequence, offset=offset)

    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(groups))
    return pieces.withColumn("part", part).groupBy("part").applyInPandas(
        pack, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
