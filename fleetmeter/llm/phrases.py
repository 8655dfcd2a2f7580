"""Collocations: phrases whose words occur together far more often than apart.

Phrases of one and two words are counted first, as 64-bit hashes. A longer phrase can only be frequent
if all pairs of words in it are; a bitmap of the frequent ones leaves out most others before they are
shuffled. Hashes travel sorted, in packed ranges, so a range is merged with few steps for each hash.
Every frequent hash keeps one block of texts in which it was seen. A last pass looks up the words of a
phrase in that block only, also by a bitmap; a join with the hashes drops what the bitmaps let through
in error."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.llm.tables import slices, stored

#: Lower-case letters, a full stop for whatever ends a phrase, a space for a tab; all else stays.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9 + b" ")
#: Bits of the bitmap for each frequent phrase, and bits it has at most (128 MB).
BITS_PER_PHRASE, MOST_BITS = 16, 2**30
#: Phrases that a task gathers before it adds up equal ones, and phrases whose words it gives out at once.
GATHERED, GIVEN = 4_000_000, 100_000
#: Ranges of hashes that are merged apart, a power of two.
RANGES = 1024
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _phrase_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the phrases of `length` words that start at each word; the last ones are cut short."""
    phrases = hashes.copy()
    for shift in range(1, length):
        phrases[:-shift] = phrases[:-shift] * _MULTIPLIER + hashes[shift:]
    return phrases


class _Phrases:
    """The words of a batch of texts in a row, each piece of text followed by a full stop, and the
    hashes of their phrases."""

    def __init__(self, batch: pa.RecordBatch):
        self.languages = batch.column("lang").to_pylist()
        words, lengths = [], []
        for text in batch.column("text").to_pylist():
            found = ((text or b"").translate(_PLAIN) + b".").replace(b".", b" . ").split()
            words += found
            lengths.append(len(found))
        coded = pa.array(words, pa.binary()).dictionary_encode()
        self.words, self.numbers = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))[self.numbers]
        self.texts = np.repeat(np.arange(len(lengths)), lengths)
        # Another seed than that of words, as a language may be called like a word.
        self.salt = np.array([xxhash.xxh3_64_intdigest(lang, seed=1) for lang in self.languages], np.uint64)[self.texts]
        stops = np.flatnonzero(self.numbers == self.words.index(b"."))
        self.left = np.repeat(stops, np.diff(stops, prepend=-1)) - np.arange(len(words))

    def of(self, length: int) -> np.ndarray:
        """Hash of the phrase at each word, apart for every language and length."""
        return (_phrase_hashes(self.hashes, length) ^ self.salt) * _MULTIPLIER + np.uint64(length)

    def places(self, length: int) -> np.ndarray:
        return self.left >= length


def _in_block(keys: np.ndarray, blocks: np.ndarray | int) -> np.ndarray:
    """Hashes of phrases together with the blocks of texts that they are in."""
    return keys ^ (np.atleast_1d(blocks).astype(np.uint64) + np.uint64(1)) * _MULTIPLIER


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Small batches of texts of one block each."""
    for batch in slices(batches):
        blocks = batch.column("block").to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for start, end in zip(bounds, bounds[1:]):
            yield int(blocks[start]), batch.slice(start, end - start)


def _count_hashes(lengths: range, known: int, frequent: Callable[[np.ndarray], np.ndarray] | None) -> Callable:
    """Counts phrases of these `lengths` by hash; all phrases of `known` words in them must pass `frequent`.
    A row holds the sorted hashes of one range in one block, and their counts."""
    def added_up(gathered: list[np.ndarray], block: int) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(gathered))
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        counts, keys = np.diff(first, append=len(keys)).astype(np.int32), keys[first]
        starts = np.searchsorted(keys, np.arange(RANGES, dtype=np.uint64) * np.uint64(2**64 // RANGES))
        ends = np.append(starts[1:], len(keys))
        ranges = np.flatnonzero(ends > starts)
        bounds = list(zip(starts[ranges].tolist(), ends[ranges].tolist()))
        return pa.RecordBatch.from_arrays(
            [pa.array(ranges, pa.int32()), pa.array(np.full(len(ranges), block), pa.int32()),
             pa.array([keys[s:e].tobytes() for s, e in bounds], pa.binary()),
             pa.array([counts[s:e].tobytes() for s, e in bounds], pa.binary())], names=["range", "block", "hashes", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, waiting, current = [], 0, None
        for block, batch in _by_block(batches):
            if gathered and (waiting > GATHERED or block != current):
                yield added_up(gathered, current)
                gathered, waiting = [], 0
            current = block
            phrases = _Phrases(batch)
            passes = frequent(phrases.of(known)) if frequent else None
            for length in lengths:
                at = np.flatnonzero(phrases.places(length))
                if frequent:
                    for shift in range(length - known + 1):
                        at = at[passes[at + shift]]
                gathered.append(phrases.of(length)[at])
                waiting += len(at)
        if gathered:
            yield added_up(gathered, current)
    return count


def _merge(min_count: int) -> Callable[[pa.Table], pa.Table]:
    """The hashes of one range that occur `min_count` times or more, also together with a block that has them."""
    def merge(rows: pa.Table) -> pa.Table:
        keys, counts = (np.frombuffer(b"".join(rows.column(name).to_pylist()), kind) for name, kind in (("hashes", np.uint64), ("counts", np.int32)))
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        f = np.add.reduceat(counts[order].astype(np.int64), first)
        often = f >= min_count
        place = order[first[often]]
        ends = np.cumsum([len(hashes) // 8 for hashes in rows.column("hashes").to_pylist()])
        blocks = rows.column("block").to_numpy()[np.searchsorted(ends, place, side="right")]
        return pa.table({"hash": keys[place].view(np.int64), "f": f[often], "placed": _in_block(keys[place], blocks).view(np.int64)})
    return merge


def _find_words(longest: int, frequent: Callable[[np.ndarray], np.ndarray], placed: Callable[[np.ndarray], np.ndarray]) -> Callable:
    """The words of phrases whose hashes pass `frequent`, in blocks where they pass `placed`. Rows of no
    words hold numbers of words of a language, `n`."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, found, sizes = set(), [], Counter()

        def rows() -> pa.RecordBatch:
            columns = zip(*found)
            return pa.RecordBatch.from_arrays([pa.array(next(columns), kind) for kind in (pa.int64(), pa.string(), pa.binary(), pa.int32(), pa.int64())],
                                              names=["hash", "lang", "phrase", "words", "n"])

        for block, batch in _by_block(batches):
            phrases = _Phrases(batch)
            for lang, n in zip(phrases.languages, np.bincount(phrases.texts[phrases.places(1)], minlength=len(phrases.languages)).tolist()):
                sizes[lang] += n
            for length in range(1, longest + 1):
                keys = phrases.of(length)
                at = np.flatnonzero(phrases.places(length) & placed(_in_block(keys, block)))
                at = at[frequent(keys[at])]
                for key, start in zip(keys[at].view(np.int64).tolist(), at.tolist()):
                    if key not in seen:
                        seen.add(key)
                        words = [phrases.words[n] for n in phrases.numbers[start : start + length].tolist()]
                        found.append((key, phrases.languages[phrases.texts[start]], b" ".join(words), length, 0))
            if len(found) > GIVEN:
                yield rows()
                found = []
            if len(seen) > 10 * GIVEN:
                seen = set()
        found += [(0, lang, b"", 0, n) for lang, n in sizes.items() if n]
        if found:
            yield rows()
    return find


def _membership(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test whether hashes are among `hashes (hash)`, never wrong about those that are.

    Only the bitmap, `MOST_BITS` at most, passes through Spark's driver."""
    wanted = max(1, BITS_PER_PHRASE * hashes.count())
    size = min(MOST_BITS, max(2**15, 2 ** math.ceil(math.log2(wanted))))
    slot = F.pmod("hash", F.lit(size)) + 1
    bits = np.zeros(size // 8, np.uint8)
    for row in (hashes.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toLocalIterator()):
        start = (row["part"] - 1) * 4096
        bits[start : start + 4096] = np.frombuffer(row["bits"], np.uint8)
    shared = hashes.sparkSession.sparkContext.broadcast(bits)

    def frequent(keys: np.ndarray) -> np.ndarray:
        slots = (keys & np.uint64(size - 1)).astype(np.int64)
        return (shared.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
    return frequent


def phrase_counts(docs: DataFrame, longest: int = 4, min_count: int = 30) -> tuple[DataFrame, DataFrame]:
    """Occurrences of all phrases of up to `longest` words (2 at least) that occur `min_count` times or
    more in a language: (lang, phrase, words, f), and each language's number of words: (lang, n).

    Equal phrases are added up by 64-bit hash."""
    texts = stored(docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"),
                               F.spark_partition_id().alias("block")), "texts")
    often, frequent, known = None, None, 1
    while known < longest:
        lengths = range(1 if frequent is None else known + 1, min(2 * known, longest) + 1)
        counted = texts.mapInArrow(_count_hashes(lengths, known, frequent), "range int, block int, hashes binary, counts binary")
        level = stored(counted.groupBy("range").applyInArrow(_merge(min_count), "hash long, f long, placed long"), "frequent_hashes")
        often = level if often is None else often.unionByName(level)
        frequent, known = _membership(often.select("hash")), 2 * known
    placed = _membership(often.select(F.col("placed").alias("hash")))
    found = stored(texts.mapInArrow(_find_words(longest, frequent, placed), "hash long, lang string, phrase binary, words int, n long"), "found_words")
    phrases = found.where("words > 0").select("hash", "lang", F.col("phrase").cast("string").alias("phrase"), "words").distinct()
    counts = stored(phrases.join(often.select("hash", "f"), "hash").select("lang", "phrase", "words", "f"), "phrases")
    return counts, found.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _exact(number: Column | int) -> Column:
    """A whole number whose products may pass 64 bits."""
    return (number if isinstance(number, Column) else F.lit(number)).cast("decimal(18,0)")


def collocations(docs: DataFrame, longest: int = 4, min_count: int = 30, best: int = 2000, contained_percent: int = 80) -> DataFrame:
    """Each language's `best` phrases of `docs (text string, lang string, ...)`: lang, rank, phrase, a, l, r, n, score.

    Texts end phrases at `.,;:!?` and line ends, words at spaces and tabs; ASCII letters count as lower
    case. `a` is the phrase's number of occurrences, `l` and `r` those of the two parts of its weakest
    cut, `n` the language's number of words, and score = floor(2000000 * a / (l + r)), at most a million.
    A phrase is left out if a longer one of at least `min_count` occurrences contains it and has
    `contained_percent` of its occurrences. Ties go to the more frequent phrase, then to byte order. Null
    texts have no words, documents without a language form one called `und`; repeated rows count each
    time, and other columns are ignored."""
    counts, sizes = phrase_counts(docs, longest, min_count)
    words = F.split("phrase", " ")
    phrases = counts.where("words > 1").select("lang", "phrase", words.alias("parts"), "words", F.col("f").alias("a"))

    cuts = phrases.select("lang", "phrase", "a", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part("parts", 1, F.col("k")).alias("first"),
        _part("parts", F.col("k") + 1, F.size("parts") - F.col("k")).alias("rest"))
    known = counts.select("lang", "phrase", "f")
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
              .withColumn("twice", _exact(2_000_000) * _exact(F.col("a"))).withColumn("apart", _exact(F.col("l")) + _exact(F.col("r")))
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(F.expr("twice div apart").alias("score"), "k", "l", "r")).alias("cut")))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("words") - n + 1), lambda at: _part(F.col("parts"), at, n)))))
    longer = phrases.where("words > 2").select("lang", "a", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    absorbed = _exact(100) * _exact(F.col("longer")) >= _exact(contained_percent) * _exact(F.col("a"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~absorbed)

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # A part of a language at a time, so that no task sorts all of its phrases.
    ranked = (rows.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= best)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
