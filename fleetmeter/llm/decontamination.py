"""Removal of benchmark passages from a corpus, with DataFrame functions only.

The benchmark's word windows become a set of 64-bit hashes that is small enough to broadcast. The
corpus is read once: each document's windows are hashed and looked up in one pass without a shuffle,
and only the windows found travel on, to be compared word by word. Where a benchmark has more windows
than may be broadcast, its set is looked up in several parts."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.tables import stored

#: Everything but digits, letters and characters outside ASCII parts words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WITHIN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
ADDED = ["n_words", "hit_words", "item_ids"]


def words(text: Column) -> Column:
    """The words of a text, ASCII letters in lower case; none for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, f"{_BETWEEN}+"), "")


def _starts(words_: str, length: int | Column) -> Column:
    """First positions, from 1, of all windows of `length` words."""
    last = F.size(words_) - length + 1
    return F.when(last > 0, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))


def _hashes(words_: str, length: int) -> Column:
    return F.transform(_starts(words_, length), lambda at: F.xxhash64(F.slice(words_, at, length)))


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct window of `benchmark (item_id, text)`: its words, length and hash, and the items that hold it."""
    items = (benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words"))
             .where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window))))
    return (items.select("item", "words", "length", F.explode(_starts("words", F.col("length"))).alias("start"))
            .select("item", "length", F.slice("words", F.col("start"), F.col("length")).alias("window"))
            .groupBy(F.array_join("window", " ").alias("window"), "length", F.xxhash64("window").alias("hash"))
            .agg(F.collect_set("item").alias("items")))


def benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = 10, broadcast_windows: int = 2_000_000) -> DataFrame:
    """`docs (text string, ...)` with n_words, hit_words and item_ids.

    A window is `window` consecutive words of a benchmark item; a shorter item with words is one window.
    `hit_words` are the positions (from 0) of the document's words inside any occurrence of a window,
    `item_ids` the ids, as strings in order, of the items with such windows. Items without an id hit
    words but are not listed; items that share an id count as one. A null or empty text has no words.
    Repeated rows get equal results, and input columns with the names of the added ones are replaced.
    At most `broadcast_windows` hashes are broadcast at a time."""
    others = [c for c in docs.columns if c not in ADDED]
    # Two hashes of the whole row find it again, whatever its ids are.
    keys = [F.xxhash64(*others).alias("h"), F.hash(*others).alias("g")]
    windows = stored(benchmark_windows(benchmark, window), "benchmark_windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # `window` values at most
    parts = max(1, -(-windows.count() // broadcast_windows))

    hashes = F.array(*[_hashes("words", n) for n in lengths])
    every = (docs.select(*keys, words(F.col("text")).alias("words"))
             .select("h", "g", "words", F.posexplode(hashes if lengths else F.array().cast("array<array<bigint>>")).alias("kind", "hashes"))
             .select("h", "g", "words", "kind", F.posexplode("hashes").alias("start", "hash")))
    length = F.element_at(F.array(*map(F.lit, lengths or [0])), F.col("kind") + 1)
    found = [every.join(F.broadcast(windows.where(F.pmod("hash", F.lit(parts)) == part).select("hash").distinct()), "hash", "left_semi")
             .select("h", "g", "start", length.alias("length"), F.array_join(F.slice("words", F.col("start") + 1, length), " ").alias("window"))
             for part in range(parts)]
    by_row = (reduce(DataFrame.unionByName, found).join(windows.select("window", "items"), "window")
              .groupBy("h", "g").agg(F.collect_set(F.struct("start", "length")).alias("places"), F.collect_set("items").alias("items"))
              .select("h", "g", _covered("places").alias("hit_words"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids")))
    rows = docs.select(*keys, F.struct(*others).alias("row"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return rows.join(by_row, ["h", "g"], "left").select(
        *[F.col("row")[c].alias(c) for c in others], "n_words",
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def _covered(places: str) -> Column:
    inside = F.transform(places, lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))
    return F.array_sort(F.array_distinct(F.flatten(inside)))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, whole_documents: bool = False) -> DataFrame:
    """The rows of `docs` without benchmark passages.

    By default the words found are cut out of `text`, each with what follows it up to the next word;
    with `whole_documents`, documents that hold any are dropped. All else stays as it is."""
    judged = benchmark_words(docs, benchmark, window)
    kept = [c for c in docs.columns if c not in ADDED]
    if whole_documents:
        return judged.where(F.size("hit_words") == 0).select(*kept)
    pieces = F.regexp_extract_all("text", F.lit(f"(?:^{_BETWEEN}+)?{_WITHIN}+{_BETWEEN}*"), F.lit(0))
    rows = judged.withColumn("pieces", F.when(F.size("hit_words") > 0, pieces))
    left = F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), F.col("hit_words"))
    shortened = F.array_join(F.transform(left, lambda at: F.get("pieces", at)), "")
    text = F.when(F.size("hit_words") > 0, shortened).otherwise(F.col("text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col(c) for c in kept])
