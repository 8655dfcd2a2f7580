"""Phrases, benchmark passages and token alignment against brute force. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from fleetmeter.llm.decontamination import benchmark_words, without_benchmark
from fleetmeter.llm.phrases import collocations, phrase_counts
from fleetmeter.llm.token_alignment import align_tokenizers

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 7))) for _ in range(60)] + ["É", "été", "x\xa0y", "Ab"]


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def prose(words: int, marks: str = "  \t., \n") -> str:
    return "".join(RNG.choice(WORDS) + RNG.choice(marks) for _ in range(words))


# -- phrases ----------------------------------------------------------------------------------

def ranked_phrases(rows, min_count: int, best: int):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        kept = []
        often = {p for p in f if len(p) > 1 and f[p] >= min_count}
        for p in often:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            within = lambda q: any(q[s : s + len(p)] == p for s in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and within(q) and 100 * f[q] >= 80 * f[p] for q in often):
                kept.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank + 1, p.decode(), -a, left, right, sizes[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:best])]
    return found


def test_phrases_match_brute_force(documents):
    copied = prose(40)
    rows = [(k, prose(RNG.randint(0, 120)) + copied * (k % 3 == 0), ["en", "fr", None][k % 7 % 3]) for k in range(150)]
    rows += [(900, None, "en"), (901, "", "de"), (902, "ha " * 3000, "en"), (903, " \t.,", None), rows[0], (904, "Und und, undund", "und")]
    for min_count, best in ((5, 2000), (1, 50)):
        found = [tuple(r) for r in collocations(documents(rows), min_count=min_count, best=best).collect()]
        assert sorted(found) == sorted(ranked_phrases(rows, min_count, best))


def test_no_documents_have_no_phrases(documents):
    assert collocations(documents([]).limit(0)).count() == 0
    assert collocations(documents([(1, "one two", "en")])).count() == 0


def test_phrase_scores_stay_exact_beyond_64_bits(spark):
    row = spark.range(1).select(F.lit(9 * 10**12).alias("a"), F.lit(4 * 10**13).alias("b")).select(
        (F.lit(2_000_000).cast("decimal(18,0)") * F.col("a").cast("decimal(18,0)")).alias("twice"), F.col("b").cast("decimal(18,0)").alias("b"))
    assert row.select(F.expr("twice div b").alias("score")).first()["score"] == 2_000_000 * 9 * 10**12 // (4 * 10**13)


def test_counts_hold_for_other_lengths(documents):
    counts, _ = phrase_counts(documents([(1, "a b a b a b", "en")] * 3), longest=2, min_count=6)
    assert {(r["phrase"], r["f"]) for r in counts.collect()} == {("a", 9), ("b", 9), ("a b", 9), ("b a", 6)}


def test_words_that_name_languages_are_counted_apart(documents):
    counts, _ = phrase_counts(documents([(1, "es es en", "en"), (2, "en en en en es", "es"), (3, "en es", None)]).coalesce(1), longest=2, min_count=1)
    assert {(r["lang"], r["phrase"], r["f"]) for r in counts.where("words = 1").collect()} == {
        ("en", "es", 2), ("en", "en", 1), ("es", "en", 4), ("es", "es", 1), ("und", "en", 1), ("und", "es", 1)}


def test_phrases_of_many_partitions_come_once(documents):
    counts, sizes = phrase_counts(documents([(k, "a b c d. A b", "en") for k in range(40)]).repartition(7), min_count=40)
    assert sorted((r["phrase"], r["f"]) for r in counts.collect()) == [
        ("a", 80), ("a b", 80), ("a b c", 40), ("a b c d", 40), ("b", 80), ("b c", 40), ("b c d", 40), ("c", 40), ("c d", 40), ("d", 40)]
    assert [tuple(r) for r in sizes.collect()] == [("en", 240)]


# -- benchmark passages -----------------------------------------------------------------------

def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


@pytest.fixture(scope="module")
def items():
    shared = prose(12)
    return [("1", prose(30)), ("2", shared + prose(9)), ("10", prose(4) + shared), ("3", "zwölf Wörter"), ("4", None), ("5", " .. "), (None, prose(15)), ("1", prose(11)), ("6", shared)]


@pytest.mark.parametrize("broadcast_windows", [2_000_000, 9])
def test_benchmark_words_match_brute_force(spark, documents, items, broadcast_windows):
    texts = [prose(RNG.randint(0, 30)) + (RNG.choice(items)[1] or "").upper() * (k % 2) + " , " + prose(RNG.randint(0, 30)) for k in range(60)]
    texts += [None, "", "...", "zwölf", "ZWöLF -- wörter", items[0][1], "-".join(plain_words(items[1][1])), items[1][1] * 400]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    windows = defaultdict(set)
    for item, text in items:
        words = plain_words(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(item)
    wanted = []
    for doc, text in rows:
        words, hit, held = plain_words(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    held |= windows[tuple(words[k : k + n])] - {None}
        wanted.append((doc, text, len(words), sorted(hit), sorted(held)))
    table = documents(rows).withColumnRenamed("score", "item_ids")
    benchmark = spark.createDataFrame([(*i, 0) for i in items], "item_id string, text string, n_words int")
    found = benchmark_words(table, benchmark, broadcast_windows=broadcast_windows)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_words", "hit_words", "item_ids"]
    assert sorted(map(repr, map(tuple, found.select("doc_id", "text", "n_words", "hit_words", "item_ids").collect()))) == sorted(map(repr, wanted))


def test_passages_are_cut_out(spark, documents):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    texts = ["- Before. One two, three four five six seven eight nine TEN!  After it.", "  one two three four five six seven eight nine ten", "One two", None, "..", ""]
    table = documents(list(enumerate(texts)))
    cut = without_benchmark(table, benchmark)
    assert cut.columns == table.columns
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {0: "- Before. After it.", 1: "", 2: "One two", 3: None, 4: "..", 5: ""}
    assert sorted(r["doc_id"] for r in without_benchmark(table, benchmark, whole_documents=True).collect()) == [2, 3, 4, 5]


def test_empty_tables_have_no_benchmark_words(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    found = benchmark_words(documents([(1, "a b")]), none).collect()
    assert [(r["n_words"], r["hit_words"], r["item_ids"]) for r in found] == [(2, [], [])]
    assert benchmark_words(documents([(1, "a b")]).limit(0), none).count() == 0


# -- two tokenizers ---------------------------------------------------------------------------

def aligned_plainly(rows):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = {}  # byte of each character in the byte-level vocabulary
    for b in range(256):
        shown = b if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255 else None
        letters[chr(shown) if shown is not None else chr(256 + sum(k is None for k in letters.values()) + len([v for v in letters if ord(v) > 255]))] = b
    tables, counts = [], Counter()
    for doc, text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        bytes_a = [bytes(letters[c] for c in first.id_to_token(k)) for k in a]
        pieces = [second.id_to_piece(k) for k in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            a = b = bytes_a = bytes_b = []
        owner_a = [k for k, t in enumerate(bytes_a) for _ in t]
        owner_b = [k for k, t in enumerate(bytes_b) for _ in t]
        links = [(a[x], b[y]) for x, y in sorted(set(zip(owner_a, owner_b)))]
        cuts = [k + 1 for k in range(len(owner_a)) if k + 1 == len(owner_a) or owner_a[k] != owner_a[k + 1] and owner_b[k] != owner_b[k + 1]]
        listed = ";".join("|".join(",".join(str(ids[k]) for k in sorted(set(owner[s:e]))) for ids, owner in ((a, owner_a), (b, owner_b)))
                          for s, e in zip([0, *cuts], cuts))
        counts.update(links)
        tables.append((doc, len(a), len(b), len(cuts), links, listed))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(doc, n_a, n_b, n, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), listed)
            for doc, n_a, n_b, n, links, listed in tables]


@pytest.mark.parametrize("broadcast_pairs", [4_000_000, 200])
def test_alignment_matches_brute_force(documents, broadcast_pairs):
    texts = [prose(RNG.randint(1, 60)) for _ in range(40)] + [
        None, "", " ", "a", "a  b\t\tc\r\n", "<|endoftext|> </s> <unk>", "▁x", "漢字 😀 \u0000 é é ﬁ", "  lead", "x" * 5000, " " * 3000, "1234567 3.14", "<0x41>"]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    found = [tuple(r) for r in align_tokenizers(documents(rows).withColumnRenamed("score", "groups"), broadcast_pairs=broadcast_pairs).collect()]
    assert sorted(found, key=repr) == sorted(aligned_plainly(rows), key=repr)


def test_nothing_to_align(documents):
    assert align_tokenizers(documents([]).limit(0)).count() == 0
    assert [tuple(r) for r in align_tokenizers(documents([(4, None)])).collect()] == [(4, 0, 0, 0, 0, 0, 0, "")]
