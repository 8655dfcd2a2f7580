"""Corpus operators on whole texts, against brute force. All texts, numbers and secrets are made up."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from fleetmeter.llm import language_id, packing, personal_data, source_mix, winnowing
from fleetmeter.llm.near_duplicates import near_duplicates
from fleetmeter.llm.neighbours import map_with_next
from fleetmeter.llm.repeated_lines import drop_repeated_lines

RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 7))) for _ in range(3000)]


def prose(words: int) -> str:
    return " ".join(RNG.choices(WORDS, k=words))


def edited(text: str, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[RNG.randrange(len(words))] = RNG.choice(WORDS)
    return " ".join(words)


def compared_by_hand(rows):
    """Shingle sets and components by doc_id, from comparing every pair."""
    sets = {}
    for k, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {k: k for k in sets if k is not None}
    changed = True
    while changed:
        changed = False
        for a in component:
            for b in component:
                both = len(sets[a] & sets[b])
                if both and component[a] > component[b] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    component[a], changed = component[b], True
    return sets, component


def test_near_duplicates_match_brute_force(documents):
    base = prose(120)
    texts = [base] * 5 + [edited(base, k % 4) for k in range(60)] + [prose(RNG.randint(1, 60)) for _ in range(60)]
    texts += [None, "", " \n\t", "One two", "one  TWO", base.upper(), "word " * 50_000, "word " * 40_000]
    rows = list(enumerate(texts)) + [(0, base), (None, base)]
    sets, component = compared_by_hand(rows)
    found = near_duplicates(documents(rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r["n_shingles"] == len(sets[r["doc_id"]])
        assert r["component_id"] == component.get(r["doc_id"])
        assert r["kept"] == (r["doc_id"] is None or r["doc_id"] == r["component_id"])


def test_texts_that_share_an_id_are_judged_apart(spark, documents):
    base, alone = prose(120), prose(120)
    table = documents([(1, base), (5, edited(base, 1)), (5, alone), (7, edited(alone, 1)), (9, prose(120))])
    found = sorted((r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(table).collect())
    assert found == [(1, 1, True), (5, 1, False), (5, 5, True), (7, 5, False), (9, 9, True)]
    assert {r["text"] for r in corpus_pipeline.one_of_each_group(spark, table, "").collect()} >= {base, alone}


def test_repeated_lines_match_brute_force(documents):
    lines = ["Common  line", "rare", "", "  ", "É", "é", "All rights reserved"]
    rows = [(k, None if k == 3 else "\n".join(RNG.choices(lines, k=RNG.randint(1, 6)) + [f"own {k}"])) for k in range(30)]
    rows += [(99, "rare\n" * 20_000 + " common  LINE\t"), (1, rows[1][1])]
    key = lambda line: line.strip(" \t\n\r\v\f").encode().lower()
    seen = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")})
    found = drop_repeated_lines(documents(rows).withColumnRenamed("score", "n_lines")).collect()
    want = []
    for doc, text in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if not key(x) or seen[key(x)] < 10]
        want.append((doc, None if text is None else "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    assert sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found), key=repr) == sorted(want, key=repr)


def test_mix_reaches_its_targets(documents):
    rows = [(k, prose(RNG.randint(0, 80)), None, ["a", "b", "c", None][k % 4] if k % 3 else "a") for k in range(5000)] + [(None, None)]
    first, again = (source_mix.mix_sources(documents(rows)).toPandas() for _ in range(2))
    assert len(first) == len(rows)
    order = ["doc_id", "source", "size"]
    assert first.sort_values(order)["taken"].tolist() == again.sort_values(order)["taken"].tolist()
    assert (first["taken"] <= 3 * first["size"]).all()
    by_source = first.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert (abs(by_source["taken"] - by_source["target"]) <= 80).all()


def test_targets_stop_at_three_times_the_size():
    assert source_mix.source_targets([10, 100, 0], [1, 1, 1]) == [30.0, 80.0, 0.0]


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    sizes, chances = rng.integers(1, 900, 400), np.full(400, 0.3)
    flown = source_mix.flight(chances, sizes, rng)
    assert ((flown > 0) & (flown < 1)).sum() <= 2
    assert flown.sum() == pytest.approx(120) and (flown * sizes).sum() == pytest.approx(0.3 * sizes.sum())


def test_languages_of_held_out_texts(documents):
    letters = {"aa": "abcdeilmnorst", "bb": "aeghijkouvwz", "cc": "абвгдеиклмно"}
    word = {lang: ["".join(RNG.choices(x, k=RNG.randint(2, 7))) for _ in range(300)] for lang, x in letters.items()}
    rows = [(k, " ".join(RNG.choices(word[lang], k=RNG.randint(8, 60))), lang) for k in range(900) for lang in [list(word)[k % 3]]]
    model = language_id.train(documents([(*r, None) for r in rows[:600]]))
    odd = [(-1, None), (-2, "12 34 !"), (-3, ""), (-4, "漢字仮名交文" * 5)]
    found = {r["doc_id"]: r for r in language_id.identify_languages(documents([(*r, None) for r in rows[600:]] + odd), model).collect()}
    assert sum(found[k]["lang_pred"] == lang for k, _, lang in rows[600:]) >= 295
    assert not any(found[k]["rejected"] for k, _, _ in rows[600:])
    assert all(found[k]["lang_pred"] == "und" and found[k]["rejected"] for k in (-1, -2, -3)) and found[-4]["rejected"]


def test_unlearned_language_of_the_same_script_is_rejected(documents):
    letters = {"aa": "abcdeilmnorst", "bb": "aeghijkouvwz", "cc": "aehilnpqrsuxy"}
    word = {lang: ["".join(RNG.choices(x, k=RNG.randint(2, 7))) for _ in range(300)] for lang, x in letters.items()}
    text = lambda lang: " ".join(RNG.choices(word[lang], k=RNG.randint(30, 90)))
    # Two texts in the third language carry the wrong label.
    rows = [(k, text("cc" if k < 2 else "ab"[k % 2] * 2), "ab"[k % 2] * 2) for k in range(600)]
    model = language_id.train(documents([(*r, None) for r in rows]))
    assert np.mean(model.predict([text("cc") for _ in range(200)])[2]) >= 0.95
    assert not any(model.predict([text("ab"[k % 2] * 2) for k in range(200)])[2])


def test_base_spans_match_the_plain_patterns():
    parts = ["a.b@x.com", "@", "x@y", "a@b.c.d@e.f", "1.2.3.4", "999.1.1.1", "1.2.3.4.5.6.7.8", "+1 (017) 555-7713", "4111 1111 1111 1111",
             "4111-1111-1111-1111", "+12", " ", "é", "..", "12", "-", "%", "\n"]
    for _ in range(3000):
        text = "".join(RNG.choices(parts, k=RNG.randint(0, 8)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        want += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))]
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
        assert personal_data.base_spans(text) == want, text


def test_long_runs_and_logs_take_little_time():
    assert personal_data.base_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    assert personal_data.base_spans("1" + "0" * 5000 + ".1.1.1 0.0.0.0") == [("ip", 5008, 5015)]
    log = "".join(f"10.0.{k % 256}.7 user{k}@mail.example token={k:040x} 555-{k % 900 + 100}-1234\n" for k in range(25_000))
    start = time.process_time()
    spans = personal_data.base_spans(log)
    added = personal_data.candidates(log, spans)
    assert len(log) > 1_900_000 and time.process_time() - start < 20
    assert len(spans) >= 50_000 and len(added) >= 40_000


def test_secrets_are_found_without_labels(documents):
    secret = lambda: "".join(RNG.choices("0123456789abcdef", k=40))
    rows = [(k, f'{prose(9)} token = "{secret()}" {prose(5)}') for k in range(40)]
    rows += [(100 + k, f"{prose(9)} {'long' * 6} {prose(5)}") for k in range(40)] + [(200, None), (201, "1" * 200_000)]
    found = {r["doc_id"]: r["added"] for r in personal_data.find_personal_data(documents(rows)).collect()}
    assert all([s["kind"] for s in found[k]] == ["secret"] for k in range(40))
    assert not any(found[k] for k in found if k >= 100)


def test_fingerprints_match_brute_force():
    for length in (0, 1, 31, 32, 33, 128, 129, 700, 140_000):
        text = "ab " * 200 + prose(length // 5 + 1) if length > 600 else prose(length)[:length]
        hashes, places = winnowing.fingerprint(text)
        if len(text) <= 2000 and len(text) >= winnowing.GRAM:
            grams = winnowing.gram_hashes(np.frombuffer(text.encode("utf-32-le"), "<u4"))
            size = min(winnowing.window_size(len(text)), len(grams))
            want = sorted({max(range(s, s + size), key=lambda k: (-int(grams[k]), k)) for s in range(len(grams) - size + 1)})
            assert places.tolist() == want
        assert len(hashes) == len(places) and (len(hashes) > 0) == (len(text) > 0)
    shared = prose(60)[: winnowing.GRAM + winnowing.WINDOW - 1]
    assert np.intersect1d(winnowing.fingerprint(prose(50) + shared)[0], winnowing.fingerprint(shared + prose(70))[0]).size


def test_half_a_text_leaves_a_common_hash():
    for length in [*range(1, 300), 500, 805, 806, 2000]:
        for other in (length, length // 2, length // 7, 0):
            text, after = prose(length)[:length], prose(other + 1)[:other].upper()
            copy = text[: length - length // 2] + after[: length // 2]
            assert winnowing.likeness(winnowing.fingerprint(text)[0], winnowing.fingerprint(copy)[0]) > 0, (length, other)


@pytest.mark.parametrize("rows", [0, 1, 2, 500])
def test_every_row_meets_its_successor(documents, rows):
    ids = RNG.sample(range(-1000, 100_000), rows)
    found = map_with_next(documents([(k, str(k)) for k in ids]), str, lambda a, b: (a, b), "this string, after string").collect()
    ids.sort()
    assert sorted((r["doc_id"], r["this"], r["after"]) for r in found) == [(a, str(a), str(b)) for a, b in zip(ids, ids[1:] + ids[:1])]


def test_packing_loses_nothing_and_comes_near_the_bound():
    for lengths, capacity in (([6, 6, 6, 4, 4, 4, 3, 3, 3, 1], 10), ([1] * 3000, 1024), (RNG.choices(range(1, 1025), k=3000), 1024), ([5, 5, 4, 3, 3], 10)):
        packed = packing.complete(lengths, capacity)
        assert sorted(k for s in packed for k in s) == list(range(len(lengths)))
        assert all(sum(lengths[k] for k in s) <= capacity for s in packed)
        assert len(packed) <= -(-sum(lengths) // capacity) * 1.01 + 1
    assert len(packing.complete([5, 4, 4, 3, 2, 2], 10)) == 2  # best fit alone takes 3


def test_packing_ends_soon_and_keeps_the_best():
    for lengths in ([600] * 20 + list(range(1, 29)), [650] * 3900 + list(range(1, 27)), [650] * 3900 + list(range(300, 326)), [342, 341, 341] * 900 + [700, 200, 150] * 30):
        start = time.process_time()
        packed = packing.complete(lengths, 1024)
        assert time.process_time() - start < 3
        assert sorted(k for s in packed for k in s) == list(range(len(lengths))) and len(packed) <= len(packing.best_fit(lengths, 1024))

    def fewest(lengths, rooms=()):  # all packings, tried one by one
        if not lengths:
            return len(rooms)
        first, *rest = lengths
        options = {r for r in rooms if r >= first}
        tries = [fewest(rest, (*rooms[: rooms.index(r)], *rooms[rooms.index(r) + 1 :], r - first)) for r in options]
        return min([*tries, fewest(rest, (*rooms, 20 - first))])

    for _ in range(150):
        lengths = RNG.choices(range(2, 15), k=RNG.randint(1, 8))
        assert packing.least_sequences(lengths, 20) <= fewest(lengths) == len(packing.complete(lengths, 20)), lengths


def test_pieces_are_the_documents(documents):
    rows = [(1, None), (2, "x"), (2, "x"), (3, prose(2000)), (4, " " * 5000 + "<|endoftext|> ok")]
    found = packing.pack_documents(documents(rows)).toPandas()
    assert found.groupby("doc_id")["length"].sum()[1] == 1 and (found["length"] <= 1024).all()
    assert (found[found["doc_id"] == 3].sort_values("piece")["length"].iloc[1:] == 1024).all()
    filled = defaultdict(int)
    for r in found.sort_values(["sequence_id", "offset"]).itertuples():
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length


def test_pipeline_stages_take_odd_rows(spark, documents):
    base = prose(80)
    rows = [(1, base, "en", "s"), (2, edited(base, 1), "en", None), (2, edited(base, 1), "en", None), (None, prose(50), "en", "s"), (5, None), (6, "1 2")]
    for table in (documents(rows), documents(rows).limit(0)):
        docs, sizes = table, []
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
            assert docs.columns == table.columns
            sizes.append(docs.count())
        assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= 0
        assert sizes[:3] == ([4, 4, 2] if table.count() else [0, 0, 0])


def test_documents_without_any_language_stay(spark, documents):
    table = documents([(k, prose(20)) for k in range(20)])
    assert corpus_pipeline.known_languages(spark, table, "").count() == 20


def test_near_copies_that_link_apart_from_their_original(documents):
    base = prose(150)
    far = [edited(base, 4 + k % 9) for k in range(90)]
    texts = far + [edited(t, 1 + k % 4) for k, t in enumerate(far[::3])] + [" ".join(t.split()[:125]) for t in far[::5]] + [base]
    rows = list(enumerate(texts))
    _, component = compared_by_hand(rows)
    sizes = Counter(component.values())
    assert max(sizes.values()) > 20 and sum(n > 1 for n in sizes.values()) > 5 and sum(n == 1 for n in sizes.values()) > 5
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(rows)).collect()} == component
