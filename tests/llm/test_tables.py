"""Embedding links, web archives and URL rules. Vectors, pages and addresses are made up."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetmeter.llm import url_filter, web_archive
from fleetmeter.llm.components import connected_components
from fleetmeter.llm.embedding_links import linked_embeddings


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(1, k) for k in range(2, 50)] + [(7, 7), (None, 3), (200, 199), (199, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {k: 1 for k in range(1, 50)} | {199: 199, 200: 199}


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    center = rng.normal(size=(60, 64))
    vectors = np.vstack([center, center + rng.normal(size=center.shape) * 0.15, np.repeat(center[:1], 300, axis=0) + rng.normal(size=(300, 64)) * 0.1, center[:5]])
    rows = [(k, v.tolist(), int(k % 60 % 3) if k < 120 else 0) for k, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 64, 0), (902, [float("nan")] * 64, 0), (903, rows[0][1], None), (904, [], 0), (905, [1.0, None], 0)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    found = {r["vec_id"]: r for r in linked_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    wanted = near.sum(axis=1) - 1
    got = np.array([found[k]["n_links"] for k in range(len(rows))])
    assert (got <= wanted).all() and got.sum() >= 0.99 * wanted.sum()
    assert all(found[k]["n_links"] == 0 and found[k]["component_id"] == k and found[k]["kept"] for k in range(900, 906))


def test_archives_round_trip(spark):
    pages = [(3, "http://a/ é\n", "same"), (1, None, "same"), (2, "http://b", None), (5, "http://c", ""), (None, "http://d", "same"), (8, "http://e", "x" * 600_000)]
    index = web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r["page_id"]: r for r in web_archive.read_archives(index).collect()}
    assert {k: (r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in found.items()} == {
        1: ("response", None, 4), 3: ("revisit", 1, 4), 2: ("response", None, 0), 5: ("revisit", 2, 0), None: ("response", None, 4), 8: ("response", None, 600_000)}
    assert bytes(found[8]["payload"]) == b"x" * 600_000
    place = index.where("page_id = 8").first()
    store, path = web_archive.store_of(place["file"])
    with store.open_input_file(path) as file:
        assert (place["frame_start"], place["frame_bytes"]) in web_archive.read_seek_table(file)
        frame = web_archive.read_frame(file, place["frame_start"], place["frame_bytes"])
    header, _, payload = next(web_archive.records(frame[place["record_start"] : place["record_start"] + place["record_bytes"]]))
    assert header["WARC-Record-ID"] == "<urn:x-page:8>" and len(payload) == 600_000


def test_stores_by_the_names_that_spark_uses(tmp_path):
    for scheme in ("s3", "s3a", "s3n"):
        store, path = web_archive.store_of(f"{scheme}://made-up-bucket/folder/file?region=eu-west-1")
        assert store.type_name == "s3" and path == "made-up-bucket/folder/file"
    assert web_archive.store_of(f"file:{tmp_path}")[1] == web_archive.store_of(str(tmp_path))[1] == str(tmp_path)


def test_seek_table_has_the_published_form():
    table = web_archive.seek_table([(10, 20), (5, 7)])
    assert table[:8] == bytes.fromhex("5e2a4d18") + (25).to_bytes(4, "little") and table[-4:] == bytes.fromhex("b1ea928f")
    with pytest.raises(ValueError):
        web_archive.read_seek_table(pa.PythonFile(pa.BufferReader(b"0" * 40)))


def test_urls_by_rule_and_by_model(spark):
    rng = np.random.default_rng(4)
    word = lambda letters: "".join(rng.choice(list(letters), 12))
    urls = [f"http://{word('abcde')}.good/{word('abcde')}" for _ in range(300)] + [f"http://{word('vwxyz')}.bad/{word('vwxyz')}" for _ in range(300)]
    urls += [f"http://{word('abcde')}.new/{word('abcde')}" for _ in range(50)] + [f"http://{word('vwxyz')}.new/{word('vwxyz')}" for _ in range(50)]
    urls += [None, "no address", "HTTP://WWW.X.Good/a?b#c", "http://x.good", "http://notgood/", "http://a.good/private/1"]
    rules = [("good/", "allow"), ("bad/", "block"), ("good/private", "block")]
    found = [r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()]
    assert sum(r["verdict"] == "allow" for r in found[600:650]) >= 48 and sum(r["verdict"] == "block" for r in found[650:700]) >= 48
    assert [(r["host"], r["path"], r["rule"]) for r in found[700:]] == [
        ("", "", None), ("", "", None), ("www.x.good", "/a", "good/"), ("x.good", "", None), ("notgood", "/", None), ("a.good", "/private/1", "good/private")]


def test_url_scores_count_every_ngram(spark):
    rng = np.random.default_rng(6)
    urls = [f"http://a.{('good', 'bad', 'new')[k % 3]}/{''.join(rng.choice(list('abcdefghijklmnopqrstuvwxyz0123456789'), 40))}" for k in range(1500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    kept_out = {r["page_id"] for r in pages.where(F.pmod(F.xxhash64("url"), F.lit(5)) == 0).collect()}
    ends = lambda url: [("\0" * 4 + url)[k : k + 5] for k in range(len(url))]
    counts = [Counter(), Counter()]
    for k, url in enumerate(urls):
        if k % 3 < 2 and k not in kept_out:
            counts[k % 3].update((kind, end[4 - n : 5 - (kind == "context")]) for end in ends(url) for n in range(5) for kind in ("gram", "context"))

    def likelihood(seen, end):
        chance = 1 / 256
        for n in range(5):
            chance = (seen["gram", end[4 - n :]] + 4 * chance) / (seen["context", end[4 - n : 4]] + 4)
        return math.log(chance)

    found = {r["page_id"]: r["score"] for r in url_filter.judge_urls(pages, [("good/", "allow"), ("bad/", "block")]).collect()}
    for k, url in enumerate(urls):
        assert found[k] == pytest.approx(sum(likelihood(counts[0], e) - likelihood(counts[1], e) for e in ends(url)) / len(url), abs=1e-5)
