"""Language identification by nearest centroids.

A text is a vector of hashed character n-gram counts (one to three letters, lower case), damped,
weighted by inverse document frequency and scaled to length 1. Each language has a few centroids, the
clusters of a sample of its texts, and a text gets the language of the centroid with the largest
cosine. One that is much farther from the centroids than nearly all texts of the language are is
rejected."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.tables import slices

BUCKETS = 1 << 13
CLUSTERS = 3
#: Texts per language that the centroids are fitted on, about; document frequencies count all texts.
SAMPLE = 600
#: A cluster with a smaller share of the sample holds stray texts, often of another language.
LEAST_SHARE = 0.02
#: Texts are rejected below `MARGIN` times the cosine that all but `FAR_SHARE` of the sample reach.
FAR_SHARE, MARGIN = 0.01, 0.6
#: Texts with fewer different n-grams lie farther out, so their limit falls with the root of the number.
FEW_NGRAMS = 200
_STRETCH = 1 << 20
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray:
    """Counts of the text's letter n-grams by bucket; all 0 without a letter."""
    counts = np.zeros(BUCKETS, np.int64)
    text = text or ""
    for start in range(0, len(text), _STRETCH):
        codes = np.frombuffer(text[start : start + _STRETCH].lower().encode("utf-32-le", "surrogatepass"), "<u4")
        letter = _letters()[codes]
        if not letter.any():
            continue
        # One blank stands for everything between two words.
        kept = letter.copy()
        kept[1:] |= letter[:-1]
        codes = np.concatenate([[32], np.where(letter, codes, 32)[kept]]).astype(np.uint32)
        gram = np.zeros(len(codes), np.uint32)
        for n in range(3):
            gram = gram[: len(codes) - n] * np.uint32(31) + codes[n:] * _MIX[n]
            counts += np.bincount((gram * np.uint32(0x27D4EB2F)) >> np.uint32(19), minlength=BUCKETS)
    return counts


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts.astype(np.float32)) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, clusters: int = CLUSTERS, rounds: int = 10) -> np.ndarray:
    """Centroids of length 1 by cosine k-means, started from vectors far from each other."""
    centroids = vectors.mean(axis=0, keepdims=True)
    for _ in range(min(clusters, len(vectors)) - 1):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centroids)) if (nearest == k).any()])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def describe(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Centroids of a language's sample and the least cosine that counts as the language.

    Each text is measured against the others of its cluster, so a sample of few texts, which says
    little about the rest, gives a low limit."""
    centroids = cluster(vectors)
    sizes = np.bincount((vectors @ centroids.T).argmax(axis=1), minlength=len(centroids))
    centroids = centroids[sizes >= LEAST_SHARE * len(vectors)]
    cosines = vectors @ centroids.T
    nearest = cosines.argmax(axis=1)
    sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centroids))])
    others = sums[nearest] - vectors
    cosines[np.arange(len(vectors)), nearest] = (others * vectors).sum(axis=1) / np.maximum(np.linalg.norm(others, axis=1), 1e-3)
    return centroids, max(0.0, MARGIN * float(np.quantile(cosines.max(axis=1), FAR_SHARE)))


@dataclass
class LanguageModel:
    """Centroids with their languages, the least cosine that counts as the language, n-gram weights."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(language, cosine, rejected) per text; `und`, 0 and rejected for texts without a letter."""
        counts = np.stack([ngram_counts(t) for t in texts])
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        cosines = _vectors(counts, self.weights) @ self.centroids.T
        best, some = cosines.argmax(axis=1), counts.any(axis=1)
        score = np.where(some, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(float)
        least = self.least[best] * np.sqrt(np.minimum(1, (counts > 0).sum(axis=1) / FEW_NGRAMS))
        return [self.languages[b] if s else "und" for b, s in zip(best, some)], score, ~some | (score < least)


def train(texts: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fits a model on `texts (text string, lang string)`; rows without a language are left out.

    Document frequencies come from all rows. The centroids of a language are fitted in one task on
    about `sample` of its rows, drawn at random with a fixed seed."""
    texts = texts.where("lang is not null").select("text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                found[:-1] += ngram_counts(text) > 0
                found[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], names=["bucket", "n"])

    counted = (texts.select("text").mapInArrow(frequencies, "bucket long, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    found = np.zeros(BUCKETS + 1)
    found[counted["bucket"]] = counted["n"]
    weights = (np.log((1 + found[-1]) / (1 + found[:-1])) + 0.1).astype(np.float32)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack([ngram_counts(t) for t in rows["text"]])
        vectors = _vectors(vectors[vectors.any(axis=1)], weights)
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        centroids, least = describe(vectors)
        return pd.DataFrame({"lang": key[0], "centroid": [c.astype("<f4").tobytes() for c in centroids], "least": least})

    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    drawn = texts.sampleBy("lang", {lang: min(1.0, sample / n) for lang, n in sizes.items()}, seed=11)
    fitted = (drawn.groupBy("lang").applyInPandas(fit, "lang string, centroid binary, least double").toPandas()
              .sort_values(["lang", "centroid"]))
    return LanguageModel(fitted["lang"].tolist(), np.array([np.frombuffer(c, "<f4") for c in fitted["centroid"]]),
                         fitted["least"].to_numpy(float), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of `docs (text string, ...)` with lang_pred, score (0 to 1) and rejected.

    A null text, and one without a letter, is `und`, scores 0 and is rejected. Input columns named
    like the new ones are replaced; repeated rows get equal results."""
    @F.pandas_udf("struct<lang_pred:string,score:double,rejected:boolean>")
    def predict(text: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in text:
            parts = [model.predict(series.iloc[k : k + 256].tolist()) for k in range(0, len(series), 256)]
            yield pd.DataFrame({"lang_pred": [x for p in parts for x in p[0]], "score": np.concatenate([p[1] for p in parts] or [[]]),
                                "rejected": np.concatenate([p[2] for p in parts] or [np.empty(0, bool)])})

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return docs.select(*kept, predict("text").alias("p")).select(*kept, "p.*")
