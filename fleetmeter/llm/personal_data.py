"""Personal data in texts: strict patterns, and more spans found by weak supervision.

Strict patterns give the base spans: e-mail and IP addresses, payment cards, phone numbers. For data
without a fixed form (credentials, national phone numbers) wide patterns propose candidates, and
simple labelers vote on each: its form, word lists, the words and signs before it. Expectation
maximisation estimates from all candidates together how reliable each labeler is, without labelled
text; a logistic classifier trained on the resulting probabilities then decides, also for candidates
on which the labelers disagree or abstain."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.tables import slices, stored

BASE_KINDS = ["email", "ip", "card", "phone"]
WIDE_KINDS = ["secret", "national_phone"]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}+")
_NATIONAL = re.compile(r"(?<![0-9+(])\(?[0-9]{2,4}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
#: Names that announce a credential or a phone number.
_SECRET_NAMES = re.compile(r"token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|bearer|auth", re.I)
_PHONE_NAMES = re.compile(r"phone|mobile|cell|call|fax|tel\b|tel[.:]", re.I)
_ASSIGNED = re.compile(r"[:=]\s*[\"']?$")
#: Forms of well-known credentials: hexadecimal digests and keys with a fixed beginning.
_KNOWN_FORM = re.compile(r"[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|AKIA[0-9A-Z]{16}|gh[pousr]_\w{36}|sk-\w{20,}")
CONTEXT = 24


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the strict patterns, by kind, then by start. Every pattern passes over the
    text once, however long its runs are."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL_END.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int, list[int]]]:
    """(kind, start, end, votes) of the wide patterns outside the spans already `taken`. Votes are 1
    for, -1 against, 0 for no opinion."""
    found = []
    taken = sorted((s, e) for _, s, e in taken)
    # Spans of different kinds may overlap, so the furthest end up to each span counts.
    starts, ends = [s for s, _ in taken], list(accumulate((e for _, e in taken), max))
    for kind, pattern, names in (("secret", _SECRET, _SECRET_NAMES), ("national_phone", _NATIONAL, _PHONE_NAMES)):
        for m in pattern.finditer(text):
            start, end = m.span()
            before_end = bisect_left(starts, end)
            if before_end and ends[before_end - 1] > start:
                continue
            before, span = text[max(0, start - CONTEXT) : start], m[0]
            digits = sum(c.isdigit() for c in span)
            if kind == "secret":
                form = 1 if _KNOWN_FORM.fullmatch(span) else 0
                mixture = 1 if digits >= 4 and digits < len(span) else -1
                words = -1 if re.search(r"[A-Za-z]{12}", span) or digits == 0 else 0
            else:
                form = 1 if re.fullmatch(r"\([0-9]+\) [0-9]{3}-[0-9]{4}", span) else 0
                mixture = 1 if digits in (9, 10, 11) else -1
                words = -1 if re.search(r"[0-9][ .,-]?$", before) or text[end : end + 2].strip(" .,-").isdigit() else 0
            found.append((kind, start, end, [form, 1 if names.search(before) else 0, 1 if _ASSIGNED.search(before) else 0, mixture, words]))
    return found


def _code(kind: str, votes: list[int]) -> int:
    code = WIDE_KINDS.index(kind)
    for vote in votes:
        code = 3 * code + vote + 1
    return code


def _votes(code: int, labelers: int = 5) -> list[int]:
    return [code // 3**k % 3 - 1 for k in reversed(range(labelers))]


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation for labelers that err independently.

    `votes` has a row per distinct vote pattern, `counts` its number of spans. Returns the chance that a
    pattern marks personal data, and each labeler's chance of (against, none, for) given no and yes."""
    chance = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1)))
    for _ in range(rounds):
        share = np.clip((counts * chance).sum() / counts.sum(), 0.01, 0.99)
        tables = np.ones((2, votes.shape[1], 3))
        for answer, weight in enumerate((counts * (1 - chance), counts * chance)):
            for vote in (-1, 0, 1):
                tables[answer, :, vote + 1] += (weight[:, None] * (votes == vote)).sum(axis=0)
        tables /= tables.sum(axis=2, keepdims=True)
        logs = np.log(tables)[:, np.arange(votes.shape[1]), votes + 1].sum(axis=2)
        chance = 1 / (1 + np.exp(np.clip(logs[0] - logs[1] + np.log((1 - share) / share), -50, 50)))
    return chance, tables


def fit_classifier(votes: np.ndarray, counts: np.ndarray, chance: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic regression from one-hot votes to the estimated chances."""
    inputs, share = _inputs(votes), counts / counts.sum()
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        error = 1 / (1 + np.exp(-inputs @ weights)) - chance
        weights -= 2.0 * (inputs.T @ (share * error) + 1e-4 * weights)
    return weights


def _inputs(votes: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(votes), 1)), votes == 1, votes == -1]).astype(float)


def accepted_patterns(counted: dict[int, int]) -> set[int]:
    """The vote patterns, out of those counted, whose spans the classifier takes for personal data."""
    accepted = set()
    for kind in range(len(WIDE_KINDS)):
        codes = [c for c in sorted(counted) if c // 3**5 == kind]
        if codes:
            votes, counts = np.array([_votes(c) for c in codes]), np.array([counted[c] for c in codes], float)
            weights = fit_classifier(votes, counts, reliabilities(votes, counts)[0])
            accepted |= {c for c, z in zip(codes, _inputs(votes) @ weights) if z > 0}
    return accepted


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    for batch in slices(batches):
        base, wide = [], []
        for text in batch.column("text").to_pylist():
            spans = base_spans(text or "")
            base.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
            wide.append([{"kind": k, "start": s, "end": e, "votes": _code(k, v)} for k, s, e, v in candidates(text or "", spans)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(base, pa.list_(pa.struct(span))),
             pa.array(wide, pa.list_(pa.struct([*span, ("votes", pa.int32())])))], names=["doc_id", "base", "wide"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of `docs (doc_id, text string, ...)`: doc_id, base, added.

    Both are arrays of (kind, start, end) in code points, the end exclusive: `base` from the strict
    patterns, by kind and start; `added` the candidates that the classifier accepts, which never
    overlap base spans. A null text has no spans; repeated rows get equal ones. Other columns are
    ignored. Whole texts are read once; only counts of vote patterns, at most a few hundred, reach
    Spark's driver."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    span = "kind:string,start:bigint,end:bigint"
    scanned = stored(docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {id_type}, base array<struct<{span}>>, wide array<struct<{span},votes:int>>"), "personal_data")
    counted = scanned.select(F.explode("wide.votes").alias("votes")).groupBy("votes").count().collect()
    accepted = sorted(accepted_patterns({r["votes"]: r["count"] for r in counted}))
    taken = F.filter("wide", lambda s: s["votes"].isin(accepted))
    return scanned.select("doc_id", "base", F.transform(taken, lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("added"))
