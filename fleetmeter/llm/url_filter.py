"""URL filtering by rules and by the likelihood ratio of two character language models.

One variable-order Markov model is trained on accepted URLs and one on rejected ones. The probability
of a character after its last `ORDER` characters is smoothed with that after fewer of them, down to a
uniform one. A URL passes when the difference of its two log-likelihoods per character reaches a
threshold that separates the two classes best on a fifth of the labelled URLs kept out of training."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.llm.tables import slices, stored

ORDER = 4
SMOOTHING = 4.0
_STEP = 0.01
#: Weights are whole multiples of this, so their sums do not depend on the order of the rows.
_UNIT = 2.0**-32


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL column; both empty without a `://`."""
    text = F.coalesce(F.col(url), F.lit(""))
    start = F.instr(text, "://")
    rest = F.when(start > 0, F.substring(text, start + 3, F.length(text))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower()),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, its verdict) of the longest fitting rule, or nulls. A rule `host/path` fits its host and
    all subdomains when the URL's path starts with the rule's."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, decision in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, decision).otherwise(verdict)
    return found, verdict


def _characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per byte of every URL; `gram` has the byte lowest and the `ORDER` before it above. Zero
    bytes stand before every URL."""
    for batch in slices(batches, 4096):
        texts = [u or b"" for u in batch.column("url").to_pylist()]
        data = np.frombuffer(b"".join(b"\0" * ORDER + t for t in texts), np.uint8).astype(np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        at = np.arange(len(owner)) + ORDER * (owner + 1)
        gram = sum(data[at - k] << 8 * k for k in range(ORDER + 1))
        yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(owner)), pa.array(gram),
                                          batch.column("accepted").take(pa.array(owner))], names=["row", "gram", "accepted"])


def _weights(grams: DataFrame) -> DataFrame:
    """gram and weight, its log-likelihood under the accepted model less that under the rejected one in
    `_UNIT`s, for every row of `grams (gram long, good long, bad long)`, the counts by class.

    Shorter n-grams are the ends of the longest ones, so their counts are sums over these. Each
    context, and each shorter n-gram, meets at most 256 longer ones."""
    shorter = None
    for order in range(ORDER + 1):
        end = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
        context = Window.partitionBy(F.shiftright("gram", 8))
        counts = (grams.groupBy(end.alias("gram")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
                  .select("*", F.sum("good").over(context).alias("all_good"), F.sum("bad").over(context).alias("all_bad")))
        before = {"good": F.lit(1 / 256), "bad": F.lit(1 / 256)}
        if shorter is not None:
            counts = counts.join(shorter, F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1)) == F.col("end"))
            before = {kind: F.col(f"{kind}_chance") for kind in before}
        chances = [((F.col(kind) + SMOOTHING * chance) / (F.col(f"all_{kind}") + SMOOTHING)).alias(f"{kind}_chance") for kind, chance in before.items()]
        shorter = counts.select(F.col("gram").alias("end"), *chances)
    return shorter.select(F.col("end").alias("gram"), F.round((F.log("good_chance") - F.log("bad_chance")) / _UNIT).cast("long").alias("weight"))


def url_scores(urls: DataFrame) -> DataFrame:
    """row and score for every row of `urls (row long, url string, accepted boolean)` with a character.

    The score is the log-likelihood per character under the model of the accepted URLs less that
    under the model of the rejected ones; a null in `accepted` keeps a row out of both. All n-grams
    are counted in tables, whatever their number, and `row` must be unique."""
    characters = stored(urls.select("row", F.col("url").cast("binary").alias("url"), "accepted")
                        .mapInArrow(_characters, "row long, gram long, accepted boolean"), "url_characters")
    grams = stored(characters.groupBy("gram").agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")), "url_grams")
    weights = stored(_weights(grams), "url_weights")
    return (characters.select("row", "gram").join(weights, "gram").groupBy("row")
            .agg((F.sum("weight") * _UNIT / F.count("weight")).alias("score")))


def best_threshold(scored: DataFrame) -> float:
    """The score from which on `scored (score double, accepted boolean)` is best accepted; without rows
    of both classes, every URL passes."""
    level = F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "score")) / _STEP).cast("int")
    levels = (scored.select(level.alias("level"), "accepted").groupBy("level")
              .agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")).toPandas().sort_values("level"))
    good, bad = levels["good"].to_numpy(float), levels["bad"].to_numpy(float)
    if not (good.sum() and bad.sum()):
        return -np.inf
    # Accepting from level k on: the good ones at or above it, the bad ones below it.
    right = (good.sum() - np.cumsum(good) + good) / good.sum() + (np.cumsum(bad) - bad) / bad.sum()
    best = levels["level"].to_numpy()[right.argmax()]
    below = levels["level"].to_numpy()[max(0, right.argmax() - 1)]
    return float(best + below) / 2 * _STEP


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per row of `pages (page_id, url string, ...)`: page_id, host, path, rule, verdict, score.

    `rules` are (`host/path`, allow or block). The longest fitting rule decides; URLs without one are
    judged by models trained on all URLs that have one. A null URL, or one without `://`, has an empty
    host and path. Repeated rows are judged alike; other columns are ignored."""
    host, path = host_and_path("url")
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = stored(ruled.select(F.monotonically_increasing_id().alias("row"), "*", rule.alias("rule"), verdict.alias("ruled")), "ruled_urls")
    accepted, kept_out = F.col("ruled") == "allow", F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    scores = url_scores(ruled.select("row", "url", F.when(~kept_out, accepted).alias("accepted")))
    scored = stored(ruled.join(scores, "row", "left").withColumn("score", F.coalesce("score", F.lit(0.0))), "scored_urls")
    threshold = best_threshold(scored.where(kept_out & F.col("ruled").isNotNull()).select("score", accepted.alias("accepted")))
    passed = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", passed).alias("verdict"), "score")
