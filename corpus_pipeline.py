"""The document pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the tables) and returns the documents that go on, with the
columns of `docs`; the last returns the packed pieces. `run` writes every stage's result to shared
storage and reads it again for the next. Tables with a row per document are joined to the texts by
shuffling both, never by broadcast, since they grow with the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.llm.language_id import identify_languages, train
from fleetmeter.llm.near_duplicates import near_duplicates
from fleetmeter.llm.packing import pack_documents
from fleetmeter.llm.repeated_lines import drop_repeated_lines
from fleetmeter.llm.source_mix import mix_sources, word_count
from fleetmeter.llm.tables import read, stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text is in none of the languages that `lang` names, or has no letter. Where
    `lang` names none there is nothing to learn from, and all documents stay."""
    model = train(docs)
    if not model.languages:
        return docs
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return identify_languages(rows, model).where(~F.col("rejected")).select("row.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that ten or more documents have; `n_chars` follows the new text."""
    others = [c for c in docs.columns if c != "text"]
    cleaned = drop_repeated_lines(docs.select("text", F.struct(*others).alias("row")))
    changed = {"text": F.col("text"),
               "n_chars": F.when(F.col("n_dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("row.n_chars"))}
    return cleaned.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of every group of near duplicates.

    Of rows that repeat both doc_id and text one stays. Rows without a doc_id all stay."""
    judged = near_duplicates(docs)
    dropped = stored(judged.where(~F.col("kept")).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct(), "dropped")
    same = docs["doc_id"].cast("long") == F.col("id")
    kept = docs.join(dropped.hint("merge"), same & (F.xxhash64(docs["text"]) == F.col("hash")), "left_anti")
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("id")), "repeated_ids")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, kept["doc_id"] == F.col("id"), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, kept["doc_id"] == F.col("id"), "left_anti").unionByName(again)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their shares of all words."""
    copies = mix_sources(docs).where("copies > 0").select(
        F.col("doc_id").alias("m_id"), F.col("source").alias("m_source"), F.col("size").alias("m_size"), "copies").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), word_count("text").alias("size"))
    same = (F.col("row.doc_id").eqNullSafe(F.col("m_id")) & F.col("row.source").eqNullSafe(F.col("m_source"))
            & (F.col("size") == F.col("m_size")))
    return (rows.join(stored(copies, "copies").hint("merge"), same)
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("row.*"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("lines", without_shared_lines),
    ("near_duplicates", one_of_each_group),
    ("mix", mixed_sources),
    ("pack", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the documents table in `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
