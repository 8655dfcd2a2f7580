"""Corpus jobs over stored tables: functions of (session, folder of the tables)."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.llm import language_id, winnowing
from fleetmeter.llm.decontamination import benchmark_words
from fleetmeter.llm.embedding_links import linked_embeddings
from fleetmeter.llm.near_duplicates import near_duplicates
from fleetmeter.llm.neighbours import map_with_next
from fleetmeter.llm.packing import pack_documents
from fleetmeter.llm.personal_data import BASE_KINDS, find_personal_data
from fleetmeter.llm.phrases import collocations
from fleetmeter.llm.repeated_lines import drop_repeated_lines
from fleetmeter.llm.source_mix import mix_sources
from fleetmeter.llm.tables import read
from fleetmeter.llm.token_alignment import align_tokenizers
from fleetmeter.llm.url_filter import judge_urls
from fleetmeter.llm.web_archive import read_archives, write_archives

#: Rules for page hosts and paths; the longest fitting one decides.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of training."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    return (language_id.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
            .select("doc_id", "held_out", "lang_pred", "score", "rejected"))


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because ten or more documents have them, and a digest of the rest."""
    cleaned = drop_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding at cosine 0.98."""
    return linked_embeddings(read(spark, root, "embeddings"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often each document goes into a mix that weighs the sources 1, 2, 3, repeating."""
    return mix_sources(read(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def _listed(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans as text."""
    found = find_personal_data(read(spark, root, "documents"))
    counts = [F.size(F.filter("base.kind", F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = _listed(F.col("base"))
    return found.select("doc_id", *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, _listed(F.col("added"))), ",").alias("spans"),
                        (F.size("base") + F.size("added")).cast("long").alias("n_spans"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy whose last half comes from the next document,
    with the likeness of the fingerprint to the copy's and to the next document's."""
    def prepare(text: str) -> tuple:
        return text, winnowing.fingerprint(text)

    def combine(this: tuple, after: tuple) -> tuple:
        text, marks = this
        edited = text[: len(text) - len(text) // 2] + after[0][: len(text) // 2]
        edited_marks = winnowing.fingerprint(edited)
        return (len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), winnowing.as_text(*marks),
                winnowing.as_text(*edited_marks), winnowing.likeness(marks[0], edited_marks[0]), winnowing.likeness(marks[0], after[1][0]))

    return map_with_next(read(spark, root, "documents"), prepare, combine,
                         "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                         "near_edited double, near_next double")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by likeness to URLs that rules allow."""
    return judge_urls(read(spark, root, "pages").select("page_id", "url"), URL_RULES)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokenized pieces and their places in sequences of 1024 tokens."""
    return pack_documents(read(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to web archives and lists the records read back from them."""
    return (read_archives(write_archives(read(spark, root, "pages")))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document at similarity 0.75."""
    return near_duplicates(read(spark, root, "documents"))


def phrase_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return collocations(read(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in windows of ten that a benchmark item has, and whose items these are."""
    docs, benchmark = (spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet") for name in ("documents", "benchmark"))
    hit = F.size("hit_words").cast("long")
    return benchmark_words(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Groups and overlaps of every document's tokens under two vocabularies."""
    aligned = align_tokenizers(read(spark, root, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select(*[c for c in aligned.columns if c != "groups"], digest.alias("groups_sha256"))
