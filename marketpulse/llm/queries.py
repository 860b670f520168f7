"""Corpus jobs over the tables of one folder; each takes ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.decontaminate import benchmark_hits
from marketpulse.llm.fingerprints import edited_fingerprints
from marketpulse.llm.language_model import language_model_scores
from marketpulse.llm.line_dedup import without_repeated_lines
from marketpulse.llm.packing import packed_pieces
from marketpulse.llm.quality import fit_quality_model, quality_score
from marketpulse.llm.quality_rules import judged_documents
from marketpulse.llm.ranked_search import ranked_documents
from marketpulse.llm.repeated_text import without_repeated_text
from marketpulse.llm.simhash import near_duplicate_groups
from marketpulse.llm.storage import read_corpus
from marketpulse.llm.url_filter import UrlRule, judged_urls
from marketpulse.llm.warc import capture_history, read_captures, write_archives
from marketpulse.llm.whitening import whitened_embeddings

QUALITY_THRESHOLD = 0.7


def id_remainder(divisor: int):
    """Remainder of the CRC-32 of ``doc_id`` as text, by which rows are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def learned_quality(spark: SparkSession, base_dir: str, documents: DataFrame):
    """Fit the quality classifier on the labels that are not held out."""
    labels = read_corpus(spark, base_dir, "labels").where(id_remainder(4) != 2)
    return fit_quality_model(documents, labels)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    documents = read_corpus(spark, base_dir, "documents")
    model = learned_quality(spark, base_dir, documents)
    scored = documents.select(
        "doc_id",
        F.coalesce(id_remainder(4) == 2, F.lit(False)).alias("held_out"),
        quality_score(model, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus(spark, base_dir, "documents"), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document's tokens lie in packed training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packed_pieces(read_corpus(spark, base_dir, "documents"), tokenizer)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document repeat passages of which benchmark items."""
    hits = benchmark_hits(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
    items = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return judged_documents(read_corpus(spark, base_dir, "documents"))


def document_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the line runs of 50 words or more that an earlier one has."""
    edited = without_repeated_lines(read_corpus(spark, base_dir, "documents"), min_words=50)
    return edited.select("doc_id", "n_lines", F.size("removed_lines").alias("n_removed"), "removed_lines", "text")


def page_archive_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record of every page in WARC archives, read back and in capture order."""
    archives = write_archives(read_corpus(spark, base_dir, "pages"))
    return capture_history(read_captures(spark, archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )


URL_RULES = [
    UrlRule("allow", "com/"),
    UrlRule("block", "example.com/en/"),
    UrlRule("allow", "www.example.com/en/"),
    UrlRule("block", "net/es/"),
    UrlRule("block", "net/fr/"),
]


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the URL of every page may be crawled, and by which rule."""
    pages = read_corpus(spark, base_dir, "pages").select("page_id", "url")
    return judged_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    learns = F.coalesce(id_remainder(7) != 2, F.lit(True))
    scores = language_model_scores(read_corpus(spark, base_dir, "documents").withColumn("learns", learns))
    return scores.select(
        "doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones have."""
    edited = without_repeated_text(read_corpus(spark, base_dir, "documents"), length=50)
    return edited.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match the text of every benchmark item best."""
    return ranked_documents(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"), k=50)


def embedding_whitening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the 16 directions in which they vary most, each scaled to variance 1."""
    return whitened_embeddings(read_corpus(spark, base_dir, "embeddings"), components=16)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with those of its edited text and of the next document."""
    prints = edited_fingerprints(read_corpus(spark, base_dir, "documents"))
    return prints.withColumnRenamed("edited", "edited_sha256")
