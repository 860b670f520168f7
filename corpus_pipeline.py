"""From raw documents to packed training sequences, one operator after the other.

Each stage takes all that the one before it kept and returns the columns of the documents
table; the last one returns the pieces of packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.decontaminate import without_contaminated
from marketpulse.llm.line_dedup import without_repeated_lines
from marketpulse.llm.packing import packed_pieces
from marketpulse.llm.quality import quality_score
from marketpulse.llm.queries import QUALITY_THRESHOLD, learned_quality
from marketpulse.llm.simhash import without_near_duplicates
from marketpulse.llm.storage import read_corpus, saved


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; null and empty texts are judged as empty ones."""
    model = learned_quality(spark, sf_dir, docs)
    return docs.where(quality_score(model, F.col("text")) >= QUALITY_THRESHOLD)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated passages; one that consists of such passages alone goes.

    Null and empty texts repeat nothing and stay.
    """
    # The row travels as one column, so that its other columns may have any names.
    rows = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))
    edited = without_repeated_lines(rows, min_words=50)
    left = edited.where((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    size = F.when(F.size("removed_lines") > 0, F.length("text")).otherwise(F.col("document.n_chars")).cast("long")
    changed = {"text": F.col("text"), "n_chars": size}
    return left.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def one_of_each_kind(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates; null and empty texts are one group."""
    return without_near_duplicates(docs, shingle=4, distance=4)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage, null and empty texts among them."""
    return without_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences, with their token ids; a null or empty text is its end token."""
    return packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", unrepeated_lines),
    ("near-duplicates", one_of_each_kind),
    ("benchmark decontamination", clean_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written before the next stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
