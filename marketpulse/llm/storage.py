"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.session import run_dir


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus in ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def with_version(documents: DataFrame) -> DataFrame:
    """``row, document``: what identifies a document, its id and a hash of its text, and all its columns.

    The columns travel as one, so they may have any names.
    """
    return documents.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("row"), F.struct("*").alias("document"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh table in the shared folder and read back.

    Later steps then start from files that survive a lost executor, and nothing that is
    not a pure function of the input (task numbers, sampled ranges) is computed twice.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
