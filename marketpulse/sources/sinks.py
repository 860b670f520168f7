"""Sinks: Parquet tables and CSV folders.

Each sink writes the frame it is given as a directory of part files, in parallel from the
executors; nothing passes through the Spark driver. CSV output has one header row per part,
doubles quotes inside quoted values, writes null as an empty field and keeps full
precision for doubles (``Infinity`` for infinite values) and timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketpulse.session import run_dir

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Read-side null marker that never occurs in data: an unquoted empty field still reads as
# null, while a quoted empty field ("") reads as the empty string.
NULL_MARKER = "\u0000"
DATE_FORMAT = "yyyy-MM-dd"


def csv_options() -> dict[str, str]:
    return {
        "header": "true",
        # Text is kept as stored: white space around it is part of the value.
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "quote": '"',
        "escape": '"',
        "dateFormat": DATE_FORMAT,
        "timestampFormat": TIMESTAMP_FORMAT,
        "timestampNTZFormat": TIMESTAMP_FORMAT,
    }


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` as CSV parts with a header row, replacing earlier output."""
    # An empty string is written as a quoted empty field, so it stays apart from null.
    df.write.mode("overwrite").options(**csv_options()).option("nullValue", "").option(
        "emptyValue", '""'
    ).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv_folder` back with ``schema``.

    The header of every part is checked against the schema's column names. Quoted values
    may span lines, so each part file is parsed whole by one task; parallelism comes from
    the number of parts the writer produced.
    """
    return (
        spark.read.schema(schema)
        .options(**csv_options())
        .option("multiLine", "true")
        .option("nullValue", NULL_MARKER)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder and read back.

    For results that several branches of one job start from, so that none of them reads
    and cleans the inputs again.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing any earlier version."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
