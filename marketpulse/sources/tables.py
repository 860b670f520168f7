"""Table readers.

Landing tables are Parquet, one dataset per table name under a base directory. The schema
is always the declared one from :mod:`marketpulse.schemas`; Parquet column pruning and
filter pushdown then apply to every query built on top.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.schemas import RAW_MARKET_DAILY, TABLE_SCHEMAS
from marketpulse.sources.sinks import NULL_MARKER, csv_options

HEADER_READERS = 32


def table_file(name: str) -> str:
    """File name of landing table ``name`` inside a landing folder."""
    return f"{name}.parquet"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{table_file(name)}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read landing table ``name`` under ``base_dir`` with its declared schema."""
    try:
        schema = TABLE_SCHEMAS[name]
    except KeyError:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(TABLE_SCHEMAS)}") from None
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the activity feed from a CSV file, or a folder of files, each with a header row.

    Quoted fields may hold commas, quotes and line breaks; an empty field is null and a
    quoted empty field is empty text. White space is kept.

    Every field is read as text (no inference). Columns are bound by the header of their
    own file, so files may order them differently and have others besides, which are
    dropped. A file that lacks a column or has one twice fails the read; only
    ``received_at`` may be missing and is then null. Files without a line hold no rows.
    """
    parts = []
    for header, files in files_by_header(spark, path).items():
        unbound = [c for c in RAW_MARKET_DAILY.fieldNames() if header.count(c) != 1 and (c in header or c != "received_at")]
        if unbound:
            raise ValueError(f"feed file {files[0]!r} lacks columns or has them twice: {unbound}")
        # Names that the feed does not have may be empty or repeated.
        names = [c if c in RAW_MARKET_DAILY.fieldNames() else f"_other_{i}" for i, c in enumerate(header)]
        raw = (
            spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in names]))
            .options(**csv_options())
            .option("multiLine", "true")
            .option("nullValue", NULL_MARKER)
            .option("mode", "FAILFAST")
            .csv(files)
        )
        received = F.col("received_at").try_cast("timestamp_ntz") if "received_at" in header else F.lit(None).cast("timestamp_ntz")
        parts.append(raw.select(*[f.name for f in RAW_MARKET_DAILY.fields if f.name != "received_at"], received.alias("received_at")))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], RAW_MARKET_DAILY)


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files at ``path`` grouped by their header row: its column names in order.

    Only the first line of each file is read, of many files at once; files of one feed
    have few different headers.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def header(uri: str) -> tuple[str, tuple[str, ...] | None]:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        stream = file.getFileSystem(conf).open(file)
        try:
            codec = codecs.getCodec(file)
            text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
            line = jvm.java.io.BufferedReader(text).readLine()
        finally:
            stream.close()
        return file.toString(), None if line is None else tuple(next(csv.reader([line.removeprefix("\ufeff")]), ()))

    groups: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        for file, names in readers.map(header, sorted(spark.read.text(path).inputFiles())):
            if names is not None:
                groups.setdefault(names, []).append(file)
    return groups
