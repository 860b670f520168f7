"""A table kept by month, of which an update rewrites only the months it touches.

An update writes whole months under ``<root>/version=<number>/month=<first day>`` and
nothing else. A reader opens, for each month, the folder of its newest complete version. So
an update that fails or is repeated does no harm, and readers never see half of one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = "month"
VERSION = "version"


def touched_months(df: DataFrame, date: str = "date") -> list[dt.date]:
    """First days of the months that ``df`` has dates in: one value a calendar month."""
    return [r[0] for r in df.select(F.trunc(date, "month").alias(MONTH)).where(F.col(MONTH).isNotNull()).distinct().collect()]


def write_months(df: DataFrame, root: str, version: int, date: str = "date", cluster_by: Sequence[str] = ()) -> None:
    """Make the rows of ``df`` the whole content of the months they fall in, as of ``version``.

    Versions count up; writing one again replaces it. Rows are dealt to files and sorted by
    month and ``cluster_by``, so that a reader who filters on these columns skips most of the
    data by its statistics.
    """
    order = [MONTH, *cluster_by]
    by_month = df.withColumn(MONTH, F.trunc(date, "month")).repartitionByRange(*order).sortWithinPartitions(*order)
    by_month.write.mode("overwrite").partitionBy(MONTH).parquet(f"{root}/{VERSION}={version:020d}")


def month_folders(spark: SparkSession, root: str, before: int | None = None) -> dict[dt.date, str]:
    """Folder of the newest complete version of each month, optionally only of versions below ``before``."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def found(pattern: str) -> list[str]:
        return [f.getPath().toString() for f in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root}/{VERSION}=*/{pattern}")) or []]

    complete = {path.rsplit("/", 1)[0] for path in found("_SUCCESS")}
    newest: dict[dt.date, str] = {}
    for path in sorted(found(f"{MONTH}=*")):
        version, month = path.rsplit("/", 1)
        if version in complete and (before is None or int(version.rsplit("=", 1)[1]) < before):
            newest[dt.date.fromisoformat(month.split("=", 1)[1])] = path
    return newest


def read_months(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    months: list[dt.date] | None = None,
    before: int | None = None,
) -> DataFrame:
    """The table at ``root``, optionally only some ``months`` of it or as it was before a version."""
    folders = month_folders(spark, root, before)
    chosen = [path for month, path in folders.items() if months is None or month in months]
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*chosen).select(*schema.fieldNames())
