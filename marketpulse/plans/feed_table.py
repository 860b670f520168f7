"""The stored clean feed, kept by month, and the published ratios that follow it.

A batch of newly arrived feed rows reads and rewrites only the months it has news for. The
monthly ratios per zip code are brought up to date for the months and zip codes whose counts
changed; everything else stays as published.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.operators import ingest
from marketpulse.operators.trends import performance_trend
from marketpulse.schemas import MARKET_DAILY, METRICS
from marketpulse.session import temporary_results
from marketpulse.sources.monthly import read_months, touched_months, write_months
from marketpulse.sources.sinks import stored, write_table

ZIP_TREND = T.StructType(
    [
        T.StructField("period_start", T.DateType()),
        T.StructField("period", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in METRICS],
    ]
)


def read_feed_table(spark: SparkSession, table: str) -> DataFrame:
    return read_months(spark, table, MARKET_DAILY)


def merged_months(spark: SparkSession, table: str, batch_raw: DataFrame, before: int | None = None) -> DataFrame:
    """All rows of the months for which the valid rows of ``batch_raw`` are news, merged and written aside.

    Has the columns of the clean table with ``is_new`` and ``is_changed``. A batch that was
    applied already has no news, and then there are no rows.
    """
    batch = stored(ingest.latest_per_key(ingest.valid_rows(batch_raw)), "feed_batch")
    old = read_months(spark, table, MARKET_DAILY, months=touched_months(batch), before=before)
    merged = stored(ingest.merge_with_changes(old, batch), "merged_months")
    return merged.where(F.trunc("date", "month").isin(touched_months(merged.where("is_new"))))


def upsert_feed_batch(spark: SparkSession, table: str, batch_raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Merge a raw feed batch into the clean table stored by month at ``table``, and return that table.

    Invalid rows go to ``quarantine_path``; a valid row replaces the stored row of its key
    only when it arrived later. The first batch creates the table.
    """
    write_table(ingest.rejected_rows(batch_raw), quarantine_path)
    with temporary_results(spark):
        merged = merged_months(spark, table, batch_raw)
        write_months(merged.select(*MARKET_DAILY.fieldNames()), table, time.time_ns(), cluster_by=["zip_code"])
    return read_feed_table(spark, table)


def published_zip_trend(spark: SparkSession, published: str) -> DataFrame:
    """Monthly ratios per zip code as last published."""
    return read_months(spark, published, ZIP_TREND)


def refresh_zip_trend(
    spark: SparkSession, table: str, published: str, batch_raw: DataFrame, quarantine_path: str
) -> DataFrame:
    """Apply a feed batch and bring the monthly ratios per zip code at ``published`` up to date.

    Returns the months and zip codes with a changed, added or first count: the columns of
    the trend with ``changed_days``, the number of dates with such a change. Only their
    ratios are computed anew, from the rows of their months. The ratios are published
    before the table, so that a run that fails in between finds the same changes again.
    """
    write_table(ingest.rejected_rows(batch_raw), quarantine_path)
    merged = merged_months(spark, table, batch_raw)
    month = F.trunc("date", "month").alias("period_start")
    changes = stored(
        merged.where("is_changed and zip_code is not null")
        .groupBy(month, "zip_code")
        .agg(F.count_distinct("date").alias("changed_days")),
        "changed_months",
    )
    keys = ["period_start", "zip_code"]
    rows = merged.withColumn("period_start", F.trunc("date", "month")).join(changes, keys, "left_semi").drop("period_start")
    renewed = stored(performance_trend(rows, by=["zip_code"], grain="monthly", align=False), "renewed_ratios")
    months = touched_months(changes, "period_start")
    kept = read_months(spark, published, ZIP_TREND, months=months).join(changes, keys, "left_anti")
    version = time.time_ns()
    write_months(kept.select(*ZIP_TREND.fieldNames()).unionByName(renewed), published, version, date="period_start", cluster_by=["zip_code"])
    write_months(merged.select(*MARKET_DAILY.fieldNames()), table, version, cluster_by=["zip_code"])
    return renewed.join(changes, keys).select("period_start", "period", "zip_code", "changed_days", *METRICS)
