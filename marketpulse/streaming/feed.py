"""Continuous ingest of the daily activity feed.

The feed is read as a file stream with the declared raw schema. Every micro-batch is
validated as in the batch ingest: invalid rows go to a quarantine log, valid rows are merged
into the clean table, which is kept by month. A batch reads and rewrites only the months it
has news for, so its cost does not grow with the number of batches before it. Optionally the
daily ratios of the same months are published with it.

Restart safety: the checkpoint records which input files each batch covered; a batch
replayed after a failure starts from the table as it was before and replaces its own output,
so nothing is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketpulse.operators.ingest import rejected_rows
from marketpulse.operators.trends import performance_trend
from marketpulse.plans.feed_table import merged_months, read_feed_table
from marketpulse.plans.jobs import QUARANTINE_SCHEMA
from marketpulse.schemas import MARKET_DAILY, METRICS, RAW_MARKET_DAILY
from marketpulse.session import run_dir, temporary_results
from marketpulse.sources.monthly import read_months, write_months
from marketpulse.streaming.batch_log import BATCH_ID, read_batches, write_batch
from marketpulse.streaming.source import file_stream, run_until_caught_up, table_source

DAILY_METRICS = T.StructType(
    [
        T.StructField("period_start", T.DateType()),
        T.StructField("period", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in METRICS],
    ]
)


def _paths(root: str) -> dict[str, str]:
    return {
        "quarantine": f"{root}/quarantine",
        "clean": f"{root}/clean",
        "metrics": f"{root}/metrics",
        "checkpoint": f"{root}/_checkpoint",
    }


def run_feed_ingest(
    spark: SparkSession,
    source: str,
    root: str,
    with_metrics: bool = False,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Consume all feed files landing in folder ``source`` into the tables under ``root``.

    Runs until caught up, then stops; calling it again later resumes from the checkpoint.
    """
    paths = _paths(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        write_batch(rejected_rows(batch), paths["quarantine"], batch_id)
        with temporary_results(session):
            merged = merged_months(session, paths["clean"], batch, before=batch_id)
            if with_metrics:
                write_months(performance_trend(merged, grain="daily"), paths["metrics"], batch_id, date="period_start")
            write_months(merged.select(*MARKET_DAILY.fieldNames()), paths["clean"], batch_id, cluster_by=["zip_code"])
        batch.unpersist()

    stream = file_stream(spark, source, RAW_MARKET_DAILY, max_files_per_trigger, file_glob)
    run_until_caught_up(spark, stream.writeStream.foreachBatch(process), paths["checkpoint"])


def stored_market_daily(spark: SparkSession, root: str) -> DataFrame:
    """The stored clean table: latest valid row per key over every consumed batch."""
    return read_feed_table(spark, _paths(root)["clean"])


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, _paths(root)["quarantine"], QUARANTINE_SCHEMA).drop(BATCH_ID)


def current_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily ratios over all segments as of the last batch."""
    return read_months(spark, _paths(root)["metrics"], DAILY_METRICS).orderBy("period_start")


def stream_market_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed table into a fresh store and return the stored clean table."""
    root = run_dir(spark, "stream_market_daily")
    folder, glob = table_source(spark, base_dir, "market_daily")
    run_feed_ingest(spark, folder, root, file_glob=glob)
    return stored_market_daily(spark, root)


def stream_market_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed, keeping daily ratios current; return them after catching up."""
    root = run_dir(spark, "stream_market_daily_metrics")
    folder, glob = table_source(spark, base_dir, "market_daily")
    run_feed_ingest(spark, folder, root, with_metrics=True, file_glob=glob)
    return current_daily_metrics(spark, root).select("period_start", "period", *METRICS)

