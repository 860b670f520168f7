"""Streaming jobs over the visit events.

Spark's state store remembers what earlier micro-batches brought, on disk and spread over the
executors. A micro-batch passes on only what is new and never reads earlier visits, however
late its events are:

- Deduplication: visits not seen before are appended to the clean table.
- Daily visit counts: new visits and new visitors of a day and channel are added to its counts.
- First-week visitors: new visitors of a home are added to the counts of its cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.operators.cohorts import COHORT, cohort_order, first_week_visits
from marketpulse.schemas import HOME_VISITS
from marketpulse.session import run_dir
from marketpulse.sources.tables import read_table
from marketpulse.streaming.batch_log import BATCH_ID, read_batches, write_batch, write_counts
from marketpulse.streaming.source import file_stream, run_until_caught_up, table_source

DAILY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("visit_date", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("visits", T.LongType()),
        T.StructField("visitors", T.LongType()),
    ]
)
FIRST_WEEK_SCHEMA = T.StructType(
    [
        T.StructField("listing_month", T.StringType()),
        T.StructField("market_name", T.StringType()),
        T.StructField("visited_homes", T.LongType()),
        T.StructField("visitors", T.LongType()),
    ]
)


def run_visit_dedupe(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Write each ``visit_id`` once to the clean visits table under ``root``.

    Copies may arrive any time later, so the state keeps every id.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/table", batch_id)

    stream = file_stream(spark, source, HOME_VISITS, max_files_per_trigger, file_glob)
    new = stream.dropDuplicates(["visit_id"])
    run_until_caught_up(spark, new.writeStream.foreachBatch(process), f"{root}/_checkpoint")


def clean_visits(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/table", HOME_VISITS).drop(BATCH_ID)


def run_daily_visit_counts(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Keep visits and distinct visitors per visit day and channel current.

    The state keeps every visit and every visitor of a day and channel; a late event adds to
    the day it belongs to.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("visit_date", "channel").agg(
            F.count("visit_id").alias("visits"), F.count("customer_id").alias("visitors")
        )
        write_counts(counts, f"{root}/counts_log", batch_id)

    stream = file_stream(spark, source, HOME_VISITS, max_files_per_trigger, file_glob)
    none = F.lit(None).cast("long")
    seen = F.array(
        F.struct("visit_id", none.alias("customer_id")),
        F.struct(none.alias("visit_id"), "customer_id"),
    )
    new = stream.select(F.to_date("visited_at").alias("visit_date"), "channel", F.inline(seen)).dropDuplicates()
    run_until_caught_up(spark, new.writeStream.foreachBatch(process), f"{root}/_checkpoint")


def daily_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = read_batches(spark, f"{root}/counts_log", DAILY_COUNTS_SCHEMA)
    return counts.groupBy("visit_date", "channel").agg(F.sum("visits").alias("visits"), F.sum("visitors").alias("visitors"))


def run_first_week_visitors(
    spark: SparkSession,
    source: str,
    homes: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Keep the number of first-week visitors per cohort current as visits arrive.

    ``homes`` is a static table. Spark's state store remembers the visitors of each home's
    first week, and the home itself, so a micro-batch passes on only what is new and never
    reads earlier visits. Events may arrive weeks late and none is dropped, so the state keeps
    every such pair; it grows with first-week visitors, not with visits.
    """
    counts_log = f"{root}/counts_log"

    def process(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*COHORT).agg(
            F.count_if("is_home").alias("visited_homes"), F.count("customer_id").alias("visitors")
        )
        write_counts(counts, counts_log, batch_id)

    stream = file_stream(spark, source, HOME_VISITS, max_files_per_trigger, file_glob)
    seen = F.array(
        F.struct(F.lit(True).alias("is_home"), F.lit(None).cast("long").alias("customer_id")),
        F.struct(F.lit(False).alias("is_home"), "customer_id"),
    )
    new = first_week_visits(homes, stream).select("home_id", *COHORT, F.inline(seen)).dropDuplicates()
    run_until_caught_up(spark, new.writeStream.foreachBatch(process), f"{root}/_checkpoint")


def first_week_unique_visitors_current(spark: SparkSession, root: str) -> DataFrame:
    counts = read_batches(spark, f"{root}/counts_log", FIRST_WEEK_SCHEMA)
    mean = F.sum("visitors") / F.sum("visited_homes")
    return counts.groupBy(*COHORT).agg(mean.alias("avg_unique_visitors_first_7_days")).orderBy(*cohort_order())


def stream_dedupe_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the visits table through deduplication; return the clean visits table."""
    root = run_dir(spark, "stream_dedupe_visits")
    folder, glob = table_source(spark, base_dir, "home_visits")
    run_visit_dedupe(spark, folder, root, file_glob=glob)
    return clean_visits(spark, root)


def stream_daily_visit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_daily_visit_counts")
    folder, glob = table_source(spark, base_dir, "home_visits")
    run_daily_visit_counts(spark, folder, root, file_glob=glob)
    return daily_visit_counts(spark, root)


def stream_first_week_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_first_week_visitors")
    homes = read_table(spark, base_dir, "homes")
    folder, glob = table_source(spark, base_dir, "home_visits")
    run_first_week_visitors(spark, folder, homes, root, file_glob=glob)
    return first_week_unique_visitors_current(spark, root)
