"""Offer percentage per listing cohort, kept current as offers stream in.

The homes table is static. Spark's state store remembers which listed homes had an offer, so
each micro-batch passes on only the homes that get their first one. Their listed rows are
added up per cohort and batch; the batch never looks back at earlier offers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.operators.cohorts import COHORT, cohort_order, listed_groups, percentage
from marketpulse.schemas import LISTING_OFFERS
from marketpulse.session import run_dir
from marketpulse.sources.tables import read_table
from marketpulse.streaming.batch_log import read_batches, write_batch, write_counts
from marketpulse.streaming.source import file_stream, run_until_caught_up, table_source

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("listing_month", T.StringType()),
        T.StructField("market_name", T.StringType()),
        T.StructField("offered_rows", T.LongType()),
        T.StructField("listed_rows", T.LongType()),
    ]
)
NO_OFFERS_BATCH = -1


def run_offer_percentage(
    spark: SparkSession,
    source: str,
    homes: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Consume all offers landing in ``source``; every cohort starts without an offer."""
    counts_log = f"{root}/counts_log"
    groups = listed_groups(homes)
    listed = groups.groupBy(*COHORT).agg(F.lit(0).cast("long").alias("offered_rows"), F.sum("listed_rows").alias("listed_rows"))
    write_batch(listed, counts_log, NO_OFFERS_BATCH)

    def process(batch: DataFrame, batch_id: int) -> None:
        offered = groups.join(batch, "home_id").groupBy(*COHORT).agg(
            F.sum("listed_rows").alias("offered_rows"), F.lit(0).cast("long").alias("listed_rows")
        )
        write_counts(offered, counts_log, batch_id)

    stream = file_stream(spark, source, LISTING_OFFERS, max_files_per_trigger, file_glob)
    first_offers = stream.where("home_id is not null").select("home_id").dropDuplicates()
    run_until_caught_up(spark, first_offers.writeStream.foreachBatch(process), f"{root}/_checkpoint")


def offer_percentage_current(spark: SparkSession, root: str) -> DataFrame:
    counts = read_batches(spark, f"{root}/counts_log", COUNTS_SCHEMA)
    return counts.groupBy(*COHORT).agg(percentage(F.sum("offered_rows"), F.sum("listed_rows"))).orderBy(*cohort_order())


def stream_offer_percentage(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_offer_percentage")
    homes = read_table(spark, base_dir, "homes")
    folder, glob = table_source(spark, base_dir, "listing_offers")
    run_offer_percentage(spark, folder, homes, root, file_glob=glob)
    return offer_percentage_current(spark, root)
