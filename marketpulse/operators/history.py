"""Versions of the feed over time: what was known when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.operators.ingest import latest_per_key
from marketpulse.schemas import FEED_KEY, MEASURES


def market_daily_history(valid: DataFrame) -> DataFrame:
    """Every version of each key's counts with ``known_from`` and ``known_to``.

    A version starts where the counts first appear or change. It is the last one known
    until ``known_to``, which is null for the latest. Repeats are dropped within each month
    of arrival first, so a key that is sent over and over does not meet in one task.
    """
    counts = F.struct(*MEASURES)
    rows = latest_per_key(valid, keys=[*FEED_KEY, "received_at"], order_by="mls_listings")
    rows = rows.withColumn("arrival_month", F.trunc("received_at", "month"))

    def changes(df: DataFrame, *keys: str) -> DataFrame:
        over = Window.partitionBy(*keys).orderBy("received_at")
        before = F.lag(F.struct(counts.alias("counts"))).over(over)
        return df.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before.counts").eqNullSafe(counts))

    versions = changes(changes(rows, *FEED_KEY, "arrival_month"), *FEED_KEY)
    return versions.select(
        *FEED_KEY,
        *MEASURES,
        F.col("received_at").alias("known_from"),
        F.lead("received_at").over(Window.partitionBy(*FEED_KEY).orderBy("received_at")).alias("known_to"),
    )


def known_at(history: DataFrame, moment: str) -> DataFrame:
    """The keys and counts known at ``moment``, a timestamp as text."""
    at = F.lit(moment).cast("timestamp_ntz")
    is_known = (F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))
    return history.where(is_known).select(*FEED_KEY, *MEASURES)
