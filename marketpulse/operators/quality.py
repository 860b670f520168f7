"""Data-quality jobs: deduplication, orphans, duplicate ids, late events, conflicts.

Rows sharing an event id (``visit_id``, ``offer_id``) are identical copies, so whenever a
filter or join comes first and keeps whole rows, the deduplication runs afterwards on the
smaller result; the shuffle of the full table happens at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.parsing import SURROUNDING_SPACE_PATTERN

HOUR_MICROS = 3_600_000_000.0
LATE_AFTER_HOURS = 24

# home_state values that imply the home was listed at some point.
LISTED_STATES: tuple[str, ...] = ("listed", "pending", "sold", "withdrawn")
UNLISTED_STATE = "unlisted"


def without_copies(events: DataFrame) -> DataFrame:
    """One row per distinct id; rows sharing an id are identical copies.

    Because copies are identical, a whole-row ``distinct`` yields one row per id. It is a
    hash aggregation without buffers, with a map-side partial step: a hot group of copies
    collapses inside each task before the shuffle. The result is hash-partitioned on the
    whole row, not on the id.
    """
    return events.distinct()


def home_listing_status(homes: DataFrame) -> DataFrame:
    """Per non-null home id: whether any of its rows has a list date."""
    return (
        homes.where(F.col("home_id").isNotNull())
        .groupBy("home_id")
        .agg(F.max(F.col("list_date").isNotNull()).alias("_any_listed"))
    )


def _orphans(events: DataFrame, homes: DataFrame, id_column: str, time_column: str) -> DataFrame:
    events = events.select(id_column, "home_id", time_column)
    # Events without a home need no join, in which they would all meet under one key.
    homeless = events.where(F.col("home_id").isNull()).withColumn("reason", F.lit("null_home"))
    reason = F.when(F.col("_any_listed").isNull(), "unknown_home").when(~F.col("_any_listed"), "never_listed")
    others = (
        events.where(F.col("home_id").isNotNull())
        .join(home_listing_status(homes), "home_id", "left")
        .select(id_column, "home_id", time_column, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    return homeless.unionByName(others).dropDuplicates([id_column])


def orphan_offers(offers: DataFrame, homes: DataFrame) -> DataFrame:
    """Offers that cannot be tied to a listed home: null, unknown or never-listed home."""
    return _orphans(offers, homes, "offer_id", "offer_at")


def orphan_visits(visits: DataFrame, homes: DataFrame) -> DataFrame:
    """Visit events that cannot be tied to a listed home, with the reason."""
    return _orphans(visits, homes, "visit_id", "visited_at")


def duplicate_home_ids(homes: DataFrame) -> DataFrame:
    """Home ids held by several rows: number of rows and of distinct row versions.

    Distinct versions come from grouping on every column first (nulls equal), which
    also collapses exact copies before the shuffle by id.
    """
    versions = homes.where(F.col("home_id").isNotNull()).groupBy(*homes.columns).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return (
        versions.groupBy("home_id")
        .agg(
            F.sum("_copies").cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("distinct_versions"),
        )
        .where(F.col("copies") >= 2)
    )


def late_visits(visits: DataFrame) -> DataFrame:
    """Events ingested more than 24 hours after they happened, with the delay in hours."""
    late = visits.where(F.col("ingested_at") > F.col("visited_at") + F.make_dt_interval(F.lit(0), F.lit(LATE_AFTER_HOURS))).select(
        "visit_id",
        "home_id",
        "visited_at",
        "ingested_at",
        (
            F.timestamp_diff("MICROSECOND", F.col("visited_at"), F.col("ingested_at")).cast("double")
            / F.lit(HOUR_MICROS)
        ).alias("delay_hours"),
    )
    return late.dropDuplicates(["visit_id"])


def home_state_conflicts(homes: DataFrame) -> DataFrame:
    """Distinct home rows whose state contradicts their list date."""
    conflict = F.when(
        F.col("list_date").isNull() & F.col("home_state").isin(list(LISTED_STATES)),
        F.lit("state_without_list_date"),
    ).when(
        F.col("list_date").isNotNull() & (F.col("home_state") == F.lit(UNLISTED_STATE)),
        F.lit("list_date_but_unlisted"),
    )
    return (
        homes.where(conflict.isNotNull())
        .distinct()
        .select("home_id", "list_date", "home_state", conflict.alias("conflict"))
    )


def normalized_market_name(c: str = "market_name"):
    return F.lower(F.regexp_replace(F.col(c), SURROUNDING_SPACE_PATTERN, ""))


def market_name_variants(homes: DataFrame) -> DataFrame:
    """Stored market names whose trimmed lower-case form has several spellings."""
    names = (
        homes.where(F.col("market_name").isNotNull())
        .groupBy("market_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized_name", normalized_market_name())
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized_name"))
    return (
        names.withColumn("_spellings", spellings)
        .where(F.col("_spellings") >= 2)
        .select("normalized_name", "market_name", "rows")
    )
