"""Homes, offers and visits stored by home, so that cohort queries need not shuffle them.

The landing tables are in order of arrival. Joining them by home moves every offer and visit
each time. Here they are written once in buckets of home ids: equal buckets then meet in one
task, and only results per cohort are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketpulse.operators import cohorts
from marketpulse.session import source_key, table_dir
from marketpulse.sources.tables import read_table

TABLES = ("homes", "listing_offers", "home_visits")


@dataclass(frozen=True)
class HomeTables:
    """The three tables, each in buckets of ``home_id``."""

    homes: DataFrame
    listing_offers: DataFrame
    home_visits: DataFrame


def publish_home_tables(spark: SparkSession, base_dir: str, buckets: int = 32) -> HomeTables:
    """Write the landing tables of ``base_dir`` in ``buckets`` of home ids and return them.

    Choose so many buckets that one fits into a task: about one for each 128 MB of visits.
    The session's catalog names the tables ``<table>_by_home_<key of the folder>``; publishing
    again points the names to new files and leaves the old ones to their readers.
    """
    found = {}
    for name in TABLES:
        table = f"{name}_by_home_{source_key(base_dir)}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        rows = read_table(spark, base_dir, name).repartition(buckets, "home_id")
        writer = rows.write.bucketBy(buckets, "home_id").sortBy("home_id")
        writer.option("path", table_dir(spark, base_dir, f"{name}_by_home")).saveAsTable(table)
        found[name] = spark.table(table)
    return HomeTables(**found)


def cohort_scorecard_by_home(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cohort scorecard from tables stored by home."""
    tables = publish_home_tables(spark, base_dir)
    return cohorts.cohort_scorecard(tables.homes, tables.listing_offers, tables.home_visits)
