"""All tables of the dashboard, built in one run and published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse.operators import ingest, profiling
from marketpulse.operators.metrics import daily_metrics
from marketpulse.operators.trends import measure_trend, performance_trend
from marketpulse.plans.jobs import raw_feed
from marketpulse.schemas import MARKET_DAILY
from marketpulse.session import current_version, table_dir

ROW_COUNTS = "row_counts"


def refresh_dashboard_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the six dashboard tables from the raw feed; returns ``table_name, row_count``.

    The feed is cleaned once and all other tables start from the written result. The run
    counts as published when its last table, the row counts, is complete; until then, and
    if it fails, readers keep the tables of the run before.
    """
    run = table_dir(spark, base_dir, "dashboard")
    raw = raw_feed(spark, base_dir)
    ingest.clean_market_daily(raw).write.parquet(f"{run}/load_market_daily")
    clean = spark.read.schema(MARKET_DAILY).parquet(f"{run}/load_market_daily")
    tables = {
        "market_daily_rejects": ingest.rejected_rows(raw),
        "dimension_values": profiling.dimension_values(clean),
        "daily_metrics": daily_metrics(clean),
        "performance_trend_monthly": performance_trend(clean, grain="monthly"),
        "measure_trend_monthly": measure_trend(clean, grain="monthly"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{run}/{name}")
    counts = [(name, spark.read.parquet(f"{run}/{name}").count()) for name in ("load_market_daily", *tables)]
    spark.createDataFrame(counts, "table_name string, row_count long").coalesce(1).write.parquet(f"{run}/{ROW_COUNTS}")
    return spark.read.parquet(f"{run}/{ROW_COUNTS}")


def dashboard_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` as last published for ``base_dir``."""
    run = current_version(spark, base_dir, "dashboard", marker=f"{ROW_COUNTS}/_SUCCESS")
    if run is None:
        raise ValueError(f"no dashboard tables have been published for {base_dir!r}")
    return spark.read.parquet(f"{run}/{name}")
