"""Properties that hold on any input: additivity over segments, independence from partitioning."""

from pyspark.sql import functions as F

from marketpulse.operators import cohorts
from marketpulse.operators.ingest import clean_market_daily
from marketpulse.operators.metrics import daily_totals
from marketpulse.operators.reshape import pivot_segments
from marketpulse.operators.trends import performance_trend
from marketpulse.schemas import MEASURES
from marketpulse.sources.tables import read_table
from tests.compare import diff_rows


def test_segment_totals_add_up_to_unsplit_totals(spark, odd_dir):
    clean = clean_market_daily(read_table(spark, odd_dir, "market_daily")).where(
        F.col("price_band").isNotNull() & F.col("zip_code").isNotNull()
    )
    by_pair = daily_totals(clean, ["price_band", "zip_code"]).groupBy("date").agg(
        *[F.sum(m).alias(m) for m in MEASURES]
    )
    assert diff_rows(by_pair.collect(), daily_totals(clean).collect()) == []


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    homes = read_table(spark, odd_dir, "homes")
    visits = read_table(spark, odd_dir, "home_visits")
    base = cohorts.first_week_unique_visitors(homes, visits).collect()
    shuffled = cohorts.first_week_unique_visitors(homes.repartition(7), visits.repartition(13, "customer_id"))
    assert diff_rows(shuffled.collect(), base) == []


def test_pivot_then_unpivot_restores_aligned_series(spark, odd_dir):
    clean = clean_market_daily(read_table(spark, odd_dir, "market_daily"))
    trend = performance_trend(clean, by=["zip_code"], metrics=["od_contract_to_listing_ratio"])
    values = sorted(r[0] for r in trend.select("zip_code").distinct().collect())
    wide = pivot_segments(trend, "zip_code", ["od_contract_to_listing_ratio"], values)
    zips = [c.removeprefix("od_contract_to_listing_ratio_") for c in wide.columns[2:]]
    long = wide.unpivot(["period_start", "period"], wide.columns[2:], "column", "value").select(
        "period_start", "period", F.regexp_extract("column", "_([^_]+)$", 1).alias("zip_code"), "value"
    )
    assert sorted(zips) == zips
    assert diff_rows(long.where(F.col("value").isNotNull()).collect(), trend.where(
        F.col("od_contract_to_listing_ratio").isNotNull()
    ).collect()) == []
