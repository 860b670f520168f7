"""Named end-to-end jobs. Each takes ``(spark, base_dir)``, reads the landing tables under
``base_dir`` and returns a lazy DataFrame (jobs that publish a table or a CSV folder write
it first and return the written data read back).

Outputs go under the shared folder named by ``spark.checkpoint.dir`` (see
:mod:`marketpulse.session`), keyed by the input folder so inputs never mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.operators import (
    activity,
    cohorts,
    forecast,
    history,
    ingest,
    profiling,
    propensity,
    quality,
    reports,
    revisions,
    shared_dates,
)
from marketpulse.operators.metrics import daily_metrics as daily_metrics_of
from marketpulse.operators.reshape import pivot_segments
from marketpulse.operators.selection import Selection, explore_rows as explore
from marketpulse.operators.trends import measure_trend, performance_trend
from marketpulse.schemas import (
    DEFAULT_METRIC_GROUP,
    HOME_VISITS,
    LISTING_OFFERS,
    MARKET_DAILY,
    METRIC_GROUPS,
    METRICS,
    RAW_MARKET_DAILY,
)
from marketpulse.session import table_dir
from marketpulse.sources.sinks import read_csv_folder, stored, write_csv_folder, write_table
from marketpulse.sources.tables import read_feed_csv, read_table

# The three zip codes of the weekly comparison view and of the row explorer's example
# selection.
SELECTED_ZIPS: tuple[str, ...] = ("10000", "17919", "25838")

# Row explorer example: a date window and a range on the company's active listings.
EXPLORE_SELECTION = Selection(
    price_bands=["All"],
    zip_codes=list(SELECTED_ZIPS),
    start="2022-03-01",
    end="2023-06-30",
    ranges={"od_listings": (10.0, 200.0)},
)

QUARANTINE_SCHEMA = T.StructType([*RAW_MARKET_DAILY.fields, T.StructField("reason", T.StringType())])


# ---------------------------------------------------------------------------------------
# Inputs


def raw_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "market_daily")


def clean_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean daily table computed from the raw feed (validated, latest row per key)."""
    return ingest.clean_market_daily(raw_feed(spark, base_dir))


def _homes(spark, base_dir):
    return read_table(spark, base_dir, "homes")


def _offers(spark, base_dir):
    return read_table(spark, base_dir, "listing_offers")


def _visits(spark, base_dir):
    return read_table(spark, base_dir, "home_visits")


# ---------------------------------------------------------------------------------------
# Ingest and publication of the clean table


def load_market_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the raw feed, quarantine bad rows, write the clean table (latest per key)."""
    return publish_feed(spark, raw_feed(spark, base_dir), base_dir)


def ingest_feed_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """As :func:`load_market_daily`, from CSV files with header rows at ``csv_path``."""
    return publish_feed(spark, read_feed_csv(spark, csv_path), csv_path)


def publish_feed(spark: SparkSession, raw: DataFrame, base_dir: str) -> DataFrame:
    write_table(ingest.rejected_rows(raw), table_dir(spark, base_dir, "market_daily_quarantine"))
    path = table_dir(spark, base_dir, "market_daily_clean")
    write_table(ingest.clean_market_daily(raw), path)
    return spark.read.schema(MARKET_DAILY).parquet(path)


def market_daily_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantine of raw feed rows that fail validation, with the reason."""
    path = table_dir(spark, base_dir, "market_daily_quarantine")
    write_table(ingest.rejected_rows(raw_feed(spark, base_dir)), path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def market_daily_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys delivered in several distinct valid versions, with first and last counts."""
    return ingest.restatements(raw_feed(spark, base_dir))


def daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the daily metrics table: counts and the seven ratios per date, band and zip."""
    path = table_dir(spark, base_dir, "market_daily_metrics")
    write_table(daily_metrics_of(clean_feed(spark, base_dir)), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------------------
# Ratio trends


def dashboard_default_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default view: monthly market and company conversion over all segments and days."""
    return performance_trend(
        clean_feed(spark, base_dir), grain="monthly", metrics=METRIC_GROUPS[DEFAULT_METRIC_GROUP]
    )


def performance_trend_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance_trend(clean_feed(spark, base_dir), grain="monthly")


def performance_trend_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance_trend(clean_feed(spark, base_dir), grain="weekly")


def performance_trend_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance_trend(clean_feed(spark, base_dir), grain="daily")


def performance_trend_by_band_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly ratios per price band on the dates every band shares."""
    return performance_trend(clean_feed(spark, base_dir), by=["price_band"], grain="monthly", align=True)


def performance_trend_by_selected_zips_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly ratios for three chosen zip codes on the dates all of them share."""
    return performance_trend(
        clean_feed(spark, base_dir),
        by=["zip_code"],
        grain="weekly",
        selection=Selection(zip_codes=list(SELECTED_ZIPS)),
        align=True,
    )


def performance_trend_by_zip_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly ratios per zip code, each zip on its own days."""
    return performance_trend(clean_feed(spark, base_dir), by=["zip_code"], grain="monthly", align=False)


def performance_trend_by_band_zip_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly ratios per band and zip pair, each pair on its own days."""
    return performance_trend(
        clean_feed(spark, base_dir), by=["price_band", "zip_code"], grain="monthly", align=False
    )


def performance_trend_wide_by_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly ratios with one column per ratio and zip, on the dates all zips share."""
    trend = stored(performance_trend_aligned_by_zip_monthly(spark, base_dir), "aligned_zip_trend")
    # One column set per zip, so their list has to be known; the long form has no such need.
    zips = [r[0] for r in trend.select("zip_code").distinct().orderBy("zip_code").collect()]
    return pivot_segments(trend, "zip_code", METRICS, zips)


def performance_trend_aligned_by_zip_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly ratios per zip in rows, on the dates all zips share."""
    return performance_trend(clean_feed(spark, base_dir), by=["zip_code"], grain="monthly", align=True)


def monthly_ratio_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's conversion ratios as known one to six months after its start."""
    return revisions.monthly_ratio_revisions(ingest.valid_rows(raw_feed(spark, base_dir)))


def market_daily_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every version of the feed's daily counts with the time it held."""
    path = table_dir(spark, base_dir, "market_daily_history")
    versions = history.market_daily_history(ingest.valid_rows(raw_feed(spark, base_dir)))
    write_table(versions, path)
    return spark.read.schema(versions.schema).parquet(path)


# ---------------------------------------------------------------------------------------
# Reports on ratio trends


def performance_report_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.performance_report(performance_trend_monthly(spark, base_dir), labels=True)


def performance_report_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.performance_report(performance_trend_daily(spark, base_dir), labels=False)


def metric_series_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.metric_series_long(performance_trend_by_band_monthly(spark, base_dir), "price_band")


def months_outperforming_market(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.months_outperforming_market(performance_trend_monthly(spark, base_dir))


def zip_outperformance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.segment_outperformance_summary(performance_trend_by_zip_monthly(spark, base_dir), "zip_code")


def top_zips_by_contract_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_segments(
        performance_trend_by_zip_monthly(spark, base_dir), "zip_code", "contracts_od_market_share", k=10
    )


def mix_adjusted_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the company converts better than the market or lists where homes sell well."""
    return reports.mix_adjusted_conversion(clean_feed(spark, base_dir))


def contract_rate_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear-trend forecast of monthly conversion rates per band and zip, three months out."""
    trend = performance_trend(
        clean_feed(spark, base_dir),
        by=["price_band", "zip_code"],
        grain="monthly",
        metrics=METRIC_GROUPS[DEFAULT_METRIC_GROUP],
        align=False,
    )
    return forecast.linear_trend_forecast(
        trend, ["price_band", "zip_code"], METRIC_GROUPS[DEFAULT_METRIC_GROUP], horizon=3
    )


# ---------------------------------------------------------------------------------------
# Raw-count trends, row explorer and exports


def measure_trend_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return measure_trend(clean_feed(spark, base_dir), grain="monthly")


def measure_trend_weekly_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return measure_trend(clean_feed(spark, base_dir), by=["price_band"], grain="weekly")


def measure_trend_monthly_by_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    return measure_trend(clean_feed(spark, base_dir), by=["zip_code"], grain="monthly")


def measure_trend_daily_by_band_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    return measure_trend(clean_feed(spark, base_dir), by=["price_band", "zip_code"], grain="daily")


def explore_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows of three zips in a date window with 10 to 200 company listings."""
    return explore(clean_feed(spark, base_dir), EXPLORE_SELECTION)


def summary_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.summary_statistics(explore_rows(spark, base_dir))


def export_rows_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the explored rows as a CSV folder (header, no index) and read it back."""
    path = table_dir(spark, base_dir, "export_rows_csv")
    write_csv_folder(explore_rows(spark, base_dir), path)
    return read_csv_folder(spark, path, MARKET_DAILY)


def export_metrics_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the default monthly ratio trend as CSV, period column headed ``date``."""
    trend = dashboard_default_trend(spark, base_dir)
    metrics = METRIC_GROUPS[DEFAULT_METRIC_GROUP]
    out = trend.select(F.col("period").alias("date"), *metrics)
    path = table_dir(spark, base_dir, "export_metrics_csv")
    write_csv_folder(out, path)
    schema = T.StructType(
        [T.StructField("date", T.StringType())] + [T.StructField(m, T.DoubleType()) for m in metrics]
    )
    return read_csv_folder(spark, path, schema)


def export_measure_csv(spark: SparkSession, base_dir: str, measure: str = "od_home_visits") -> DataFrame:
    """Write the unsplit monthly mean of one count per feed row as CSV (split ignored)."""
    trend = measure_trend(clean_feed(spark, base_dir), grain="monthly", measures=[measure])
    out = trend.select(F.col("period").alias("date"), F.col("value").alias(measure))
    path = table_dir(spark, base_dir, f"export_measure_csv_{measure}")
    write_csv_folder(out, path)
    schema = T.StructType([T.StructField("date", T.StringType()), T.StructField(measure, T.DoubleType())])
    return read_csv_folder(spark, path, schema)


# ---------------------------------------------------------------------------------------
# Profiling of the clean table


def dimension_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.dimension_values(clean_feed(spark, base_dir))


def date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.date_bounds(clean_feed(spark, base_dir))


def measure_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.measure_bounds(clean_feed(spark, base_dir))


def approx_summary_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.approx_summary_quantiles(clean_feed(spark, base_dir))


def approx_quartiles_by_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write monthly quantile sketches of all counts; return quartiles per zip code merged from them."""
    path = table_dir(spark, base_dir, "count_sketches")
    write_table(profiling.count_sketches(clean_feed(spark, base_dir)), path)
    return profiling.quartiles_of_sketches(spark.read.parquet(path).where("zip_code is not null"), by=["zip_code"])


def missing_segment_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.missing_segment_days(clean_feed(spark, base_dir))


def unusual_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed counts far from the recent level of their price band and zip code."""
    return profiling.unusual_daily_counts(clean_feed(spark, base_dir))


def segment_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.segment_grid(clean_feed(spark, base_dir))


def selected_segment_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every price band with each of three chosen zip codes."""
    return profiling.selected_segment_grid(clean_feed(spark, base_dir), SELECTED_ZIPS)


def common_segment_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return shared_dates.common_segment_dates(clean_feed(spark, base_dir), "zip_code")


# ---------------------------------------------------------------------------------------
# Listing cohorts


def listed_home_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.listed_home_cohorts(_homes(spark, base_dir))


def monthly_listed_homes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.monthly_listed_homes(_homes(spark, base_dir))


def monthly_currently_listed_homes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.monthly_listed_homes(_homes(spark, base_dir), state="listed")


def monthly_offer_percentage(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.monthly_offer_percentage(_homes(spark, base_dir), _offers(spark, base_dir))


def cohort_homes_with_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.cohort_homes_with_offers(_homes(spark, base_dir), _offers(spark, base_dir))


def offers_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.offers_by_cohort(_homes(spark, base_dir), _offers(spark, base_dir))


def first_week_visitors_per_home(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.first_week_visitors_per_home(_homes(spark, base_dir), _visits(spark, base_dir))


def first_week_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.first_week_unique_visitors(_homes(spark, base_dir), _visits(spark, base_dir))


def returning_first_week_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.returning_first_week_visitors(_homes(spark, base_dir), _visits(spark, base_dir))


def approx_visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write sketches of each cohort's visitors; return how many come back past the first week."""
    path = table_dir(spark, base_dir, "visitor_sketches")
    write_table(cohorts.visitor_sketches(_homes(spark, base_dir), _visits(spark, base_dir)), path)
    return cohorts.approx_visitor_retention(spark.read.parquet(path))


def approx_first_week_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.approx_first_week_unique_visitors(_homes(spark, base_dir), _visits(spark, base_dir))


def approx_distinct_visitors_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.approx_distinct_visitors_by_cohort(_homes(spark, base_dir), _visits(spark, base_dir))


def cohort_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.cohort_scorecard(_homes(spark, base_dir), _offers(spark, base_dir), _visits(spark, base_dir))


def offer_rate_by_early_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.offer_rate_by_early_visits(
        _homes(spark, base_dir), _offers(spark, base_dir), _visits(spark, base_dir)
    )


def monthly_visits_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct visits and visitors per visit month and channel."""
    return activity.monthly_visits_by_channel(_visits(spark, base_dir))


def cohort_days_to_first_offer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and mean days from listing to the first offer, per cohort."""
    return activity.cohort_days_to_first_offer(_homes(spark, base_dir), _offers(spark, base_dir))


def accepted_offer_to_list_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """What accepted offers pay relative to the list price, per month and market."""
    return activity.accepted_offer_to_list_price(_homes(spark, base_dir), _offers(spark, base_dir))


def visit_feed_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits that the feed reports against recorded visit events, per month and zip."""
    return activity.visit_feed_reconciliation(
        clean_feed(spark, base_dir), _homes(spark, base_dir), _visits(spark, base_dir)
    )


def offer_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit an offer-propensity model on listed homes and score every listed home."""
    return propensity.score_offer_propensity(
        _homes(spark, base_dir), _offers(spark, base_dir), _visits(spark, base_dir)
    )


def offer_chance_by_past_homes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer probability of every listed home by the outcomes of past homes, with a past hold-out."""
    past = [read_table(spark, base_dir, t) for t in ("past_homes", "past_offers", "past_visits")]
    current = propensity.offer_features(_homes(spark, base_dir), _offers(spark, base_dir), _visits(spark, base_dir))
    return propensity.score_by_past_homes(propensity.offer_features(*past), current)


# ---------------------------------------------------------------------------------------
# Data quality


def dedupe_home_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the visits table with redelivered copies removed."""
    path = table_dir(spark, base_dir, "home_visits_clean")
    write_table(quality.without_copies(_visits(spark, base_dir)), path)
    return spark.read.schema(HOME_VISITS).parquet(path)


def dedupe_listing_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the offers table with repeated rows removed."""
    path = table_dir(spark, base_dir, "listing_offers_clean")
    write_table(quality.without_copies(_offers(spark, base_dir)), path)
    return spark.read.schema(LISTING_OFFERS).parquet(path)


def orphan_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_offers(_offers(spark, base_dir), _homes(spark, base_dir))


def orphan_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_visits(_visits(spark, base_dir), _homes(spark, base_dir))


def duplicate_home_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_home_ids(_homes(spark, base_dir))


def late_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_visits(_visits(spark, base_dir))


def home_state_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.home_state_conflicts(_homes(spark, base_dir))


def market_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.market_name_variants(_homes(spark, base_dir))
