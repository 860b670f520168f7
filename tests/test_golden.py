"""Golden values on small hand-built tables (counts in segments 'low'/'high' and 'A'/'B')."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketpulse.operators import cohorts, profiling
from marketpulse.operators.ingest import clean_market_daily
from marketpulse.operators.metrics import daily_totals, with_performance_metrics
from marketpulse.operators.selection import Selection, apply_selection
from marketpulse.operators.trends import measure_trend, performance_trend
from marketpulse.schemas import HOME_VISITS, HOMES, LISTING_OFFERS, RAW_MARKET_DAILY

INF = float("inf")
FEED = [
    ("2023-12-31", "low", "A", "1,000", "50", "100", "10", "200"),
    ("2023-12-31", "high", "A", "500", "10", "50", "0", "100"),
    ("2024-01-01", "low", "A", "1,200", "60", "100", "5", "150"),
    ("2024-01-01", "low", "B", "800", "40", "100", "15", "250"),
    ("2024-01-01", "high", "A", "400", "20", "0", "0", "0"),
    ("2024-01-02", "low", "A", "1,000", "100", "50", "10", "100"),
    ("2024-01-08", "low", "B", "500", "0", "50", "5", "50"),
    ("2024-01-08", "high", "B", "500", "25", "50", "5", "150"),
]


@pytest.fixture(scope="module")
def clean(spark):
    received = dt.datetime(2024, 2, 1)
    raw = spark.createDataFrame([(*r, received) for r in FEED], RAW_MARKET_DAILY)
    return clean_market_daily(raw).cache()


def by_period(df, column, *keys):
    return {tuple(r[k] for k in ("period", *keys)): r[column] for r in df.collect()}


def test_daily_totals_and_ratios(clean):
    day = with_performance_metrics(daily_totals(clean)).where(F.col("date") == "2024-01-01").first()
    assert [day[m] for m in ("mls_listings", "mls_contracts", "od_listings", "od_contracts", "od_home_visits")] == [
        2400, 120, 200, 20, 400,
    ]
    expected = [0.05, 0.1, 2.0, 1 / 12, 1 / 6, 2.0, 20.0]
    got = [day[m] for m in (
        "mls_contract_to_listing_ratio", "od_contract_to_listing_ratio", "contract_conversion_vs_market",
        "listings_od_market_share", "contracts_od_market_share", "visits_to_listings_ratio",
        "visits_to_contracts_ratio",
    )]
    assert got == pytest.approx(expected)


def test_monthly_is_mean_of_daily_ratios(clean):
    got = by_period(performance_trend(clean, grain="monthly"), "od_contract_to_listing_ratio")
    assert got[("2023-12",)] == pytest.approx(1 / 15)
    assert got[("2024-01",)] == pytest.approx(0.4 / 3)  # a ratio of sums would give 0.114286


def test_weekly_buckets_run_monday_to_sunday(clean):
    got = by_period(performance_trend(clean, grain="weekly"), "od_contract_to_listing_ratio")
    assert got == pytest.approx(
        {("2023-12-25/2023-12-31",): 1 / 15, ("2024-01-01/2024-01-07",): 0.15, ("2024-01-08/2024-01-14",): 0.1}
    )


def test_band_split_aligns_dates_and_skips_undefined_days(clean):
    aligned = by_period(performance_trend(clean, by=["price_band"]), "od_contract_to_listing_ratio", "price_band")
    assert aligned[("2024-01", "low")] == pytest.approx(0.1)
    assert aligned[("2024-01", "high")] == pytest.approx(0.1)
    unaligned = by_period(
        performance_trend(clean, by=["price_band"], align=False), "od_contract_to_listing_ratio", "price_band"
    )
    assert unaligned[("2024-01", "low")] == pytest.approx(0.4 / 3)


def test_infinite_days_make_the_period_infinite(clean):
    trend = performance_trend(clean, by=["price_band"])
    assert by_period(trend, "visits_to_contracts_ratio", "price_band")[("2023-12", "high")] == INF
    assert by_period(trend, "contract_conversion_vs_market", "price_band")[("2024-01", "low")] == INF


def test_two_way_split_without_a_common_date_is_empty(clean):
    assert performance_trend(clean, by=["price_band", "zip_code"]).count() == 0


def test_selection_all_wins_and_empty_list_matches_nothing(clean):
    assert apply_selection(clean, Selection(price_bands=["All", "low"])).count() == 8
    assert apply_selection(clean, Selection(price_bands=["low"])).count() == 5
    assert apply_selection(clean, Selection(price_bands=[])).count() == 0
    assert apply_selection(clean, Selection(start="2024-01-02", end="2024-01-01")).count() == 0
    assert apply_selection(clean, Selection(start="2024-01-01", end="2024-01-01")).count() == 3


def test_raw_trend_averages_rows_not_daily_totals(clean):
    trend = measure_trend(clean, grain="monthly", measures=["mls_listings"])
    got = by_period(trend, "value")
    assert got[("2023-12",)] == pytest.approx(750.0)
    assert got[("2024-01",)] == pytest.approx(4400 / 6)
    assert measure_trend(clean, grain="daily", measures=["mls_listings"]).count() == 8


def test_summary_statistics(clean):
    stats = {r["column_name"]: r for r in profiling.summary_statistics(clean).collect()}
    s = stats["mls_listings"]
    assert (s["count"], s["min"], s["max"]) == (8, 400.0, 1200.0)
    assert s["mean"] == pytest.approx(737.5)
    assert s["std"] == pytest.approx(302.076149, abs=1e-6)
    assert (s["p25"], s["p50"], s["p75"]) == (500.0, 650.0, 1000.0)
    assert stats["date"]["std"] is None


def test_summary_statistics_of_zero_and_one_rows(clean):
    empty = {r["column_name"]: r for r in profiling.summary_statistics(clean.limit(0)).collect()}
    assert empty["mls_listings"]["count"] == 0 and empty["mls_listings"]["mean"] is None
    one = {r["column_name"]: r for r in profiling.summary_statistics(clean.where("mls_listings = 400")).collect()}
    assert one["mls_listings"]["count"] == 1 and one["mls_listings"]["std"] is None
    assert one["mls_listings"]["p50"] == 400.0


def test_segment_grid_and_missing_days(clean):
    assert sorted(tuple(r) for r in profiling.segment_grid(clean).collect()) == [
        ("high", "A"), ("high", "B"), ("low", "A"), ("low", "B"),
    ]
    missing = profiling.missing_segment_days(clean)
    # 9 days x 4 pairs, minus the 8 present rows.
    assert missing.count() == 9 * 4 - 8


HOME_ROWS = [
    (1, dt.date(2024, 1, 10), "north", "listed"),
    (2, dt.date(2024, 1, 20), "north", "sold"),
    (3, dt.date(2024, 1, 31), "north", "listed"),
    (4, dt.date(2024, 2, 1), "south", "listed"),
    (5, None, "south", "unlisted"),
    (None, dt.date(2024, 2, 5), "south", "listed"),
]
VISIT_ROWS = [
    (1, 13, dt.datetime(2024, 1, 9, 23, 59, 59)),
    (1, 10, dt.datetime(2024, 1, 10, 0, 0, 0)),
    (1, 11, dt.datetime(2024, 1, 17, 0, 0, 0)),
    (1, 12, dt.datetime(2024, 1, 17, 0, 0, 1)),
    (3, 10, dt.datetime(2024, 2, 2, 12, 0, 0)),
    (3, 10, dt.datetime(2024, 2, 3, 9, 0, 0)),
    (4, None, dt.datetime(2024, 2, 2, 12, 0, 0)),
]


@pytest.fixture(scope="module")
def listing_tables(spark):
    stamp = dt.datetime(2024, 3, 1)
    homes = spark.createDataFrame([(h, d, m, s, "A", 100_000, stamp) for h, d, m, s in HOME_ROWS], HOMES)
    offers = spark.createDataFrame(
        [(i, h, stamp, 1, "submitted") for i, h in enumerate([1, 1, 4, 5, 99])], LISTING_OFFERS
    )
    visits = spark.createDataFrame(
        [(i, h, c, t, "self_tour", t) for i, (h, c, t) in enumerate(VISIT_ROWS)], HOME_VISITS
    )
    return homes, offers, visits


def cohort_values(df, column):
    return {(r["listing_month"], r["market_name"]): r[column] for r in df.collect()}


def test_listed_home_counts(listing_tables):
    homes, _, _ = listing_tables
    got = cohort_values(cohorts.monthly_listed_homes(homes), "total_listed_homes")
    assert got == {("2024-01", "north"): 3, ("2024-02", "south"): 1}
    current = cohort_values(cohorts.monthly_listed_homes(homes, state="listed"), "total_listed_homes")
    assert current == {("2024-01", "north"): 2, ("2024-02", "south"): 1}


def test_offer_percentage(listing_tables):
    homes, offers, _ = listing_tables
    got = cohort_values(cohorts.monthly_offer_percentage(homes, offers), "offer_percentage")
    assert got == pytest.approx({("2024-01", "north"): 100 / 3, ("2024-02", "south"): 50.0})


def test_repeating_offers_changes_nothing(listing_tables):
    homes, offers, _ = listing_tables
    once = cohorts.monthly_offer_percentage(homes, offers).collect()
    thrice = cohorts.monthly_offer_percentage(homes, offers.unionAll(offers).unionAll(offers)).collect()
    assert once == thrice


def test_first_week_visitors(listing_tables):
    homes, _, visits = listing_tables
    got = cohort_values(cohorts.first_week_unique_visitors(homes, visits), "avg_unique_visitors_first_7_days")
    assert got == pytest.approx({("2024-01", "north"): 1.5, ("2024-02", "south"): 0.0})
    doubled = cohorts.first_week_unique_visitors(homes, visits.unionAll(visits))
    assert cohort_values(doubled, "avg_unique_visitors_first_7_days") == pytest.approx(got)


def test_cohort_order_puts_null_market_first(spark, listing_tables):
    homes, _, _ = listing_tables
    extra = spark.createDataFrame(
        [(7, dt.date(2024, 1, 5), None, "listed", "A", 1, dt.datetime(2024, 3, 1))], HOMES
    )
    rows = cohorts.monthly_listed_homes(homes.unionByName(extra)).collect()
    assert [(r[0], r[1]) for r in rows] == [("2024-01", None), ("2024-01", "north"), ("2024-02", "south")]
