"""Values at the edge of what the jobs accept, and tables that stay readable."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketpulse.functions.parsing import parse_iso_date
from marketpulse.operators import activity, profiling
from marketpulse.operators.ingest import latest_per_key
from marketpulse.operators.metrics import daily_totals
from marketpulse.operators.reshape import pivot_segments
from marketpulse.operators.revisions import monthly_ratio_revisions
from marketpulse.plans import dashboard, jobs
from marketpulse.schemas import HOMES, LISTING_OFFERS, MARKET_DAILY
from marketpulse.sources.sinks import read_csv_folder, write_csv_folder
from tests.compare import diff_rows
from tests.plans import plan_text

STAMP = dt.datetime(2024, 2, 1)


def feed_row(day, zip_code="A", listings=10, contracts=1, received=STAMP, band="low"):
    return (day, band, zip_code, listings, contracts, listings, contracts, 3, received)


def test_a_date_ends_with_its_last_digit(spark):
    rows = spark.createDataFrame([("2021-01-05",), ("2021-01-05\n",), ("2021-01-05 ",)], "d string")
    assert [r[0] for r in rows.select(parse_iso_date("d")).collect()] == [dt.date(2021, 1, 5), None, None]


def test_csv_keeps_white_space_around_text(spark, tmp_path):
    df = spark.createDataFrame([(" <$200K",), ("<$200K ",), ("<$200K",)], "band string")
    write_csv_folder(df, str(tmp_path / "csv"))
    back = read_csv_folder(spark, str(tmp_path / "csv"), df.schema)
    assert sorted(r[0] for r in back.collect()) == sorted(r[0] for r in df.collect())


def test_sums_beyond_64_bits_do_not_fail(spark):
    huge = 2**63 - 1
    rows = spark.createDataFrame([feed_row(dt.date(2024, 1, 1), z, huge) for z in "AB"], MARKET_DAILY)
    assert daily_totals(rows).first()["mls_listings"] == pytest.approx(2.0**64)


def test_ties_never_mix_fields_of_two_rows(spark):
    day = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([feed_row(day, "A", n, n) for n in (1, 9, 5, 7)] * 5, MARKET_DAILY).repartition(7)
    row = latest_per_key(rows).first()
    assert row["mls_listings"] == row["mls_contracts"] == row["od_listings"] == row["od_contracts"]


def test_pivot_by_band_and_zip(spark):
    rows = [(dt.date(2024, 1, 1), "2024-01", b, z, v) for b, z, v in (("low", "A", 1.0), ("low", "B", 2.0), ("high", "A", 3.0))]
    trend = spark.createDataFrame(rows, "period_start date, period string, price_band string, zip_code string, r double")
    wide = pivot_segments(trend, ["price_band", "zip_code"], ["r"], [("low", "A"), ("high", "A"), ("high", "B")])
    assert wide.columns[2:] == ["r_low_A", "r_high_A", "r_high_B"]
    assert tuple(wide.first())[2:] == (1.0, 3.0, None)


def test_frames_stay_readable_after_later_runs(spark, small_dir):
    rejects = jobs.market_daily_rejects(spark, small_dir)
    before = rejects.count()
    jobs.load_market_daily(spark, small_dir)
    assert len(rejects.collect()) == before


def test_aligned_and_coverage_jobs_read_the_feed_once(spark, small_dir):
    for job in (jobs.performance_trend_by_band_monthly, jobs.missing_segment_days, jobs.common_segment_dates, jobs.segment_grid):
        assert "market_daily.parquet" not in plan_text(job(spark, small_dir)), job.__name__


def test_dashboard_tables_are_published_together(spark, small_dir):
    first = {r[0]: r[1] for r in dashboard.refresh_dashboard_tables(spark, small_dir).collect()}
    again = {r[0]: r[1] for r in dashboard.refresh_dashboard_tables(spark, small_dir).collect()}
    assert first == again and len(first) == 6
    trend = dashboard.dashboard_table(spark, small_dir, "performance_trend_monthly")
    assert diff_rows(trend.collect(), jobs.performance_trend_monthly(spark, small_dir).collect()) == []


def test_revisions_follow_arrivals(spark):
    day = dt.date(2024, 1, 10)
    rows = [
        feed_row(day, "A", 10, 1, dt.datetime(2024, 1, 11)),
        feed_row(day, "A", 10, 5, dt.datetime(2024, 2, 1)),  # restated at the very first cut
        feed_row(day, "B", 10, 3, dt.datetime(2024, 3, 31)),
        feed_row(day, "C", 10, 9, dt.datetime(2024, 7, 1)),  # after the last cut
    ]
    got = {r["months_after"]: (r["known_rows"], r["od_contract_to_listing_ratio"]) for r in monthly_ratio_revisions(spark.createDataFrame(rows, MARKET_DAILY)).collect()}
    assert got == {1: (1, 0.1), 2: (1, 0.5), 3: (2, 0.4), 4: (2, 0.4), 5: (2, 0.4), 6: (2, 0.4)}


def test_accepted_offers_against_list_prices(spark):
    homes = [(1, dt.date(2024, 1, 1), "north", "sold", "A", 100, STAMP)] * 2 + [(2, None, "north", "sold", "A", 100, STAMP)]
    offers = [(1, 1, STAMP, 90, "accepted"), (1, 1, STAMP, 90, "accepted"), (2, 1, STAMP, 110, "accepted"), (3, 1, STAMP, 50, "rejected"), (4, 2, STAMP, 50, "accepted")]
    out = activity.accepted_offer_to_list_price(spark.createDataFrame(homes, HOMES), spark.createDataFrame(offers, LISTING_OFFERS))
    assert [tuple(r) for r in out.collect()] == [("2024-02", "north", 2, pytest.approx(1.0), pytest.approx(1.0))]


def test_visit_reconciliation_counts_each_event_once(spark, small_dir):
    out = jobs.visit_feed_reconciliation(spark, small_dir).toPandas()
    assert not out.duplicated(["period", "zip_code"]).any()
    feed = jobs.clean_feed(spark, small_dir).where("zip_code is not null").agg(F.sum("od_home_visits")).first()[0]
    assert out["feed_visits"].sum() == feed and out["event_visits"].sum() > 0


def test_selected_grid_has_pairs_without_rows(spark):
    clean = spark.createDataFrame([feed_row(dt.date(2024, 1, 1), "A"), feed_row(dt.date(2024, 1, 1), "B", band="high")], MARKET_DAILY)
    grid = profiling.selected_segment_grid(clean, ["A", "Z"])
    assert sorted(map(tuple, grid.collect())) == [("high", "A"), ("high", "Z"), ("low", "A"), ("low", "Z")]


def test_approximate_results_are_close_to_exact_ones(spark, small_dir):
    approx = {r["measure"]: r for r in jobs.approx_summary_quantiles(spark, small_dir).collect()}
    exact = {r["column_name"]: r for r in profiling.summary_statistics(jobs.clean_feed(spark, small_dir)).collect()}
    for name, row in approx.items():
        assert row["n"] == exact[name]["count"] and row["p50"] == pytest.approx(exact[name]["p50"], rel=0.02, abs=1)
    exact_visitors = {tuple(r)[:2]: r[2] for r in jobs.first_week_unique_visitors(spark, small_dir).collect()}
    for r in jobs.approx_first_week_unique_visitors(spark, small_dir).collect():
        assert r[2] == pytest.approx(exact_visitors[tuple(r)[:2]], rel=0.05, abs=0.05)


def test_approximate_visitors_by_cohort_are_close_to_exact_ones(spark, small_dir):
    homes = jobs.listed_home_cohorts(spark, small_dir).where("home_id is not null")
    homes = homes.select("home_id", "listing_month", "market_name").distinct()
    visits = spark.read.parquet(f"{small_dir}/home_visits.parquet").select("home_id", "customer_id")
    exact = homes.join(visits, "home_id").groupBy("listing_month", "market_name").agg(F.count_distinct("customer_id"))
    exact = {tuple(r)[:2]: r[2] for r in exact.collect()}
    rows = jobs.approx_distinct_visitors_by_cohort(spark, small_dir).collect()
    assert {tuple(r)[:2] for r in rows} >= set(exact)
    for r in rows:
        assert r[2] == pytest.approx(exact.get(tuple(r)[:2], 0), rel=0.05, abs=1)


def test_unusual_counts_skip_missing_segments_and_values(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(15)]
    rows = [feed_row(d, listings=10 if d < days[-1] else 20) for d in days]
    rows += [feed_row(d, zip_code=None, listings=10 if d < days[-1] else 20) for d in days]  # not a segment
    rows += [feed_row(d, zip_code="B", listings=None if d == days[0] else 10 if d < days[-1] else 20) for d in days]  # 13 values
    rows += [feed_row(d, zip_code="", listings=10 if d < days[-1] else None) for d in days]
    found = profiling.unusual_daily_counts(spark.createDataFrame(rows, MARKET_DAILY)).collect()
    assert sorted(tuple(r) for r in found) == [
        (days[-1], "low", "A", m, 20.0, 10.0, 1.0, 10.0) for m in ("mls_listings", "od_listings")
    ]
    assert profiling.unusual_daily_counts(spark.createDataFrame([], MARKET_DAILY)).count() == 0
