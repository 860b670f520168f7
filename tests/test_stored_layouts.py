"""Tables and sketches stored so that later queries read or move less."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from marketpulse.operators import cohorts, profiling
from marketpulse.operators.ingest import clean_market_daily
from marketpulse.operators.shared_dates import common_segment_dates
from marketpulse.plans import home_tables
from marketpulse.sources.tables import read_table
from tests.plans import plan_text


def test_cohort_queries_do_not_shuffle_tables_stored_by_home(spark, small_dir):
    tables = home_tables.publish_home_tables(spark, small_dir, buckets=4)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # tables too large to broadcast
    try:
        for job in (
            cohorts.monthly_offer_percentage(tables.homes, tables.listing_offers),
            cohorts.first_week_unique_visitors(tables.homes, tables.home_visits),
        ):
            exchanges = [line for line in plan_text(job).splitlines() if "Arguments: hashpartitioning" in line]
            assert exchanges and all("home_id" not in line for line in exchanges)
    finally:
        spark.conf.set(threshold, before)


def test_quartiles_from_merged_sketches(spark, odd_dir):
    clean = clean_market_daily(read_table(spark, odd_dir, "market_daily")).persist()
    found = profiling.quartiles_of_sketches(profiling.count_sketches(clean)).collect()
    assert {r["measure"] for r in found} == set(profiling.MEASURES)
    for r in found:
        values = np.sort([v[0] for v in clean.select(r["measure"]).dropna().collect()])
        assert r["n"] == len(values)
        for q, name in zip(profiling.QUARTILES, ("p25", "p50", "p75")):
            low, high = np.searchsorted(values, r[name], "left"), np.searchsorted(values, r[name], "right")
            assert r[name] in values and low - 0.005 * len(values) - 1 <= q * len(values) <= high + 0.005 * len(values) + 1


def test_retention_from_sketches_is_close_to_exact(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    homes, visits = read_table(spark, folder, "homes"), read_table(spark, folder, "home_visits")
    windows = cohorts.first_week_windows(homes).select("home_id", *cohorts.COHORT, "window_start", "window_end")
    seen = {True: {}, False: {}}
    for r in visits.dropna(subset=["customer_id"]).join(windows, "home_id").where("visited_at >= window_start").collect():
        seen[r["visited_at"] <= r["window_end"]].setdefault((r["listing_month"], r["market_name"]), set()).add(r["customer_id"])
    found = cohorts.approx_visitor_retention(cohorts.visitor_sketches(homes, visits)).collect()
    assert {(r[0], r[1]) for r in found} == set(seen[True])
    for r in found:
        first_week = seen[True][r[0], r[1]]
        both = first_week & seen[False].get((r[0], r[1]), set())
        assert abs(r["first_week_visitors"] - len(first_week)) <= 0.05 * len(first_week)
        assert abs(r["retained_visitors"] - len(both)) <= 0.05 * len(both)


def test_shared_dates_over_centuries_and_nulls(spark):
    day = dt.date
    rows = [
        (day(1, 1, 1), "a", "x"), (day(1969, 12, 31), "a", "x"), (day(2024, 2, 29), "a", "x"), (day(9999, 12, 31), "a", "x"),
        (day(1, 1, 1), "b", "x"), (day(2024, 2, 29), "b", "x"), (day(9999, 12, 31), "b", None), (day(1969, 12, 31), "b", "x"),
        (None, "c", "x"), (day(2024, 2, 28), None, "x"),
    ]
    frame = spark.createDataFrame(rows, "date date, zip_code string, price_band string")
    assert sorted(r[0] for r in common_segment_dates(frame, "zip_code").collect()) == [
        day(1, 1, 1), day(1969, 12, 31), day(2024, 2, 29), day(9999, 12, 31)
    ]
    pairs = common_segment_dates(frame, "zip_code", "price_band").collect()
    assert sorted(r[0] for r in pairs) == [day(1, 1, 1), day(1969, 12, 31), day(2024, 2, 29)]
    assert common_segment_dates(frame.where(F.lit(False)), "zip_code").count() == 0
