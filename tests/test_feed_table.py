"""The feed table kept by month: updates touch only their months and can be repeated."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketpulse.operators.history import known_at, market_daily_history
from marketpulse.operators.ingest import clean_market_daily, valid_rows
from marketpulse.operators.trends import performance_trend
from marketpulse.plans import feed_table
from marketpulse.schemas import FEED_KEY, MEASURES, RAW_MARKET_DAILY
from marketpulse.sources import monthly
from marketpulse.sources.tables import read_table
from tests.compare import diff_rows

CUTS = ["2022-06-01", "2024-03-01", "2099-01-01"]


@pytest.fixture(scope="module")
def batches(spark, odd_dir):
    """The feed in three batches by time of arrival."""
    raw = read_table(spark, odd_dir, "market_daily")
    starts = ["1900-01-01", *CUTS]
    moment = [F.lit(c).cast("timestamp_ntz") for c in starts]
    return [raw.where((F.col("received_at") >= a) & (F.col("received_at") < b)) for a, b in zip(moment, moment[1:])]


def feed(*rows):
    """Made-up feed rows ``(date, zip_code, listings, day of arrival in 2024)``."""
    return [(d, "<$200K", z, n, "5", "4", "1", "2", dt.datetime(2024, 1, 1) + dt.timedelta(days=day)) for d, z, n, day in rows]


def test_batches_add_up_to_the_clean_table(spark, batches, tmp_path):
    table = str(tmp_path / "table")
    for i, batch in enumerate(batches):
        result = feed_table.upsert_feed_batch(spark, table, batch, str(tmp_path / f"rejects{i}"))
    expected = clean_market_daily(batches[0].unionByName(batches[1]).unionByName(batches[2])).collect()
    assert diff_rows(result.collect(), expected) == []
    before = monthly.month_folders(spark, table)
    again = feed_table.upsert_feed_batch(spark, table, batches[1], str(tmp_path / "rejects"))
    assert monthly.month_folders(spark, table) == before
    assert diff_rows(again.collect(), expected) == []


def test_an_upsert_rewrites_only_the_months_it_has_news_for(spark, tmp_path):
    table, rejects = str(tmp_path / "table"), str(tmp_path / "rejects")
    first = feed(("2023-11-05", "1", "10", 0), ("2023-12-05", "1", "10", 0), ("2024-01-05", "1", "10", 9))
    feed_table.upsert_feed_batch(spark, table, spark.createDataFrame(first, RAW_MARKET_DAILY), rejects)
    before = monthly.month_folders(spark, table)
    # November's row is older than the stored one, December's is news, January's a repeat.
    second = feed(("2023-11-05", "1", "99", -3), ("2023-12-05", "1", "20", 5), ("2024-01-05", "1", "10", 9))
    feed_table.upsert_feed_batch(spark, table, spark.createDataFrame(second, RAW_MARKET_DAILY), rejects)
    after = monthly.month_folders(spark, table)
    assert {m for m in after if after[m] != before[m]} == {dt.date(2023, 12, 1)}
    counts = {r["date"].month: r["mls_listings"] for r in feed_table.read_feed_table(spark, table).collect()}
    assert counts == {11: 10, 12: 20, 1: 10}


def test_refreshed_ratios_equal_a_full_refresh(spark, batches, tmp_path, monkeypatch):
    table, published = str(tmp_path / "table"), str(tmp_path / "published")

    def full(upto):
        clean = clean_market_daily(batches[0] if upto == 0 else batches[0].unionByName(batches[1]))
        return performance_trend(clean, by=["zip_code"], grain="monthly", align=False).collect()

    feed_table.refresh_zip_trend(spark, table, published, batches[0], str(tmp_path / "r0"))
    assert diff_rows(feed_table.published_zip_trend(spark, published).collect(), full(0)) == []

    # A run that fails after publishing the ratios and before writing the table is made good by the next.
    def failing(df, root, version, **options):
        if root == table:
            raise RuntimeError("stopped")
        monthly.write_months(df, root, version, **options)

    monkeypatch.setattr(feed_table, "write_months", failing)
    with pytest.raises(RuntimeError, match="stopped"):
        feed_table.refresh_zip_trend(spark, table, published, batches[1], str(tmp_path / "r1"))
    monkeypatch.undo()
    changed = feed_table.refresh_zip_trend(spark, table, published, batches[1], str(tmp_path / "r2")).collect()
    assert changed
    assert diff_rows(feed_table.published_zip_trend(spark, published).collect(), full(1)) == []
    assert feed_table.refresh_zip_trend(spark, table, published, batches[1], str(tmp_path / "r3")).count() == 0


def test_half_written_versions_are_not_read(spark, tmp_path):
    root = str(tmp_path / "t")
    rows = spark.createDataFrame([(dt.date(2024, 1, 5), 1), (dt.date(2024, 2, 5), 1)], "date date, n int")
    monthly.write_months(rows, root, 1)
    monthly.write_months(rows.withColumn("n", F.lit(2)), root, 2)
    next((tmp_path / "t").glob("version=*2/_SUCCESS")).unlink()
    assert {r["n"] for r in monthly.read_months(spark, root, rows.schema).collect()} == {1}
    assert monthly.read_months(spark, root, rows.schema, before=1).count() == 0
    assert monthly.read_months(spark, root, rows.schema, months=[dt.date(2024, 2, 1)]).count() == 1


def test_history_gives_the_table_as_known_at_any_moment(spark, odd_dir):
    raw = read_table(spark, odd_dir, "market_daily")
    history = market_daily_history(valid_rows(raw))
    for moment in ("2021-06-15 12:00:00", "2023-02-01 00:00:00", "2099-01-01 00:00:00"):
        received = raw.where(F.col("received_at") <= F.lit(moment).cast("timestamp_ntz"))
        expected = clean_market_daily(received).select(*FEED_KEY, *MEASURES)
        assert diff_rows(known_at(history, moment).collect(), expected.collect()) == []


def scanned_rows(df):
    """Rows that the file scans of ``df`` returned when it ran."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves() if "AdaptiveSparkPlan" not in plan.nodeName() else plan.executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().get("numOutputRows").get().value() for i in range(leaves.size()))


def test_choosing_a_zip_code_skips_most_of_the_table(spark, tmp_path):
    # Made-up feed: 200 zip codes on each day of one month.
    zips = spark.range(200).select(F.lpad(F.col("id").cast("string"), 5, "0").alias("zip_code"))
    days = F.explode(F.expr("sequence(date'2024-01-01', date'2024-01-31')")).alias("date")
    rows = zips.select("zip_code", days).withColumn("n", F.lit(1)).repartition(4)
    small_files = "spark.sql.adaptive.coalescePartitions.enabled"  # else so few rows would share one file
    spark.conf.set(small_files, "false")
    try:
        monthly.write_months(rows, str(tmp_path), 1, cluster_by=["zip_code"])
    finally:
        spark.conf.set(small_files, "true")
    table = monthly.read_months(spark, str(tmp_path), rows.schema)
    assert scanned_rows(table) == 200 * 31
    chosen = table.where(F.col("zip_code").isin("00003", "00101", "00102"))
    assert chosen.count() == 3 * 31
    assert scanned_rows(chosen) <= 200 * 31 / 2
