"""Streams stopped and restarted from their checkpoints end where the batch jobs end.

Each test lands a real table as several files in arrival order, consumes part of them,
stops, lands the rest (and, where stated, a redelivered file), and resumes.
"""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketpulse.operators import cohorts
from marketpulse.operators.ingest import clean_market_daily, rejected_rows
from marketpulse.operators.quality import without_copies
from marketpulse.operators.trends import performance_trend
from marketpulse.schemas import HOME_VISITS
from marketpulse.session import ROCKSDB, STATE_ROW_COUNT_KEY, STATE_STORE_KEY
from marketpulse.sources.tables import read_table, table_path
from marketpulse.streaming import feed, offers, visits
from marketpulse.streaming.source import state_on_disk
from tests.compare import diff_rows
from tests.plans import plan_text


def land(source, order_by, folder, parts):
    """Write table file ``source`` as ``parts`` files in ``folder`` in ``order_by`` order."""
    table = pq.read_table(source).sort_by(order_by)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def split_landing(source, order_by, tmp_path, parts=3):
    staged = land(source, order_by, str(tmp_path / "staged"), parts)
    landing = tmp_path / "landing"
    landing.mkdir()
    return staged, landing


def move(paths, landing):
    for p in paths:
        os.replace(p, os.path.join(landing, os.path.basename(p)))


def copy(path, landing, name):
    pq.write_table(pq.read_table(path), os.path.join(landing, name))


@pytest.fixture(scope="module")
def base(small_dir):
    return small_dir


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Physical plans of the frames written during the test."""
    frame, plans = type(spark.range(1)), []
    write = frame.write.fget
    monkeypatch.setattr(frame, "write", property(lambda df: plans.append(plan_text(df)) or write(df)))
    return plans


def assert_aggregated_by_partition_into_one_file(plans, counts_log):
    """No task finishes the aggregation of several partitions, and the batch is one file."""
    assert "HashAggregate" in plans[-1]
    assert "Coalesce" not in plans[-1]
    assert len(list((counts_log / "batch_id=0").glob("*.parquet"))) == 1


def test_feed_restart_matches_batch_ingest(spark, base, tmp_path):
    raw = read_table(spark, base, "market_daily")
    staged, landing = split_landing(table_path(base, "market_daily"), "received_at", tmp_path)
    root = str(tmp_path / "store")
    move(staged[:1], landing)
    feed.run_feed_ingest(spark, str(landing), root, with_metrics=True, max_files_per_trigger=1)
    move(staged[1:], landing)
    feed.run_feed_ingest(spark, str(landing), root, with_metrics=True, max_files_per_trigger=1)
    assert diff_rows(feed.stored_market_daily(spark, root).collect(), clean_market_daily(raw).collect()) == []
    assert diff_rows(feed.quarantined_rows(spark, root).collect(), rejected_rows(raw).collect()) == []
    expected = performance_trend(clean_market_daily(raw), grain="daily")
    assert diff_rows(feed.current_daily_metrics(spark, root).collect(), expected.collect()) == []
    # A redelivered file changes nothing in the stored table.
    copy(os.path.join(landing, os.path.basename(staged[0])), landing, "redelivered.parquet")
    feed.run_feed_ingest(spark, str(landing), root, max_files_per_trigger=1)
    assert diff_rows(feed.stored_market_daily(spark, root).collect(), clean_market_daily(raw).collect()) == []


def test_visit_streams_restart(spark, base, tmp_path):
    raw = read_table(spark, base, "home_visits")
    homes = read_table(spark, base, "homes")
    staged, landing = split_landing(table_path(base, "home_visits"), "ingested_at", tmp_path)
    roots = {k: str(tmp_path / k) for k in ("dedupe", "counts", "first_week")}

    def run():
        visits.run_visit_dedupe(spark, str(landing), roots["dedupe"], max_files_per_trigger=1)
        visits.run_daily_visit_counts(spark, str(landing), roots["counts"], max_files_per_trigger=1)
        visits.run_first_week_visitors(spark, str(landing), homes, roots["first_week"], max_files_per_trigger=1)

    move(staged[:2], landing)
    run()
    move(staged[2:], landing)
    copy(os.path.join(landing, os.path.basename(staged[1])), landing, "redelivered.parquet")
    run()
    assert diff_rows(visits.clean_visits(spark, roots["dedupe"]).collect(), without_copies(raw).collect()) == []
    expected_counts = raw.groupBy(F.to_date("visited_at").alias("visit_date"), "channel").agg(
        F.count_distinct("visit_id"), F.count_distinct("customer_id")
    )
    assert diff_rows(visits.daily_visit_counts(spark, roots["counts"]).collect(), expected_counts.collect()) == []
    assert diff_rows(
        visits.first_week_unique_visitors_current(spark, roots["first_week"]).collect(),
        cohorts.first_week_unique_visitors(homes, raw).collect(),
    ) == []


def test_visits_landing_newest_first_are_all_kept(spark, base, tmp_path):
    raw = read_table(spark, base, "home_visits")
    staged, landing = split_landing(table_path(base, "home_visits"), "ingested_at", tmp_path)
    root = str(tmp_path / "dedupe")
    for path in reversed(staged):
        move([path], landing)
        visits.run_visit_dedupe(spark, str(landing), root)
    assert diff_rows(visits.clean_visits(spark, root).collect(), without_copies(raw).collect()) == []


def test_streams_read_tables_stored_as_folders(spark, base, tmp_path):
    for name, order in (("market_daily", "received_at"), ("home_visits", "ingested_at"), ("listing_offers", "offer_at")):
        land(table_path(base, name), order, str(tmp_path / f"{name}.parquet"), 3)
    land(table_path(base, "homes"), "updated_at", str(tmp_path / "homes.parquet"), 2)
    for job in (
        feed.stream_market_daily,
        feed.stream_market_daily_metrics,
        visits.stream_dedupe_visits,
        visits.stream_daily_visit_counts,
        visits.stream_first_week_visitors,
        offers.stream_offer_percentage,
    ):
        assert diff_rows(job(spark, str(tmp_path)).collect(), job(spark, base).collect()) == [], job.__name__


def test_offer_stream_restart_keeps_cohorts_without_offers(spark, base, tmp_path):
    raw = read_table(spark, base, "listing_offers")
    homes = read_table(spark, base, "homes")
    staged, landing = split_landing(table_path(base, "listing_offers"), "offer_at", tmp_path)
    root = str(tmp_path / "offers")
    move(staged[:1], landing)
    offers.run_offer_percentage(spark, str(landing), homes, root, max_files_per_trigger=1)
    move(staged[1:], landing)
    copy(os.path.join(landing, os.path.basename(staged[0])), landing, "redelivered.parquet")
    offers.run_offer_percentage(spark, str(landing), homes, root, max_files_per_trigger=1)
    got = offers.offer_percentage_current(spark, root).collect()
    expected = cohorts.monthly_offer_percentage(homes, raw).collect()
    assert diff_rows(got, expected) == []
    assert any(r["offer_percentage"] == 0.0 for r in got)


def test_daily_visit_counts_of_a_batch_are_finished_by_partition(spark, base, tmp_path, written_plans):
    land(table_path(base, "home_visits"), "ingested_at", str(tmp_path / "landing"), 1)
    visits.run_daily_visit_counts(spark, str(tmp_path / "landing"), str(tmp_path / "daily"))
    assert_aggregated_by_partition_into_one_file(written_plans, tmp_path / "daily" / "counts_log")


def test_visit_state_is_on_disk_in_sessions_without_a_state_store(spark, base, tmp_path):
    land(table_path(base, "home_visits"), "ingested_at", str(tmp_path / "landing"), 1)
    session = spark.newSession()
    session.conf.unset(STATE_STORE_KEY)
    visits.run_daily_visit_counts(session, str(tmp_path / "landing"), str(tmp_path / "daily"))
    assert ROCKSDB in (tmp_path / "daily" / "_checkpoint" / "offsets" / "0").read_text()
    assert STATE_STORE_KEY not in session.conf.getAll


def test_state_rows_are_not_counted_unless_the_session_asks(spark):
    session = spark.newSession()
    with state_on_disk(session):
        assert session.conf.get(STATE_ROW_COUNT_KEY) == "false"
    assert STATE_ROW_COUNT_KEY not in session.conf.getAll
    session.conf.set(STATE_ROW_COUNT_KEY, "true")
    with state_on_disk(session):
        assert session.conf.get(STATE_ROW_COUNT_KEY) == "true"
    assert session.conf.get(STATE_ROW_COUNT_KEY) == "true"


def test_visit_counts_resume_from_state_whose_rows_were_counted(spark, tmp_path):
    first = [(1, 7, "web"), (1, 7, "web"), (2, None, None), (3, 8, None)]
    later = [(1, 7, "web"), (4, 7, "web"), (5, None, "web"), (6, 8, None), (3, 8, None)]
    session, landing, root = spark.newSession(), str(tmp_path / "landing"), str(tmp_path / "daily")
    for rows, counted in ((first, "true"), (later, "false")):
        visited = F.lit("2024-05-01 10:00:00").cast(HOME_VISITS["visited_at"].dataType).alias("visited_at")
        frame = session.createDataFrame(rows, "visit_id long, customer_id long, channel string").select("*", visited)
        frame.coalesce(1).write.mode("append").parquet(landing)
        session.conf.set(STATE_ROW_COUNT_KEY, counted)
        visits.run_daily_visit_counts(session, landing, root)
    found = {r["channel"]: (r["visits"], r["visitors"]) for r in visits.daily_visit_counts(session, root).collect()}
    assert found == {"web": (3, 1), None: (3, 1)}


def test_first_week_visitors_of_a_batch_are_finished_by_partition(spark, base, tmp_path, written_plans):
    homes = read_table(spark, base, "homes")
    land(table_path(base, "home_visits"), "ingested_at", str(tmp_path / "landing"), 1)
    visits.run_first_week_visitors(spark, str(tmp_path / "landing"), homes, str(tmp_path / "first_week"))
    assert_aggregated_by_partition_into_one_file(written_plans, tmp_path / "first_week" / "counts_log")


def test_offered_homes_of_a_batch_are_finished_by_partition(spark, base, tmp_path, written_plans):
    homes = read_table(spark, base, "homes")
    land(table_path(base, "listing_offers"), "offer_at", str(tmp_path / "landing"), 1)
    offers.run_offer_percentage(spark, str(tmp_path / "landing"), homes, str(tmp_path / "offered"))
    assert_aggregated_by_partition_into_one_file(written_plans, tmp_path / "offered" / "counts_log")
