"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from marketpulse.plans import home_tables, jobs
from marketpulse.plans.reference_sql import REFERENCE_SQL
from marketpulse.streaming import feed, offers, visits
from tests.compare import diff_rows, duckdb_rows
from tests.conftest import DATA_DIR

JOBS = {name: getattr(jobs, name) for name in REFERENCE_SQL if hasattr(jobs, name)}
JOBS.update(
    {
        "cohort_scorecard_by_home": home_tables.cohort_scorecard_by_home,
        "stream_market_daily": feed.stream_market_daily,
        "stream_market_daily_metrics": feed.stream_market_daily_metrics,
        "stream_dedupe_visits": visits.stream_dedupe_visits,
        "stream_daily_visit_counts": visits.stream_daily_visit_counts,
        "stream_first_week_visitors": visits.stream_first_week_visitors,
        "stream_offer_percentage": offers.stream_offer_percentage,
    }
)
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder):
    base = os.path.join(DATA_DIR, folder)
    df = JOBS[name](spark, base)
    columns, expected = duckdb_rows(base, REFERENCE_SQL[name])
    assert df.columns == columns
    assert diff_rows(df.collect(), expected) == []
