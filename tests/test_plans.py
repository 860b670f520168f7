"""Physical plans: filters and column pruning reach the scan, no Python UDFs, bounded shuffles."""

from marketpulse.plans import jobs
from tests.plans import plan_text


def test_explore_rows_pushes_filters_into_the_scan(spark, small_dir):
    plan = plan_text(jobs.explore_rows(spark, small_dir))
    assert "PushedFilters: [In(zip_code, [10000,17919,25838])" in plan
    assert "EvalPython" not in plan


def test_cohort_query_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(jobs.monthly_listed_homes(spark, small_dir))
    scan_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan_schema and all("list_price" not in line and "updated_at" not in line for line in scan_schema)
    assert "IsNotNull(list_date)" in plan


def test_trends_use_partial_aggregation_and_no_python(spark, small_dir):
    for job in (jobs.performance_trend_monthly, jobs.performance_trend_by_band_monthly, jobs.measure_trend_monthly):
        plan = plan_text(job(spark, small_dir))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
        assert "partial_" in plan


def test_splitting_by_more_segments_adds_no_shuffles(spark, small_dir):
    by_band = plan_text(jobs.performance_trend_by_zip_monthly(spark, small_dir)).count("Exchange hashpartitioning")
    by_pair = plan_text(jobs.performance_trend_by_band_zip_monthly(spark, small_dir)).count(
        "Exchange hashpartitioning"
    )
    assert by_pair == by_band


def test_top_k_limits_rows_per_group_before_the_shuffle(spark, small_dir):
    plan = plan_text(jobs.top_zips_by_contract_share(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_returning_visitors_are_joined_without_sorting_visits(spark, small_dir):
    plan = plan_text(jobs.returning_first_week_visitors(spark, small_dir))
    assert "ShuffledHashJoin" in plan
    assert "Sort" not in plan


def test_unusual_counts_shuffle_no_derived_columns(spark, small_dir):
    lines = plan_text(jobs.unusual_daily_counts(spark, small_dir)).splitlines()
    shuffled = [lines[i + 1] for i, line in enumerate(lines) if line.endswith(") Exchange")]
    assert len(shuffled) == 2
    assert "[8]" in shuffled[1] and "_w" not in shuffled[1]
