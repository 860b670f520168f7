"""How monthly ratios moved after their first publication, as late rows and restatements came in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.ratios import nan_to_null
from marketpulse.operators.ingest import latest_per_key
from marketpulse.operators.metrics import daily_totals, with_performance_metrics
from marketpulse.schemas import DEFAULT_METRIC_GROUP, FEED_KEY, METRIC_GROUPS

MONTHS_AFTER = 6


def monthly_ratio_revisions(valid: DataFrame, months: int = MONTHS_AFTER) -> DataFrame:
    """Each month's ratios from the rows known 1 to ``months`` months after its first day.

    Rows are first reduced to the newest per key and month of arrival, so that only that
    small result is repeated for the later months in which it was still known.
    """
    month = F.trunc("date", "month")
    arrived = F.trunc("received_at", "month")
    after = F.greatest(F.months_between(arrived, month).cast("int") + 1, F.lit(1))
    key = [*FEED_KEY, "months_after"]
    first = latest_per_key(valid.withColumn("months_after", after).where(F.col("months_after") <= months), keys=key)
    known = latest_per_key(
        first.withColumn("months_after", F.explode(F.sequence("months_after", F.lit(months)))), keys=key
    )
    metrics = METRIC_GROUPS[DEFAULT_METRIC_GROUP]
    daily = with_performance_metrics(daily_totals(known, ["months_after"], count="rows"))
    return (
        daily.groupBy(month.alias("period_start"), "months_after")
        .agg(F.sum("rows").alias("known_rows"), *[nan_to_null(F.avg(m)).alias(m) for m in metrics])
        .select("period_start", F.date_format("period_start", "yyyy-MM").alias("period"), "months_after", "known_rows", *metrics)
    )
