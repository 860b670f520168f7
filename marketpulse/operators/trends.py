"""Ratio trends and raw-count trends over calendar periods.

Ratio trends sum the counts per day (and segment), divide, and only then average the
daily ratios over each period: a month's value is the unweighted mean of its daily
ratios, not a ratio of monthly sums. Infinite daily values make the mean infinite;
undefined (null) days are skipped. Raw-count trends average feed rows directly.

Segments live in rows: one ``by`` argument replaces per-segment loops, so a split over
thousands of zip codes is still one grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.labels import segment_label
from marketpulse.functions.periods import period_columns
from marketpulse.functions.ratios import nan_to_null
from marketpulse.operators.metrics import daily_totals, with_performance_metrics
from marketpulse.operators.selection import Selection, apply_selection
from marketpulse.operators.shared_dates import common_segment_dates
from marketpulse.schemas import MEASURES, METRICS
from marketpulse.sources.sinks import stored


def align_segment_dates(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep only dates on which every segment of ``daily`` has a row.

    ``daily`` is written once, so that its rows are not computed again for the dates.
    """
    if not by:
        return daily
    daily = stored(daily, "daily_segments")
    return daily.join(common_segment_dates(daily, *by), "date", "left_semi")


def daily_performance(
    clean: DataFrame,
    by: Sequence[str] = (),
    selection: Selection | None = None,
    align: bool = True,
) -> DataFrame:
    """Daily summed counts and the seven ratios per date and segment."""
    rows = apply_selection(clean, selection)
    daily = with_performance_metrics(daily_totals(rows, by))
    if align:
        daily = align_segment_dates(daily, by)
    return daily


def performance_trend(
    clean: DataFrame,
    by: Sequence[str] = (),
    grain: str = "monthly",
    metrics: Sequence[str] = METRICS,
    selection: Selection | None = None,
    align: bool = True,
) -> DataFrame:
    """Ratio trend: ``(period_start, period, *by, *metrics)`` in chronological order.

    ``align`` keeps, when splitting, only the dates every segment shares, as a chart of
    side-by-side segment lines does.
    """
    by = list(by)
    daily = daily_performance(clean, by, selection, align)
    start, label = period_columns("date", grain)
    if grain == "daily":
        out = daily.select(start, label, *by, *metrics)
    else:
        out = daily.groupBy(start, label, *by).agg(*[nan_to_null(F.avg(m)).alias(m) for m in metrics])
    return out.orderBy("period_start", *by)


def measure_trend(
    clean: DataFrame,
    by: Sequence[str] = (),
    grain: str = "monthly",
    measures: Sequence[str] = MEASURES,
    selection: Selection | None = None,
) -> DataFrame:
    """Raw-count trend in long form: ``(period_start, period, *by, measure, series, value)``.

    A period value is the mean of the count over feed rows (each row once), not over daily
    totals; at daily grain rows are not aggregated. Segments are independent (no date
    alignment); ``series`` is the segment label, or the measure name when unsplit.
    """
    by = list(by)
    rows = apply_selection(clean, selection)
    for b in by:
        rows = rows.where(F.col(b).isNotNull())
    start, label = period_columns("date", grain)
    if grain == "daily":
        wide = rows.select(start, label, *by, *[F.col(m).cast("double").alias(m) for m in measures])
    else:
        wide = rows.groupBy(start, label, *by).agg(*[F.avg(m).alias(m) for m in measures])
    long = wide.unpivot(["period_start", "period", *by], list(measures), "measure", "value")
    return long.select(
        "period_start",
        "period",
        *by,
        "measure",
        segment_label(by, F.col("measure")).alias("series"),
        F.col("value").cast("double").alias("value"),
    )
