"""Reshaping between long series and wide chart tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def series_long(df: DataFrame, ids: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """One row per id tuple and metric: ``(*ids, metric, value)``."""
    return df.unpivot(list(ids), list(metrics), "metric", "value")


def pivot_segments(
    trend: DataFrame,
    segment: str | Sequence[str],
    metrics: Sequence[str],
    values: Sequence[str | tuple[str, ...]],
    ids: Sequence[str] = ("period_start", "period"),
) -> DataFrame:
    """One column per named segment and metric, ``{metric}_{segment value}``.

    ``segment`` is one column, or several whose values together name a segment, such as
    price band and zip code: ``{metric}_{band}_{zip}``. Columns come segment first (all
    metrics of the first of ``values``, then of the next). A named segment without rows
    becomes all-null columns; other segments are left out.
    """
    keys = [segment] if isinstance(segment, str) else list(segment)
    named = [(v,) if isinstance(v, str) else tuple(v) for v in values]
    # Pivot on the position of the value, so labels holding spaces, dots or '$' never
    # reach a column name before the final rename.
    places = F.create_map(*[x for i, v in enumerate(named) for x in (F.array(*map(F.lit, v)), F.lit(i))])
    wide = (
        trend.withColumn("_segment", F.try_element_at(places, F.array(*keys)))
        .groupBy(*ids)
        .pivot("_segment", list(range(len(named))))
        .agg(*[F.first(m).alias(m) for m in metrics])
    )
    source = (lambda i, m: f"{i}_{m}") if len(metrics) > 1 else (lambda i, m: str(i))
    columns = [F.col(f"`{source(i, m)}`").alias("_".join([m, *v])) for i, v in enumerate(named) for m in metrics]
    return wide.select(*ids, *columns).orderBy(*ids)
