"""Row selection: categorical IN-lists, an inclusive date range and numeric ranges.

A value list containing ``'All'`` (or ``None``) applies no filter; an empty list matches
nothing. Ranges include both ends. An omitted range keeps the rows whose value is
non-null, which equals a range spanning the table's own bounds without scanning for them.
All conditions become one conjunctive predicate that Catalyst pushes into the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.schemas import MEASURES

ALL = "All"


@dataclass(frozen=True)
class Selection:
    """What the user picked: segment values, a date range and numeric ranges.

    ``price_bands``/``zip_codes``: ``None`` or a list holding ``'All'`` keeps every value
    (null included); otherwise only the listed values. ``start``/``end``: inclusive
    calendar days. ``ranges``: inclusive ``(low, high)`` per count column.
    ``require_measures``: counts that must be non-null even without a range.
    """

    price_bands: Sequence[str] | None = None
    zip_codes: Sequence[str] | None = None
    start: dt.date | str | None = None
    end: dt.date | str | None = None
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    require_measures: Sequence[str] = ()

    def values_for(self, dimension: str) -> list[str] | None:
        values = {"price_band": self.price_bands, "zip_code": self.zip_codes}[dimension]
        if values is None or ALL in values:
            return None
        return list(values)


def segment_predicate(column: str, values: Sequence[str] | None) -> Column | None:
    if values is None or ALL in values:
        return None
    return F.col(column).isin(list(values))


def date_predicate(column: str, start, end) -> Column:
    c = F.col(column)
    pred = c.isNotNull()
    if start is not None:
        pred = pred & (c >= F.lit(start).cast("date"))
    if end is not None:
        pred = pred & (c <= F.lit(end).cast("date"))
    return pred


def range_predicate(column: str, bounds: tuple[float, float] | None) -> Column:
    c = F.col(column)
    if bounds is None:
        return c.isNotNull()
    low, high = bounds
    return c.between(F.lit(float(low)), F.lit(float(high)))


def selection_predicate(selection: Selection | None) -> Column:
    """One conjunctive predicate for ``selection`` over a clean daily table."""
    pred = date_predicate("date", None, None)
    if selection is None:
        return pred
    for dim in ("price_band", "zip_code"):
        p = segment_predicate(dim, selection.values_for(dim))
        if p is not None:
            pred = pred & p
    pred = pred & date_predicate("date", selection.start, selection.end)
    for m in MEASURES:
        if m in selection.ranges:
            pred = pred & range_predicate(m, selection.ranges[m])
        elif m in selection.require_measures:
            pred = pred & F.col(m).isNotNull()
    return pred


def apply_selection(df: DataFrame, selection: Selection | None) -> DataFrame:
    return df.where(selection_predicate(selection))


def explore_rows(clean: DataFrame, selection: Selection) -> DataFrame:
    """Clean rows passing every categorical, date and numeric condition, all columns.

    Every count without a range must be non-null, as an implicit full-range slider would
    require.
    """
    full = Selection(
        price_bands=selection.price_bands,
        zip_codes=selection.zip_codes,
        start=selection.start,
        end=selection.end,
        ranges=selection.ranges,
        require_measures=MEASURES,
    )
    return apply_selection(clean, full)
