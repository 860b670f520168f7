"""Calendar buckets for trends.

Every trend carries ``period_start`` (a date) and ``period`` (a label):

- daily: the date itself, labelled ``yyyy-MM-dd``;
- weekly: Monday to Sunday, labelled ``yyyy-MM-dd/yyyy-MM-dd`` (Monday/Sunday);
- monthly: the first of the month, labelled ``yyyy-MM``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS: tuple[str, ...] = ("daily", "weekly", "monthly")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_start(date: Column | str, grain: str) -> Column:
    d = _col(date)
    if grain == "daily":
        return d
    if grain == "weekly":
        return F.trunc(d, "week")
    if grain == "monthly":
        return F.trunc(d, "month")
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def period_label(start: Column | str, grain: str) -> Column:
    s = _col(start)
    if grain == "daily":
        return F.date_format(s, "yyyy-MM-dd")
    if grain == "weekly":
        return F.concat_ws(
            "/", F.date_format(s, "yyyy-MM-dd"), F.date_format(F.date_add(s, 6), "yyyy-MM-dd")
        )
    if grain == "monthly":
        return F.date_format(s, "yyyy-MM")
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def period_columns(date: Column | str, grain: str) -> tuple[Column, Column]:
    """``(period_start, period)`` columns for ``date`` at ``grain``."""
    start = period_start(date, grain)
    return start.alias("period_start"), period_label(start, grain).alias("period")


def month_label(date: Column | str) -> Column:
    """``yyyy-MM`` label of a date or timestamp."""
    return F.date_format(_col(date), "yyyy-MM")
