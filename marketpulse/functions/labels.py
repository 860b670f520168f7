"""Presentation columns: display names, series names and printable values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_name(c: Column | str) -> Column:
    """``od_home_visits`` -> ``Od Home Visits``."""
    return F.initcap(F.translate(_col(c), "_", " "))


def segment_label(by: Sequence[str], default: Column | str) -> Column:
    """Series name of a segment: the split values joined by `` - ``, or ``default`` unsplit."""
    if not by:
        return _col(default)
    if len(by) == 1:
        return F.col(by[0])
    return F.concat_ws(" - ", *[F.col(b) for b in by])


def value_label(value: Column | str, decimals: Column | int) -> Column:
    """Value printed with ``decimals`` places; ``Infinity`` for +inf and null for null."""
    v = _col(value)
    if isinstance(decimals, int):
        printed = F.format_string(f"%.{decimals}f", v)
    else:
        printed = F.when(decimals == 1, F.format_string("%.1f", v)).otherwise(
            F.format_string("%.3f", v)
        )
    return (
        F.when(v.isNull() | F.isnan(v), F.lit(None).cast("string"))
        .when(v == float("inf"), F.lit("Infinity"))
        .when(v == float("-inf"), F.lit("-Infinity"))
        .otherwise(printed)
    )
