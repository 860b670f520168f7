"""Division with IEEE semantics that never raises, whatever the ANSI setting.

``x / 0`` is signed infinity for ``x != 0``; ``x / inf`` is 0. Undefined results
(``0 / 0``, ``inf / inf``) and null operands give null rather than NaN, so that later
means skip them instead of turning NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _null_double() -> Column:
    return F.lit(None).cast("double")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Replace NaN by null."""
    return F.nanvl(_col(c).cast("double"), _null_double())


def ieee_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double with IEEE infinities and null for undefined."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return (
        F.when(n.isNull() | d.isNull() | F.isnan(n) | F.isnan(d), _null_double())
        .when(
            d == 0,
            F.when(n > 0, F.lit(float("inf"))).when(n < 0, F.lit(float("-inf"))).otherwise(_null_double()),
        )
        .otherwise(nan_to_null(n / d))
    )
