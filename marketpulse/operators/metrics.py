"""Daily totals and the seven company-versus-market ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.ratios import ieee_ratio
from marketpulse.schemas import MEASURES, METRICS


def daily_totals(rows: DataFrame, by: Sequence[str] = (), count: str | None = None) -> DataFrame:
    """Counts summed per date and split keys, as doubles; an all-null sum is 0.

    Sums are exact in 64-bit integers; only a sum beyond their range is added up in doubles.
    ``count`` names a column for the number of rows.
    Rows with a null split key are dropped: they belong to no segment.
    """
    keyed = rows
    for b in by:
        keyed = keyed.where(F.col(b).isNotNull())
    return keyed.groupBy("date", *by).agg(
        *[
            F.coalesce(F.try_sum(m).cast("double"), F.sum(F.col(m).cast("double")), F.lit(0.0)).alias(m)
            for m in MEASURES
        ],
        *([F.count(F.lit(1)).alias(count)] if count else []),
    )


def metric_columns() -> dict[str, Column]:
    """The seven ratios as columns over summed counts (division with IEEE rules)."""
    mls_rate = ieee_ratio("mls_contracts", "mls_listings")
    od_rate = ieee_ratio("od_contracts", "od_listings")
    return {
        "mls_contract_to_listing_ratio": mls_rate,
        "od_contract_to_listing_ratio": od_rate,
        "contract_conversion_vs_market": ieee_ratio(od_rate, mls_rate),
        "listings_od_market_share": ieee_ratio("od_listings", "mls_listings"),
        "contracts_od_market_share": ieee_ratio("od_contracts", "mls_contracts"),
        "visits_to_listings_ratio": ieee_ratio("od_home_visits", "od_listings"),
        "visits_to_contracts_ratio": ieee_ratio("od_home_visits", "od_contracts"),
    }


def with_performance_metrics(totals: DataFrame) -> DataFrame:
    """Append the seven ratios to a frame of summed counts."""
    columns = metric_columns()
    return totals.withColumns({m: columns[m] for m in METRICS})


def daily_metrics(clean: DataFrame) -> DataFrame:
    """Per clean row (one per date, band and zip): counts with null as 0 and the ratios.

    The clean table already holds one row per key, so no aggregation is needed.
    """
    counts = clean.select(
        "date",
        "price_band",
        "zip_code",
        *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in MEASURES],
    )
    return with_performance_metrics(counts)


def outperforms_market(value: Column | str = "contract_conversion_vs_market") -> Column:
    """True when the company's conversion beats the market's (ratio above 1)."""
    v = F.col(value) if isinstance(value, str) else value
    return v > F.lit(1.0)
