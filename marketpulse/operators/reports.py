"""Report tables built on ratio trends: long forms, labels, rankings and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.labels import display_name, value_label
from marketpulse.operators.metrics import outperforms_market
from marketpulse.operators.reshape import series_long
from marketpulse.schemas import LABEL_DECIMALS, METRIC_GROUPS, METRICS


def _metric_group_column():
    pairs = []
    for group, metrics in METRIC_GROUPS.items():
        for m in metrics:
            pairs += [F.lit(m), F.lit(group)]
    return F.create_map(*pairs)[F.col("metric")]


def performance_report(trend: DataFrame, labels: bool = True) -> DataFrame:
    """All seven ratios in long form with their metric group and, optionally, a label.

    Labels carry three decimals for rates and shares and one for visit ratios.
    """
    long = series_long(trend, ["period_start", "period"], METRICS)
    out = long.select(
        "period_start",
        "period",
        _metric_group_column().alias("metric_group"),
        "metric",
        F.col("value").cast("double").alias("value"),
    )
    if labels:
        decimals = F.create_map(*[x for m, d in LABEL_DECIMALS.items() for x in (F.lit(m), F.lit(d))])
        out = out.withColumn("label", value_label(F.col("value"), decimals[F.col("metric")]))
    return out


def metric_series_long(trend: DataFrame, segment: str) -> DataFrame:
    """Per-segment ratios as named chart series: ``{metric}_{segment}`` with display names."""
    long = series_long(trend, ["period_start", "period", segment], METRICS)
    return long.select(
        "period_start",
        "period",
        segment,
        "metric",
        F.concat(F.col("metric"), F.lit("_"), F.col(segment)).alias("series"),
        display_name("metric").alias("display_name"),
        F.col("value").cast("double").alias("value"),
    )


def months_outperforming_market(trend: DataFrame) -> DataFrame:
    """Monthly conversion-versus-market value and whether it exceeds 1."""
    return trend.select(
        "period_start",
        "period",
        "contract_conversion_vs_market",
        outperforms_market().alias("outperforms_market"),
    )


def segment_outperformance_summary(trend: DataFrame, segment: str) -> DataFrame:
    """Per segment: months with a value, months above 1, and their share."""
    ratio = F.col("contract_conversion_vs_market")
    return (
        trend.groupBy(segment)
        .agg(
            F.count(ratio).alias("months_with_value"),
            F.count(F.when(outperforms_market(ratio), F.lit(1))).alias("months_outperforming"),
        )
        .withColumn(
            "share_outperforming",
            F.when(
                F.col("months_with_value") > 0,
                F.col("months_outperforming").cast("double") / F.col("months_with_value").cast("double"),
            ),
        )
    )


def top_segments(trend: DataFrame, segment: str, metric: str, k: int = 10) -> DataFrame:
    """Per period, the ``k`` segments with the largest ``metric`` (ties by segment name).

    A ``row_number`` filter lets Spark insert a per-task group limit before the shuffle,
    so at most ``k`` rows per period and task travel.
    """
    ranked = trend.where(F.col(metric).isNotNull()).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("period").orderBy(F.col(metric).desc(), F.col(segment).asc())
        ),
    )
    return ranked.where(F.col("rank") <= k).select(
        "period_start", "period", F.col("rank").cast("int").alias("rank"), segment, metric
    )


def mix_adjusted_conversion(clean: DataFrame) -> DataFrame:
    """Per month, the company's conversion against the market's, split into mix and performance.

    The contracts to expect are the company's listings at the market's conversion of the
    same day, band and zip code. ``conversion_vs_market`` is the product of ``mix_effect``
    (where the company lists) and ``adjusted_conversion_vs_market`` (how well it converts
    there). A ratio that would divide by 0 is null.
    """
    needed = ["price_band", "zip_code", "mls_contracts", "od_listings", "od_contracts"]
    rows = clean.dropna(subset=needed).where("mls_listings > 0")
    counts = rows.select("date", *[F.col(c).cast("double").alias(c) for c in ("mls_listings", "mls_contracts", "od_listings", "od_contracts")])
    sums = counts.groupBy(F.trunc("date", "month").alias("period_start")).agg(
        F.sum("mls_listings").alias("mls_listings"),
        F.sum("mls_contracts").alias("mls_contracts"),
        F.sum("od_listings").alias("od_listings"),
        F.sum("od_contracts").alias("od_contracts"),
        F.sum(F.col("od_listings") * F.col("mls_contracts") / F.col("mls_listings")).alias("expected_contracts"),
    )
    market = F.try_divide("mls_contracts", "mls_listings")
    return sums.select(
        "period_start",
        F.date_format("period_start", "yyyy-MM").alias("period"),
        "od_contracts",
        "expected_contracts",
        F.try_divide(F.try_divide("od_contracts", "od_listings"), market).alias("conversion_vs_market"),
        F.try_divide(F.try_divide("expected_contracts", "od_listings"), market).alias("mix_effect"),
        F.try_divide("od_contracts", "expected_contracts").alias("adjusted_conversion_vs_market"),
    )
