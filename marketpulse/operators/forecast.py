"""Per-segment linear-trend forecasts of monthly ratios.

Each ``(segment, metric)`` series is fitted by ordinary least squares on the month index
with Spark's ``regr_slope``/``regr_intercept`` aggregates: one grouped aggregation, no
per-series Python, so thousands of zip codes cost one shuffle. Infinite and undefined
months are left out of the fit. A series with one usable month forecasts its mean.
Forecasts of a ratio are clamped at 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.sources.sinks import stored


def month_index(date_col: str = "period_start"):
    return (F.year(date_col) * 12 + F.month(date_col) - 1).cast("double")


def linear_trend_forecast(
    trend: DataFrame, by: Sequence[str], metrics: Sequence[str], horizon: int = 3
) -> DataFrame:
    """Forecast the ``horizon`` months after the last month of ``trend``.

    All series are forecast for the same months, also those whose last months have no finite
    value. A series without any finite value keeps its rows, with a null forecast.

    Returns ``(*by, metric, horizon, period_start, period, forecast, fitted_months,
    slope, intercept)``.
    """
    by = list(by)
    long = trend.unpivot(["period_start", *by], list(metrics), "metric", "value")
    finite = F.when(~F.isnan("value") & (F.abs(F.col("value")) != float("inf")), F.col("value"))
    fit = long.withColumn("t", month_index()).withColumn("value", finite).groupBy(*by, "metric").agg(
        F.regr_slope("value", "t").alias("slope"),
        F.regr_intercept("value", "t").alias("intercept"),
        F.count("value").alias("fitted_months"),
        F.avg("value").alias("mean_value"),
        F.max("period_start").alias("last_period_start"),
    )
    fit = stored(fit, "fitted_series")
    last = fit.select(F.max("last_period_start")).scalar()
    fit = fit.withColumn("last_period_start", last).withColumn("last_t", month_index("last_period_start"))
    steps = fit.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    predicted = F.coalesce(
        F.col("intercept") + F.col("slope") * (F.col("last_t") + F.col("horizon")), F.col("mean_value")
    )
    start = F.add_months(F.col("last_period_start"), F.col("horizon"))
    return steps.select(
        *by,
        "metric",
        F.col("horizon").cast("int").alias("horizon"),
        start.alias("period_start"),
        F.date_format(start, "yyyy-MM").alias("period"),
        F.when(predicted.isNotNull(), F.greatest(predicted, F.lit(0.0))).alias("forecast"),
        F.col("fitted_months").cast("bigint").alias("fitted_months"),
        "slope",
        "intercept",
    )
