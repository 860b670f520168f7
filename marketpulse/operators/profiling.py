"""Profiling of the clean daily table: value lists, bounds, statistics and coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.schemas import MEASURES
from marketpulse.sources.sinks import stored

QUARTILES = (0.25, 0.5, 0.75)


def dimension_values(clean: DataFrame, dimensions: Sequence[str] = ("price_band", "zip_code")) -> DataFrame:
    """Distinct non-null values of each dimension, exactly as stored: ``(dimension, value)``."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    return (
        clean.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .distinct()
    )


def date_bounds(clean: DataFrame) -> DataFrame:
    """One row: first and last observation day."""
    return clean.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def measure_bounds(clean: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Smallest and largest value of each count as doubles, one row per measure."""
    aggs = []
    for m in measures:
        aggs += [F.min(m).cast("double").alias(f"{m}__min"), F.max(m).cast("double").alias(f"{m}__max")]
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}__min").alias("min_value"),
                F.col(f"{m}__max").alias("max_value"),
            )
            for m in measures
        ]
    )
    return clean.agg(*aggs).select(F.inline(rows))


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], quantiles: Sequence[float] = QUARTILES, by: Sequence[str] = ()
) -> DataFrame:
    """``(*by, column_name, quantiles)`` of double columns, interpolated between neighbouring values.

    Distinct values are counted, sorted into ranges and numbered range by range, so no
    task holds more than one range however many distinct values there are. Nulls in ``by``
    form groups of their own.
    """
    values = rows.unpivot(list(by), list(columns), "column_name", "value").where(F.col("value").isNotNull())
    group = F.struct(*by, "column_name").alias("group")
    counts = values.groupBy(group, "value").agg(F.count(F.lit(1)).alias("n"))
    # Written once, as the ranges are drawn from a sample.
    counts = stored(counts.repartitionByRange("group", "value").withColumn("part", F.spark_partition_id()), "value_counts")
    in_group = Window.partitionBy("group")
    parts = counts.groupBy("group", "part").agg(F.sum("n").alias("in_part"))
    parts = parts.select(
        "group",
        "part",
        (F.sum("in_part").over(in_group.orderBy("part")) - F.col("in_part")).alias("before"),
        F.sum("in_part").over(in_group).alias("total"),
    )
    last = F.col("before") + F.sum("n").over(Window.partitionBy("group", "part").orderBy("value"))
    ranked = counts.join(parts, ["group", "part"]).withColumn("last", last)

    def value_at(rank):
        return F.max(F.when((rank >= F.col("last") - F.col("n")) & (rank < F.col("last")), F.col("value")))

    picked = []
    for q in quantiles:
        place = F.lit(q) * (F.col("total") - 1)
        share = F.max(place - F.floor(place))
        picked.append(value_at(F.floor(place)) * (1 - share) + value_at(F.ceil(place)) * share)
    return ranked.groupBy("group").agg(F.array(*picked).alias("quantiles")).select("group.*", "quantiles")


def summary_statistics(rows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of the date and each count.

    Dates are summarised as days since 1970-01-01 and get no deviation. Quartiles use
    linear interpolation between order statistics.
    """
    columns = ["date", *measures]
    numbers = stored(
        rows.select(F.unix_date("date").cast("double").alias("date"), *[F.col(m).cast("double").alias(m) for m in measures]),
        "explored_numbers",
    )
    aggs = []
    for c in columns:
        std = F.lit(None).cast("double") if c == "date" else F.stddev_samp(c)
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(c).alias("count"),
                F.avg(c).alias("mean"),
                std.alias("std"),
                F.min(c).alias("min"),
                F.max(c).alias("max"),
            ).alias(c)
        )
    summary = numbers.agg(*aggs).select(F.inline(F.array(*columns)))
    quartiles = [F.get("quantiles", F.lit(i)).alias(name) for i, name in enumerate(("p25", "p50", "p75"))]
    return summary.join(exact_quantiles(numbers, columns), "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", *quartiles, "max"
    )


def approx_summary_quantiles(
    clean: DataFrame, measures: Sequence[str] = MEASURES, accuracy: int = 10_000
) -> DataFrame:
    """Exact non-null count and approximate quartiles of each count.

    ``percentile_approx`` keeps a bounded summary per task (rank error ``1/accuracy``),
    so the cost does not grow with the number of distinct values.
    """
    aggs = []
    for m in measures:
        aggs += [
            F.count(m).alias(f"{m}__n"),
            F.percentile_approx(F.col(m), list(QUARTILES), accuracy).alias(f"{m}__q"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}__n").cast("bigint").alias("n"),
                F.col(f"{m}__q")[0].cast("double").alias("p25"),
                F.col(f"{m}__q")[1].cast("double").alias("p50"),
                F.col(f"{m}__q")[2].cast("double").alias("p75"),
            )
            for m in measures
        ]
    )
    return clean.agg(*aggs).select(F.inline(rows))


def _distinct_non_null(clean: DataFrame, column: str) -> DataFrame:
    return clean.where(F.col(column).isNotNull()).select(column).distinct()


def _band_list(clean: DataFrame):
    """Sorted distinct non-null price bands, as an array-valued scalar subquery.

    Price bands are a handful of list-price buckets, so the array stays small whatever
    the data volume; zip codes, which grow with the data, stay distributed.
    """
    return clean.where(F.col("price_band").isNotNull()).select(
        F.array_sort(F.collect_set("price_band"))
    ).scalar()


def segment_grid(clean: DataFrame) -> DataFrame:
    """Every ``(price_band, zip_code)`` a fully selected two-way split would show.

    The full product of distinct bands and zips, including pairs never seen together.
    Each distinct zip row expands into the short band list; no join is needed.
    """
    pairs = stored(clean.select("price_band", "zip_code").distinct(), "segments")
    return _grid_of(pairs)


def _grid_of(pairs: DataFrame) -> DataFrame:
    return _distinct_non_null(pairs, "zip_code").select(F.explode(_band_list(pairs)).alias("price_band"), "zip_code")


def selected_segment_grid(clean: DataFrame, zip_codes: Sequence[str]) -> DataFrame:
    """Every stored price band with each chosen zip code, whether or not a row has the pair."""
    bands = _distinct_non_null(clean, "price_band")
    return bands.select("price_band", F.explode(F.array(*[F.lit(z) for z in zip_codes])).alias("zip_code"))


def missing_segment_days(clean: DataFrame) -> DataFrame:
    """``(date, price_band, zip_code)`` of the full day x band x zip grid without a row.

    Days run from the first to the last clean date. The grid is built per zip from the
    band list and the day sequence (both bounded: a handful of bands and the calendar
    span), then anti-joined with the rows present.
    """
    clean = stored(clean.select("date", "price_band", "zip_code"), "segment_days")
    first_day = clean.select(F.min("date")).scalar()
    last_day = clean.select(F.max("date")).scalar()
    grid = _grid_of(clean).select(
        F.explode(F.sequence(first_day, last_day)).alias("date"), "price_band", "zip_code"
    )
    present = clean.where(
        F.col("price_band").isNotNull() & F.col("zip_code").isNotNull()
    ).select("date", "price_band", "zip_code")
    return grid.join(present, ["date", "price_band", "zip_code"], "left_anti")


def unusual_daily_counts(
    clean: DataFrame, days: int = 28, least_values: int = 14, limit: float = 4.0, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Counts far from their own level over the ``days`` days before: ``date, price_band, zip_code, measure, value, expected, spread, deviation``.

    The level is the mean and sample deviation (1 at least) of the same count, band and zip
    code; with fewer than ``least_values`` values a count is not judged. A segment has one
    row a day, so no window grows with the data.
    """
    segment = ["price_band", "zip_code"]
    rows = clean.where("price_band is not null and zip_code is not null").select("date", *segment, *measures)
    # Shuffled by the window itself, every row would also carry each count a second time, as a double.
    rows = rows.repartition(*segment)
    before = Window.partitionBy(*segment).orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    judged = []
    for m in measures:
        judged.append(
            F.struct(
                F.lit(m).alias("measure"),
                F.col(m).cast("double").alias("value"),
                F.count(m).over(before).alias("values_before"),
                F.avg(m).over(before).alias("expected"),
                F.greatest(F.stddev_samp(m).over(before), F.lit(1.0)).alias("spread"),
            ).alias(f"_{m}")
        )
    long = rows.select("date", "price_band", "zip_code", *judged).select(
        "date", "price_band", "zip_code", F.inline(F.array(*[f"_{m}" for m in measures]))
    )
    deviation = (F.col("value") - F.col("expected")) / F.col("spread")
    return (
        long.where(F.col("values_before") >= least_values)
        .withColumn("deviation", deviation)
        .where(F.abs("deviation") > limit)
        .drop("values_before")
    )


SKETCH_SIZE = 800  # ranks are off by less than 0.5 % of the values


def count_sketches(clean: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Mergeable quantile sketches: ``period_start, price_band, zip_code, measure, sketch``.

    One a month, band, zip code and count with a value. Stored, they answer for any choice of
    months and segments without the rows.
    """
    values = clean.withColumn("period_start", F.trunc("date", "month")).unpivot(
        ["period_start", "price_band", "zip_code"], list(measures), "measure", "value"
    )
    return (
        values.where("value is not null")
        .groupBy("period_start", "price_band", "zip_code", "measure")
        .agg(F.kll_sketch_agg_bigint("value", SKETCH_SIZE).alias("sketch"))
    )


def quartiles_of_sketches(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, measure, n, p25, p50, p75)`` of all values in the chosen ``sketches``.

    ``n`` is exact; each quartile is a value whose rank is off by less than 0.5 % of ``n``.
    """
    merged = sketches.groupBy(*by, "measure").agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    quartiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double").alias(name)
        for q, name in zip(QUARTILES, ("p25", "p50", "p75"))
    ]
    return merged.select(*by, "measure", F.kll_sketch_get_n_bigint("sketch").alias("n"), *quartiles)
