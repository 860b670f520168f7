"""Dates that all segments share, found with one bitmap of days per segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.sources.sinks import stored

BITS = 32768  # days in one bitmap, some 90 years
FIRST_DAY = -719_162  # 0001-01-01 in days since 1970-01-01


def common_segment_dates(rows: DataFrame, *by: str) -> DataFrame:
    """Dates on which every segment of ``rows`` has at least one row.

    A segment is a combination of the ``by`` columns without a null. Tasks reduce their rows
    to one bit a day and segment before anything is shuffled. The bitmaps are written once,
    a row a segment, and combined by a bitwise and.
    """
    day = F.unix_date("date") - FIRST_DAY + 1
    known = rows.where("date is not null").dropna(subset=list(by))
    bitmaps = stored(
        known.groupBy(*by, F.bitmap_bucket_number(day).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(day)).alias("days")
        ),
        "segment_days",
    )
    segments = bitmaps.select(F.count_distinct(*[F.col(b) for b in by])).scalar()
    shared = bitmaps.groupBy("bucket").agg(F.bitmap_and_agg("days").alias("days"), F.count("*").alias("segments"))
    byte = lambda bit: F.conv(F.hex(F.substring("days", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = lambda bit: F.getbit(byte(bit), bit % 8) == 1
    bits = F.filter(F.sequence(F.lit(0), F.lit(BITS - 1)), is_set)
    return shared.where(F.col("segments") == segments).select("bucket", F.explode(bits).alias("bit")).select(
        F.date_from_unix_date(((F.col("bucket") - 1) * BITS + F.col("bit") + FIRST_DAY).cast("int")).alias("date")
    )
