"""Ingest of the daily activity feed: validate, quarantine, keep the latest row per key.

The feed is keyed by ``(date, price_band, zip_code)``; a null band or zip is a value of its
own. Rows can be repeated exactly, restated later with other counts, or malformed. The
clean table keeps, per key, the valid row with the greatest ``received_at``.

All per-key reductions are grouped aggregations with a partial (map-side) step: exact
repeats of a hot key collapse inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.parsing import count_text, only_digits, parse_iso_date, valid_count
from marketpulse.schemas import FEED_KEY, MARKET_DAILY, MEASURES, RAW_MARKET_DAILY

CLEAN_COLUMNS: tuple[str, ...] = tuple(f.name for f in MARKET_DAILY.fields)
RAW_COLUMNS: tuple[str, ...] = tuple(f.name for f in RAW_MARKET_DAILY.fields)


def _staged(raw: DataFrame) -> DataFrame:
    """Raw columns plus, computed once per row, the parsed date and per count its cleaned
    text, whether it is valid and its value."""
    texts = raw.select(
        *RAW_COLUMNS,
        parse_iso_date("date").alias("_date"),
        *[count_text(m).alias(f"_text_{m}") for m in MEASURES],
    )
    checks = []
    for m in MEASURES:
        text = F.col(f"_text_{m}")
        value = F.when(only_digits(text), text.try_cast("bigint"))
        checks += [
            value.alias(f"_value_{m}"),
            (text.isNull() | (text == "") | value.isNotNull()).alias(f"_ok_{m}"),
        ]
    return texts.select(*RAW_COLUMNS, "_date", *checks)


def _reason() -> Column:
    reason = F.when(F.col("_date").isNull(), F.lit("date"))
    for m in MEASURES:
        reason = reason.when(~F.col(f"_ok_{m}"), F.lit(f"count:{m}"))
    return reason


def reject_reason() -> Column:
    """First failing check of a raw feed row, or null when the row is valid.

    ``date`` when the date is null or not a real ``yyyy-MM-dd`` day; otherwise
    ``count:<name>`` for the first malformed count in feed order.
    """
    reason = F.when(parse_iso_date("date").isNull(), F.lit("date"))
    for m in MEASURES:
        reason = reason.when(~valid_count(m), F.lit(f"count:{m}"))
    return reason


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that fail validation, unchanged, with the ``reason``; repeats stay repeated."""
    reason = _reason()
    return _staged(raw).select(*RAW_COLUMNS, _only_where(reason.isNotNull(), reason.alias("reason")))


def valid_rows(raw: DataFrame) -> DataFrame:
    """Valid raw rows parsed to the clean types; repeats and restatements kept."""
    ok = F.col("_date").isNotNull()
    for m in MEASURES:
        ok = ok & F.col(f"_ok_{m}")
    parsed = [F.col("_date").alias("date"), *[F.col(f"_value_{m}").alias(m) for m in MEASURES]]
    return _staged(raw).select("price_band", "zip_code", "received_at", _only_where(ok, *parsed)).select(*CLEAN_COLUMNS)


def _only_where(condition: Column, *columns: Column) -> Column:
    """``columns`` of the rows that meet ``condition``; the others go.

    The optimizer would move a filter below the parsing and so parse every field twice.
    """
    return F.inline(F.when(condition, F.array(F.struct(*columns))))


def latest_per_key(rows: DataFrame, order_by: str = "received_at", keys: Sequence[str] = FEED_KEY) -> DataFrame:
    """One row per key: the one with the greatest ``order_by``.

    The maximum of a struct led by ``order_by`` picks one whole row; among rows tied on
    ``order_by`` the remaining fields break the tie. So the choice never mixes fields of
    different rows and is the same in every job and run.
    """
    others = [c for c in rows.columns if c not in keys and c != order_by]
    best = F.max(F.struct(order_by, *others)).alias("_best")
    return rows.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in [order_by, *others]]
    ).select(*rows.columns)


def clean_market_daily(raw: DataFrame) -> DataFrame:
    """The clean daily segment table: valid rows, latest arrival per key."""
    return latest_per_key(valid_rows(raw)).select(*CLEAN_COLUMNS)


def restatements(raw: DataFrame) -> DataFrame:
    """Keys delivered in two or more distinct valid versions, with first and last counts.

    Among versions tied on the first (last) arrival time, the smallest (largest) listing
    count is reported, nulls counting as smallest.
    """
    valid = _staged(raw).where(_reason().isNull())
    parsed = valid.select(
        "_date", "price_band", "zip_code", "_value_mls_listings", *RAW_COLUMNS
    ).dropDuplicates(list(RAW_COLUMNS)).select(
        F.col("_date").alias("date"),
        "price_band",
        "zip_code",
        F.col("_value_mls_listings").alias("mls_listings"),
        "received_at",
    )
    return (
        parsed.groupBy(*FEED_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.min(F.struct("received_at", "mls_listings")).alias("_first"),
            F.max(F.struct("received_at", "mls_listings")).alias("_last"),
        )
        .where(F.col("versions") >= 2)
        .select(
            *FEED_KEY,
            "versions",
            "first_received_at",
            "last_received_at",
            F.col("_first.mls_listings").alias("mls_listings_first"),
            F.col("_last.mls_listings").alias("mls_listings_last"),
        )
    )


def merge_latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert parsed ``batch`` rows into the ``stored`` clean table by key.

    A batch row replaces the stored row of its key only when its ``received_at`` is
    greater; new keys are inserted and no key is deleted. Re-applying the same batch
    changes nothing. Stored rows win ties, so an older or equal arrival never overwrites.
    """
    return merge_with_changes(stored, batch).select(*CLEAN_COLUMNS)


def merge_with_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The merged table of :func:`merge_latest` with ``is_new`` and ``is_changed``.

    ``is_new`` marks rows that come from the batch, ``is_changed`` those among them whose
    key is new or had other counts.
    """
    tagged = stored.select(*CLEAN_COLUMNS, F.lit(1).alias("_stored")).unionByName(
        batch.select(*CLEAN_COLUMNS, F.lit(0).alias("_stored"))
    )
    others = [c for c in CLEAN_COLUMNS if c not in FEED_KEY and c != "received_at"]
    best = F.max(F.struct("received_at", "_stored", *others)).alias("_best")
    before = F.max(F.when(F.col("_stored") == 1, F.struct(*others))).alias("_before")
    is_new = F.col("_best._stored") == 0
    counts = F.struct(*[F.col(f"_best.{c}").alias(c) for c in others])
    return tagged.groupBy(*FEED_KEY).agg(best, before).select(
        *FEED_KEY,
        *[F.col(f"_best.{c}").alias(c) for c in CLEAN_COLUMNS if c not in FEED_KEY],
        is_new.alias("is_new"),
        (is_new & ~F.col("_before").eqNullSafe(counts)).alias("is_changed"),
    )
