"""Validation, quarantine, latest-row-per-key and merge of the activity feed."""

import datetime as dt

from marketpulse.operators.ingest import clean_market_daily, merge_latest, rejected_rows, restatements, valid_rows
from marketpulse.schemas import RAW_MARKET_DAILY

T0 = dt.datetime(2024, 1, 2, 8, 0, 0)
T1 = dt.datetime(2024, 1, 5, 8, 0, 0)

ROWS = [
    # Valid, with separators and spaces.
    ("2024-01-01", "<$200K", "10000", "1,204", " 50 ", "10", "1", "20", T0),
    # Restated later with other counts: the later one wins.
    ("2024-01-01", "<$200K", "10000", "1,300", "55", "11", "2", "21", T1),
    # Exact repeat of a row.
    ("2024-01-02", ">=$200K", "10000", "900", "40", "9", "0", "0", T0),
    ("2024-01-02", ">=$200K", "10000", "900", "40", "9", "0", "0", T0),
    # Null band is a key value of its own; blank and null counts become null.
    ("2024-01-02", None, "10000", "", None, " ", "0", "3", T0),
    # Rejected rows, one per check.
    ("2023-02-30", "<$200K", "10000", "1", "1", "1", "1", "1", T0),
    ("01/25/2021", "<$200K", "10000", "1", "1", "1", "1", "1", T0),
    (None, "<$200K", "10000", "1", "1", "1", "1", "1", T0),
    ("2024-01-03", "<$200K", "10000", "n/a", "1", "1", "1", "1", T0),
    ("2024-01-03", "<$200K", "10000", "1", "-", "12O", "1", "1", T0),
    ("2024-01-03", "<$200K", "10000", "1", "1", "1", "1.5k", "1", T0),
    ("2024-01-03", "<$200K", "10000", "1", "1", "1", "1", "99999999999999999999", T0),
    # A later invalid restatement never replaces the earlier valid row.
    ("2024-01-02", ">=$200K", "10000", "bad", "40", "9", "0", "0", T1),
]


def raw(spark, rows=ROWS):
    return spark.createDataFrame(rows, RAW_MARKET_DAILY)


def test_reasons(spark):
    got = sorted((r["date"] or "", r["reason"]) for r in rejected_rows(raw(spark)).collect())
    assert got == sorted(
        [
            ("2023-02-30", "date"),
            ("01/25/2021", "date"),
            ("", "date"),
            ("2024-01-03", "count:mls_listings"),
            ("2024-01-03", "count:mls_contracts"),
            ("2024-01-03", "count:od_contracts"),
            ("2024-01-03", "count:od_home_visits"),
            ("2024-01-02", "count:mls_listings"),
        ]
    )


def test_valid_rows_are_never_quarantined(spark):
    df = raw(spark)
    assert valid_rows(df).count() + rejected_rows(df).count() == df.count()


def test_latest_valid_row_per_key(spark):
    clean = {(str(r["date"]), r["price_band"]): r for r in clean_market_daily(raw(spark)).collect()}
    assert len(clean) == 3
    first = clean[("2024-01-01", "<$200K")]
    assert (first["mls_listings"], first["mls_contracts"], first["received_at"]) == (1300, 55, T1)
    assert clean[("2024-01-02", ">=$200K")]["mls_listings"] == 900
    null_band = clean[("2024-01-02", None)]
    assert (null_band["mls_listings"], null_band["mls_contracts"], null_band["od_listings"]) == (None, None, None)


def test_restatements(spark):
    rows = restatements(raw(spark)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["versions"], r["mls_listings_first"], r["mls_listings_last"]) == (2, 1204, 1300)


def test_merge_newest_wins_and_is_idempotent(spark):
    stored = clean_market_daily(raw(spark, ROWS[:1]))
    batch = valid_rows(raw(spark, ROWS[1:3]))
    merged = merge_latest(stored, batch)
    again = merge_latest(merged, batch)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, again.collect()))
    assert {r["mls_listings"] for r in merged.collect()} == {1300, 900}


def test_merge_never_lets_an_older_row_overwrite(spark):
    stored = clean_market_daily(raw(spark, ROWS[1:2]))
    older = valid_rows(raw(spark, ROWS[:1]))
    assert [r["mls_listings"] for r in merge_latest(stored, older).collect()] == [1300]
    same_time = valid_rows(raw(spark, [("2024-01-01", "<$200K", "10000", "1", "1", "1", "1", "1", T1)]))
    assert [r["mls_listings"] for r in merge_latest(stored, same_time).collect()] == [1300]
