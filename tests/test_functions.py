"""Column builders on small rows built here, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from marketpulse.functions import (
    display_name,
    ieee_ratio,
    parse_count,
    parse_iso_date,
    period_columns,
    valid_count,
    value_label,
)
from tests.plans import plan_text

INF = float("inf")


def test_ieee_ratio_cases(spark):
    rows = [(1.0, 0.0), (0.0, 0.0), (-2.0, 0.0), (3.0, 4.0), (None, 1.0), (1.0, None), (INF, INF), (2.0, INF), (INF, 0.0)]
    df = spark.createDataFrame(rows, "n double, d double")
    got = [r[0] for r in df.select(ieee_ratio("n", "d")).collect()]
    assert got == [INF, None, -INF, 0.75, None, None, None, 0.0, INF]


def test_ieee_ratio_on_bigints(spark):
    df = spark.createDataFrame([(5, 0), (0, 0), (6, 3)], "n bigint, d bigint")
    assert [r[0] for r in df.select(ieee_ratio("n", "d")).collect()] == [INF, None, 2.0]


def test_parse_iso_date_is_strict(spark):
    texts = ["2024-02-29", "2023-02-30", "01/25/2021", "", None, "2021-1-05", " 2021-01-05", "2021-01-05T00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(parse_iso_date("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None, None]


def test_count_parsing(spark):
    texts = ["1,204", " 12 ", "", " ", None, "n/a", "-", "12O", "1.5k", "99999999999999999999", "0007", "+5"]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [tuple(r) for r in df.select(valid_count("c"), parse_count("c")).collect()]
    assert got == [
        (True, 1204),
        (True, 12),
        (True, None),
        (True, None),
        (True, None),
        (False, None),
        (False, None),
        (False, None),
        (False, None),
        (False, None),
        (True, 7),
        (False, None),
    ]


def test_period_columns(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 3),), (dt.date(2023, 12, 31),)], "date date")
    for grain, expected in {
        "daily": [(dt.date(2024, 1, 3), "2024-01-03"), (dt.date(2023, 12, 31), "2023-12-31")],
        "weekly": [
            (dt.date(2024, 1, 1), "2024-01-01/2024-01-07"),
            (dt.date(2023, 12, 25), "2023-12-25/2023-12-31"),
        ],
        "monthly": [(dt.date(2024, 1, 1), "2024-01"), (dt.date(2023, 12, 1), "2023-12")],
    }.items():
        assert [tuple(r) for r in df.select(*period_columns("date", grain)).collect()] == expected


def test_labels(spark):
    df = spark.createDataFrame([(0.12345,), (INF,), (None,), (2.25,)], "v double")
    got = [tuple(r) for r in df.select(value_label("v", 3), value_label("v", 1)).collect()]
    assert got[0] == ("0.123", "0.1")
    assert got[1] == ("Infinity", "Infinity")
    assert got[2] == (None, None)
    assert got[3][0] == "2.250" and got[3][1] in ("2.2", "2.3")
    names = spark.createDataFrame([("od_home_visits",)], "m string").select(display_name("m")).first()[0]
    assert names == "Od Home Visits"


def test_no_python_udfs_in_column_builders(spark):
    df = spark.createDataFrame([("1,000", "2024-01-01")], "c string, d string")
    plan = plan_text(df.select(parse_count("c"), parse_iso_date("d"), ieee_ratio(F.lit(1), F.lit(2))))
    assert "EvalPython" not in plan
