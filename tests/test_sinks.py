"""CSV folders round-trip exactly; reading the feed from CSV binds columns by name."""

import datetime as dt
import gzip

import pytest
from pyspark.errors import AnalysisException

from marketpulse.plans.jobs import ingest_feed_csv
from marketpulse.schemas import MARKET_DAILY
from marketpulse.session import temporary_results
from marketpulse.sources.sinks import read_csv_folder, stored, write_csv_folder
from marketpulse.sources.tables import read_feed_csv


def test_csv_round_trip(spark, tmp_path):
    rows = [
        (dt.date(2024, 1, 1), 'has "quotes", and commas', "10000", 1, None, 3, 4, 5, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
        (dt.date(2024, 1, 2), None, "", 9223372036854775807, 0, None, 0, 0, dt.datetime(2024, 1, 3)),
        (dt.date(2024, 1, 3), "<$200K", "line\nbreak", 1, 2, 3, 4, 5, dt.datetime(2024, 1, 4)),
    ]
    df = spark.createDataFrame(rows, MARKET_DAILY)
    path = str(tmp_path / "rows")
    write_csv_folder(df.coalesce(1), path)
    back = read_csv_folder(spark, path, MARKET_DAILY)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    text = "".join(p.read_text() for p in (tmp_path / "rows").glob("part-*.csv"))
    assert '"has ""quotes"", and commas"' in text
    assert text.splitlines()[0] == ",".join(MARKET_DAILY.fieldNames())


def test_csv_doubles_keep_infinity_and_precision(spark, tmp_path):
    df = spark.createDataFrame([("a", float("inf")), ("b", 0.1 + 0.2), ("c", None)], "date string, v double")
    path = str(tmp_path / "doubles")
    write_csv_folder(df, path)
    back = dict(map(tuple, read_csv_folder(spark, path, df.schema).collect()))
    assert back == {"a": float("inf"), "b": 0.1 + 0.2, "c": None}


def test_feed_csv_binds_by_header_name(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text(
        "zip_code,date,price_band,od_home_visits,od_contracts,od_listings,mls_contracts,mls_listings\n"
        '10000,2024-01-01,<$200K,5,4,3,2,"1,204"\n'
    )
    row = read_feed_csv(spark, str(path)).first()
    assert (row["date"], row["zip_code"], row["mls_listings"], row["od_home_visits"]) == ("2024-01-01", "10000", "1,204", "5")
    assert row["received_at"] is None


HEADER = "date,price_band,zip_code,mls_listings,mls_contracts,od_listings,od_contracts,od_home_visits,received_at\n"


def test_every_feed_file_is_bound_by_its_own_header(spark, tmp_path):
    folder = tmp_path / "feed files"
    folder.mkdir()
    (folder / "a.csv").write_text(HEADER + '2024-01-01,<$200K,10000,"1,100",5,3,2,1,2024-01-02 00:00:00.000001\n')
    (folder / "b.csv").write_text(
        "note,od_home_visits,note,mls_contracts,mls_listings,od_listings,od_contracts,received_at,zip_code,price_band,date\n"
        'x,1,"y\nz",5,"1,100",3,2,2024-01-02 00:00:00.000001,10000,"",2024-01-01\n'
    )
    (folder / "c.csv.gz").write_bytes(gzip.compress((HEADER + "2024-01-01,,10000,1100,5,3,2,1,\n").encode()))
    (folder / "d.csv").write_text("")
    (folder / "_ignored.csv").write_text("nothing\n")
    rows = read_feed_csv(spark, str(folder)).collect()
    counts = [(r["mls_listings"].replace(",", ""), *r[4:8]) for r in rows]
    assert counts == [("1100", "5", "3", "2", "1")] * 3
    assert {r["price_band"] for r in rows} == {"<$200K", "", None}
    clean = ingest_feed_csv(spark, str(folder))
    assert clean.count() == 3 and clean.schema == MARKET_DAILY


@pytest.mark.parametrize("header", [HEADER.replace("mls_contracts", "contracts"), HEADER.replace("zip_code", "date")])
def test_a_feed_file_without_a_needed_column_fails(spark, tmp_path, header):
    (tmp_path / "a.csv").write_text(HEADER)
    (tmp_path / "b.csv").write_text(header)
    with pytest.raises(ValueError, match="b.csv"):
        read_feed_csv(spark, str(tmp_path))


def test_a_folder_of_empty_feed_files_has_no_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    assert read_feed_csv(spark, str(tmp_path)).count() == 0


def test_intermediate_results_go_at_the_end_of_their_block(spark, tmp_path):
    with temporary_results(spark):
        stored(spark.range(3), "kept_for_the_block").write.parquet(str(tmp_path / "result"))
        outer = stored(spark.range(2), "outer")
        with temporary_results(spark):
            gone = [stored(spark.range(1), "inner").inputFiles()[0]]
        assert outer.count() == 2
        gone += outer.inputFiles()
    after = stored(spark.range(4), "after")
    assert after.count() == 4
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
    for path in gone:
        with pytest.raises(AnalysisException):
            spark.read.parquet(path)
