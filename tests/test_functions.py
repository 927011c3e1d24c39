"""Edge cases of the column expressions, on rows built here."""

import datetime

from pyspark.sql import functions as F

from safeplay.functions import (
    collapse_whitespace,
    integer_code,
    literal_code,
    normalized_code,
    parse_date,
    percent,
    region_of,
    to_float32,
    to_id,
)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_percent_divides_first_and_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 8), (7, 8), (23, 40), (0, 0), (1, 2), (5, 200)], "p long, t long")
    got = [r[0] for r in df.select(percent(F.col("p"), F.col("t"))).collect()]
    assert got == [12, 88, 57, None, 50, 2]


def test_collapse_whitespace_keeps_ends(spark):
    text = "  a 　b\n"
    got = one_col(spark, [text, "x\t\r\n y", "none", None]).select(collapse_whitespace(F.col("v"))).collect()
    assert [r[0] for r in got] == [" a b ", "x y", "none", None]


def test_to_id_accepts_digits_only(spark):
    got = one_col(spark, ["007", "x", "7.6", "", None, " 7", "12345678901"]).select(to_id(F.col("v"))).collect()
    assert [r[0] for r in got] == [7, None, None, None, None, None, 12345678901]


def test_float32_round_trip(spark):
    got = spark.createDataFrame([(127.0276368,)], "v double").select(to_float32(F.col("v"))).first()[0]
    assert got == 127.02763366699219


def test_parse_date_layouts_and_impossible_dates(spark):
    values = ["20220301", "2022-03-01", "2022.03.01", "2022-02-30", "2022-3-1", "", None, " 2022-03-01"]
    got = [r[0] for r in one_col(spark, values).select(parse_date(F.col("v"))).collect()]
    d = datetime.date(2022, 3, 1)
    assert got == [d, d, d, None, None, None, None, None]


def test_facility_code_forms(spark):
    df = spark.createDataFrame([("010", "03"), ("000", "7"), ("A01", "002"), ("0000000012", "x")], "a string, b string")
    rows = df.select(literal_code(F.col("a"), F.col("b")), normalized_code(F.col("a"), F.col("b")),
                     integer_code(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in rows] == [
        ("010-03", "10-3", "10-3"), ("000-7", "0-7", "0-7"), ("A01-002", "A01-2", None), ("0000000012-x", "12-x", None)]


def test_region_prefixes(spark):
    values = ["경기 광주시", " 서울 중구", None, "충청남도 천안시", "충남 아산시", "경상북도 포항시", "서울특별시 종로구", "광주 북구"]
    df = one_col(spark, values)
    got = [tuple(r) for r in df.select(region_of(F.col("v")), region_of(F.col("v"), literal=True)).collect()]
    assert got == [("경기", "경기"), (None, None), (None, None), ("충남", None), ("충남", "충남"),
                   ("경북", "경북"), ("서울", "서울"), ("광주", "광주")]
