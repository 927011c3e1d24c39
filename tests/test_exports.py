"""Ordered exports and the location lookup; all rows are made up."""

import datetime as dt
from collections import Counter

import pytest

from safeplay import jobs
from safeplay.plans.exports import (
    INSPECTION_COLUMNS,
    export_inspections,
    exported_inspections,
    located,
    location_lookup,
    refresh_location_lookup,
)
from safeplay.schemas import FEEDS
from safeplay.sinks.releases import Releases

VERDICTS = "request_no string, facility_id long, test_type string, installed_on string, valid_until string, " \
           "passed string, tested_on string, agency_code string, verdict_date date, review_flag string"


def verdict(text, day):
    return (text, 1, None, "2020-1", None, "Y", " x ", "ETC", dt.date(2026, 1, day), None)


@pytest.fixture
def several_files(spark):
    """Small exports would otherwise be written as one file."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_inspections_come_back_in_order(spark, tmp_path, several_files):
    texts = ['say "hi", twice', "two\nlines", "  spaced  ", "재검사", None, "a\\b", "#x", "same", "same"]
    rows = [verdict(t, 1 + n % 4) for n, t in enumerate(texts)] + [verdict(str(n), 9) for n in range(300)]
    df, place = spark.createDataFrame(rows, VERDICTS).repartition(5), Releases(spark, str(tmp_path))
    export_inspections(df, place)
    earlier = exported_inspections(place)
    got = sorted(map(tuple, earlier.collect()))
    assert [r[0] for r in got] == list(range(1, len(rows) + 1))
    dates = [r[9] for r in got]
    assert dates == sorted(dates, reverse=True) and Counter(r[1:] for r in got) == Counter(rows)
    files = {r.f for r in spark.read.text(place.versions()["inspections_csv"].folder).selectExpr("_metadata.file_name f").distinct().collect()}
    assert len(files) > 1
    copy = spark.read.json(place.versions()["inspections_json"].folder)
    assert copy.count() == len(rows) and sorted(copy.columns) == sorted(INSPECTION_COLUMNS)

    export_inspections(df.where("verdict_date < '2026-01-05'"), place)
    assert exported_inspections(place).count() == len(texts)
    assert earlier.count() == len(rows)


def test_the_export_holds_all_clean_inspections(spark, odd):
    got = jobs.inspection_export(spark, odd).drop("line_no")
    assert Counter(map(tuple, got.collect())) == Counter(
        map(tuple, jobs.clean_inspections(spark, odd).select(*INSPECTION_COLUMNS).collect()))


def test_locations_are_completed_and_renamed(spark, tmp_path, several_files):
    hits = spark.createDataFrame([
        ("old", 1, 1.5, 127.02763366699219), ("old", 2, 9.0, 9.0), ('new, "x"\n', 0, 1.5, 127.02763366699219),
        (" 서울 ", 1, 0.1, -0.2), ("", 1, 3.0, 3.0)], FEEDS["geo_hits"])
    rows = spark.createDataFrame([
        (1, 7, "old", None, 2.0), (2, 5, "whatever", 0.1, -0.2), (3, 5, None, 0.1, -0.2), (4, 4, "unknown", None, None),
        (5, 3, "unknown", 8.0, 8.0), (6, 2, None, None, None), (7, 1, "x", 3.0, 3.0)], FEEDS["location_rows"])
    expected = [(1, None, 3.0, 3.0), (5, " 서울 ", 0.1, -0.2), (5, " 서울 ", 0.1, -0.2), (7, 'new, "x"\n', 1.5, 127.02763366699219)]
    place = Releases(spark, str(tmp_path))
    refresh_location_lookup(rows, hits, place)
    opened = location_lookup(place)
    assert sorted(map(tuple, opened.collect()), key=str) == sorted(expected, key=str)
    first = spark.read.text(place.versions()["locations"].folder).first().value
    assert first == ",ciSeq,addr,lat,lng"
    refresh_location_lookup(rows.where("facility_id = 7"), hits, place)
    assert location_lookup(place).count() == 1 and opened.count() == 4
    assert located(rows.where("false"), hits).count() == 0
