"""Edge cases of the cleaning rules and shares, on rows built here."""

import datetime

from safeplay.plans import cleaning, regions, tables
from safeplay.schemas import FACILITY_TABLE, FEEDS

T = datetime.datetime(2026, 12, 1, 8, 50)


def facilities(spark, rows):
    return spark.createDataFrame([(f, c1, c2, "x", "민간", "실외", "A1", "의무", "x", 1, i, T)
                                  for i, (f, c1, c2) in enumerate(rows)], FEEDS["facility_items"])


def test_code_lost_with_its_unlocated_winner(spark):
    # Serials 1 and 2 share code 10-1; 1 wins the code but has no location, so neither survives.
    raw = facilities(spark, [("2", "10", "1"), ("1", "010", "1"), ("3", "20", "1")])
    locations = spark.createDataFrame([(0, 2, "서울 중구", 37.5, 127.0), (1, 3, "서울 중구", 37.5, None)],
                                      FEEDS["location_rows"])
    got = sorted((r.facility_id, r.facility_code, r.lng) for r in cleaning.clean_facilities(raw, locations).collect())
    assert got == [(3, "20-1", None)]


def test_empty_request_number_is_kept_as_null(spark):
    rows = [("", "1", "2022-01-10"), (None, "1", "2022-01-11"), ("q3", "1", ""), ("q4", "x", "2022-02-30"),
            ("q5", "x", "2022.01.12")]
    raw = spark.createDataFrame([(r, f, None, None, None, "Y", None, None, d, None, 1, i, T)
                                 for i, (r, f, d) in enumerate(rows)], FEEDS["inspection_items"])
    got = sorted((r.request_no or "", r.facility_id, str(r.verdict_date)) for r in cleaning.clean_inspections(raw).collect())
    assert got == [("", 1, "2022-01-10"), ("q5", None, "2022-01-12")]
    reasons = [r.reason for r in cleaning.classify_inspections(raw).collect() if r.reason]
    assert reasons == ["bad_date"]


def test_manager_types_empty_dropped_dates_kept(spark):
    items = spark.createDataFrame(
        [(1, 1, 0, T, "7", "70", "", None, None), (1, 1, 1, T, "8", "80", "개인", "2020-01-01", None),
         (1, 1, 2, T, "x", "80", "단체", None, None)],
        "pull_id long, page_no int, item_pos int, fetched_at timestamp_ntz, manager_id string, "
        "facility_id string, manager_type string, started_on string, ended_on string")
    clean = cleaning.clean_managers(items)
    assert sorted((r.manager_id, r.manager_type, r.ended_on) for r in clean.collect()) == [
        (7, None, None), (8, "개인", None)]
    assert [tuple(r) for r in tables.manager_table(clean).collect()] == [(8, 80, "개인")]


def test_shares_ignore_other_ownership(spark):
    rows = [(i, f"1-{i}", "x", o, "실외", "A1", "의무", "B1", "서울 중구", 37.5, 127.0, None, None, "S1")
            for i, o in enumerate(["민간", "공공", "기타"])]
    got = regions.ownership_shares(spark.createDataFrame(rows, FACILITY_TABLE)).where("region = '서울'").first()
    assert (got.private_pct, got.public_pct) == (50, 50)
