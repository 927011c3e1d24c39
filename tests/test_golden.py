"""A small hand-built register, run end to end through the jobs.

The feed rows are invented for the test; each exercises one rule (repeated
serials, codes with zeros, long region names, missing locations, unusable
verdicts, surfacing names, accidents without codes, manager types).
"""

import datetime

import pytest

from safeplay import jobs
from safeplay.schemas import FEEDS

T0 = datetime.datetime(2026, 12, 1, 8, 50)

# facility_id, code1, code2, ownership, setting, mandate, place_code
FACILITIES = [
    ("11", "10", "2", "민간", "실외", "의무", "A1"),
    ("2", "10", "2", "공공", "실외", "의무", "A1"),
    ("1", "10", "1", "민간", "실외", "의무", "A1"),
    ("1", "10", "9", "공공", "실내", "비의무", "A2"),
    ("3", "010", "03", "민간", "실내", "비의무", "A2"),
    ("4", "20", "1", "민간", "실외", "의무", "A3"),
    ("5", "20", "2", "공공", "실외", "의무", "A4"),
    ("6", "30", "1", "공공", "실내", "비의무", "A5"),
    ("7", "30", "2", "민간", "실외", "의무", "A6"),
    ("8", "40", "1", "민간", "실외", "의무", "A1"),
    ("9", "40", "2", "민간", "실외", "의무", "A1"),
    ("10", "40", "3", "민간", "실외", "의무", "A1"),
    ("12", "40", "4", "민간", "실외", "의무", "A1"),
]
LOCATIONS = [
    (1, "서울 중구", 37.56, 126.99), (2, "서울특별시 종로구", 37.57, 126.98), (3, "서울 마포구", 37.55, 126.91),
    (4, "충청남도 천안시", 36.81, 127.11), (5, "충남 아산시", 36.79, 127.01), (6, "경상북도 포항시", 36.02, 129.34),
    (7, "경북 경주시", 35.86, None), (9, "부산 중구", 35.11, 129.03), (10, "부산 서구", 35.12, 129.02),
    (11, "부산 동구", 35.13, 129.05), (12, "부산 남구", None, 129.08),
]
INSPECTIONS = [
    ("q01", "1", "2021-01-05", "N"), ("q02", "1", "2022-03-01", "Y"), ("q03", "2", "2022-02-01", "N"),
    ("q04", "2", "2022-02-01", "Y"), ("q05", "3", "20220110", "N"), ("q06", "4", "2022-01-10", "N"),
    ("q07", "5", "2022-01-10", "N"), ("q08", "6", "2022-01-10", "N"), ("q09", "7", "2022-01-10", None),
    (None, "9", "2022-01-10", "N"), ("q11", "9", None, "N"), ("q12", "10", "2022-01-10", "N"),
]
EQUIPMENT = [
    ("101", "1", "D2", "충격흡수재(고무바닥재)"), ("102", "1", "D1", "충격흡수재(모래)"),
    ("103", "2", "D2", "충격흡수재(고무바닥재)"), ("104", "3", "D2", "충격흡수재(고무바닥재)"),
    ("105", "4", "D3", "충격흡수재(포설도포바닥재)"), ("106", "5", "D4", "충격흡수재(나무)"),
    ("107", "6", "D1", "충격흡수재(모래)"), ("108", "7", "D2", "충격흡수재(고무바닥재)"),
    ("109", "9", "D1", "충격흡수재(모래)"), ("110", "10", "D9", "놀이대(모래)"),
]
ACCIDENTS = [
    ("1", "10", "1", "R01", "fell\t\noff"), ("2", "010", "03", "R02", 'hit "bar", cut'),
    ("3", None, None, "R01", "no facility"), ("4", "10", "2", "X01", "other cause"),
    ("5", "10", "2", "r01", "lower case"), ("6", "10", None, "R01", "rejected"),
    ("7", "99", "9", "R01", "unknown facility"),
]
# manager_id, facility_id, type
MANAGERS = [("1", "2", "단체"), ("1", "1", "개인"), ("2", "3", None), ("2", "4", "단체"), ("3", "5", None)]


def manager_page():
    items = []
    for m, f, t in MANAGERS:
        tag = "" if t is None else f"<name17>{t}</name17>"
        items.append(f"<item><csSeq>{m}</csSeq><ciSeq>{f}</ciSeq>{tag}</item>")
    return ("<response><header><resultCode>00</resultCode></header><body><items>" + "".join(items)
            + "</items><numOfRows>10</numOfRows><pageNo>1</pageNo><totalCount>5</totalCount></body></response>")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))

    def write(name, rows):
        spark.createDataFrame(rows, FEEDS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")

    write("facility_items", [(f, c1, c2, "x", o, s, p, m, "x", 1, i, T0)
                             for i, (f, c1, c2, o, s, m, p) in enumerate(FACILITIES)])
    write("location_rows", [(i, f, a, lat, lng) for i, (f, a, lat, lng) in enumerate(LOCATIONS)])
    write("inspection_items", [(r, f, None, None, None, None, None, None, d, flag, 1, i, T0)
                               for i, (r, f, d, flag) in enumerate(INSPECTIONS)])
    write("equipment_items", [(e, f, None, None, None, c, n, None, 1, i, T0)
                              for i, (e, f, c, n) in enumerate(EQUIPMENT)])
    write("accident_items", [(a, "2022-01-01", d, "x", c, c1, c2, 1, i, T0)
                             for i, (a, c1, c2, c, d) in enumerate(ACCIDENTS)])
    write("feed_pages", [("managers", 1, 1, T0, 200, manager_page())])
    codes = ([("CID001", f"A{k}", f"place{k}") for k in range(1, 7)]
             + [("CID022", c, f"cause{k}") for k, c in enumerate(["R01", "R02", "X01"], 1)]
             + [("CID002", "x", "open")])
    write("code_items", [(g, c, n, i) for i, (g, c, n) in enumerate(codes)])
    write("geo_hits", [])
    return root


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_facilities_keep_the_expected_serials(spark, folder):
    got = rows(jobs.clean_facilities(spark, folder), "facility_id")
    assert [g[0] for g in got] == [1, 2, 3, 4, 5, 6, 7, 9, 10]


def test_facility_table(spark, folder):
    got = rows(jobs.facility_table(spark, folder), "facility_id", "facility_code", "verdict_date",
               "review_flag", "surface_code")
    d = datetime.date
    assert got == [
        (1, "10-1", d(2022, 3, 1), "Y", "D1"), (2, "10-2", d(2022, 2, 1), "Y", "D2"),
        (3, "10-3", d(2022, 1, 10), "N", "D2"), (4, "20-1", d(2022, 1, 10), "N", "D3"),
        (5, "20-2", d(2022, 1, 10), "N", "D4"), (6, "30-1", d(2022, 1, 10), "N", "D1"),
        (7, "30-2", d(2022, 1, 10), None, "D2")]


def test_facility_table_literal(spark, folder):
    got = {r["facility_id"]: r for r in jobs.facility_table_literal(spark, folder).collect()}
    assert got[3]["facility_code"] == "010-03"
    assert got[1]["review_flag"] == "N" and got[2]["review_flag"] == "N"
    assert got[1]["lat"] == float(__import__("numpy").float32(37.56))


def test_latest_inspection_literal_pairs_every_flag(spark, folder):
    got = rows(jobs.latest_inspection_literal(spark, folder).where("facility_id in (1, 2)"),
               "facility_id", "review_flag")
    assert got == [(1, "N"), (1, "Y"), (2, "N"), (2, "Y")]


def test_surface_types(spark, folder):
    got = rows(jobs.surface_types(spark, folder), "surface_code", "surface_name")
    assert got == [("D1", "모래"), ("D2", "고무바닥재"), ("D3", "포설도포바닥재"), ("D4", "기타바닥재")]


def test_accident_table(spark, folder):
    got = rows(jobs.accident_table(spark, folder), "accident_id", "facility_code", "description")
    assert got == [(1, "10-1", "fell off"), (2, "10-3", 'hit "bar", cut'), (7, "99-9", "unknown facility")]


def test_accident_rejects(spark, folder):
    got = rows(jobs.feed_rejects(spark, folder).where("feed = 'accidents'"), "item_pos", "reason")
    assert got == [(5, "bad_id")]


def test_manager_table(spark, folder):
    got = rows(jobs.manager_table(spark, folder), "manager_id", "facility_id", "manager_type")
    assert got == [(1, 1, "개인"), (2, 4, "단체")]


def test_feed_completeness(spark, folder):
    r = jobs.feed_completeness(spark, folder).first()
    assert (r.total_count, r.page_size, r.expected_pages, r.received_pages, r.missing_pages,
            r.item_count, r.complete) == (5, 10, 1, 1, 0, 5, True)


def profile_of(df):
    out = {}
    for r in df.collect():
        places = [(r[f"place_{k}_name"], r[f"place_{k}_count"]) for k in range(1, 6) if r[f"place_{k}_count"]]
        surfaces = [(r[f"surface_{k}_name"], r[f"surface_{k}_count"]) for k in range(1, 5)
                    if r[f"surface_{k}_count"]]
        out[r.region] = (r.private_pct, r.public_pct, r.mandatory_count, r.non_mandatory_count,
                         r.outdoor_count, r.indoor_count, places, surfaces)
    return out


def test_region_profile(spark, folder):
    got = profile_of(jobs.region_profile(spark, folder))
    assert len(got) == 17
    assert got["서울"] == (67, 33, 2, 1, 2, 1, [("place1", 2), ("place2", 1)], [("고무바닥재", 2), ("모래", 1)])
    assert got["충남"] == (50, 50, 2, 0, 2, 0, [("place3", 1), ("place4", 1)],
                         [("포설도포바닥재", 1), ("기타바닥재", 1)])
    assert got["경북"] == (50, 50, 1, 1, 1, 1, [("place5", 1), ("place6", 1)], [("모래", 1), ("고무바닥재", 1)])
    assert got["부산"] == (None, None, 0, 0, 0, 0, [], [])


def test_region_profile_literal(spark, folder):
    got = profile_of(jobs.region_profile_literal(spark, folder))
    places = [("place1", 2), ("place2", 1), ("place3", 1), ("place4", 1), ("place5", 1)]
    surfaces = [("모래", 2), ("고무바닥재", 3), ("포설도포바닥재", 1), ("기타바닥재", 1)]
    assert got["서울"] == (67, 33, 2, 1, 2, 1, places, surfaces)
    assert got["충남"] == (0, 100, 1, 0, 1, 0, places, surfaces)
    assert got["경북"] == (50, 50, 1, 1, 1, 1, places, surfaces)
    assert got["부산"][6] == places


def test_profile_json_is_one_compact_object(spark, folder):
    import json
    doc = {r.region: r.profile for r in jobs.profile_json(spark, folder).collect()}
    seoul = json.loads(doc["서울"])
    assert list(seoul)[:3] == ["private_pct", "public_pct", "mandatory_count"]
    assert seoul["place_1_name"] == "place1" and seoul["place_3_name"] is None
    assert "place3" not in doc["서울"] and " " not in doc["서울"] and "\\u" not in doc["서울"]
