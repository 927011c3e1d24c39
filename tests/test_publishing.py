"""Daily refresh, restart and exports."""

import datetime
import json
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from safeplay import jobs
from safeplay.context import Register
from safeplay.plans import refresh
from safeplay.schemas import FACILITY_TABLE
from safeplay.sinks import files
from tests.compare import rows_of_spark


def test_refresh_report_is_stable_and_resumable(spark, sf0001, tmp_path):
    r = Register(spark, sf0001)
    first = rows_of_spark(refresh.daily_refresh(r, str(tmp_path / "a")))
    root = str(tmp_path / "b")
    with pytest.raises(refresh.StoppedForTest):
        refresh.daily_refresh(r, root, stop_before="checked")
    resumed = rows_of_spark(refresh.daily_refresh(r, root))
    assert first == resumed
    report = {row[0]: row for row in first}
    assert set(report) == set(refresh.TABLE_KEYS)
    for name, (_, built, withheld, published, status) in report.items():
        if status == "published":
            assert published == built - withheld
            assert spark.read.parquet(f"{root}/published/parquet/{name}").count() == published
        else:
            assert name == "manager_table" and published == 0
    # Every withheld row is in the quarantine with the rule it broke.
    withheld = spark.read.parquet(f"{root}/published/withheld/facility_table")
    assert withheld.count() == report["facility_table"][2]
    assert withheld.where(F.col("broken_rule").isNull()).count() == 0


def test_refresh_withholds_manager_table_when_a_pull_is_incomplete(spark, sf001, tmp_path):
    completeness = jobs.feed_completeness(spark, sf001)
    incomplete = completeness.where(~F.col("complete")).count() > 0
    report = {r.table_name: r for r in refresh.daily_refresh(Register(spark, sf001), str(tmp_path)).collect()}
    assert (report["manager_table"].status == "incomplete") == incomplete


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Text values made up for the test: quotes, commas, line breaks, outer spaces and Hangul.
    rows = [
        (1, "10-1", ' "quoted", name ', "민간", "실외", "A001", "의무", "B001", "서울\n중구", 37.5, None,
         datetime.date(2022, 1, 1), None, "S001"),
        (2, "10-2", "tab\there", None, None, None, None, None, "  lead and trail  ", None, 127.02763366699219,
         None, "Y", None),
        (3, "10-3", "back\\slash, \"x\"\r\n", "공공", "실내", "A002", "비의무", "B002", "", 0.1, -0.0,
         datetime.date(2024, 2, 29), "N", "S002"),
    ]
    df = spark.createDataFrame(rows, FACILITY_TABLE)
    root = str(tmp_path / uuid.uuid4().hex)
    files.write_csv(df, f"{root}/multi")
    files.write_csv(df, f"{root}/single", single_file=True, sort_by="facility_id")
    files.write_csv(df, f"{root}/single", single_file=True, sort_by="facility_id")  # overwrite in full
    back = files.read_csv(spark, f"{root}/single", FACILITY_TABLE)
    # An empty string cannot be told from null in CSV; published tables never hold one.
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(tuple(r) for r in back.collect()) == sorted(want)
    assert sorted(tuple(r) for r in files.read_csv(spark, f"{root}/multi", FACILITY_TABLE).collect()) == sorted(want)
    assert spark.read.text(f"{root}/single").inputFiles().__len__() == 1


@pytest.mark.parametrize("piece_bytes", [7, 40, 300])
def test_a_large_csv_file_is_read_in_pieces(spark, tmp_path, piece_bytes):
    # Text values made up for the test; pieces begin inside quotes, between doubled quotes and in blank lines.
    texts = ['one\ntwo', '"', '""\n"', "\n\n\n", '\n"\n', 'a,b\r\n"c"\r', "서울\n\n중구,\n",
             " x ", None, "back\\", "#", '","', "\r", "plain"]
    rows = [(n, texts[n % 14], texts[n * 5 % 13], None if n % 3 else n / 7) for n in range(182)]
    schema = StructType.fromDDL("id long, first string, second string, share double")
    files.write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "single"), single_file=True, sort_by="id")
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece_bytes)
    try:
        assert files.csv_lines(spark, str(tmp_path / "single")).select("piece").distinct().count() > 5
        back = files.read_large_csv(spark, str(tmp_path / "single"), schema)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, back.collect())) == rows


def test_csv_export_job_reads_back_the_facility_table(spark, sf0001):
    assert rows_of_spark(jobs.csv_export_roundtrip(spark, sf0001)) == rows_of_spark(jobs.facility_table(spark, sf0001))


def test_json_lines_are_strings_with_empty_nulls(spark):
    df = spark.createDataFrame([(7, None, 'say "hi"\n', "서울", "R01", "1-2")],
                               "accident_id long, accident_date string, description string, "
                               "action_taken string, cause_code string, facility_code string")
    line = files.json_lines(df, "accident_id").first().line
    assert line == '{"accident_id":"7","accident_date":"","description":"say \\"hi\\"\\n",' \
                   '"action_taken":"서울","cause_code":"R01","facility_code":"1-2"}'
    assert json.loads(line)["description"] == 'say "hi"\n'


def test_json_lines_are_stored_compressed(spark, tmp_path):
    df = spark.createDataFrame([(1, "서울"), (2, None)], "accident_id long, description string")
    files.write_json_lines(df, str(tmp_path / "lines"), "accident_id")
    assert list((tmp_path / "lines").glob("part-*.gz")) and not list((tmp_path / "lines").glob("part-*.txt"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "lines")).collect()) == [
        '{"accident_id":"1","description":"서울"}', '{"accident_id":"2","description":""}']


def test_json_export_job(spark, sf0001):
    got = jobs.json_export(spark, sf0001)
    table = jobs.accident_table(spark, sf0001)
    assert got.count() == table.count()
    sample = got.first()
    doc = json.loads(sample.line)
    assert list(doc) == ["accident_id", "accident_date", "description", "action_taken", "cause_code",
                         "facility_code"]
    assert doc["accident_id"] == str(sample.accident_id) and all(isinstance(v, str) for v in doc.values())


def test_refresh_exports_are_sorted_across_parts(spark, sf0001, tmp_path):
    import csv
    import glob
    root = str(tmp_path / "sorted")
    refresh.daily_refresh(Register(spark, sf0001), root)
    keys = []
    for part in sorted(glob.glob(f"{root}/published/csv/equipment_table/part-*.csv")):
        with open(part, encoding="utf-8", newline="") as f:
            for row in csv.DictReader(f):
                fid = row["facility_id"]
                keys.append((fid != "", int(fid) if fid else 0, int(row["equipment_id"])))
    assert len(keys) == spark.read.parquet(f"{root}/published/parquet/equipment_table").count()
    assert keys == sorted(keys)
    single = glob.glob(f"{root}/published/csv_single/facility_table/part-*.csv")
    assert len(single) == 1 and not glob.glob(f"{root}/published/csv_single/equipment_table")


def test_location_csv_keeps_its_index_as_row_number(spark, tmp_path):
    from safeplay.sources.feeds import read_location_csv
    path = tmp_path / "locations.csv"
    # A small lookup file made up for the test, with pandas' unnamed index column.
    path.write_text(',ciSeq,addr,lat,lng\n0,11,"서울 중구, 1",37.5,126.9\n1,12,,,\n', encoding="utf-8")
    got = [tuple(r) for r in read_location_csv(spark, str(path)).collect()]
    assert got == [(0, 11, "서울 중구, 1", 37.5, 126.9), (1, 12, None, None, None)]


def test_restart_job_reports_like_an_uninterrupted_refresh(spark, sf0001):
    assert rows_of_spark(jobs.refresh_restart(spark, sf0001)) == rows_of_spark(jobs.daily_refresh(spark, sf0001))
