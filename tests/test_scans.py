"""Full scans and accident status against rows worked out by hand."""

from datetime import date, datetime

from safeplay.plans.inspections import accident_inspection_status
from safeplay.plans.scans import facility_scan_changes, scanned_fields
from safeplay.schemas import FEEDS


def _page(pull, day, items, total, feed="facilities"):
    """A made-up page with all items of a scan."""
    body = "".join(f"<item>{i}</item>" for i in items)
    return (feed, pull, 1, datetime(2026, 12, day), 200,
            f"<response><body><items>{body}</items><numOfRows>10</numOfRows><pageNo>1</pageNo>"
            f"<totalCount>{total}</totalCount></body></response>\n")


def test_only_complete_scans_give_fields(spark):
    pages = spark.createDataFrame([
        _page(1, 1, ["<ciSeq>1</ciSeq><ciName> a&amp;b </ciName><name4></name4>", "<ciSeq>2</ciSeq><ciSeq>3</ciSeq>"], 2),
        _page(2, 2, ["<ciSeq>1</ciSeq>"], 2),
    ], FEEDS["feed_pages"])
    assert sorted(tuple(r) for r in scanned_fields(pages).collect()) == [
        ("facilities", 1, 1, 0, "ciName", " a&b "), ("facilities", 1, 1, 0, "ciSeq", "1"),
        ("facilities", 1, 1, 0, "name4", ""), ("facilities", 1, 1, 1, "ciSeq", "2")]


def test_scan_changes_pass_over_incomplete_days(spark):
    item = "<ciSeq>{}</ciSeq><ciName>{}</ciName>".format
    pages = spark.createDataFrame([
        _page(1, 1, [item(1, "a"), item(2, "b"), item(3, "c")], 3),
        _page(2, 2, [item(1, "a")], 3),
        _page(3, 3, [item("01", "a"), item(2, "B") + "<name4></name4>", item(4, "d"), item("x", "e")], 4),
    ], FEEDS["feed_pages"])
    day = date(2026, 12, 3)
    assert sorted(map(tuple, facility_scan_changes(pages).collect()), key=lambda r: r[1]) == [
        (day, 2, "changed", "name,ownership"), (day, 3, "removed", None), (day, 4, "added", None)]


def test_accident_status_takes_the_last_earlier_verdict(spark):
    accidents = spark.createDataFrame(
        [(1, "2026-05-01", "1-1"), (2, "2026-05-02", "1-1"), (3, "2026-07-01", "1-1"), (4, "2026-09-01", "1-1"),
         (5, "2026-02-30", "1-1"), (6, "2026-05-01", "9-9"), (7, None, "1-1")],
        "accident_id long, accident_date string, facility_code string")
    facilities = spark.createDataFrame([(10, "1-1")], "facility_id long, facility_code string")
    at = datetime(2026, 12, 1)
    verdicts = spark.createDataFrame(
        [(10, "a", date(2026, 5, 1), "Y", "2026-06-30", at, 1, 0), (10, "b", date(2026, 8, 1), "Y", "2027-01-01", at, 1, 1),
         (10, "c", date(2026, 8, 1), None, "2027-01-01", at, 1, 2)],
        "facility_id long, request_no string, verdict_date date, passed string, valid_until string,"
        "fetched_at timestamp_ntz, page_no int, item_pos int")
    rows = accident_inspection_status(accidents, facilities, verdicts).orderBy("accident_id").collect()
    assert [(r.accident_id, r.status, r.days_since_verdict) for r in rows] == [
        (1, "uninspected", None), (2, "valid", 1), (3, "lapsed", 61), (4, "failed", 31)]
