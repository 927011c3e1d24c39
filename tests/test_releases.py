"""The standing place of published tables over made-up scan pages."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from safeplay.context import Register
from safeplay.plans import refresh
from safeplay.plans.release import TABLE_FEEDS, publish_scans
from safeplay.plans.scans import scanned_fields
from safeplay.schemas import FEEDS
from safeplay.sinks.releases import Releases


def page(feed, pull, day, items, total=None):
    body = "".join(f"<item>{i}</item>" for i in items)
    return (feed, pull, 1, datetime(2026, 12, day), 200,
            f"<response><body><items>{body}</items><numOfRows>20</numOfRows><pageNo>1</pageNo>"
            f"<totalCount>{len(items) if total is None else total}</totalCount></body></response>")


def code(code, name):
    return f"<code>{code}</code><codeNm>{name}</codeNm>"


def accident(serial, text, cause="R01", facility="<ciCode1>7</ciCode1><ciCode2>1</ciCode2>"):
    return (f"<cahSeq>{serial}</cahSeq><cahDate>2026-11-0{serial}</cahDate><cahContent>{text}</cahContent>"
            f"<code22>{cause}</code22>{facility}")


def test_three_days_with_an_incomplete_scan(spark, tmp_path):
    scans = [
        [page("causes", 1, 1, [code("R01", "fall"), code("R02", "crash")]), page("accidents", 2, 1, [accident(1, "slid")], total=2)],
        [page("causes", 11, 2, [code("R01", "fall")], total=5), page("accidents", 12, 2, [accident(1, "slid"), accident(2, "fell")])],
        # The description is too long for the table, so the row is withheld.
        [page("causes", 21, 3, [code("R01", "Fall")]), page("accidents", 22, 3, [accident(1, "slid"), accident(3, "x" * 1001)])],
    ]
    locations = spark.createDataFrame([], FEEDS["location_rows"])
    pages = lambda *days: spark.createDataFrame([p for d in days for p in scans[d]], FEEDS["scan_pages"])
    place = Releases(spark, str(tmp_path / "place"))
    assert place.versions() == {} and place.last_run() is None and place.outdated(1) == []

    first = publish_scans(pages(0), locations, place)
    held = place.read("accident_causes")
    assert {r.table_name for r in first.where("status = 'missing'").collect()} == set(TABLE_FEEDS) - {"accident_causes"}
    with pytest.raises(KeyError):
        place.read("accident_table")

    publish_scans(pages(1), locations, place)
    assert sorted(r.cause_code for r in place.read("accident_causes").collect()) == ["R01", "R02"]
    assert place.read("accident_table").count() == 2

    publish_scans(pages(2), locations, place)
    assert [tuple(r) for r in place.read("accident_causes").collect()] == [("R01", "Fall")]
    assert sorted(r.cause_name for r in held.collect()) == ["crash", "fall"]
    version = place.versions()["accident_table"]
    assert (version.row_count, version.withheld_rows, version.published_on) == (1, 1, date(2026, 12, 3))
    assert place.rows(version, withheld=True).first().broken_rule == "max_length:description"

    # Repeating the last day changes nothing; the same day with other pages is published anew.
    before = place.versions()
    again = publish_scans(pages(2), locations, place)
    assert place.versions() == before
    assert {(r.table_name, r.row_count) for r in again.where("status = 'published'").collect()} == {
        ("accident_table", 1), ("accident_causes", 1)}
    changed = pages(2).withColumn("body", F.replace("body", F.lit("Fall"), F.lit("fall!")))
    publish_scans(changed, locations, place)
    assert place.read("accident_causes").first().cause_name == "fall!"
    assert set(place.outdated(1)) >= {v.folder for v in before.values()}

    report = publish_scans(pages(0, 1, 2), locations, Releases(spark, str(tmp_path / "other"))).collect()
    assert [(r.run_date.day, r.status, r.version_date and r.version_date.day, r.row_count)
            for r in report if r.table_name in ("accident_table", "accident_causes")] == [
        (1, "missing", None, None), (1, "published", 1, 2), (2, "published", 2, 2), (2, "kept", 1, 2),
        (3, "published", 3, 1), (3, "published", 3, 1)]


def test_an_unfinished_run_leaves_the_standing_tables(spark, tmp_path):
    place = Releases(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, None)], "a int, broken_rule string")
    place.publish({"t": place.write("t", rows)}, date(2026, 1, 1))
    place.write("t", rows.withColumn("a", F.lit(2)))  # stopped before it is published
    assert place.read("t").first().a == 1
    place.publish({"t": place.write("t", rows.where("false"))}, date(2026, 1, 2))
    assert place.read("t").count() == 0 and place.read("t").columns == ["a"]


def test_stages_belong_to_their_feeds(spark, tmp_path):
    built = []
    run = lambda df: refresh._stage(spark, str(tmp_path), "s", refresh.fingerprint(df), built.append)
    one = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "a int, b string")
    run(one)
    run(one.repartition(3).orderBy("b"))
    assert len(built) == 1
    run(one.distinct())
    run(one.withColumn("b", F.coalesce("b", F.lit(""))))
    run(one)
    assert len(built) == 4


def test_a_refresh_with_other_feeds_is_not_stale(spark, sf0001, tmp_path):
    register, root = Register(spark, sf0001), str(tmp_path)
    rows = lambda: {r.table_name: r.row_count for r in refresh.daily_refresh(register, root, single_file_tables=()).collect()}
    before = rows()
    register = Register(spark, sf0001)
    register.feed = lambda name, feed=register.feed: feed(name).where("cause_code is null") if name == "accident_items" else feed(name)
    after = rows()
    assert after.pop("accident_table") < before.pop("accident_table") and after == before


def test_tags_that_no_feed_is_known_to_have(spark):
    pages = spark.createDataFrame([page("causes", 1, 1, ["<code>1</code><new.tag-2>x</new.tag-2>"])], FEEDS["scan_pages"])
    assert {(r.field, r.value) for r in scanned_fields(pages).collect()} == {("code", "1"), ("new.tag-2", "x")}
