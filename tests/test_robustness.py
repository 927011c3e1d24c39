"""Inputs that arrive late, twice, out of order or in odd forms; all rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from safeplay.functions import is_digits, is_id
from safeplay.operators.components import connected_components
from safeplay.plans import cleaning, history
from safeplay.schemas import FEEDS
from safeplay.sinks.keyed_store import BucketedTable, KeyedStore
from safeplay.sources.feeds import read_feed
from safeplay.sources.xml_pages import parse_pages
from safeplay.streaming import ingest

PAGE = ("<response><body><items><item><csSeq>1</csSeq></item></items><numOfRows>20</numOfRows>"
        "<pageNo>1</pageNo><totalCount>1</totalCount></body></response>")


def test_complete_pages_count_whatever_follows_the_root(spark):
    good = [PAGE, PAGE + "\n", PAGE + "\r\n", PAGE + "<!-- end -->\n", PAGE.replace("</response>", "</response >")]
    bad = [PAGE[:-20], PAGE[:-3], PAGE[:PAGE.index("</body>")], PAGE.replace("</item>", ""), ""]
    rows = [("managers", n, 1, dt.datetime(2026, 1, 1), 200, body) for n, body in enumerate(good + bad)]
    pages = spark.createDataFrame(rows, FEEDS["feed_pages"])
    assert sorted(r.pull_id for r in parse_pages(pages).collect()) == list(range(len(good)))


def test_ids_are_digits_only_and_fit_a_bigint(spark):
    df = spark.createDataFrame([("1",), ("007",), ("1\n",), ("9" * 20,), ("",), (None,)], "facility_id string")
    got = [tuple(r) for r in df.select(is_digits(F.col("facility_id")), is_id(F.col("facility_id"))).collect()]
    assert got == [(True, True), (True, True), (False, False), (True, False), (False, False), (False, False)]
    full = df.select("facility_id", *(F.lit("x").alias(c) for c in FEEDS["facility_items"].names if c != "facility_id"))
    reasons = [r.reason for r in cleaning.classify_facilities(full).collect()]
    assert reasons == [None, None, "bad_id", "bad_id", "bad_id", "bad_id"]


def test_pulls_merged_out_of_order_and_twice(spark, sf0001, tmp_path):
    raw = read_feed(spark, sf0001, "facility_items")
    days = sorted(r[0] for r in raw.select(F.to_date("fetched_at")).distinct().collect())[:3]
    pulls = {n: raw.where(F.to_date("fetched_at") == F.lit(day)) for n, day in enumerate(days, 1)}
    register = BucketedTable(spark, str(tmp_path / "register"), "facility_id")
    versions = BucketedTable(spark, str(tmp_path / "history"), "facility_id")
    for n in (1, 3, 2, 3):
        history.merge_pulls_into_register(register, pulls[n], [n])
        history.merge_pulls_into_history(versions, pulls[n], [n])
    whole = raw.where(F.to_date("fetched_at").isin(days))
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(history.stored_register(register)) == rows(history.facility_register(whole))
    assert rows(history.stored_history(versions)) == rows(history.facility_change_history(whole))
    assert register.latest_version() == versions.latest_version() == 3


def test_a_late_pull_splits_and_joins_stored_versions(spark, tmp_path):
    day = lambda n: dt.datetime(2026, 12, n)
    columns = FEEDS["facility_items"]

    def pull(n, *names):
        rows = [{"facility_id": "5", "name": name, "page_no": 1, "item_pos": k, "fetched_at": day(n)} for k, name in enumerate(names)]
        return spark.createDataFrame([tuple(r.get(c) for c in columns.names) for r in rows], columns)

    table = BucketedTable(spark, str(tmp_path / "history"), "facility_id", n_buckets=4)
    versions = lambda: sorted((r.version_no, r.name, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current)
                              for r in history.stored_history(table).collect())
    for n, name in ((1, "a"), (5, "a"), (9, "b")):
        history.merge_pulls_into_history(table, pull(n, name), [n])
    assert versions() == [(1, "a", 1, 9, False), (2, "b", 9, None, True)]
    history.merge_pulls_into_history(table, pull(3, "b"), [3])  # splits the first version
    assert versions() == [(1, "a", 1, 3, False), (2, "b", 3, 5, False), (3, "a", 5, 9, False), (4, "b", 9, None, True)]
    history.merge_pulls_into_history(table, pull(7, "a", "b"), [7])  # the last version starts earlier
    assert versions() == [(1, "a", 1, 3, False), (2, "b", 3, 5, False), (3, "a", 5, 7, False), (4, "b", 7, None, True)]


def test_a_small_batch_rewrites_few_buckets(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "t"), "k", [F.col("v").desc()], n_buckets=8)
    store.upsert(spark.range(200).selectExpr("id k", "0 v"))
    files = lambda: {str(p) for p in (tmp_path / "t" / "data").rglob("*.parquet")}
    before = files()
    store.upsert(spark.createDataFrame([(7, 1)], "k long, v int"))
    assert len(before) >= 8 and len(files() - before) == 1
    assert store.read().count() == 200 and store.read().where("v = 1").count() == 1
    assert store.read(1).where("v = 1").isEmpty()
    assert store.outdated(2) == [] and len(store.outdated(1)) == 1


def test_a_new_stream_continues_a_stored_table(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "t"), "k", [F.col("v").desc()])
    frame = lambda *rows: spark.createDataFrame(rows, "k int, v int")
    for batch in (frame((1, 1), (2, 5)), frame((1, 3)), frame((2, 4), (3, 1))):
        store.upsert(batch)
    assert sorted(map(tuple, store.read().collect())) == [(1, 3), (2, 5), (3, 1)]


def test_an_unreadable_commit_list_stops_the_merge(spark, tmp_path):
    (tmp_path / "t" / "_commits").mkdir(parents=True)
    (tmp_path / "t" / "_commits" / "part-0.parquet").write_text("not a table")  # deliberately corrupt
    with pytest.raises(Exception):
        BucketedTable(spark, str(tmp_path / "t"), "id").merge(spark.range(1), lambda stored, new: new, [1])


def test_a_pull_that_lands_late_is_staged_once(spark, sf0001, tmp_path):
    feed = read_feed(spark, sf0001, "inspection_items").limit(12).drop("page_no", "item_pos", "fetched_at")
    source, target, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    for n, day in enumerate((20, 1, 1)):  # December 20 lands before December 1, which is delivered twice
        pull = feed.withColumns({"page_no": F.lit(1), "item_pos": F.monotonically_increasing_id().cast("int"),
                                 "fetched_at": F.lit(dt.datetime(2026, 12, day)).cast("timestamp_ntz")})
        pull.select(*FEEDS["inspection_items"].names).coalesce(1).write.mode("append").parquet(source)
        ingest.start(spark, source, target, checkpoint).awaitTermination()
    assert ingest.staged(spark, target).count() == 24


def test_a_hub_with_half_of_the_edges(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = spark.range(1, 4000).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
        found = connected_components(edges)
        assert found.where("component != 0").isEmpty() and found.count() == 4000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
