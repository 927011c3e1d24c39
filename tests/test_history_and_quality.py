"""Register merges and table contracts on rows built here."""

import datetime

from pyspark.sql import functions as F

from safeplay.plans import history
from safeplay.plans.quality import flag_violations, violations
from safeplay.schemas import FEEDS, TableContract

D = datetime.datetime


def feed(spark, rows):
    full = [(f, c1, "1", name, "민간", "실외", None, "의무", "B1", p, i, t) for f, c1, name, p, i, t in rows]
    return spark.createDataFrame(full, FEEDS["facility_items"])


ROWS = [
    ("1", "10", "a", 1, 0, D(2026, 12, 1)),
    ("01", "10", "a", 2, 5, D(2026, 12, 1)),   # same serial, same fields, later page
    ("1", "10", "b", 1, 0, D(2026, 12, 2)),    # changed name
    ("1", "10", "a", 1, 3, D(2026, 12, 3)),    # changed back
    ("2", "20", "x", 1, 1, D(2026, 12, 1)),
    ("x", "30", "y", 1, 2, D(2026, 12, 1)),    # not a serial
]


def test_register_merge_is_order_free_and_idempotent(spark):
    df = feed(spark, ROWS)
    whole = {r.facility_id: tuple(r) for r in history.facility_register(df).collect()}
    days = [df.where(F.to_date("fetched_at") == F.lit(d)) for d in ("2026-12-03", "2026-12-01", "2026-12-02")]
    merged = history.merge_summaries(*[history.tuple_summary(d) for d in days])
    merged = history.merge_summaries(merged, history.tuple_summary(days[1]))  # a pull replayed
    again = {r.facility_id: tuple(r) for r in history.register_from_summary(merged).collect()}
    assert whole == again
    assert whole[1][3] == "a" and whole[1][-1] == 2 and whole[1][-3] == D(2026, 12, 1) and whole[1][-2] == D(2026, 12, 3)


def test_change_history_versions(spark):
    got = sorted((r.facility_id, r.version_no, r.name, r.valid_from, r.valid_to, r.is_current)
                 for r in history.facility_change_history(feed(spark, ROWS)).collect())
    assert got == [
        (1, 1, "a", D(2026, 12, 1), D(2026, 12, 2), False),
        (1, 2, "b", D(2026, 12, 2), D(2026, 12, 3), False),
        (1, 3, "a", D(2026, 12, 3), None, True),
        (2, 1, "x", D(2026, 12, 1), None, True),
    ]


def test_contract_rules_each_counted_once(spark):
    contract = TableContract("t", ["k"], not_null=["name"], max_length={"name": 10}, int_columns=["k"])
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "x" * 11), (3, None), (2 ** 40, "d")],
                               "k long, name string")
    got = {(r.rule, r.column_name): r.violating_rows for r in violations(df, contract).collect()}
    assert got == {("unique", "k"): 2, ("not_null", "k"): 1, ("not_null", "name"): 1,
                   ("max_length", "name"): 1, ("int_range", "k"): 1}
    flagged = {r.name: r.broken_rule for r in flag_violations(df, contract).collect()}
    assert flagged["a"] == flagged["b"] == "unique:k"
    assert flagged["x" * 11] == "max_length:name" and flagged["d"] == "int_range:k"


def test_change_history_across_page_and_pull_boundaries(spark):
    t1, t2 = D(2026, 12, 1), D(2026, 12, 2)
    rows = [("5", "10", "a", 1, 0, t1), ("5", "10", "b", 1, 1, t1),   # change inside a page
            ("5", "10", "b", 2, 0, t1), ("5", "10", "a", 2, 1, t1),   # same at the page break, then a change
            ("5", "10", "a", 1, 7, t2), ("5", "10", "c", 3, 0, t2)]   # same across pulls, then a change
    got = sorted((r.version_no, r.name, r.valid_from, r.valid_to)
                 for r in history.facility_change_history(feed(spark, rows)).collect())
    assert got == [(1, "a", t1, t1), (2, "b", t1, t1), (3, "a", t1, t2), (4, "c", t2, None)]


def test_a_feed_merged_some_pulls_at_a_time_into_stored_tables(spark, sf0001, tmp_path):
    from safeplay.sinks.keyed_store import BucketedTable
    from safeplay.sources.feeds import read_feed
    raw = read_feed(spark, sf0001, "facility_items")
    register = BucketedTable(spark, str(tmp_path / "register"), "facility_id")
    versions = BucketedTable(spark, str(tmp_path / "history"), "facility_id")
    for items in (raw.where(F.col("fetched_at") < D(2026, 12, 20)), raw, raw):  # the last run finds nothing new
        history.merge_new_pulls(register, items, history.merge_pulls_into_register, at_once=7)
        history.merge_new_pulls(versions, items, history.merge_pulls_into_history, at_once=7)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(history.stored_register(register)) == rows(history.facility_register(raw))
    assert rows(history.stored_history(versions)) == rows(history.facility_change_history(raw))


def test_dimension_conflicts_match_brute_force(spark, odd):
    from safeplay import jobs
    dims = {
        "accident_causes": jobs.accident_causes(spark, odd).collect(),
        "operation_types": jobs.operation_types(spark, odd).collect(),
        "place_types": jobs.place_types(spark, odd).collect(),
        "surface_types": jobs.surface_types(spark, odd).collect(),
    }
    want = set()
    for dim, rows in dims.items():
        pairs = [(r[0], r[1]) for r in rows]
        kinds = [("code", 0, 1)] + ([("name", 1, 0)] if dim == "place_types" else [])
        for kind, v, o in kinds:
            grouped = {}
            for p in pairs:
                grouped.setdefault(p[v], set()).add(p[o])
            for value, others in grouped.items():
                if len(others) > 1:
                    want.add((dim, kind, value, len(others), tuple(sorted(others))))
    got = {(r.dimension, r.kind, r.value, r.n, tuple(r.others)) for r in jobs.dimension_conflicts(spark, odd).collect()}
    assert got == want and got
