"""Plan shape: jobs stay in the JVM, never build Cartesian products, and
push null filters and column pruning into the Parquet scans."""

import pytest

from safeplay import jobs
from safeplay.plans.managers import feed_completeness
from safeplay.plans.quality import flag_violations
from safeplay.plans.scans import scan_items
from safeplay.schemas import TableContract

PLANNED = ["clean_facilities", "facility_table", "region_profile", "region_profile_literal", "accident_table",
           "equipment_type_counts", "accidents_by_region", "inspection_pass_rates", "nearby_facility_pairs",
           "facility_change_history", "category_cube", "table_contract_violations", "feed_rejects",
           "geocode_addresses", "reverse_geocode", "reinspection_turnaround", "manager_coverage"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_cartesian_product(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_location_scan_is_pruned_and_filtered(spark, sf0001):
    text = plan_text(jobs.clean_facilities(spark, sf0001))
    assert "PushedFilters: [IsNotNull(lat)" in text
    scan = [line for line in text.splitlines() if "location_rows" in line][0]
    assert "row_no" not in scan.split("ReadSchema")[1]


def test_first_row_per_key_is_limited_before_the_shuffle(spark, sf0001):
    """Each one-row-per-key step keeps a group limit on the map side, so a hot
    key is cut to one row per task before it is exchanged."""
    df = jobs.dedup_first_seen(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    lines = text.splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(limits) >= 2 and exchanges
    # In the printed tree, the partial limit sits below (after) the exchange line.
    assert any(i > exchanges[0] for i in limits) and any(i < exchanges[0] for i in limits)


def test_contract_check_moves_no_row(spark):
    rows = spark.range(100).withColumnRenamed("id", "k")
    text = plan_text(flag_violations(rows, TableContract("t", ["k"], not_null=[], max_length={}, int_columns=["k"])))
    assert "hashpartitioning" not in text and "SortMergeJoin" not in text


def test_scanned_pages_are_parsed_once(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/feed_pages.parquet")
    complete = pages.select("feed", "pull_id", (pages.http_status == 200).alias("complete"))
    assert plan_text(scan_items(pages, complete, ["code"])).count("from_xml") == 1


def test_completeness_reads_stored_page_counts(spark, sf0001):
    assert "from_xml" not in plan_text(feed_completeness(spark.read.parquet(f"{sf0001}/feed_pages.parquet")))
