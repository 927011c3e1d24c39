"""Results do not depend on row order or on how the feeds are split into files."""

import pytest
from pyspark.sql import functions as F

from safeplay import jobs
from tests.compare import FEEDS, rows_of_spark

CHECKED = ["clean_facilities", "facility_table", "latest_inspection", "accident_table", "equipment_table",
           "manager_table", "region_profile", "facility_change_history", "feed_rejects", "feed_completeness",
           "duplicate_facility_groups"]


@pytest.fixture(scope="module")
def shuffled(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("shuffled"))
    for name in FEEDS:
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        df.orderBy(F.rand(11)).repartition(7).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", CHECKED)
def test_same_result_after_shuffling_the_feeds(spark, sf0001, shuffled, name):
    job = getattr(jobs, name)
    assert rows_of_spark(job(spark, shuffled)) == rows_of_spark(job(spark, sf0001))
