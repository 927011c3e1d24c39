"""Streaming jobs stopped part way and restarted on the same checkpoint.

Each feed is split into files by pull day (oldest first) so the stream sees
daily pulls arrive; it is run over the first pulls, stopped, and resumed
after the remaining pulls land.  The final result must equal the batch
result on the whole feed, with nothing lost and nothing counted twice.
"""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from safeplay import jobs
from safeplay.sources.feeds import read_feed
from safeplay.streaming import accidents as stream_accidents
from safeplay.streaming import ingest as stream_ingest
from safeplay.streaming import inspections as stream_inspections
from tests.compare import assert_matches_reference, rows_of_spark


def pull_days(spark, folder, name):
    raw = read_feed(spark, folder, name)
    days = sorted(r[0] for r in raw.select(F.to_date("fetched_at")).distinct().collect())
    return raw, days


def land(raw, days, target):
    """Write each pull day as its own file, in arrival order."""
    for d in days:
        raw.where(F.to_date("fetched_at") == F.lit(d)).coalesce(1).write.mode("append").parquet(target)


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def run_in_two_parts(spark, folder, name, scratch, start, **paths):
    raw, days = pull_days(spark, folder, name)
    source = os.path.join(scratch, "source")
    cut = max(1, len(days) // 2)
    land(raw, days[:cut], source)
    start(spark, source, max_files_per_trigger=2, **paths).awaitTermination()
    # A restart with nothing new must not change anything.
    start(spark, source, max_files_per_trigger=2, **paths).awaitTermination()
    land(raw, days[cut:], source)
    start(spark, source, max_files_per_trigger=3, **paths).awaitTermination()


def test_accident_counts_survive_restart(spark, sf0001, scratch):
    store, ck = f"{scratch}/store", f"{scratch}/ck"
    run_in_two_parts(spark, sf0001, "accident_items", scratch,
                     lambda s, src, **kw: stream_accidents.start(s, src, store, ck, **kw))
    assert_matches_reference(stream_accidents.daily_counts(spark, store), sf0001, "accident_stream_daily_counts")


def test_latest_verdict_stream_equals_batch(spark, sf0001, scratch):
    store, ck = f"{scratch}/store", f"{scratch}/ck"
    run_in_two_parts(spark, sf0001, "inspection_items", scratch,
                     lambda s, src, **kw: stream_inspections.start(s, src, store, ck, **kw))
    got = stream_inspections.current(spark, store)
    assert rows_of_spark(got) == rows_of_spark(jobs.latest_inspection(spark, sf0001))


def test_ingest_stages_each_position_once(spark, sf0001, scratch):
    target, ck = f"{scratch}/staged", f"{scratch}/ck"
    run_in_two_parts(spark, sf0001, "inspection_items", scratch,
                     lambda s, src, **kw: stream_ingest.start(s, src, target, ck, **kw))
    staged = stream_ingest.staged(spark, target)
    assert staged.count() == staged.select("page_no", "item_pos", "fetched_at").distinct().count()
    assert_matches_reference(staged, sf0001, "feed_stream_ingest")
