"""Streaming latest verdict per facility, upserted into a keyed store.

Each micro-batch is cleaned like the batch job, reduced to its latest verdict
per facility, and merged into the stored table by the same ordering
(greatest verdict date, then greatest request number, then earliest
arrival).  The merge keeps the greater row, so a re-delivered page or a late
old verdict can never replace a newer result, and replaying a batch after a
restart changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplay.operators.dedup import arrival_order
from safeplay.plans import cleaning
from safeplay.plans.tables import LATEST_COLUMNS, latest_inspection
from safeplay.sinks.keyed_store import KeyedStore
from safeplay.sources.feeds import read_feed_stream

def _order():
    return [F.col("verdict_date").desc(), F.col("request_no").desc_nulls_last()] + arrival_order()


def store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, "facility_id", _order())


def start(spark: SparkSession, source: str, path: str, checkpoint: str, max_files_per_trigger=None,
          available_now: bool = True):
    stream = read_feed_stream(spark, source, "inspection_items", max_files_per_trigger)
    kept = store(spark, path)

    def sink(batch: DataFrame, batch_id: int):
        latest = latest_inspection(cleaning.clean_inspections(batch))
        kept.upsert(latest.select(*LATEST_COLUMNS, "fetched_at", "page_no", "item_pos"))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current(spark: SparkSession, path: str) -> DataFrame:
    table = store(spark, path).read()
    return None if table is None else table.select(*LATEST_COLUMNS)
