"""Exactly-once staging of a feed from a stream.

Rows are deduplicated on their arrival position by the stream's state store
and appended by the file sink, whose commit log makes each micro-batch land
exactly once; after a stop, the query resumes from its checkpoint with
neither gaps nor duplicates.

A pull may land days after later ones, so every staged position is remembered
and no row is ever too late.  The state holds one small key per row; keep it in
RocksDB (see ``session.CLUSTER_CONF``), where it lives on disk.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from safeplay.schemas import ARRIVAL_POSITION, FEEDS
from safeplay.sources.feeds import read_feed_stream


def start(spark: SparkSession, source: str, target: str, checkpoint: str, feed: str = "inspection_items",
          max_files_per_trigger=None, available_now: bool = True):
    stream = read_feed_stream(spark, source, feed, max_files_per_trigger)
    staged = stream.dropDuplicates(ARRIVAL_POSITION)
    writer = (staged.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)


def staged(spark: SparkSession, target: str, feed: str = "inspection_items"):
    return spark.read.schema(FEEDS[feed]).parquet(target)
