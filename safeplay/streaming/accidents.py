"""Streaming daily accident counts by cause.

The stream keeps, per accident id, its first arrival (a running minimum in
the state store, which lives in the checkpoint).  Each micro-batch emits the
accidents whose first arrival changed, and the sink appends them under the
batch id, overwriting that batch on a replay, so a restart neither loses nor
double counts.  The counts are read from the store: an accident is backlog
when it first arrived in the first pull, on time when it arrived within a
week of its date, and late otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplay.functions import is_id, parse_iso_date, to_id
from safeplay.sources.feeds import read_feed_stream

def _first() -> F.Column:
    return F.struct("fetched_at", "page_no", "item_pos", "accident_date", "cause_code")


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Running first arrival per valid accident id; rows that are not valid
    are grouped under a null id so the earliest pull of the feed is still known."""
    valid = is_id(F.col("accident_id")) & parse_iso_date(F.col("accident_date")).isNotNull()
    keyed = stream.withColumn("id", F.when(valid, to_id(F.col("accident_id"))))
    return keyed.groupBy("id").agg(F.min(_first()).alias("first"))


def start(spark: SparkSession, source: str, store: str, checkpoint: str, max_files_per_trigger=None,
          available_now: bool = True):
    """Start the stream from ``source`` into ``store``; returns the StreamingQuery."""
    stream = read_feed_stream(spark, source, "accident_items", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(f"{store}/batch={batch_id}")

    writer = (first_arrivals(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_counts(spark: SparkSession, store: str, on_time_days: int = 7) -> DataFrame:
    """Final counts per (accident_date, cause_code) from the stream's store."""
    updates = spark.read.parquet(store)
    firsts = updates.groupBy("id").agg(F.min("first").alias("first"))
    # The first pull's date: one scalar, computed by a distributed aggregate.
    first_pull = firsts.agg(F.min(F.to_date("first.fetched_at"))).first()[0]
    rows = (firsts.where(F.col("id").isNotNull())
            .select("id", F.to_date("first.fetched_at").alias("arrived"),
                    parse_iso_date(F.col("first.accident_date")).alias("accident_date"),
                    F.col("first.cause_code").alias("cause_code")))
    backlog = F.col("arrived") == F.lit(first_pull)
    on_time = ~backlog & (F.datediff("arrived", "accident_date") <= on_time_days)
    return rows.groupBy("accident_date", "cause_code").agg(
        F.count(F.when(backlog, 1)).alias("backlog_count"),
        F.count(F.when(on_time, 1)).alias("on_time_count"),
        F.count(F.when(~backlog & ~on_time, 1)).alias("late_count"))
