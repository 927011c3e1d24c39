"""The current facility register and its version history, from a whole feed or from stored tables.

Both can be kept in a stored table that takes the feed pull by pull, in any order
(:func:`merge_new_pulls`); a pull is all rows with one ``fetched_at``.

The register is kept as a small summary per (serial, field tuple): the
first and last arrival of that tuple.  Merging a new pull is a union followed
by the same min/max aggregation, which is idempotent and order-free, so
replaying a pull, or merging pulls in any grouping, gives the same register.
Both aggregations are partial (map-side), so a serial re-sent many times
costs one row per task before the shuffle.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safeplay.functions import is_id, to_id
from safeplay.schemas import FACILITY_FIELDS
from safeplay.sinks.keyed_store import BucketedTable

def _arrival() -> F.Column:
    return F.struct("fetched_at", "page_no", "item_pos")


def _valid_rows(facility_items: DataFrame) -> DataFrame:
    return (facility_items.where(is_id(F.col("facility_id")))
            .withColumn("facility_id", to_id(F.col("facility_id"))))


def tuple_summary(facility_items: DataFrame) -> DataFrame:
    """Per (serial, eight fields): earliest and latest arrival of that tuple."""
    return (_valid_rows(facility_items)
            .groupBy("facility_id", *FACILITY_FIELDS)
            .agg(F.min(_arrival()).alias("first_arrival"), F.max(_arrival()).alias("last_arrival")))


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge register summaries (e.g. the stored one and a new pull's)."""
    union = reduce(DataFrame.unionByName, summaries)
    return (union.groupBy("facility_id", *FACILITY_FIELDS)
            .agg(F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival")))


def register_from_summary(summary: DataFrame) -> DataFrame:
    """One row per serial: the fields of its last arrival, first and last
    seen times and the number of distinct field tuples it has had."""
    latest = F.max_by(F.struct(*FACILITY_FIELDS), F.col("last_arrival"))
    agg = summary.groupBy("facility_id").agg(
        latest.alias("current"),
        F.min("first_arrival.fetched_at").alias("first_seen"),
        F.max("last_arrival").alias("last"),
        F.count(F.lit(1)).alias("version_count"))
    return agg.select("facility_id", *[F.col("current." + c).alias(c) for c in FACILITY_FIELDS],
                      "first_seen", F.col("last.fetched_at").alias("last_seen"), "version_count")


def facility_register(facility_items: DataFrame) -> DataFrame:
    return register_from_summary(tuple_summary(facility_items))


def _same_fields(prev: str) -> F.Column:
    cond = F.lit(True)
    for c in FACILITY_FIELDS:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{prev}.{c}"))
    return cond


BLOCK = ["facility_id", "fetched_at", "page_no"]
MARK_COLUMNS = ["facility_id", *FACILITY_FIELDS, "fetched_at", "page_no", "item_pos"]


def _version_starts(rows: DataFrame) -> DataFrame:
    """The rows that start a version: their fields differ from the previous row of
    the same serial in arrival order (null equals null).

    The previous row is found in two levels so that no task holds all rows
    of one serial: first within a block (one serial on one delivered page,
    bounded by the page size), then, for the first row of each block, from
    the last row of the serial's preceding block, using one summary row per
    block.  Only rows that start a version reach the final numbering."""
    rows = rows.withColumn("fields", F.struct(*FACILITY_FIELDS))
    in_block = Window.partitionBy(*BLOCK).orderBy("item_pos")
    rows = rows.withColumn("prev", F.lag("fields").over(in_block))
    blocks = rows.groupBy(*BLOCK).agg(F.max_by("fields", "item_pos").alias("last_fields"))
    by_block = Window.partitionBy("facility_id").orderBy("fetched_at", "page_no")
    blocks = blocks.select(*BLOCK, F.lag("last_fields").over(by_block).alias("prev_block"))
    firsts = (rows.where(F.col("prev").isNull()).join(blocks, BLOCK, "left")
              .withColumn("prev", F.col("prev_block")).drop("prev_block"))
    rows = rows.where(F.col("prev").isNotNull()).unionByName(firsts)
    return rows.where(F.col("prev").isNull() | ~_same_fields("prev")).select(*MARK_COLUMNS)


def facility_change_history(facility_items: DataFrame) -> DataFrame:
    """One row per version of a serial's fields, with its validity interval; a
    change back to earlier values is a new version."""
    starts = _version_starts(_valid_rows(facility_items))
    wv = Window.partitionBy("facility_id").orderBy("fetched_at", "page_no", "item_pos")
    versions = (starts.withColumn("version_no", F.row_number().over(wv))
                .withColumn("valid_to", F.lead("fetched_at").over(wv)))
    return versions.select(
        "facility_id", F.col("version_no").cast("int").alias("version_no"), *FACILITY_FIELDS,
        F.col("fetched_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def merge_pulls_into_register(table: BucketedTable, rows: DataFrame, pulls: Iterable[object] = ()) -> None:
    """Merge the facility rows of some pulls into a stored register summary."""
    table.merge(tuple_summary(rows), lambda stored, new: new if stored is None else merge_summaries(stored, new), pulls)


def stored_register(table: BucketedTable) -> DataFrame:
    """The current register of a table that :func:`merge_pulls_into_register` keeps."""
    return register_from_summary(table.read())


def _marks(facility_items: DataFrame) -> DataFrame:
    """The rows that a stored history must remember: those that start a version, and each serial's first
    row in each pull.  With the latter, a late pull can still split a version that spans it."""
    rows = _valid_rows(facility_items)
    first = rows.groupBy("facility_id", "fetched_at").agg(F.min(F.struct("page_no", "item_pos", *FACILITY_FIELDS)).alias("first"))
    return _version_starts(rows).unionByName(first.select("facility_id", "fetched_at", "first.*")).distinct()


def _with_versions(marks: DataFrame) -> DataFrame:
    """Marks with the version that each belongs to, whether it starts it, and when that version ends."""
    ahead = Window.partitionBy("facility_id").orderBy("fetched_at", "page_no", "item_pos")
    back = Window.partitionBy("facility_id").orderBy(F.desc("fetched_at"), F.desc("page_no"), F.desc("item_pos"))
    return (marks.withColumn("prev", F.lag(F.struct(*FACILITY_FIELDS)).over(ahead))
            .withColumn("starts", F.col("prev").isNull() | ~_same_fields("prev")).drop("prev")
            .withColumn("version_no", F.count_if("starts").over(ahead).cast("int"))
            .withColumn("valid_to", F.last(F.when(F.col("starts"), F.col("fetched_at")), ignorenulls=True)
                        .over(back.rowsBetween(Window.unboundedPreceding, -1))))


def merge_pulls_into_history(table: BucketedTable, rows: DataFrame, pulls: Iterable[object] = ()) -> None:
    """Merge the facility rows of some pulls into a stored history: new versions are added and the ones before
    them closed.  A pull that comes late may also split a stored version, or change where it starts."""
    table.merge(_marks(rows), lambda stored, new: _with_versions(
        new if stored is None else stored.select(*MARK_COLUMNS).unionByName(new).distinct()), pulls)


def stored_history(table: BucketedTable) -> DataFrame:
    """All versions in a table that :func:`merge_pulls_into_history` keeps, as :func:`facility_change_history` gives them."""
    return table.read().where("starts").select(
        "facility_id", "version_no", *FACILITY_FIELDS, F.col("fetched_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def merge_new_pulls(table: BucketedTable, facility_items: DataFrame, merge: Callable, at_once: int = 30) -> None:
    """Bring a stored register or history up to date with a feed by ``merge``, one of the two functions above.

    Pulls already in the table are not read again.  A backlog is merged ``at_once`` pulls at a time, oldest first."""
    merged = table.merged()
    pulls = sorted(r[0] for r in facility_items.select("fetched_at").distinct().collect() if str(r[0]) not in merged)
    for n in range(0, len(pulls), at_once):
        some = pulls[n:n + at_once]
        merge(table, facility_items.where(F.col("fetched_at").isin(some)), some)


def register_changes_by_day(history: DataFrame) -> DataFrame:
    return history.groupBy(F.to_date("valid_from").alias("day")).agg(
        F.count(F.when(F.col("version_no") == 1, 1)).alias("new_count"),
        F.count(F.when(F.col("version_no") > 1, 1)).alias("changed_count"))
