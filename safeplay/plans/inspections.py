"""Inspection analytics: pass rates, intervals, re-inspections and lapses.

Per-facility sequences (intervals, the next pass after a fail) are computed
over distinct verdict days per facility, which bounds a facility's window
input by its number of inspection days, however many rows the feed repeats.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safeplay import vocabulary as V
from safeplay.functions import parse_iso_date
from safeplay.operators.dedup import arrival_order, first_per_key
from safeplay.plans.regions import with_region


def _pass_counts(df: DataFrame, by, weight: str = None) -> DataFrame:
    n = F.lit(1) if weight is None else F.col(weight)
    agg = df.groupBy(*by).agg(
        F.sum(n).cast("bigint").alias("verdict_count"),
        F.sum(F.when(F.col("passed") == V.PASSED, n).otherwise(0)).cast("bigint").alias("passed_count"),
        F.sum(F.when(F.col("passed") == V.FAILED, n).otherwise(0)).cast("bigint").alias("failed_count"))
    decided = F.col("passed_count") + F.col("failed_count")
    return agg.withColumn("pass_pct", F.when(decided > 0, F.lit(100.0) * F.col("passed_count") / decided))


def inspection_pass_rates(clean_inspections: DataFrame, facility_table: DataFrame) -> DataFrame:
    regions = with_region(facility_table).where(F.col("region").isNotNull()).select("facility_id", "region")
    # One row per facility, year and result before the join, however many verdicts there are.
    per_facility = (clean_inspections.where(F.col("facility_id").isNotNull())
                    .groupBy("facility_id", F.year("verdict_date").alias("year"), "passed")
                    .agg(F.count(F.lit(1)).alias("n")))
    rows = per_facility.join(regions, "facility_id", "inner")
    return _pass_counts(rows, ["region", "year"], weight="n").select(
        "region", "year", "verdict_count", "passed_count", "failed_count", "pass_pct")


def agency_pass_rates(clean_inspections: DataFrame) -> DataFrame:
    return _pass_counts(clean_inspections, ["agency_code", "test_type"]).select(
        "agency_code", "test_type", "verdict_count", "passed_count", "failed_count", "pass_pct")


def inspection_intervals(clean_inspections: DataFrame) -> DataFrame:
    """Days between successive distinct verdict dates of each facility."""
    days = (clean_inspections.where(F.col("facility_id").isNotNull())
            .select("facility_id", "verdict_date").distinct())
    w = Window.partitionBy("facility_id").orderBy("verdict_date")
    gaps = days.withColumn("previous_date", F.lag("verdict_date").over(w))
    return gaps.where(F.col("previous_date").isNotNull()).select(
        "facility_id", "verdict_date", "previous_date",
        F.datediff("verdict_date", "previous_date").alias("gap_days"))


def reinspection_turnaround(clean_inspections: DataFrame) -> DataFrame:
    """For each failed verdict, the facility's next strictly later pass."""
    rows = clean_inspections.where(F.col("facility_id").isNotNull())
    pass_days = rows.where(F.col("passed") == V.PASSED).select("facility_id", "verdict_date").distinct()
    fail_days = rows.where(F.col("passed") == V.FAILED).select("facility_id", "verdict_date").distinct()
    # Walk each facility's timeline of fail and pass days backwards: the next
    # pass after a day is the earliest pass day strictly later than it.
    timeline = (fail_days.withColumn("is_pass", F.lit(False))
                .unionByName(pass_days.withColumn("is_pass", F.lit(True))))
    w = (Window.partitionBy("facility_id").orderBy(F.col("verdict_date").desc(), F.col("is_pass").asc())
         .rowsBetween(Window.unboundedPreceding, -1))
    nxt = timeline.withColumn(
        "next_pass_date", F.min(F.when(F.col("is_pass"), F.col("verdict_date"))).over(w))
    fail_next = nxt.where(~F.col("is_pass")).select("facility_id", "verdict_date", "next_pass_date")
    fails = rows.where(F.col("passed") == V.FAILED).select("facility_id", "request_no", "verdict_date")
    out = fails.join(fail_next, ["facility_id", "verdict_date"], "left")
    return out.select("facility_id", "request_no", "verdict_date", "next_pass_date",
                      F.datediff("next_pass_date", "verdict_date").alias("days_to_pass"))


def late_inspection_rows(clean_rows: DataFrame, first_pull: str = "2026-12-01", min_delay_days: int = 30) -> DataFrame:
    """Kept verdicts fetched after the first pull and more than
    ``min_delay_days`` after their verdict date."""
    fetched_day = F.to_date("fetched_at")
    late = clean_rows.where(
        (fetched_day > F.to_date(F.lit(first_pull)))
        & (F.datediff(fetched_day, F.col("verdict_date")) > min_delay_days))
    return late.select("request_no", "facility_id", "verdict_date", "fetched_at",
                       F.datediff(fetched_day, F.col("verdict_date")).alias("delay_days"))


def _valid_until(latest: DataFrame) -> F.Column:
    return parse_iso_date(F.col("valid_until"))


def overdue_inspections(facility_table: DataFrame, latest: DataFrame,
                        as_of: str = "2027-01-05") -> DataFrame:
    """Published facilities whose latest verdict failed or whose validity lapsed by ``as_of``."""
    day = F.to_date(F.lit(as_of))
    rows = (facility_table.select("facility_id")
            .join(latest.select("facility_id", "verdict_date", "passed", "valid_until"), "facility_id")
            .withColumn("valid_until", _valid_until(latest)))
    overdue = (F.coalesce(F.col("passed") != V.PASSED, F.lit(True))
               | F.col("valid_until").isNull() | (F.col("valid_until") < day))
    return rows.where(overdue).select(
        "facility_id", "verdict_date", "passed", "valid_until",
        F.datediff(day, F.col("valid_until")).alias("days_overdue"))


def validity_lapses_by_month(facility_table: DataFrame, latest: DataFrame) -> DataFrame:
    rows = (facility_table.select("facility_id")
            .join(latest.select("facility_id", "valid_until"), "facility_id", "left")
            .withColumn("month", F.date_format(_valid_until(latest), "yyyy-MM")))
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("facility_count"))


def accident_inspection_status(accident_table: DataFrame, facility_table: DataFrame,
                               clean_inspections: DataFrame) -> DataFrame:
    """Whether a facility's last verdict before each of its accidents was a
    pass still valid on that day.

    Verdicts are matched to distinct accident days, so a facility's window
    holds at most two rows per day however many accidents it had."""
    accidents = (accident_table.withColumn("accident_date", parse_iso_date(F.col("accident_date")))
                 .where("accident_date is not null")
                 .join(facility_table.select("facility_id", "facility_code"), "facility_code")
                 .select("accident_id", "facility_id", "accident_date"))
    verdicts = first_per_key(clean_inspections.where("facility_id is not null"), ["facility_id", "verdict_date"],
                             [F.col("request_no").desc_nulls_last(), *arrival_order()])
    verdicts = verdicts.select("facility_id", F.col("verdict_date").alias("accident_date"), F.struct(
        "verdict_date", "passed", parse_iso_date(F.col("valid_until")).alias("valid_until")).alias("verdict"))
    days = accidents.select("facility_id", "accident_date").distinct()
    # A day's accidents come before its verdict, which is not strictly earlier.
    earlier = (Window.partitionBy("facility_id").orderBy("accident_date", F.col("verdict").isNotNull())
               .rowsBetween(Window.unboundedPreceding, -1))
    last = (verdicts.unionByName(days, allowMissingColumns=True)
            .withColumn("last", F.last("verdict", ignorenulls=True).over(earlier))
            .where("verdict is null").select("facility_id", "accident_date", "last.*"))
    status = (F.when(F.col("verdict_date").isNull(), "uninspected")
              .when(~F.col("passed").eqNullSafe(F.lit(V.PASSED)), "failed")
              .when(F.col("valid_until").isNull() | (F.col("valid_until") < F.col("accident_date")), "lapsed")
              .otherwise("valid"))
    return accidents.join(last, ["facility_id", "accident_date"]).select(
        "accident_id", "facility_id", "accident_date", "verdict_date", "passed", "valid_until",
        F.datediff("accident_date", "verdict_date").alias("days_since_verdict"), status.alias("status"))
