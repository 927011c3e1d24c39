"""Accident analytics over the published accident and facility tables.

Accidents name a facility by code; both sides carry the normalised code, so
the match is an exact equi-join.  Accident counts are aggregated per facility
code before they meet the facility table, so a facility with many reports
adds one row to the join, not many.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safeplay.functions import parse_iso_date
from safeplay.plans.regions import region_list, with_region


def facility_keys_with_region(facility_table: DataFrame) -> DataFrame:
    return with_region(facility_table).select("facility_id", "facility_code", "region")


def match_accidents(accidents: DataFrame, facility_table: DataFrame) -> DataFrame:
    """Each accident with the facility_id and region of its facility (null if unmatched)."""
    keys = facility_keys_with_region(facility_table)
    matched = accidents.join(keys, "facility_code", "left")
    return matched.withColumn("matched", F.col("facility_id").isNotNull())


def accident_facility_match(clean_accidents: DataFrame, facility_table: DataFrame) -> DataFrame:
    return match_accidents(clean_accidents, facility_table).select(
        "accident_id", "facility_code", "facility_id", "region", "matched")


def accidents_by_region(accident_table: DataFrame, facility_table: DataFrame) -> DataFrame:
    """Published accidents per (region, cause); unmatched ones under region null."""
    per_code = accident_table.groupBy("facility_code", "cause_code").agg(F.count(F.lit(1)).alias("n"))
    keys = facility_keys_with_region(facility_table).select("facility_code", "region")
    return (per_code.join(keys, "facility_code", "left")
            .groupBy("region", "cause_code").agg(F.sum("n").cast("bigint").alias("accident_count")))


def accidents_by_cause_month(accident_table: DataFrame) -> DataFrame:
    dated = accident_table.withColumn("d", parse_iso_date(F.col("accident_date"))).where(F.col("d").isNotNull())
    return (dated.groupBy(F.date_format("d", "yyyy-MM").alias("month"), "cause_code")
            .agg(F.count(F.lit(1)).alias("accident_count")))


def _accidents_per_code(accident_table: DataFrame) -> DataFrame:
    return accident_table.groupBy("facility_code").agg(F.count(F.lit(1)).alias("accidents"))


def accident_rate_by_region(accident_table: DataFrame, facility_table: DataFrame) -> DataFrame:
    """Accidents per thousand published facilities, all 17 regions."""
    per_facility = (facility_keys_with_region(facility_table)
                    .join(_accidents_per_code(accident_table), "facility_code", "left"))
    agg = per_facility.groupBy("region").agg(
        F.count(F.lit(1)).alias("facility_count"),
        F.coalesce(F.sum("accidents"), F.lit(0)).alias("accident_count"))
    out = region_list(facility_table.sparkSession).join(agg, "region", "left")
    fc = F.coalesce(F.col("facility_count"), F.lit(0)).cast("bigint")
    ac = F.coalesce(F.col("accident_count"), F.lit(0)).cast("bigint")
    return out.select("region", fc.alias("facility_count"), ac.alias("accident_count"),
                      F.when(fc > 0, F.lit(1000.0) * ac / fc).alias("accidents_per_1000"))


def _rates_by(facility_table: DataFrame, accident_table: DataFrame, group: str) -> DataFrame:
    per_facility = (facility_table.select("facility_code", group)
                    .join(_accidents_per_code(accident_table), "facility_code", "left"))
    agg = per_facility.groupBy(group).agg(
        F.count(F.lit(1)).alias("facility_count"),
        F.coalesce(F.sum("accidents"), F.lit(0)).cast("bigint").alias("accident_count"))
    return agg.withColumn(
        "accidents_per_1000", F.lit(1000.0) * F.col("accident_count") / F.col("facility_count"))


def accidents_by_surface(facility_table: DataFrame, accident_table: DataFrame) -> DataFrame:
    return _rates_by(facility_table, accident_table, "surface_code").select(
        "surface_code", "facility_count", "accident_count", "accidents_per_1000")


def accidents_by_place_type(facility_table: DataFrame, accident_table: DataFrame,
                            place_types: DataFrame) -> DataFrame:
    names = place_types.groupBy("place_code").agg(F.min("place_name").alias("place_name"))
    rates = _rates_by(facility_table, accident_table, "place_code")
    return rates.join(names, "place_code", "left").select(
        "place_code", "place_name", "facility_count", "accident_count", "accidents_per_1000")


def repeat_accident_facilities(accident_table: DataFrame, facility_table: DataFrame,
                               window_days: int = 365) -> DataFrame:
    """Facilities with two matched, validly dated accidents at most
    ``window_days`` apart: counted by comparing each accident date with the
    next one of the same facility (the closest pair is always adjacent)."""
    keys = facility_table.select("facility_code", "facility_id")
    matched = accident_table.join(keys, "facility_code", "inner").withColumn(
        "d", parse_iso_date(F.col("accident_date")))
    dated = matched.where(F.col("d").isNotNull())
    # Distinct dates per facility are enough to find the closest pair, and
    # bound the window input by the number of days rather than reports.
    day_counts = dated.groupBy("facility_id", "d").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("facility_id").orderBy("d")
    gaps = day_counts.withColumn("prev", F.lag("d").over(w))
    per_facility = gaps.groupBy("facility_id").agg(
        F.max("n").alias("same_day"),
        F.min(F.datediff("d", "prev")).alias("min_gap"),
        F.min("d").alias("first_date"), F.max("d").alias("last_date"))
    repeat = per_facility.where(
        (F.col("same_day") >= 2) | F.coalesce(F.col("min_gap") <= window_days, F.lit(False)))
    totals = matched.groupBy("facility_id").agg(F.count(F.lit(1)).alias("accident_count"))
    return repeat.join(totals, "facility_id").select(
        "facility_id", "accident_count", "first_date", "last_date")


def accident_rate_by_setting(facility_table: DataFrame, accident_table: DataFrame) -> DataFrame:
    """Facilities, matched accidents and accidents per thousand facilities by
    indoor / outdoor setting (null is its own group)."""
    return _rates_by(facility_table, accident_table, "setting").select(
        "setting", "facility_count", "accident_count", "accidents_per_1000")


def accident_rate_by_upkeep(facility_table: DataFrame, accident_table: DataFrame,
                            clean_inspections: DataFrame, top_bucket: int = 3) -> DataFrame:
    """Accident rates of published facilities grouped by how many failed
    verdicts they have had (0, 1, 2, and ``top_bucket`` or more)."""
    fails = (clean_inspections.where(F.col("facility_id").isNotNull() & (F.col("passed") == "N"))
             .groupBy("facility_id").agg(F.count(F.lit(1)).alias("fails")))
    bucketed = (facility_table.select("facility_id", "facility_code")
                .join(fails, "facility_id", "left")
                .withColumn("failed_verdicts",
                            F.least(F.coalesce(F.col("fails"), F.lit(0)), F.lit(top_bucket)).cast("int")))
    return _rates_by(bucketed, accident_table, "failed_verdicts").select(
        "failed_verdicts", "facility_count", "accident_count", "accidents_per_1000")
