"""Equipment analytics over the published equipment and facility tables.

Equipment is the largest feed and is skewed (one type holds a tenth of all
rows, a few facilities hold hundreds).  Every job aggregates equipment per
facility (or per facility and type) first, map-side, and only then joins the
facility table, so the join sees at most one row per facility and type.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safeplay.functions import is_id, parse_date, to_id
from safeplay.operators.ranking import rank_within
from safeplay.plans.regions import with_region
from safeplay.plans.tables import is_surface


def orphan_equipment(clean_equipment: DataFrame, facility_items: DataFrame) -> DataFrame:
    """Facility serials named by equipment but absent from the facility feed."""
    known = (facility_items.where(is_id(F.col("facility_id")))
             .select(to_id(F.col("facility_id")).alias("facility_id")).distinct())
    per_facility = clean_equipment.groupBy("facility_id").agg(F.count(F.lit(1)).alias("equipment_rows"))
    return per_facility.join(known, "facility_id", "left_anti")


def duplicate_install_numbers(equipment_table: DataFrame) -> DataFrame:
    rows = equipment_table.where(F.col("install_test_no").isNotNull() & F.col("facility_id").isNotNull())
    per_pair = rows.groupBy("install_test_no", "facility_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_pair.groupBy("install_test_no").agg(
        F.count(F.lit(1)).alias("facility_count"), F.sum("n").cast("bigint").alias("equipment_count"))
    return agg.where(F.col("facility_count") >= 2)


def facilities_without_surface(clean_facilities: DataFrame, latest: DataFrame,
                               clean_equipment: DataFrame) -> DataFrame:
    per_facility = clean_equipment.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("equipment_rows"),
        F.count(F.when(is_surface(F.col("type_name")), 1)).alias("surface_rows"))
    facilities = (clean_facilities.select("facility_id", "facility_code").distinct()
                  .join(latest.select("facility_id"), "facility_id", "left_semi"))
    out = facilities.join(per_facility, "facility_id", "left")
    return out.where(F.coalesce(F.col("surface_rows"), F.lit(0)) == 0).select(
        "facility_id", "facility_code",
        F.coalesce(F.col("equipment_rows"), F.lit(0)).cast("bigint").alias("equipment_rows"))


def equipment_per_place_type(facility_table: DataFrame, equipment_table: DataFrame) -> DataFrame:
    per_facility = equipment_table.groupBy("facility_id").agg(F.count(F.lit(1)).alias("n"))
    rows = facility_table.select("facility_id", "place_code").join(per_facility, "facility_id", "left")
    agg = rows.groupBy("place_code").agg(
        F.count(F.lit(1)).alias("facility_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("equipment_count"))
    return agg.withColumn("avg_equipment", F.col("equipment_count") / F.col("facility_count"))


def equipment_check_recency(facility_table: DataFrame, equipment_table: DataFrame) -> DataFrame:
    checked = equipment_table.withColumn("checked", parse_date(F.col("checked_on")))
    per_facility = checked.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("equipment_count"),
        F.max("checked").alias("last_checked"),
        F.count(F.when(F.col("checked").isNull(), 1)).alias("unchecked_count"))
    out = facility_table.select("facility_id").join(per_facility, "facility_id", "left")
    return out.select(
        "facility_id",
        F.coalesce(F.col("equipment_count"), F.lit(0)).cast("bigint").alias("equipment_count"),
        "last_checked",
        F.coalesce(F.col("unchecked_count"), F.lit(0)).cast("bigint").alias("unchecked_count"))


def equipment_type_counts(equipment_table: DataFrame, facility_table: DataFrame) -> DataFrame:
    per_type = equipment_table.groupBy("facility_id", "type_code").agg(F.count(F.lit(1)).alias("n"))
    regions = with_region(facility_table).select("facility_id", "region")
    return (per_type.join(regions, "facility_id", "inner")
            .groupBy("region", "type_code").agg(F.sum("n").cast("bigint").alias("equipment_count")))


def top_equipment_types(equipment_type_counts_df: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent equipment types per region.

    Counts come from a partial (map-side) aggregation, so a type holding a
    large share of all rows is summed in every task before the shuffle; the
    counts are exact, well inside any approximation bound."""
    rows = equipment_type_counts_df.where(F.col("region").isNotNull() & F.col("type_code").isNotNull())
    ranked = rank_within(rows, ["region"], [F.col("equipment_count").desc(), F.col("type_code").asc()], k)
    return ranked.select("region", "rank", "type_code", F.col("equipment_count").alias("estimated_count"))


def surface_mix_by_setting(facility_table: DataFrame) -> DataFrame:
    return facility_table.groupBy("setting", "surface_code").agg(F.count(F.lit(1)).alias("facility_count"))
