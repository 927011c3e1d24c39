"""The eight published tables and the latest-verdict step they share.

Every table is reduced to one row per key with a full ordering before it is
joined, so no join fans out and no result depends on which copy Spark sees
first.  Dimension tables are small by construction (a code list, or the
distinct surfacing codes), which is why only they are ever broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safeplay import vocabulary as V
from safeplay.functions import to_float32
from safeplay.operators.dedup import arrival_order, first_per_key
from safeplay.plans import cleaning

# --- dimensions -----------------------------------------------------------


def code_dimension(code_items: DataFrame, group: str, code_col: str, name_col: str) -> DataFrame:
    """Distinct (code, name) pairs of one code-list group, text unchanged.

    A code listed with two names keeps both rows; the contract check reports
    the conflict instead of silently choosing one."""
    rows = code_items.where(
        (F.col("code_group") == group)
        & F.col("code").isNotNull() & (F.col("code") != "")
        & F.col("code_name").isNotNull() & (F.col("code_name") != ""))
    return rows.select(F.col("code").alias(code_col), F.col("code_name").alias(name_col)).distinct()


def accident_causes(code_items: DataFrame) -> DataFrame:
    return code_dimension(code_items, V.CAUSE_CODES, "cause_code", "cause_name")


def operation_types(code_items: DataFrame) -> DataFrame:
    return code_dimension(code_items, V.OPERATION_CODES, "operation_code", "operation_name")


def place_types(code_items: DataFrame) -> DataFrame:
    return code_dimension(code_items, V.PLACE_CODES, "place_code", "place_name")


def is_surface(type_name) -> F.Column:
    """Equipment rows describing safety surfacing (exact code points)."""
    return F.coalesce(type_name.startswith(V.SURFACE_PREFIX), F.lit(False))


def surface_class(type_name) -> F.Column:
    """Material class of a surfacing row from the bracketed word it ends with."""
    expr = None
    for suffix, label in V.SURFACE_CLASSES:
        cond = type_name.endswith(suffix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(V.OTHER_SURFACE))


def surface_rows(clean_equipment: DataFrame) -> DataFrame:
    """Clean equipment rows that are safety surfacing, with their material class."""
    return clean_equipment.where(is_surface(F.col("type_name"))).withColumn(
        "surface_name", surface_class(F.col("type_name")))


def surface_types(clean_equipment: DataFrame) -> DataFrame:
    """Distinct (surface_code, surface_name) pairs of surfacing rows with a code."""
    rows = surface_rows(clean_equipment).where(F.col("type_code").isNotNull())
    return rows.select(F.col("type_code").alias("surface_code"), "surface_name").distinct()


# --- latest verdict -------------------------------------------------------

LATEST_COLUMNS = ["facility_id", "request_no", "verdict_date", "passed", "review_flag"]


def latest_inspection(clean_inspections: DataFrame, columns=None) -> DataFrame:
    """The whole latest verdict row per facility: greatest verdict date, then
    greatest request number by code points (null lowest), then earliest arrival."""
    rows = clean_inspections.where(F.col("facility_id").isNotNull())
    order = [F.col("verdict_date").desc(), F.col("request_no").desc_nulls_last()] + arrival_order()
    latest = first_per_key(rows, "facility_id", order)
    return latest if columns is None else latest.select(*columns)


def latest_inspection_literal(clean_inspections: DataFrame) -> DataFrame:
    """Each facility's greatest verdict date paired with every review flag
    the facility ever had (a null flag is one value)."""
    rows = clean_inspections.where(F.col("facility_id").isNotNull())
    flags = rows.select("facility_id", "review_flag").distinct()
    latest = rows.groupBy("facility_id").agg(F.max("verdict_date").alias("verdict_date"))
    return flags.join(latest, "facility_id").select("facility_id", "review_flag", "verdict_date")


# --- facility table -------------------------------------------------------

FACILITY_COLUMNS = cleaning.CLEAN_FACILITY_COLUMNS + ["verdict_date", "review_flag", "surface_code"]


def facility_surfaces(clean_equipment: DataFrame) -> DataFrame:
    """Per facility with surfacing rows: the lowest surfacing type code
    (null only when all are null).  Aggregated map-side before the shuffle,
    so facilities with hundreds of rows cost no more than others."""
    return (surface_rows(clean_equipment)
            .groupBy("facility_id").agg(F.min("type_code").alias("surface_code")))


def one_location(clean_facilities: DataFrame) -> DataFrame:
    """One row per facility: smallest lat, then lng (nulls last), then address."""
    order = [F.col("lat").asc(), F.col("lng").asc_nulls_last(), F.col("address").asc_nulls_last()]
    return first_per_key(clean_facilities, "facility_id", order)


def facility_table(clean_facilities: DataFrame, clean_inspections: DataFrame,
                   clean_equipment: DataFrame) -> DataFrame:
    """Published facilities: located, inspected and surfaced, one row per facility."""
    latest = latest_inspection(clean_inspections).select("facility_id", "verdict_date", "review_flag")
    return (one_location(clean_facilities)
            .join(latest, "facility_id", "inner")
            .join(facility_surfaces(clean_equipment), "facility_id", "inner")
            .select(*FACILITY_COLUMNS))


def facility_table_literal(clean_facilities_literal: DataFrame, clean_inspections: DataFrame,
                           clean_equipment: DataFrame) -> DataFrame:
    """The facility table as the legacy dashboard data holds it: codes
    keep their zeros (pass facilities cleaned with ``literal=True``),
    coordinates pass through 32-bit floats, and the review flag is the
    facility's lowest non-null flag next to its greatest verdict date."""
    verdicts = (clean_inspections.where(F.col("facility_id").isNotNull())
                .groupBy("facility_id")
                .agg(F.max("verdict_date").alias("verdict_date"),
                     F.min("review_flag").alias("review_flag")))
    located = one_location(clean_facilities_literal).withColumns(
        {"lat": to_float32(F.col("lat")), "lng": to_float32(F.col("lng"))})
    return (located
            .join(verdicts, "facility_id", "inner")
            .join(facility_surfaces(clean_equipment), "facility_id", "inner")
            .select(*FACILITY_COLUMNS))


# --- accident, equipment and manager tables -------------------------------


def accident_table(clean_accidents: DataFrame) -> DataFrame:
    """Accidents with an upper-case 'R' cause, first arrival per accident id."""
    rows = clean_accidents.where(F.col("cause_code").startswith(V.PUBLISHED_CAUSE_PREFIX))
    return first_per_key(rows, "accident_id", arrival_order()).select(*cleaning.ACCIDENT_COLUMNS)


def equipment_table(clean_equipment: DataFrame) -> DataFrame:
    """Every piece of equipment, surfacing included: first listing per id."""
    return first_per_key(clean_equipment, "equipment_id", arrival_order()).select(
        *cleaning.EQUIPMENT_COLUMNS)


def manager_table(clean_managers: DataFrame) -> DataFrame:
    """Managers with a known type: per manager the lowest facility id, then
    the lowest type; start and end dates are not published."""
    rows = clean_managers.where(F.col("manager_type").isNotNull())
    order = [F.col("facility_id").asc(), F.col("manager_type").asc()]
    return first_per_key(rows, "manager_id", order).select("manager_id", "facility_id", "manager_type")
