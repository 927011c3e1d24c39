"""Cleaning jobs: raw feed rows to staged clean tables, plus their rejects.

Each feed has one ``classify_*`` step that decides, row by row, whether the
row is dropped (it carries no usable record), rejected (a record with an
invalid id, a missing required field or an impossible date; it goes to the
quarantine with a reason) or kept.  ``clean_*`` returns the kept rows with
their arrival position, which later jobs use as a tie-break;
``rejects`` returns the quarantined rows of all feeds.

Empty strings become null as the last step, so a field that is present but
empty passes a "non-null" requirement and is stored as null.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safeplay.functions import (
    collapse_whitespace,
    empty_to_null,
    integer_code,
    is_digits,
    is_id,
    literal_code,
    normalized_code,
    parse_date,
    to_id,
)
from safeplay.operators.dedup import any_null, arrival_order, distinct_arrivals, first_per_key
from safeplay.schemas import FACILITY_FIELDS

BAD_ID = "bad_id"
MISSING_REQUIRED = "missing_required"
BAD_DATE = "bad_date"


def _nullify_empty(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: empty_to_null(F.col(c)) for c in cols})


# --- facilities -----------------------------------------------------------

def classify_facilities(raw: DataFrame) -> DataFrame:
    """Facility rows with ``reason``: bad_id for a serial that is not digits
    only, missing_required when one of the eight fields is null."""
    reason = (
        F.when(~is_id(F.col("facility_id")), F.lit(BAD_ID))
        .when(any_null(FACILITY_FIELDS), F.lit(MISSING_REQUIRED))
    )
    return raw.withColumn("reason", reason)


def first_seen_serials(raw: DataFrame) -> DataFrame:
    """The earliest arrival of each integer serial among rows with a
    digits-only facility_id ('0123' and '123' are one serial)."""
    rows = raw.where(is_id(F.col("facility_id"))).withColumn(
        "facility_id", to_id(F.col("facility_id")))
    return first_per_key(rows, "facility_id", arrival_order())


def lowest_serial_per_code(df: DataFrame, code_col: str = "facility_code") -> DataFrame:
    """Per facility code, the row of the numerically lowest serial."""
    return first_per_key(df, code_col, [F.col("facility_id").asc()])


def facilities_before_location(raw: DataFrame, literal: bool = False) -> DataFrame:
    """Kept facility rows: first arrival per serial, then one serial per
    facility code (the lowest).  Deduplication happens before locations are
    attached, so a code whose winning serial has no location disappears."""
    kept = classify_facilities(raw).where(F.col("reason").isNull()).drop("reason")
    first = first_seen_serials(kept)
    make_code = literal_code if literal else normalized_code
    coded = first.withColumn("facility_code", make_code(F.col("code1"), F.col("code2")))
    return lowest_serial_per_code(coded)


FACILITY_TEXT = ["facility_code", "name", "ownership", "setting", "place_code",
                 "mandate", "operation_code", "address"]
CLEAN_FACILITY_COLUMNS = ["facility_id", "facility_code", "name", "ownership", "setting",
                          "place_code", "mandate", "operation_code", "address", "lat", "lng"]


def clean_facilities(raw: DataFrame, locations: DataFrame, literal: bool = False) -> DataFrame:
    """Located clean facilities: one row per location row with a latitude
    (a facility with two such rows appears twice; null lng or address survive)."""
    facilities = facilities_before_location(raw, literal)
    located = locations.where(F.col("lat").isNotNull()).select(
        "facility_id", "address", "lat", "lng")
    joined = facilities.join(located, "facility_id", "inner")
    return _nullify_empty(joined, FACILITY_TEXT).select(*CLEAN_FACILITY_COLUMNS)


# --- accidents ------------------------------------------------------------

def classify_accidents(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Accident rows counted once per arrival position, without those that
    name no facility (null code1); ``reason`` is bad_id unless the accident
    id and both code parts are digits only.  ``dedupe=False`` keeps copies,
    for callers that pick one row per key and so cannot be affected by them."""
    rows = (distinct_arrivals(raw) if dedupe else raw).where(F.col("code1").isNotNull())
    ok = is_id(F.col("accident_id")) & is_digits(F.col("code1")) & is_digits(F.col("code2"))
    return rows.withColumn("reason", F.when(~ok, F.lit(BAD_ID)))


ACCIDENT_COLUMNS = ["accident_id", "accident_date", "description", "action_taken",
                    "cause_code", "facility_code"]


def clean_accidents(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Clean accidents with their arrival position; no deduplication by id."""
    kept = classify_accidents(raw, dedupe).where(F.col("reason").isNull())
    shaped = kept.select(
        to_id(F.col("accident_id")).alias("accident_id"),
        "accident_date",
        collapse_whitespace(F.col("description")).alias("description"),
        collapse_whitespace(F.col("action_taken")).alias("action_taken"),
        "cause_code",
        integer_code(F.col("code1"), F.col("code2")).alias("facility_code"),
        "fetched_at", "page_no", "item_pos",
    )
    return _nullify_empty(shaped, ACCIDENT_COLUMNS[1:])


# --- equipment ------------------------------------------------------------

EQUIPMENT_TEXT = ["asset_no", "checked_by", "checked_on", "type_code", "type_name",
                  "install_test_no"]
EQUIPMENT_COLUMNS = ["equipment_id", "facility_id"] + EQUIPMENT_TEXT


def classify_equipment(raw: DataFrame) -> DataFrame:
    ok = is_id(F.col("equipment_id")) & is_id(F.col("facility_id"))
    return raw.withColumn("reason", F.when(~ok, F.lit(BAD_ID)))


def clean_equipment(raw: DataFrame) -> DataFrame:
    """Every listing with integer ids (repeated listings kept), with arrival position."""
    kept = classify_equipment(raw).where(F.col("reason").isNull())
    shaped = kept.select(
        to_id(F.col("equipment_id")).alias("equipment_id"),
        to_id(F.col("facility_id")).alias("facility_id"),
        *EQUIPMENT_TEXT, "fetched_at", "page_no", "item_pos",
    )
    return _nullify_empty(shaped, EQUIPMENT_TEXT)


# --- inspections ----------------------------------------------------------

INSPECTION_TEXT = ["request_no", "test_type", "installed_on", "valid_until", "passed",
                   "tested_on", "agency_code", "review_flag"]
INSPECTION_COLUMNS = ["request_no", "facility_id", "test_type", "installed_on", "valid_until",
                      "passed", "tested_on", "agency_code", "verdict_date", "review_flag"]


def classify_inspections(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Verdicts counted once per arrival position, without rows lacking a
    request number or a verdict date; ``reason`` is bad_date when the verdict
    date is not a real date in a known layout.  ``verdict`` holds the parsed
    date.  ``dedupe=False`` keeps copies (see ``classify_accidents``)."""
    rows = (distinct_arrivals(raw) if dedupe else raw).where(
        F.col("request_no").isNotNull()
        & F.col("verdict_date").isNotNull()
        & (F.col("verdict_date") != ""))
    parsed = rows.withColumn("verdict", parse_date(F.col("verdict_date")))
    return parsed.withColumn("reason", F.when(F.col("verdict").isNull(), F.lit(BAD_DATE)))


def clean_inspections(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Clean verdicts (passes and fails) with their arrival position; a
    facility_id that is not digits only becomes null and the row stays."""
    kept = classify_inspections(raw, dedupe).where(F.col("reason").isNull())
    shaped = kept.select(
        "request_no",
        to_id(F.col("facility_id")).alias("facility_id"),
        "test_type", "installed_on", "valid_until", "passed", "tested_on", "agency_code",
        F.col("verdict").alias("verdict_date"),
        "review_flag", "fetched_at", "page_no", "item_pos",
    )
    return _nullify_empty(shaped, INSPECTION_TEXT)


# --- managers -------------------------------------------------------------

MANAGER_COLUMNS = ["manager_id", "facility_id", "manager_type", "started_on", "ended_on"]


def classify_managers(items: DataFrame) -> DataFrame:
    """Parsed manager items with ``reason`` bad_id unless both ids are digits only."""
    ok = is_id(F.col("manager_id")) & is_id(F.col("facility_id"))
    return items.withColumn("reason", F.when(~ok, F.lit(BAD_ID)))


def clean_managers(items: DataFrame) -> DataFrame:
    """Clean manager rows (no deduplication; null types and dates kept),
    with the pull and page position they came from."""
    kept = classify_managers(items).where(F.col("reason").isNull())
    shaped = kept.select(
        to_id(F.col("manager_id")).alias("manager_id"),
        to_id(F.col("facility_id")).alias("facility_id"),
        "manager_type", "started_on", "ended_on",
        "pull_id", "page_no", "item_pos", "fetched_at",
    )
    return _nullify_empty(shaped, ["manager_type", "started_on", "ended_on"])


# --- quarantine -----------------------------------------------------------

REJECT_COLUMNS = ["feed", "pull_id", "page_no", "item_pos", "fetched_at", "reason"]


def _rejected(classified: DataFrame, feed: str, with_pull: bool = False) -> DataFrame:
    pull = F.col("pull_id") if with_pull else F.lit(None).cast("bigint")
    return classified.where(F.col("reason").isNotNull()).select(
        F.lit(feed).alias("feed"), pull.alias("pull_id"), "page_no", "item_pos",
        "fetched_at", "reason")


def rejects(facility_raw, equipment_raw, inspection_raw, accident_raw, manager_items) -> DataFrame:
    """Every row a cleaning job rejects, once per arrival position, with one reason."""
    parts = [
        _rejected(classify_facilities(facility_raw), "facilities"),
        _rejected(classify_equipment(equipment_raw), "equipment"),
        _rejected(classify_inspections(inspection_raw, dedupe=False), "inspections"),
        _rejected(classify_accidents(accident_raw, dedupe=False), "accidents"),
        _rejected(classify_managers(manager_items), "managers", with_pull=True),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()
