"""Declared schemas of the raw feeds and contracts of the published tables.

Feeds are read with these schemas, never inferred: every feed field is text
exactly as the service sends it, so '007' stays '007' until a cleaning job
decides what it means.
"""

from pyspark.sql import types as T


def _text(*names):
    return [T.StructField(n, T.StringType(), True) for n in names]


ARRIVAL = [
    T.StructField("page_no", T.IntegerType(), True),
    T.StructField("item_pos", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
]

# Arrival order of a feed row: the pull, then the page, then the position.
ARRIVAL_ORDER = ["fetched_at", "page_no", "item_pos"]
# Rows equal in these columns are copies of one delivered item.
ARRIVAL_POSITION = ["page_no", "item_pos", "fetched_at"]

FACILITY_FIELDS = [
    "code1", "code2", "name", "ownership", "setting",
    "place_code", "mandate", "operation_code",
]

FEEDS = {
    "facility_items": T.StructType(_text("facility_id", *FACILITY_FIELDS) + ARRIVAL),
    "equipment_items": T.StructType(
        _text("equipment_id", "facility_id", "asset_no", "checked_by", "checked_on",
              "type_code", "type_name", "install_test_no") + ARRIVAL),
    "inspection_items": T.StructType(
        _text("request_no", "facility_id", "test_type", "installed_on", "valid_until",
              "passed", "tested_on", "agency_code", "verdict_date", "review_flag") + ARRIVAL),
    "accident_items": T.StructType(
        _text("accident_id", "accident_date", "description", "action_taken",
              "cause_code", "code1", "code2") + ARRIVAL),
    "feed_pages": T.StructType([
        T.StructField("feed", T.StringType(), True),
        T.StructField("pull_id", T.LongType(), True),
        T.StructField("page_no", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]),
    "code_items": T.StructType(
        _text("code_group", "code", "code_name")
        + [T.StructField("item_pos", T.IntegerType(), True)]),
    "location_rows": T.StructType([
        T.StructField("row_no", T.LongType(), True),
        T.StructField("facility_id", T.LongType(), True),
        T.StructField("address", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lng", T.DoubleType(), True),
    ]),
    "geo_hits": T.StructType([
        T.StructField("address", T.StringType(), True),
        T.StructField("hit_no", T.IntegerType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lng", T.DoubleType(), True),
    ]),
}

# Pages of full scans look like those of single pulls.
FEEDS["scan_pages"] = FEEDS["feed_pages"]

# Item tags of one manager-feed XML page, and the columns they become.
MANAGER_TAGS = [
    ("csSeq", "manager_id"),
    ("ciSeq", "facility_id"),
    ("name17", "manager_type"),
    ("csStart", "started_on"),
    ("csEnd", "ended_on"),
]

FACILITY_TABLE = T.StructType([
    T.StructField("facility_id", T.LongType()),
    T.StructField("facility_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("ownership", T.StringType()),
    T.StructField("setting", T.StringType()),
    T.StructField("place_code", T.StringType()),
    T.StructField("mandate", T.StringType()),
    T.StructField("operation_code", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("verdict_date", T.DateType()),
    T.StructField("review_flag", T.StringType()),
    T.StructField("surface_code", T.StringType()),
])


class TableContract:
    """Database limits of one published table.

    ``key`` is the primary key (its columns are never null), ``not_null``
    further required columns, ``max_length`` the character limit of text
    columns and ``int_columns`` the ids that must fit a signed 32-bit integer.
    """

    def __init__(self, name, key, not_null=(), max_length=None, int_columns=()):
        self.name = name
        self.key = list(key)
        self.not_null = list(not_null)
        self.max_length = dict(max_length or {})
        self.int_columns = list(int_columns)


CONTRACTS = {
    "facility_table": TableContract(
        "facility_table", ["facility_id", "facility_code"],
        max_length={"facility_code": 20, "name": 255, "address": 255, "ownership": 10,
                    "setting": 10, "mandate": 10, "place_code": 10, "operation_code": 10,
                    "surface_code": 10, "review_flag": 5},
        int_columns=["facility_id"]),
    "accident_table": TableContract(
        "accident_table", ["accident_id"], not_null=["facility_code"],
        max_length={"accident_date": 10, "description": 1000, "action_taken": 1000,
                    "cause_code": 10, "facility_code": 20},
        int_columns=["accident_id"]),
    "accident_causes": TableContract(
        "accident_causes", ["cause_code"], not_null=["cause_name"],
        max_length={"cause_code": 10, "cause_name": 20}),
    "surface_types": TableContract(
        "surface_types", ["surface_code"], not_null=["surface_name"],
        max_length={"surface_code": 10, "surface_name": 10}),
    "equipment_table": TableContract(
        "equipment_table", ["equipment_id"],
        max_length={"asset_no": 10, "checked_by": 20, "checked_on": 10, "type_code": 10,
                    "type_name": 30, "install_test_no": 50},
        int_columns=["equipment_id", "facility_id"]),
    "manager_table": TableContract(
        "manager_table", ["manager_id"], max_length={"manager_type": 10},
        int_columns=["manager_id", "facility_id"]),
    "operation_types": TableContract(
        "operation_types", ["operation_code"],
        max_length={"operation_code": 10, "operation_name": 10}),
    "place_types": TableContract(
        "place_types", ["place_code"], not_null=["place_name"],
        max_length={"place_code": 10, "place_name": 10}),
}
