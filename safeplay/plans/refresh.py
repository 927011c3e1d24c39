"""The daily full reload: stage, build, check and publish the eight tables.

The run is a sequence of stages, each writing Parquet under one run folder
and then a small completion marker with a fingerprint of the feeds.  A
restarted run skips every stage that was completed from the same feeds, so
staged pages are never fetched or parsed again, while a stage interrupted
mid-write, or made from other feeds, is rewritten in full.  All tables are
built and checked before any is published; publishing writes the clean rows
of every table and only then the release marker, so readers never see a
partial release.  Withheld rows go to a quarantine folder with the rule they
broke.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from safeplay.plans import cleaning, regions, tables
from safeplay.plans.managers import feed_completeness
from safeplay.plans.quality import flag_violations
from safeplay.schemas import CONTRACTS
from safeplay.sinks.files import read_if_any, write_csv, write_json_lines, write_parquet

TABLE_KEYS = {
    "facility_table": "facility_id",
    "accident_table": "accident_id",
    "accident_causes": "cause_code",
    "surface_types": "surface_code",
    "equipment_table": "equipment_id",
    "manager_table": "manager_id",
    "operation_types": "operation_code",
    "place_types": "place_code",
}

INPUTS = ["facility_items", "location_rows", "inspection_items", "equipment_items", "accident_items", "feed_pages",
          "code_items"]

REPORT_COLUMNS = ["table_name", "row_count", "withheld_rows", "published_rows", "status"]

def export_order(name: str) -> list:
    """Row order of a table's single-file CSV export: by key; equipment by
    facility with unassigned items first; managers by manager, then facility."""
    orders = {
        "facility_table": [F.col("facility_id").asc()],
        "accident_table": [F.col("accident_id").asc()],
        "accident_causes": [F.col("cause_code").asc(), F.col("cause_name").asc()],
        "surface_types": [F.col("surface_code").asc(), F.col("surface_name").asc()],
        "equipment_table": [F.col("facility_id").asc_nulls_first(), F.col("equipment_id").asc()],
        "manager_table": [F.col("manager_id").asc(), F.col("facility_id").asc()],
        "operation_types": [F.col("operation_code").asc(), F.col("operation_name").asc()],
        "place_types": [F.col("place_code").asc(), F.col("place_name").asc()],
    }
    return orders[name]


class StoppedForTest(RuntimeError):
    """Raised by ``daily_refresh(stop_before=...)`` to simulate a stop."""


def fingerprint(df: DataFrame) -> str:
    """A value that changes with the rows of a table, but not with their order or their files."""
    row = F.xxhash64(*df.columns)
    sums = df.agg(F.count("*"), F.sum(row.cast("decimal(20,0)")), F.bit_xor(row)).first()
    return "-".join(str(v or 0) for v in sums)


def _done(spark: SparkSession, path: str, feeds: str) -> bool:
    marker = read_if_any(spark, path + "/_done")
    return marker is not None and [r.feeds for r in marker.collect()] == [feeds]


def _mark(spark: SparkSession, path: str, feeds: str) -> None:
    spark.createDataFrame([(feeds,)], "feeds string").write.mode("overwrite").parquet(path + "/_done")


def _stage(spark, root, name, feeds, build, stop_before=None):
    """Run ``build(path)`` unless stage ``name`` already completed in this run folder from the same feeds."""
    path = f"{root}/{name}"
    if _done(spark, path, feeds):
        return path
    if stop_before == name:
        raise StoppedForTest(name)
    # While the stage is rewritten it belongs to no feeds.
    _mark(spark, path, "")
    build(path)
    _mark(spark, path, feeds)
    return path


def write_withheld(df: DataFrame, path: str) -> tuple[int, int]:
    """Writes the rows of a table that have a ``broken_rule`` and returns the table's rows and its withheld rows,
    counted on the way."""
    counts = Observation()
    seen = df.observe(counts, F.count(F.lit(1)).alias("rows"), F.count("broken_rule").alias("withheld"))
    write_parquet(seen.where(F.col("broken_rule").isNotNull()), path)
    return counts.get["rows"], counts.get["withheld"]


def stage_feeds(register, path: str) -> None:
    """Write the staged clean tables, the quarantine of rejected rows and the
    completeness of the paged scans under ``path``.  Manager pages are parsed
    once; every later step reads the staged items."""
    spark = register.spark
    write_parquet(register.manager_items, f"{path}/manager_items")
    write_parquet(register.clean_facilities, f"{path}/clean_facilities")
    write_parquet(register.clean_inspections, f"{path}/clean_inspections")
    write_parquet(register.clean_equipment, f"{path}/clean_equipment")
    write_parquet(register.clean_accidents, f"{path}/clean_accidents")
    staged_items = spark.read.parquet(f"{path}/manager_items")
    write_parquet(cleaning.clean_managers(staged_items), f"{path}/clean_managers")
    write_parquet(cleaning.rejects(register.facility_items, register.equipment_items,
                                   register.inspection_items, register.accident_items, staged_items),
                  f"{path}/rejects")
    write_parquet(feed_completeness(register.feed_pages), f"{path}/completeness")


def daily_refresh(register, root: str, stop_before: str = None,
                  single_file_tables=("facility_table",)) -> DataFrame:
    """Run (or resume) the reload under ``root``; returns the per-table report.

    ``register`` is a :class:`safeplay.context.Register` over the raw feeds.
    Every table is exported as CSV parts sorted across parts by its export
    order; tables named in ``single_file_tables`` also get one sorted file.
    """
    spark = register.spark
    feeds = " ".join(fingerprint(register.feed(name)) for name in INPUTS)
    staged = _stage(spark, root, "staged", feeds, lambda path: stage_feeds(register, path), stop_before)

    def build_tables(path):
        ce = spark.read.parquet(f"{staged}/clean_equipment")
        ci = spark.read.parquet(f"{staged}/clean_inspections")
        built = {
            "facility_table": tables.facility_table(spark.read.parquet(f"{staged}/clean_facilities"), ci, ce),
            "accident_table": tables.accident_table(spark.read.parquet(f"{staged}/clean_accidents")),
            "accident_causes": register.accident_causes,
            "surface_types": tables.surface_types(ce),
            "equipment_table": tables.equipment_table(ce),
            "manager_table": tables.manager_table(spark.read.parquet(f"{staged}/clean_managers")),
            "operation_types": register.operation_types,
            "place_types": register.place_types,
        }
        for name, df in built.items():
            write_parquet(df, f"{path}/{name}")

    built_path = _stage(spark, root, "built", feeds, build_tables, stop_before)

    def check_tables(path):
        counts = []
        for name in TABLE_KEYS:
            flagged = flag_violations(spark.read.parquet(f"{built_path}/{name}"), CONTRACTS[name])
            counts.append((name, *write_withheld(flagged, f"{path}/{name}")))
        write_parquet(spark.createDataFrame(counts, "table_name string, row_count bigint, withheld_rows bigint"),
                      f"{path}/_counts")

    checked = _stage(spark, root, "checked", feeds, check_tables, stop_before)

    incomplete = (spark.read.parquet(f"{staged}/completeness").where(~F.col("complete")).limit(1).count() > 0)

    def publish(path):
        withheld_rows = {r.table_name: r.withheld_rows for r in spark.read.parquet(f"{checked}/_counts").collect()}
        for name, key in TABLE_KEYS.items():
            if name == "manager_table" and incomplete:
                continue
            clean = spark.read.parquet(f"{built_path}/{name}")
            if withheld_rows[name]:
                clean = flag_violations(clean, CONTRACTS[name]).where(F.col("broken_rule").isNull()).drop("broken_rule")
            write_parquet(clean, f"{path}/parquet/{name}")
            write_parquet(spark.read.parquet(f"{checked}/{name}"), f"{path}/withheld/{name}")
        for name, key in TABLE_KEYS.items():
            if name == "manager_table" and incomplete:
                continue
            snapshot = spark.read.parquet(f"{path}/parquet/{name}")
            write_csv(snapshot, f"{path}/csv/{name}", sort_by=export_order(name))
            if name in single_file_tables:
                write_csv(snapshot, f"{path}/csv_single/{name}", single_file=True, sort_by=export_order(name))
            write_json_lines(snapshot, f"{path}/json/{name}", key)
        fac = spark.read.parquet(f"{path}/parquet/facility_table")
        profile = regions.region_profile(fac, spark.read.parquet(f"{path}/parquet/place_types"),
                                         spark.read.parquet(f"{staged}/clean_equipment"))
        write_parquet(profile, f"{path}/parquet/region_profile")
        write_json_lines(regions.profile_json(spark.read.parquet(f"{path}/parquet/region_profile")),
                         f"{path}/json/profile_json", "region")

    _stage(spark, root, "published", feeds, publish, stop_before)

    kept = (F.col("table_name") == "manager_table") & F.lit(incomplete)
    report = spark.read.parquet(f"{checked}/_counts").withColumns({
        "published_rows": F.when(kept, 0).otherwise(F.col("row_count") - F.col("withheld_rows")).cast("bigint"),
        "status": F.when(kept, "incomplete").otherwise("published")})
    write_parquet(report, f"{root}/report")
    return spark.read.parquet(f"{root}/report").select(*REPORT_COLUMNS)
