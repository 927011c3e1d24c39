"""One function per named job of the register, each taking ``(spark, folder)``.

``folder`` holds the raw feeds as Parquet (``facility_items.parquet``, …).
Each function returns the job's result as a lazy DataFrame with the
documented columns; jobs whose purpose is to write (exports, refresh,
streaming) do their writes under the session's shared checkpoint folder
and return what they wrote, read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplay.context import Register
from safeplay.functions import integer_code, is_id, literal_code, normalized_code, to_id
from safeplay.operators import components, geocoding, proximity
from safeplay.plans import (
    accidents,
    cleaning,
    equipment,
    exports,
    history,
    inspections,
    managers,
    overview,
    prediction,
    quality,
    refresh,
    regions,
    release,
    scans,
    tables,
)
from safeplay.schemas import FACILITY_TABLE
from safeplay.session import run_folder, stored
from safeplay.sinks import files
from safeplay.sinks.files import write_parquet
from safeplay.sinks.keyed_store import BucketedTable
from safeplay.sinks.releases import Releases
from safeplay.sources.feeds import stream_source_path
from safeplay.streaming import accidents as stream_accidents
from safeplay.streaming import ingest as stream_ingest
from safeplay.streaming import inspections as stream_inspections

# --- cleaning ---------------------------------------------------------------


def clean_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Located clean facilities: valid serials, first arrival per serial,
    lowest serial per facility code."""
    return Register(spark, folder).clean_facilities


def clean_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents that name a valid facility code, white space collapsed."""
    return Register(spark, folder).clean_accidents.select(*cleaning.ACCIDENT_COLUMNS)


def clean_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment listings with integer ids, repeated listings kept."""
    return Register(spark, folder).clean_equipment.select(*cleaning.EQUIPMENT_COLUMNS)


def clean_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts with a request number and a real verdict date."""
    return Register(spark, folder).clean_inspections.select(*cleaning.INSPECTION_COLUMNS)


def manager_page_parse(spark: SparkSession, folder: str) -> DataFrame:
    """One text row per item of the usable manager-feed pages."""
    return Register(spark, folder).manager_items.drop("fetched_at")


def clean_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Manager rows with integer ids; null types and dates kept."""
    return Register(spark, folder).clean_managers.select(*cleaning.MANAGER_COLUMNS)


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every row a cleaning job rejects, with its feed, position and reason."""
    r = Register(spark, folder)
    return cleaning.rejects(r.facility_items, r.equipment_items, r.inspection_items,
                            r.accident_items, r.manager_items)


def dedup_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """The first arrival of each facility serial."""
    return cleaning.first_seen_serials(Register(spark, folder).facility_items)


def dedup_lowest_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per facility code: the lowest serial and how many serials claim it."""
    first = cleaning.first_seen_serials(Register(spark, folder).facility_items)
    coded = (first.where(F.col("code1").isNotNull() & F.col("code2").isNotNull())
             .withColumn("facility_code", normalized_code(F.col("code1"), F.col("code2"))))
    return coded.groupBy("facility_code").agg(
        F.min("facility_id").alias("facility_id"),
        F.count(F.lit(1)).alias("serial_count"))


def facility_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The literal, normalised and integer key of every facility feed row."""
    rows = Register(spark, folder).facility_items.where(
        F.col("code1").isNotNull() & F.col("code2").isNotNull())
    c1, c2 = F.col("code1"), F.col("code2")
    return rows.select("page_no", "item_pos", "fetched_at",
                       literal_code(c1, c2).alias("literal_code"),
                       normalized_code(c1, c2).alias("normalized_code"),
                       integer_code(c1, c2).alias("integer_code"))


# --- dimensions and published tables --------------------------------------


def accident_causes(spark: SparkSession, folder: str) -> DataFrame:
    """The accident-cause dimension: distinct (code, name) pairs of code list CID022."""
    return Register(spark, folder).accident_causes


def operation_types(spark: SparkSession, folder: str) -> DataFrame:
    """The operation-type dimension: distinct (code, name) pairs of code list CID002."""
    return Register(spark, folder).operation_types


def place_types(spark: SparkSession, folder: str) -> DataFrame:
    """The place-type dimension: distinct (code, name) pairs of code list CID001."""
    return Register(spark, folder).place_types


def surface_types(spark: SparkSession, folder: str) -> DataFrame:
    """The surface dimension: each surfacing type code with its material class."""
    return Register(spark, folder).surface_types


def latest_inspection(spark: SparkSession, folder: str) -> DataFrame:
    """Each facility's latest verdict as a whole row (date, then request number, then arrival)."""
    return Register(spark, folder).latest_inspection.select(*tables.LATEST_COLUMNS)


def latest_inspection_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Each facility's latest verdict date paired with every review flag it ever had."""
    return tables.latest_inspection_literal(Register(spark, folder).inspection_rows)


def facility_table(spark: SparkSession, folder: str) -> DataFrame:
    """The published facility table: located, inspected and surfaced, one row per facility."""
    return Register(spark, folder).facility_table


def facility_table_literal(spark: SparkSession, folder: str) -> DataFrame:
    """The facility table with codes as sent, 32-bit coordinates and the lowest review flag."""
    return Register(spark, folder).facility_table_literal


def accident_table(spark: SparkSession, folder: str) -> DataFrame:
    """The published accident table: upper-case 'R' causes, first arrival per accident."""
    return Register(spark, folder).accident_table


def equipment_table(spark: SparkSession, folder: str) -> DataFrame:
    """The published equipment table: first listing of every piece of equipment."""
    return Register(spark, folder).equipment_table


def manager_table(spark: SparkSession, folder: str) -> DataFrame:
    """The published manager table: managers with a type, lowest facility per manager."""
    return Register(spark, folder).manager_table


# --- regional analytics ---------------------------------------------------


def region_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The region of each published facility, from the start of its address."""
    return regions.region_assignment(Register(spark, folder).facility_table)


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Private, public, mandatory, non-mandatory, outdoor and indoor counts for 17 regions."""
    return regions.category_counts(Register(spark, folder).facility_table)


def ownership_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-number private and public shares per region."""
    return regions.ownership_shares(Register(spark, folder).facility_table)


def region_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Published facilities in each of the 17 regions."""
    return regions.region_totals(Register(spark, folder).facility_table)


def top_places(spark: SparkSession, folder: str) -> DataFrame:
    """The five most common place types per region, named."""
    r = Register(spark, folder)
    return regions.top_places(r.facility_table, r.place_types)


def surface_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every surfacing code per region, ranked by facilities, with its material."""
    r = Register(spark, folder)
    return regions.surface_mix(r.facility_table, r.clean_equipment)


def region_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The 17-region dashboard profile: shares, counts, top places, top surfaces."""
    r = Register(spark, folder)
    return regions.region_profile(r.facility_table, r.place_types, r.clean_equipment)


def region_profile_literal(spark: SparkSession, folder: str) -> DataFrame:
    """The profile with national lists, code-order surfaces and 충남's short name only."""
    r = Register(spark, folder)
    return regions.region_profile_literal(r.facility_table, r.place_types, r.clean_equipment)


def profile_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's profile as one compact JSON document."""
    return regions.profile_json(region_profile(spark, folder))


# --- accidents --------------------------------------------------------------


def accident_facility_match(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean accident with its facility and region, flagged when unmatched."""
    r = Register(spark, folder)
    return accidents.accident_facility_match(r.clean_accidents, r.facility_table)


def accidents_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Published accidents per region and cause (unmatched under a null region)."""
    r = Register(spark, folder)
    return accidents.accidents_by_region(r.accident_table, r.facility_table)


def accidents_by_cause_month(spark: SparkSession, folder: str) -> DataFrame:
    """Published accidents per month and cause."""
    return accidents.accidents_by_cause_month(Register(spark, folder).accident_table)


def accident_rate_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per thousand published facilities in each region."""
    r = Register(spark, folder)
    return accidents.accident_rate_by_region(r.accident_table, r.facility_table)


def repeat_accident_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities with two accidents at most a year apart."""
    r = Register(spark, folder)
    return accidents.repeat_accident_facilities(r.accident_table, r.facility_table)


def accidents_by_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Accident rates of published facilities by surfacing code."""
    r = Register(spark, folder)
    return accidents.accidents_by_surface(r.facility_table, r.accident_table)


def accidents_by_place_type(spark: SparkSession, folder: str) -> DataFrame:
    """Accident rates of published facilities by place type."""
    r = Register(spark, folder)
    return accidents.accidents_by_place_type(r.facility_table, r.accident_table, r.place_types)


def accident_rate_by_setting(spark: SparkSession, folder: str) -> DataFrame:
    """Accident rates of indoor and outdoor facilities."""
    r = Register(spark, folder)
    return accidents.accident_rate_by_setting(r.facility_table, r.accident_table)


def accident_rate_by_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Accident rates by the facility's number of failed verdicts (0, 1, 2, 3 or more)."""
    r = Register(spark, folder)
    return accidents.accident_rate_by_upkeep(r.facility_table, r.accident_table, r.clean_inspections)


def approx_distinct_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct facility codes with accidents per cause (HyperLogLog++)."""
    table = Register(spark, folder).accident_table
    return table.groupBy("cause_code").agg(
        F.approx_count_distinct("facility_code", rsd=0.01).cast("bigint").alias("facility_estimate"))


# --- equipment ------------------------------------------------------------


def orphan_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment naming facility serials that the facility feed never lists."""
    r = Register(spark, folder)
    return equipment.orphan_equipment(r.clean_equipment, r.facility_items)


def duplicate_install_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Installation-test numbers used by equipment of several facilities."""
    return equipment.duplicate_install_numbers(Register(spark, folder).equipment_table)


def facilities_without_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Inspected clean facilities without any surfacing row."""
    r = Register(spark, folder)
    return equipment.facilities_without_surface(r.clean_facilities, r.latest_inspection, r.clean_equipment)


def equipment_per_place_type(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment count and average per published facility, by place type."""
    r = Register(spark, folder)
    return equipment.equipment_per_place_type(r.facility_table, r.equipment_table)


def equipment_check_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Per published facility: equipment, latest check date, unreadable check dates."""
    r = Register(spark, folder)
    return equipment.equipment_check_recency(r.facility_table, r.equipment_table)


def equipment_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment per region and type code over published facilities."""
    r = Register(spark, folder)
    return equipment.equipment_type_counts(r.equipment_table, r.facility_table)


def approx_top_equipment_types(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent equipment types per region."""
    return equipment.top_equipment_types(equipment_type_counts(spark, folder))


def surface_mix_by_setting(spark: SparkSession, folder: str) -> DataFrame:
    """Published facilities per setting and surfacing code."""
    return equipment.surface_mix_by_setting(Register(spark, folder).facility_table)


# --- inspections ----------------------------------------------------------


def uninspected_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Clean facilities with no usable verdict."""
    r = Register(spark, folder)
    inspected = r.inspection_rows.where(F.col("facility_id").isNotNull()).select("facility_id")
    return (r.clean_facilities.select("facility_id", "facility_code").distinct()
            .join(inspected, "facility_id", "left_anti"))


def inspection_pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Pass and fail counts and pass share by region and verdict year."""
    r = Register(spark, folder)
    return inspections.inspection_pass_rates(r.clean_inspections, r.facility_table)


def agency_pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Pass and fail counts and pass share by agency and test type."""
    return inspections.agency_pass_rates(Register(spark, folder).clean_inspections)


def inspection_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Days between successive verdict dates of each facility."""
    return inspections.inspection_intervals(Register(spark, folder).inspection_rows)


def reinspection_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """For each failed verdict, the next pass of the facility and the days until it."""
    return inspections.reinspection_turnaround(Register(spark, folder).clean_inspections)


def late_inspection_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts that arrived in a later pull more than 30 days after their date."""
    return inspections.late_inspection_rows(Register(spark, folder).clean_inspections)


def overdue_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """Published facilities whose latest verdict failed or whose validity lapsed."""
    r = Register(spark, folder)
    return inspections.overdue_inspections(r.facility_table, r.latest_inspection)


def validity_lapses_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Published facilities by the month their latest certificate lapses."""
    r = Register(spark, folder)
    return inspections.validity_lapses_by_month(r.facility_table, r.latest_inspection)


def approx_interval_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of inspection gaps per region."""
    r = Register(spark, folder)
    gaps = inspections.inspection_intervals(r.inspection_rows)
    regions_ = regions.with_region(r.facility_table).where(F.col("region").isNotNull())
    rows = gaps.join(regions_.select("facility_id", "region"), "facility_id")
    q = F.percentile_approx("gap_days", [0.5, 0.9], 10000)
    return rows.groupBy("region").agg(F.count(F.lit(1)).alias("interval_count"), q.alias("q")).select(
        "region", "interval_count", F.col("q")[0].cast("int").alias("median_gap_days"),
        F.col("q")[1].cast("int").alias("p90_gap_days"))


# --- managers -------------------------------------------------------------


def feed_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Each paged scan of the manager feed against its stated total."""
    return managers.feed_completeness(Register(spark, folder).feed_pages)


def manager_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: published facilities, those with a manager, and distinct managers."""
    r = Register(spark, folder)
    return managers.manager_coverage(r.facility_table, r.clean_managers)


def shared_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Managers responsible for more than one facility."""
    return managers.shared_managers(Register(spark, folder).clean_managers)


def manager_facility_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of facilities linked through shared managers."""
    rows = Register(spark, folder).clean_managers
    edges = rows.select(F.struct(F.lit(0).alias("kind"), F.col("facility_id").alias("id")).alias("src"),
                        F.struct(F.lit(1).alias("kind"), F.col("manager_id").alias("id")).alias("dst"))
    comp = components.connected_components(edges)
    nodes = comp.select(F.col("node.kind").alias("kind"), F.col("node.id").alias("id"),
                        F.col("component.id").alias("component_id"))
    sizes = nodes.groupBy("component_id").agg(
        F.count(F.when(F.col("kind") == 0, 1)).alias("facility_count"),
        F.count(F.when(F.col("kind") == 1, 1)).alias("manager_count"))
    facilities = nodes.where(F.col("kind") == 0).select(F.col("id").alias("facility_id"), "component_id")
    # Stored, so that the rows of one large component can be split over many tasks.
    return facilities.join(stored(sizes, "component_sizes"), "component_id").select(
        "facility_id", "component_id", "facility_count", "manager_count")


# --- facility register ----------------------------------------------------


def duplicate_facility_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Serials that are probably one facility: linked by a shared facility
    code or identical coordinates, transitively."""
    r = Register(spark, folder)
    items = r.facility_items.where(is_id(F.col("facility_id"))).select(
        to_id(F.col("facility_id")).alias("facility_id"), "code1", "code2")
    nodes = items.select("facility_id").distinct()
    by_code = (items.where(F.col("code1").isNotNull() & F.col("code2").isNotNull())
               .select("facility_id", normalized_code(F.col("code1"), F.col("code2")).alias("k")))
    located = (r.location_rows.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
               .join(nodes, "facility_id", "left_semi")
               .select("facility_id", F.struct("lat", "lng").alias("k")))
    edges = None
    for linked in (by_code, located):
        # Star edges: each serial to the smallest serial sharing its value,
        # so a value shared by many serials adds one edge per serial, not all pairs.
        hub = stored(linked.groupBy("k").agg(F.min("facility_id").alias("hub")), "shared_values")
        star = linked.join(hub, "k").select(F.col("facility_id").alias("src"), F.col("hub").alias("dst"))
        edges = star if edges is None else edges.unionByName(star)
    comp = components.connected_components(edges.where(F.col("src") != F.col("dst")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(stored(sizes, "component_sizes"), "component").where(F.col("group_size") >= 2)
            .select(F.col("node").alias("facility_id"), F.col("component").alias("group_id"), "group_size"))


def nearby_facility_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Published facilities within 50 m of each other (haversine)."""
    fac = Register(spark, folder).facility_table.select(F.col("facility_id").alias("id"), "lat", "lng")
    pairs = proximity.pairs_within(fac, 50.0)
    return pairs.select(F.col("id_a").alias("facility_id_a"), F.col("id_b").alias("facility_id_b"), "distance_m")


def facility_register_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current facility register, kept in a stored table pull by pull: the latest arrival of each serial wins."""
    table = BucketedTable(spark, run_folder(spark, "facility_register"), "facility_id")
    history.merge_new_pulls(table, Register(spark, folder).facility_items, history.merge_pulls_into_register)
    return history.stored_register(table)


def facility_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each facility's feed fields with its validity interval, kept in a stored table pull by pull."""
    table = BucketedTable(spark, run_folder(spark, "facility_history"), "facility_id")
    history.merge_new_pulls(table, Register(spark, folder).facility_items, history.merge_pulls_into_history)
    return history.stored_history(table)


def register_changes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """New and changed facilities per pull day."""
    return history.register_changes_by_day(history.facility_change_history(Register(spark, folder).facility_items))


def facility_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One readable row per published facility, asked for in SQL over views of the published tables."""
    return overview.ask(Register(spark, folder), "SELECT * FROM facility_overview")


def geocode_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Missing coordinates of location rows filled from geocoder answers."""
    r = Register(spark, folder)
    missing = r.location_rows.where(
        F.col("address").isNotNull() & (F.col("lat").isNull() | F.col("lng").isNull()))
    found = geocoding.geocode(missing.drop("lat", "lng"), r.geo_hits)
    return found.select("row_no", "facility_id", "address",
                        F.col("hit_lat").alias("lat"), F.col("hit_lng").alias("lng"))


def reverse_geocode(spark: SparkSession, folder: str) -> DataFrame:
    """The geocoder's address for each located row's exact coordinates."""
    r = Register(spark, folder)
    located = r.location_rows.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    found = geocoding.reverse_geocode(located.drop("address"), r.geo_hits)
    return found.select("row_no", "facility_id", "lat", "lng", F.col("hit_address").alias("address"))


def accident_inspection_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each accident's facility held a valid safety certificate on that day."""
    r = Register(spark, folder)
    return inspections.accident_inspection_status(r.accident_table, r.facility_table, r.inspection_rows)


# --- full scans -------------------------------------------------------------


def paged_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of every item in the complete scans of all feeds."""
    r = Register(spark, folder)
    return scans.scanned_fields(r.feed_pages.unionByName(r.feed("scan_pages")))


def facility_scan_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities that each full scan adds, removes or changes against the one before."""
    return scans.facility_scan_changes(Register(spark, folder).feed("scan_pages"))


def standing_release(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tables of each day's full scans into one standing place, and report what stands there after each day."""
    r = Register(spark, folder)
    place = Releases(spark, run_folder(spark, "standing_release"))
    return release.publish_scans(r.feed("scan_pages"), r.location_rows, place)


# --- checks, publishing and exports ---------------------------------------


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Codes with several names (all four dimensions) and place names with several codes."""
    r = Register(spark, folder)
    return quality.dimension_conflicts({
        "accident_causes": (r.accident_causes, "cause_code", "cause_name"),
        "operation_types": (r.operation_types, "operation_code", "operation_name"),
        "place_types": (r.place_types, "place_code", "place_name"),
        "surface_types": (r.surface_types, "surface_code", "surface_name"),
    })


def category_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Facility counts over every combination of region, ownership, setting and mandate."""
    return regions.category_cube(Register(spark, folder).facility_table)


def table_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the eight published tables that break a database limit, per rule."""
    return quality.table_contract_violations(Register(spark, folder).published())


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full reload into a new run folder and return its report."""
    return refresh.daily_refresh(Register(spark, folder), run_folder(spark, "daily_refresh"))


def refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a reload before it publishes, then restart it in the same run
    folder: staged feeds and built tables are reused, and the report is that
    of the completed run."""
    root = run_folder(spark, "refresh_restart")
    r = Register(spark, folder)
    try:
        refresh.daily_refresh(r, root, stop_before="published")
    except refresh.StoppedForTest:
        pass
    return refresh.daily_refresh(r, root)


def inspection_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the clean inspection verdicts newest first and read the export back with its line numbers."""
    place = Releases(spark, run_folder(spark, "inspection_export"))
    exports.export_inspections(Register(spark, folder).clean_inspections.select(*exports.INSPECTION_COLUMNS), place)
    return exports.exported_inspections(place)


def location_lookup_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the location lookup file from geocoder answers and read it back."""
    r = Register(spark, folder)
    place = Releases(spark, run_folder(spark, "location_lookup"))
    exports.refresh_location_lookup(r.location_rows, r.geo_hits, place)
    return exports.location_lookup(place)


def json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the accident table as JSON Lines and return (accident_id, line)."""
    table = Register(spark, folder).accident_table
    path = run_folder(spark, "json_export")
    write_parquet(files.json_lines(table, "accident_id"), path)
    return spark.read.parquet(path)


def csv_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the facility table as multi-part and single-file CSV and read
    the single file back with the table's schema."""
    root = run_folder(spark, "csv_export")
    snapshot = f"{root}/facility_table"
    write_parquet(Register(spark, folder).facility_table, snapshot)
    table = spark.read.parquet(snapshot)
    files.write_csv(table, f"{root}/multi_part")
    files.write_csv(table, f"{root}/single_file", single_file=True, sort_by="facility_id")
    return files.read_large_csv(spark, f"{root}/single_file", FACILITY_TABLE)


# --- prediction -----------------------------------------------------------


def accident_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the facility risk model, save it, write the scored table and return it."""
    r = Register(spark, folder)
    root = run_folder(spark, "risk_scores")
    scores = prediction.accident_risk_scores(
        r.facility_table, r.equipment_table, r.clean_inspections, r.accident_table, model_path=f"{root}/model")
    write_parquet(scores, f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")


def accident_cause_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train the cause classifier, save it, and predict held-out accidents' causes."""
    return prediction.accident_cause_classifier(
        Register(spark, folder).accident_table, model_path=run_folder(spark, "cause_model"))


# --- streaming ------------------------------------------------------------


def accident_stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the accident feed and count accidents per day and cause by timeliness."""
    root = run_folder(spark, "accident_stream")
    q = stream_accidents.start(spark, stream_source_path(folder, "accident_items"),
                               f"{root}/store", f"{root}/checkpoint")
    q.awaitTermination()
    return stream_accidents.daily_counts(spark, f"{root}/store")


def inspection_stream_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the inspection feed into a stored latest verdict per facility."""
    root = run_folder(spark, "inspection_stream")
    q = stream_inspections.start(spark, stream_source_path(folder, "inspection_items"),
                                 f"{root}/store", f"{root}/checkpoint")
    q.awaitTermination()
    return stream_inspections.current(spark, f"{root}/store")


def feed_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the inspection feed into a staged table, once per arrival position."""
    root = run_folder(spark, "feed_stream")
    q = stream_ingest.start(spark, stream_source_path(folder, "inspection_items"),
                            f"{root}/staged", f"{root}/checkpoint")
    q.awaitTermination()
    return stream_ingest.staged(spark, f"{root}/staged")
