"""Ordered exports that replace their predecessors without disturbing readers.

An export is a folder of files sorted across their names.  Each run writes new
folders and then publishes them in one step, so that whoever still reads the
earlier export finishes undisturbed.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safeplay.operators.geocoding import geocode, reverse_geocode
from safeplay.operators.numbering import continued, numbered
from safeplay.session import stored
from safeplay.sinks.files import CSV_OPTIONS, json_lines, read_csv
from safeplay.sinks.releases import Releases
from safeplay.sources.feeds import read_location_csv

INSPECTION_COLUMNS = ["request_no", "facility_id", "test_type", "installed_on", "valid_until", "passed", "tested_on",
                      "agency_code", "verdict_date", "review_flag"]


def export_inspections(inspections: DataFrame, place: Releases) -> None:
    """Writes verdicts newest first as CSV, and a JSON copy, and publishes both together."""
    # The hash deals the verdicts of a busy day out to several files.
    newest = inspections.orderBy(F.col("verdict_date").desc(), F.xxhash64(*inspections.columns))
    lines = json_lines(newest, "verdict_date").select("line")
    place.publish({"inspections_csv": place.write_files("inspections_csv", newest, "csv", **CSV_OPTIONS),
                   "inspections_json": place.write_files("inspections_json", lines, "text")}, date.today())


def exported_inspections(place: Releases) -> DataFrame:
    """The published export with ``line_no``, each verdict's place from 1 over all files in order.

    Spark reads such a file from top to bottom in one task, so a rising id gives the
    places within it, and a file continues where those before it end.
    """
    version = place.versions()["inspections_csv"]
    schema = version.columns()
    rows = read_csv(place.spark, version.folder, schema).select(
        "*", F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("row"))
    lines = continued(stored(rows, "exported_lines"), "file", "row", "line_no")
    return lines.select((F.col("line_no") + 1).alias("line_no"), *schema.names)


def located(location_rows: DataFrame, hits: DataFrame) -> DataFrame:
    """Location rows with complete coordinates and the address that the geocoder gives for them.

    A row that lacks a coordinate takes both from the answer for its address.  Rows
    without an answer to either question drop out.
    """
    complete = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    found = geocode(location_rows.where(~complete & F.col("address").isNotNull()).drop("lat", "lng"), hits)
    rows = location_rows.where(complete).select("facility_id", "lat", "lng").unionByName(
        found.select("facility_id", F.col("hit_lat").alias("lat"), F.col("hit_lng").alias("lng")))
    return reverse_geocode(rows, hits).select("facility_id", F.col("hit_address").alias("address"), "lat", "lng")


def refresh_location_lookup(location_rows: DataFrame, hits: DataFrame, place: Releases) -> None:
    """Writes the location lookup: an unnamed index, ciSeq, addr, lat and lng by ascending ciSeq."""
    rows = numbered(located(location_rows, hits), ["facility_id", "address", "lat", "lng"], "index")
    lookup = rows.orderBy("index").select(F.col("index").alias("_c0"), F.col("facility_id").alias("ciSeq"),
                                          F.col("address").alias("addr"), "lat", "lng").withColumnRenamed("_c0", "")
    place.publish({"locations": place.write_files("locations", lookup, "csv", **CSV_OPTIONS, emptyValue="")}, date.today())


def location_lookup(place: Releases) -> DataFrame:
    """The published location lookup as the facility cleaning job reads it, without its index."""
    return read_location_csv(place.spark, place.versions()["locations"].folder).drop("row_no")
