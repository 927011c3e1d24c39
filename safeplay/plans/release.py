"""Publishing the tables of full scans into a standing place.

A scan day delivers every feed from its first page to its last.  The tables
whose feeds all arrived complete are built, checked and written first, and then
replace their standing versions in one step.  The others keep the version they
had, so a page that the service failed to deliver never empties a table.
"""

from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safeplay import vocabulary as V
from safeplay.context import Register
from safeplay.plans.managers import feed_completeness
from safeplay.plans.quality import flag_violations
from safeplay.plans.refresh import fingerprint
from safeplay.plans.scans import feed_items
from safeplay.schemas import CONTRACTS
from safeplay.session import stored
from safeplay.sinks.releases import Releases

#: The feeds that each published table is built from.
TABLE_FEEDS = {
    "facility_table": ["facilities", "inspections", "equipment"],
    "accident_table": ["accidents"],
    "accident_causes": ["causes"],
    "surface_types": ["equipment"],
    "equipment_table": ["equipment"],
    "manager_table": ["managers"],
    "operation_types": ["operations"],
    "place_types": ["places"],
}

REPORT = "run_date date, table_name string, status string, version_date date, row_count bigint"


class ScanRegister(Register):
    """The register as the complete scans among ``pages`` deliver it; items arrive in the order of their pulls."""

    def __init__(self, pages: DataFrame, completeness: DataFrame, location_rows: DataFrame):
        super().__init__(pages.sparkSession, "")
        self.pages, self.completeness, self.locations = pages, completeness, location_rows

    def _items(self, feed: str) -> DataFrame:
        arrival = F.expr("timestampadd(MICROSECOND, pull_id, TIMESTAMP_NTZ'1970-01-01')")
        return stored(feed_items(self.pages, self.completeness, feed).withColumn("fetched_at", arrival), "scan_items")

    def feed(self, name: str) -> DataFrame:
        if name == "location_rows":
            return self.locations
        feeds = {"facility_items": "facilities", "equipment_items": "equipment", "inspection_items": "inspections",
                 "accident_items": "accidents"}
        return self._items(feeds[name]).drop("pull_id")

    @cached_property
    def manager_items(self):
        return self._items("managers")

    @cached_property
    def code_items(self):
        lists = {"causes": V.CAUSE_CODES, "operations": V.OPERATION_CODES, "places": V.PLACE_CODES}
        return reduce(DataFrame.unionByName, (
            self._items(feed).select(F.lit(group).alias("code_group"), "code", "code_name", "item_pos")
            for feed, group in lists.items()))


def publish_day(pages: DataFrame, completeness: DataFrame, location_rows: DataFrame, place: Releases, day: date,
                feeds: dict[str, bool]) -> None:
    """Publishes one day's scans.  ``feeds`` says for each feed scanned on that day whether all its scans are complete.

    All tables are written and checked before any is replaced, and rows that break
    a table's contract are stored beside it.  Repeating the last run on the same
    pages and locations publishes nothing.
    """
    input = f"{fingerprint(pages)} {fingerprint(location_rows)}"
    if place.last_run() == (day, input):
        return
    register = ScanRegister(pages, completeness, location_rows)
    written = {}
    for table, sources in TABLE_FEEDS.items():
        if all(feeds.get(feed) for feed in sources):
            # Stored before the check, which reads the table twice.
            built = stored(getattr(register, table), "built_tables")
            written[table] = place.write(table, flag_violations(built, CONTRACTS[table]))
    place.publish(written, day, input)


def publish_scans(pages: DataFrame, location_rows: DataFrame, place: Releases) -> DataFrame:
    """Publishes all scan days among ``pages`` in order and reports what each left in ``place``.

    A scan belongs to the day of its earliest page.  One row per day and table:
    ``status`` is 'published' (replaced on that day), 'kept' (an earlier version
    stands) or 'missing' (never published); ``version_date`` is the day that published
    it and ``row_count`` its rows.
    """
    completeness = stored(feed_completeness(pages), "scan_reports")
    scans = stored(pages.groupBy("feed", "pull_id").agg(F.to_date(F.min("fetched_at")).alias("run_date"))
                   .join(completeness.select("feed", "pull_id", "complete"), ["feed", "pull_id"]), "scan_days")
    days = {}  # a handful of feeds for each day
    for r in scans.groupBy("run_date", "feed").agg(F.bool_and("complete").alias("complete")).orderBy("run_date").collect():
        days.setdefault(r.run_date, {})[r.feed] = r.complete
    report = []
    for day, feeds in days.items():
        of_day = pages.join(scans.where(F.col("run_date") == day), ["feed", "pull_id"], "left_semi")
        publish_day(of_day, completeness, location_rows, place, day, feeds)
        versions = place.versions()
        for table in TABLE_FEEDS:
            v = versions.get(table)
            status = "missing" if v is None else "published" if v.published_on == day else "kept"
            report.append((day, table, status, v and v.published_on, v and v.row_count))
    return pages.sparkSession.createDataFrame(report, REPORT)
