"""Full scans of the register's feeds, read from their saved XML pages.

A scan is one pull of one feed.  Its items count only if the scan is complete:
no page is missing and the items number the stated total.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safeplay.functions import is_id, to_id
from safeplay.operators.dedup import first_per_key
from safeplay.plans.managers import feed_completeness
from safeplay.schemas import FACILITY_FIELDS, MANAGER_TAGS
from safeplay.session import stored
from safeplay.sources.xml_pages import parse_bodies

# The tag that fills each column of a feed's items.
ITEM_COLUMNS = {
    "facilities": {"facility_id": "ciSeq", "code1": "ciCode1", "code2": "ciCode2", "name": "ciName", "ownership": "name4",
                   "setting": "name21", "place_code": "code1", "mandate": "name15", "operation_code": "code2"},
    "equipment": {"equipment_id": "caSeq", "facility_id": "ciSeq", "asset_no": "caInstNo", "checked_by": "caCuser",
                  "checked_on": "caCdate", "type_code": "code5", "type_name": "name5", "install_test_no": "caInstCode"},
    "inspections": {"request_no": "ctmRequNo", "facility_id": "ciSeq", "test_type": "name6", "installed_on": "ciInstall",
                    "valid_until": "ctmValidDate", "passed": "ctmPass", "tested_on": "ctmTestDate", "agency_code": "code16",
                    "verdict_date": "ctmNotiDate", "review_flag": "ctmReviewAt"},
    "accidents": {"accident_id": "cahSeq", "accident_date": "cahDate", "description": "cahContent",
                  "action_taken": "cahAction", "cause_code": "code22", "code1": "ciCode1", "code2": "ciCode2"},
    "managers": {column: tag for tag, column in MANAGER_TAGS},
    "causes": {"code": "code", "code_name": "codeNm"},
    "operations": {"code": "code", "code_name": "codeNm"},
    "places": {"code": "code", "code_name": "codeNm"},
}


def tag_names(pages: DataFrame) -> dict[str, list[str]]:
    """Every tag name that occurs in the pages of each feed.  Each task reports distinct names only, and a
    service has a few dozen, whatever the number of pages."""
    names = F.array_distinct(F.regexp_extract_all("body", F.lit(r"<([^\s/>!?]+)"), F.lit(1)))
    found = pages.where("http_status = 200 and feed is not null").select("feed", F.explode(names).alias("tag")).distinct()
    tags = {}
    for r in found.orderBy("feed", "tag").collect():
        tags.setdefault(r.feed, []).append(r.tag)
    return tags


def scan_items(pages: DataFrame, completeness: DataFrame, tags: list[str]) -> DataFrame:
    """One row per item of the scans that ``completeness`` calls complete;
    ``item`` holds each tag's texts in document order (null if absent)."""
    parsed = parse_bodies(pages, tags, repeated=True).where("usable").select(
        "feed", "pull_id", "page_no", "fetched_at", F.col("doc.body.items.item").alias("items"))
    used = first_per_key(parsed, ["feed", "pull_id", "page_no"], [F.col("fetched_at").desc()])
    return (used.join(completeness.where("complete"), ["feed", "pull_id"], "left_semi")
            .select("feed", "pull_id", "page_no", F.posexplode("items").alias("item_pos", "item")))


def feed_items(pages: DataFrame, completeness: DataFrame, feed: str) -> DataFrame:
    """Items of one feed's complete scans in the columns of that feed."""
    columns = ITEM_COLUMNS[feed]
    items = scan_items(pages.where(F.col("feed") == feed), completeness, list(columns.values()))
    return items.select("pull_id", "page_no", "item_pos", *(_text(tag).alias(column) for column, tag in columns.items()))


def _text(tag: str) -> F.Column:
    """The first text of a tag: '' if the tag is empty, null if it is absent."""
    texts = F.col("item")[tag]
    return F.when(texts.isNotNull(), F.coalesce(F.get(texts, F.lit(0)), F.lit("")))


def scanned_fields(pages: DataFrame) -> DataFrame:
    """One row per item and tag of all complete scans, written once so that
    later steps read no page again.  The report of all scans, incomplete ones
    included, is stored beside it."""
    tags = tag_names(pages)
    items = scan_items(pages, stored(feed_completeness(pages), "scan_reports"), sorted(set().union(*tags.values())))
    # An item is only asked for the tags of its own feed.
    fields = F.coalesce(*(
        F.when(F.col("feed") == feed, F.array(*(F.struct(F.lit(tag).alias("field"), _text(tag).alias("value")) for tag in names)))
        for feed, names in tags.items()))
    return stored(items.select("feed", "pull_id", "page_no", "item_pos", F.inline(fields))
                  .where("value is not null"), "scanned_fields")


def facility_scan_changes(pages: DataFrame) -> DataFrame:
    """Facilities that each day's scan adds, removes or changes against the
    last earlier day whose scans were all complete."""
    pages = pages.where("feed = 'facilities'")
    completeness = stored(feed_completeness(pages), "scan_reports")
    days = (pages.groupBy("pull_id").agg(F.to_date(F.min("fetched_at")).alias("run_date"))
            .join(completeness.select("pull_id", "complete"), "pull_id"))
    # One row per day, numbered in one task.
    runs = stored(days.groupBy("run_date").agg(F.bool_and("complete").alias("counts")).where("counts")
                  .select("run_date", F.row_number().over(Window.orderBy("run_date")).alias("run")), "scan_runs")
    items = feed_items(pages, completeness, "facilities")
    listed = (items.where(is_id(F.col("facility_id"))).withColumn("facility_id", to_id(F.col("facility_id")))
              .join(days.select("pull_id", "run_date"), "pull_id").join(runs, "run_date"))
    listed = stored(first_per_key(listed, ["run", "facility_id"], ["pull_id", "page_no", "item_pos"])
                    .select("run", "facility_id", F.struct(*FACILITY_FIELDS).alias("fields")), "scan_facilities")
    before = listed.select((F.col("run") + 1).alias("run"), "facility_id", F.col("fields").alias("earlier"))
    differing = F.concat_ws(",", *(F.when(~F.col(f"fields.{c}").eqNullSafe(F.col(f"earlier.{c}")), F.lit(c))
                                   for c in FACILITY_FIELDS))
    change = (F.when(F.col("earlier").isNull(), "added").when(F.col("fields").isNull(), "removed")
              .when(differing != "", "changed"))
    return (listed.join(before, ["run", "facility_id"], "full").join(runs.where("run > 1"), "run")
            .withColumn("change", change).where("change is not null")
            .select("run_date", "facility_id", "change",
                    F.when(F.col("change") == "changed", differing).alias("changed_fields")))
