"""Manager analytics and the completeness check of the paged manager feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safeplay.operators.dedup import first_per_key
from safeplay.plans.regions import region_list, with_region
from safeplay.schemas import MANAGER_TAGS
from safeplay.session import stored
from safeplay.sources.xml_pages import parse_bodies


def manager_coverage(facility_table: DataFrame, clean_managers: DataFrame) -> DataFrame:
    pairs = clean_managers.select("facility_id", "manager_id").distinct()
    facilities = with_region(facility_table).select("facility_id", "region")
    managed = facilities.join(pairs, "facility_id", "left")
    agg = managed.groupBy("region").agg(
        F.count_distinct("facility_id").alias("facility_count"),
        F.count_distinct(F.when(F.col("manager_id").isNotNull(), F.col("facility_id"))).alias("managed_count"),
        F.count_distinct("manager_id").alias("manager_count"))
    out = region_list(facility_table.sparkSession).join(agg, "region", "left")
    return out.select("region", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ("facility_count", "managed_count", "manager_count")])


def shared_managers(clean_managers: DataFrame) -> DataFrame:
    per_pair = clean_managers.groupBy("manager_id", "facility_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_pair.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("facility_count"), F.sum("n").cast("bigint").alias("row_count"))
    return agg.where(F.col("facility_count") >= 2)


def feed_completeness(feed_pages: DataFrame) -> DataFrame:
    """Each paged scan against its stated total: expected, received and
    missing pages, items received and whether the pull is complete.

    Pages are parsed once; their counts are stored, as several steps read them."""
    parsed = parse_bodies(feed_pages, [t for t, _ in MANAGER_TAGS])
    usable = parsed.where("usable").select(
        "feed", "pull_id", "page_no", "fetched_at",
        F.col("doc.body.totalCount").try_cast("bigint").alias("total"),
        F.col("doc.body.numOfRows").try_cast("int").alias("size"),
        F.coalesce(F.size(F.col("doc.body.items.item")), F.lit(0)).alias("items"))
    usable = stored(usable.withColumn("items", F.when(F.col("items") < 0, 0).otherwise(F.col("items"))), "page_counts")
    chosen = first_per_key(usable, ["feed", "pull_id", "page_no"], [F.col("fetched_at").desc()])
    stated = usable.groupBy("feed", "pull_id").agg(
        F.max("total").alias("total_count"), F.max("size").alias("page_size"))
    pulls = feed_pages.select("feed", "pull_id").distinct().join(stated, ["feed", "pull_id"], "left")
    expected = (F.when(F.col("total_count") == 0, F.lit(0))
                .otherwise(F.ceil(F.try_divide(F.col("total_count"), F.col("page_size")))).cast("int"))
    pulls = pulls.withColumn("expected_pages", expected)
    pages = chosen.join(pulls.select("feed", "pull_id", "expected_pages"), ["feed", "pull_id"])
    received = pages.groupBy("feed", "pull_id").agg(
        F.count(F.when((F.col("page_no") >= 1) & (F.col("page_no") <= F.col("expected_pages")), 1))
        .cast("int").alias("received_pages"),
        F.sum("items").cast("bigint").alias("item_count"))
    out = pulls.join(received, ["feed", "pull_id"], "left").select(
        "feed", "pull_id", "total_count", "page_size", "expected_pages",
        F.coalesce(F.col("received_pages"), F.lit(0)).alias("received_pages"),
        F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count"))
    out = out.withColumn("missing_pages", (F.col("expected_pages") - F.col("received_pages")).cast("int"))
    complete = F.coalesce((F.col("missing_pages") == 0) & (F.col("item_count") == F.col("total_count")),
                          F.lit(False))
    return out.select("feed", "pull_id", "total_count", "page_size", "expected_pages",
                      "received_pages", "missing_pages", "item_count", complete.alias("complete"))
