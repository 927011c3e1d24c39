"""Paged XML feeds: usable page copies and one row per item.

A pull of a paged feed delivers pages as raw XML documents, one row per
delivery attempt.  Failed deliveries (non-200 status, error documents,
truncated bodies) are never parsed into rows; of the usable copies of a page
the latest delivery is used.  Parsing is ``from_xml`` with a declared schema,
so every tag stays text, an empty tag is '' and an absent tag is null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safeplay.operators.dedup import first_per_key
from safeplay.schemas import MANAGER_TAGS

XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def page_schema(item_tags, repeated: bool = False) -> T.StructType:
    """Schema of a <response><body><items><item>…</item></items>… document;
    ``repeated`` keeps all texts of a tag that an item repeats."""
    text = T.ArrayType(T.StringType()) if repeated else T.StringType()
    item = T.StructType([T.StructField(tag, text, True) for tag in item_tags])
    return T.StructType([
        T.StructField("body", T.StructType([
            T.StructField("items", T.StructType([T.StructField("item", T.ArrayType(item), True)]), True),
            T.StructField("numOfRows", T.StringType(), True),
            T.StructField("pageNo", T.StringType(), True),
            T.StructField("totalCount", T.StringType(), True),
        ]), True),
        T.StructField("_corrupt_record", T.StringType(), True),
    ])


def parse_bodies(pages: DataFrame, item_tags, root: str = "response", repeated: bool = False) -> DataFrame:
    """Add ``doc`` (the parsed page) and ``usable``: status 200, a complete
    document ending with the closing root tag, and a stated totalCount."""
    # One array element per page: later filters and projections then read the
    # parsed page, where they would otherwise each parse its text again.
    doc = F.from_xml("body", page_schema(item_tags, repeated), XML_OPTIONS)
    parsed = pages.select("*", F.explode(F.array(doc)).alias("doc"))
    # The root may be closed with a space in its tag and followed by white space and comments.
    complete = F.col("body").rlike(rf"(?s)</{root}\s*>(?:\s|<!--(?:(?!-->).)*-->)*\z") & F.col("doc._corrupt_record").isNull()
    usable = (
        (F.col("http_status") == 200)
        & F.coalesce(complete, F.lit(False))
        & F.col("doc.body.totalCount").isNotNull()
    )
    return parsed.withColumn("usable", F.coalesce(usable, F.lit(False)))


def usable_pages(pages: DataFrame, feed: str, item_tags=None) -> DataFrame:
    """One usable copy per (pull_id, page_no): the latest delivery.

    Copies delivered at the same instant are identical, so the choice is exact.
    """
    tags = [t for t, _ in MANAGER_TAGS] if item_tags is None else item_tags
    parsed = parse_bodies(pages.where(F.col("feed") == feed), tags).where("usable")
    return first_per_key(parsed, ["pull_id", "page_no"], [F.col("fetched_at").desc()])


def parse_pages(pages: DataFrame, feed: str = "managers", tags=MANAGER_TAGS) -> DataFrame:
    """One text row per item of the usable page copies, in document order.

    Columns: pull_id, page_no, item_pos (0-based), fetched_at of the copy used,
    then one column per (tag, column) pair of ``tags``.
    """
    chosen = usable_pages(pages, feed, [t for t, _ in tags])
    items = chosen.select(
        "pull_id", "page_no", "fetched_at",
        F.posexplode(F.col("doc.body.items.item")).alias("item_pos", "item"),
    )
    return items.select(
        "pull_id", "page_no", F.col("item_pos").cast("int").alias("item_pos"), "fetched_at",
        *[F.col("item")[tag].alias(name) for tag, name in tags],
    )


CODE_TAGS = [("code", "code"), ("codeNm", "code_name")]


def code_list_items(pages: DataFrame, code_group: str) -> DataFrame:
    """Code-list pages (one request per group) as (code_group, code, code_name, item_pos).

    ``pages`` has the columns of a paged scan; a pull id and feed name are
    added so the usual page rules apply."""
    tagged = pages.withColumns({"feed": F.lit(code_group), "pull_id": F.lit(1).cast("bigint")})
    items = parse_pages(tagged, code_group, CODE_TAGS)
    return items.select(F.lit(code_group).alias("code_group"), "code", "code_name", "item_pos")


def read_xml_files(spark, path: str, row_tag: str, schema) -> DataFrame:
    """Rows of saved XML files, one per ``row_tag`` element, all fields as declared."""
    return (spark.read.schema(schema).option("rowTag", row_tag)
            .option("ignoreSurroundingSpaces", "false").xml(path))
