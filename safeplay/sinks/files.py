"""File exports: Parquet snapshots, CSV in two layouts, JSON Lines.

CSV is written and read with the same quoting rules (double-quote escaping,
no trimming of leading or trailing spaces, multi-line values allowed), so
text with quotes, commas, line breaks and outer spaces survives a round trip.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from safeplay.session import stored

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_if_any(spark: SparkSession, path: str) -> "DataFrame | None":
    """The Parquet table at ``path``, or None if there is nothing; any other read error stops the caller."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_csv(df: DataFrame, path: str, single_file: bool = False, sort_by=None, header: bool = True) -> None:
    """Write header CSV, replacing earlier output in full.

    The multi-part layout writes in parallel; with ``sort_by`` it is range
    partitioned, so the parts taken in name order are globally sorted.
    ``single_file=True`` produces one part sorted by ``sort_by``.  A file has
    one writer, so one task then reads and sorts every row: give it a stored
    table, whose compressed files it reads directly, not one still to be computed."""
    opts = dict(CSV_OPTIONS, header=str(header).lower())
    order = [] if not sort_by else ([sort_by] if isinstance(sort_by, str) else list(sort_by))
    if single_file:
        out = df.coalesce(1)
        if order:
            out = out.sortWithinPartitions(*order)
    else:
        out = df.orderBy(*order) if order else df
    out.write.mode("overwrite").options(**opts).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by ``write_csv`` with the table's declared schema, each file in one task."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of CSV files, stored with the ``piece`` of the file that one task read.

    A line break ends a row only outside quotes, and a piece may begin inside them.
    ``turned`` is 1 for lines that begin on the other side of a quote than their piece;
    ``like_piece`` and ``unlike_piece`` count the lines of both kinds so far."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("line"), "value", (quotes % 2).alias("odd_quotes"))
    so_far = Window.partitionBy("file", "piece").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    turned = (F.sum("odd_quotes").over(so_far) - F.col("odd_quotes")) % 2
    lines = lines.withColumn("turned", turned).withColumns({
        "like_piece": F.sum(1 - F.col("turned")).over(so_far), "unlike_piece": F.sum("turned").over(so_far)})
    # Both the pieces and their lines are read from this copy, as another scan might cut the files elsewhere.
    return stored(lines, "csv_lines")


def read_large_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what ``read_csv`` reads, with many tasks sharing a large file."""
    lines = csv_lines(spark, path)
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    # Lines that begin outside quotes begin a row.
    begun = F.when(F.col("in_quotes") == 0, F.col("like_piece")).otherwise(F.col("unlike_piece"))
    pieces = (lines.groupBy("file", "piece")
              .agg(F.sum("odd_quotes").alias("odd"), F.max("like_piece").alias("like_piece"),
                   F.max("unlike_piece").alias("unlike_piece"))
              .withColumn("in_quotes", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
              .withColumn("rows_before", F.coalesce(F.sum(begun).over(earlier), F.lit(0)))
              .select("file", "piece", "in_quotes", "rows_before"))
    lines = lines.join(F.broadcast(pieces), ["file", "piece"]).withColumn("row", F.col("rows_before") + begun)
    whole = (F.col("turned") == F.col("in_quotes")) & (F.col("odd_quotes") == 0)
    broken = (lines.where(~whole).groupBy("file", "row")
              .agg(F.array_sort(F.collect_list(F.struct("piece", "line", "value"))).alias("lines"))
              .select("row", F.array_join("lines.value", "\n").alias("value")))
    # Every file begins with a header.
    rows = lines.where(whole).select("row", "value").unionByName(broken).where("row > 1 and value != ''")
    options = CSV_OPTIONS | {"multiLine": "true", "lineSep": "\n"}
    return rows.select(F.from_csv("value", schema.toDDL(), options).alias("fields")).select("fields.*")


def json_lines(df: DataFrame, key: str) -> DataFrame:
    """``(key, line)``: each row as a compact JSON object whose values are all
    strings, with null written as ""."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns]
    return df.select(F.col(key), F.to_json(F.struct(*fields)).alias("line"))


def write_json_lines(df: DataFrame, path: str, key: str) -> None:
    """Write the table as gzipped JSON Lines (all values strings, null as "").

    Every line repeats the column names, so compressed copies take a small part
    of the space; Spark and most other readers unpack them by their file name."""
    json_lines(df, key).select("line").write.mode("overwrite").text(path, compression="gzip")
