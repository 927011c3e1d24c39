"""Feed readers with declared schemas.

Feeds are staged as Parquet; they are read with the declared all-text
schemas in ``safeplay.schemas`` so that no value is reinterpreted on the way
in, and so that Spark prunes columns and pushes filters into the scan.
"""

from pyspark.sql import DataFrame, SparkSession

from safeplay.schemas import FEEDS


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read feed ``name`` (e.g. 'facility_items') from ``folder`` with its declared schema."""
    return spark.read.schema(FEEDS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read any Parquet table ``name`` from ``folder`` with its stored schema."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_source_path(folder: str, name: str) -> str:
    """Path pattern that streams the Parquet file(s) of feed ``name``.

    A feed is staged either as one ``name.parquet`` file or as a folder of
    files arriving over time; the pattern matches both."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_feed_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int = None):
    """Stream feed ``name`` from ``path`` with its declared schema, oldest files first."""
    reader = spark.readStream.schema(FEEDS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


LOCATION_CSV_SCHEMA = "_c0 long, facility_id long, address string, lat double, lng double"


def read_location_csv(spark: SparkSession, path: str) -> DataFrame:
    """A location lookup saved as CSV whose first, unnamed column is a row
    index: the index becomes ``row_no`` and the rest keep their names."""
    df = (spark.read.schema(LOCATION_CSV_SCHEMA).option("header", "true").option("escape", '"')
          .option("multiLine", "true").csv(path))
    return df.withColumnRenamed("_c0", "row_no")


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict = None,
                    partition_column: str = None, lower: int = None, upper: int = None,
                    partitions: int = None) -> DataFrame:
    """A whole database table; large tables are read in parallel ranges of
    ``partition_column`` (bounds given by the caller)."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def register_views(tables: dict) -> None:
    """Register DataFrames as temporary views so they can be queried with ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
