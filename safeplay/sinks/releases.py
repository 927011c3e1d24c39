"""A standing place for published tables, where readers only see whole versions.

Every version of a table lies in a folder of its own and never changes.  A
manifest names the current version of each table; publishing adds one small
file with a new manifest, so that all tables of a run change hands in one step.  A table
that a run could not build keeps the version it had.

One run publishes at a time.  Old versions stay readable for those who hold them
open; :meth:`Releases.outdated` lists the folders that a retention job may remove.
"""

import json
import uuid
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safeplay.sinks.files import read_if_any


class Version(NamedTuple):
    """A stored version of a table: its folder, its schema, and the rows written and withheld."""

    folder: str
    schema: str
    row_count: int
    withheld_rows: int
    published_on: "date | None" = None

    def columns(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schema))


_MANIFEST = "release bigint, run_date date, input string, table_name string, folder string, schema string, " \
            "row_count bigint, withheld_rows bigint, published_on date"


class Releases:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _latest(self) -> list:
        """The rows of the newest manifest, one per table; none before the first release."""
        manifests = read_if_any(self.spark, f"{self.path}/_manifests")
        if manifests is None:
            return []
        newest = manifests.agg(F.max("release")).first()[0]
        return manifests.where(F.col("release") == newest).collect()

    def versions(self) -> dict[str, Version]:
        """The current version of each table that was ever published."""
        return {r.table_name: Version(r.folder, r.schema, r.row_count, r.withheld_rows, r.published_on)
                for r in self._latest() if r.table_name}

    def last_run(self) -> "tuple[date, str] | None":
        """Date and input of the run that published last."""
        rows = self._latest()
        return (rows[0].run_date, rows[0].input) if rows else None

    def read(self, table: str) -> DataFrame:
        """The rows of a table's current version; ``KeyError`` if it was never published."""
        return self.rows(self.versions()[table])

    def rows(self, version: Version, withheld: bool = False) -> DataFrame:
        """The published rows of a version, or the withheld ones with the rule that each breaks."""
        rows = (self.spark.read.schema(version.columns().add("broken_rule", "string").add("withheld", "boolean"))
                .parquet(version.folder).where(F.col("withheld") == withheld).drop("withheld"))
        return rows if withheld else rows.drop("broken_rule")

    def write(self, table: str, flagged: DataFrame) -> Version:
        """Stores a version without publishing it.  ``broken_rule`` is null in the rows to publish; the
        others are stored beside them.  The write itself counts both."""
        counts, folder = Observation(), f"{self.path}/{table}/{uuid.uuid4().hex}"
        (flagged.withColumn("withheld", F.col("broken_rule").isNotNull())
         .observe(counts, F.count(F.lit(1)).alias("rows"), F.count("broken_rule").alias("withheld"))
         .write.partitionBy("withheld").parquet(folder))
        found = counts.get
        return Version(folder, flagged.drop("broken_rule").schema.json(), found["rows"] - found["withheld"], found["withheld"])

    def write_files(self, name: str, df: DataFrame, format: str, **options: str) -> Version:
        """Stores an export in another file format, to be published and read by its folder."""
        counts, folder = Observation(), f"{self.path}/{name}/{uuid.uuid4().hex}"
        df.observe(counts, F.count(F.lit(1)).alias("rows")).write.format(format).options(**options).save(folder)
        return Version(folder, df.schema.json(), counts.get["rows"], 0)

    def publish(self, written: dict[str, Version], run_date: date, input: str = "") -> None:
        """Makes ``written`` the current versions of their tables, all at once; other tables keep theirs."""
        latest = self._latest()
        current = self.versions() | {name: v._replace(published_on=run_date) for name, v in written.items()}
        release = latest[0].release + 1 if latest else 1
        # A run that published nothing leaves one row without a table.
        rows = [(release, run_date, input, name, *v) for name, v in current.items()] or [(release, run_date, input, *[None] * 6)]
        self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.path}/_manifests")

    def outdated(self, keep: int) -> list[str]:
        """Folders of versions that none of the last ``keep`` releases names."""
        manifests = read_if_any(self.spark, f"{self.path}/_manifests")
        if manifests is None:
            return []
        last = manifests.where("folder is not null").groupBy("folder").agg(F.max("release").alias("last"))
        newest = manifests.agg(F.max("release")).first()[0]
        return sorted(r.folder for r in last.where(F.col("last") <= newest - keep).collect())
