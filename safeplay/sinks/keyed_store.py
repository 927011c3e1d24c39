"""Parquet tables in key buckets, kept current by merging batches.

``BucketedTable`` deals its rows by a hash of their key into buckets.  A merge
reads and writes only the buckets that the batch touches, then commits a new
version that names the current folder of every bucket.  Readers only ever see
committed versions, and a merge that stops half-way leaves the table as it was.

``KeyedStore`` is the common case: keep, per key, the row that is greatest
under an ordering, so late or repeated rows never replace a newer result.
"""

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safeplay.operators.dedup import first_per_key
from safeplay.session import stored
from safeplay.sinks.files import read_if_any

_COMMIT = "version bigint, batches array<string>, n_buckets int, folders map<int, string>, schema string"


class BucketedTable:
    """A table at ``path``; one merge runs at a time.

    ``n_buckets`` counts for a new table only.  A bucket should hold some hundred
    megabytes, so that a small batch rewrites little.
    """

    def __init__(self, spark: SparkSession, path: str, key: "str | list[str]", n_buckets: int = 32):
        self.spark, self.path, self.n_buckets = spark, path.rstrip("/"), n_buckets
        self.key = [key] if isinstance(key, str) else list(key)

    def _commits(self) -> "DataFrame | None":
        """All commits, or None for a new table."""
        return read_if_any(self.spark, f"{self.path}/_commits")

    def _commit(self, version: "int | None" = None):
        """The commit of a version, by default the newest."""
        commits = self._commits()
        if commits is None:
            return None
        return (commits if version is None else commits.where(F.col("version") == version)).orderBy(F.desc("version")).first()

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(n_buckets)).cast("int")

    def _rows(self, commit, buckets: Iterable[int]) -> DataFrame:
        """The rows of some buckets as of a commit."""
        schema = T.StructType.fromJson(json.loads(commit.schema))
        folders = [f"{commit.folders[b]}/key_bucket={b}" for b in buckets if b in commit.folders]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def latest_version(self) -> "int | None":
        commit = self._commit()
        return commit and commit.version

    def merged(self) -> set[str]:
        """The names of all batches in the table."""
        commits = self._commits()
        return set() if commits is None else {r[0] for r in commits.select(F.explode("batches")).distinct().collect()}

    def read(self, version: "int | None" = None) -> "DataFrame | None":
        """The table as of a version, by default the newest; None before the first merge."""
        commit = self._commit(version)
        return commit and self._rows(commit, commit.folders)

    def merge(self, batch: DataFrame, combine: Callable[["DataFrame | None", DataFrame], DataFrame],
              names: Iterable[object] = ()) -> None:
        """Replaces the rows of the touched buckets by ``combine(those rows, batch)``.

        ``combine`` gets None instead of rows in a new table, and must keep the key of each row.  If all
        ``names`` of the batch were merged before, nothing happens.  A batch without names is
        always merged, which suits merges that change nothing when repeated."""
        names = [str(n) for n in names]
        if names and self.merged().issuperset(names):
            return
        last = self._commit()
        n_buckets = last.n_buckets if last else self.n_buckets
        current = None
        if last:
            batch = stored(batch, "table_batch")  # it is read twice
            touched = [r[0] for r in batch.select(self._bucket(n_buckets)).distinct().collect()]
            current = self._rows(last, touched)
        merged, written = combine(current, batch), Observation()
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        # Rebalancing gives each bucket few files, and splits one that is too large for a task.
        (merged.withColumn("key_bucket", self._bucket(n_buckets)).hint("rebalance", "key_bucket")
         .observe(written, F.collect_set("key_bucket").alias("buckets")).write.partitionBy("key_bucket").parquet(folder))
        folders = (last.folders if last else {}) | dict.fromkeys(written.get["buckets"], folder)
        row = (last.version + 1 if last else 1, names, n_buckets, folders, merged.schema.json())
        self.spark.createDataFrame([row], _COMMIT).coalesce(1).write.mode("append").parquet(f"{self.path}/_commits")

    def outdated(self, keep: int) -> list[str]:
        """Folders of buckets that none of the last ``keep`` versions reads, for a retention job to remove."""
        commits = self._commits()
        if commits is None:
            return []
        used = commits.select("version", F.explode("folders").alias("bucket", "folder")).groupBy("bucket", "folder").agg(F.max("version").alias("last"))
        return sorted(f"{r.folder}/key_bucket={r.bucket}" for r in used.where(F.col("last") <= self.latest_version() - keep).collect())


class KeyedStore(BucketedTable):
    def __init__(self, spark: SparkSession, path: str, key: "str | list[str]", order: list[Column], n_buckets: int = 32):
        super().__init__(spark, path, key, n_buckets)
        self.order = order

    def upsert(self, batch: DataFrame) -> None:
        """Merge rows; repeating a batch changes nothing, so a restarted or new stream may merge any again."""
        self.merge(batch, lambda old, new: first_per_key(new if old is None else old.unionByName(new), self.key, self.order))
