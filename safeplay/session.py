"""Session settings and the shared work folder.

Jobs that stage tables, keep streaming checkpoints or cut lineage write under
the folder the cluster names in ``spark.checkpoint.dir``, which must be a
shared file system on a cluster.  Only a local session without that setting
gets a fresh folder of its own.
"""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Settings for a large cluster (add to RECOMMENDED_CONF when submitting):
# start with many shuffle partitions and let adaptive execution coalesce them
# to about 256 MB each; split skewed join partitions; keep file splits at
# 256 MB; keep streaming state in RocksDB so large key sets spill to disk.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "268435456",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "268435456",
    "spark.sql.files.maxPartitionBytes": "268435456",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master="local[8]", app_name="safeplay", shuffle_partitions=8, extra=None):
    """A session configured for the register's jobs (UI off, AQE on, UTC).

    With None, the master or the number of shuffle partitions stays as spark-submit or the cluster sets it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.setdefault("spark.driver.memory", "8g")
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_ROOTS = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a local session gets a new temporary folder
    (and Spark's checkpoint directory is pointed at it); a cluster session
    raises, because a machine-local folder is not visible to executors.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    # A local session keeps one fresh folder for its lifetime (the setting
    # itself cannot change once the session runs).
    if sc.applicationId not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="safeplay-")
        sc.setCheckpointDir(os.path.join(root, "rdd"))
        _LOCAL_ROOTS[sc.applicationId] = root
    return _LOCAL_ROOTS[sc.applicationId]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared root and read back.

    Later steps neither repeat its work nor depend on the executors that did
    it, and Spark knows its size.  Unlike a checkpoint it forgets how its rows
    were dealt out, so a join with it shuffles both sides, and adaptive
    execution can then split a key that holds many rows.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
