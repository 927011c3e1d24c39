"""Reloading published tables into an existing relational database.

Tables are truncated and reloaded, never dropped and recreated, so their
definitions and primary keys stay as the database owner made them.  Run the
table contract checks first: a load that breaks a key or length rule fails
half-way, after the truncate.
"""

from pyspark.sql import DataFrame


def write_table(df: DataFrame, url: str, table: str, properties: dict = None, batch_size: int = 10000,
                partitions: int = None) -> None:
    """Truncate ``table`` and insert the rows of ``df`` (in parallel, one
    connection per partition; ``partitions`` caps the connections)."""
    out = df if partitions is None else df.coalesce(partitions)
    (out.write.mode("overwrite").option("truncate", "true").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=dict(properties or {})))
