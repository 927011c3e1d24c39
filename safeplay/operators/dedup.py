"""Deduplication operators.

``first_per_key`` keeps one whole row per key with a full ordering.  It is a
``row_number() == 1`` filter, which Spark plans as a per-partition group
limit before the shuffle and a final one after it: a hot key is cut down to
one row per map task before it is exchanged, so a key holding a large share
of the rows does not pile up in one reducer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys, order) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` (a list of Columns
    or names; give a total order so the choice is deterministic)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def distinct_arrivals(df: DataFrame) -> DataFrame:
    """Rows delivered twice at one arrival position count once.

    Rows equal on their arrival position are byte-for-byte copies, so a
    whole-row ``distinct`` keeps exactly one per position.  It plans as a
    hash aggregate on the row (no aggregation buffer), applied map-side
    before the shuffle.  Jobs that keep one row per key under a total order
    do not need it: copies cannot change which row wins.
    """
    return df.distinct()


def arrival_order(prefix: str = "") -> list:
    """Ascending arrival order: pull time, page, position."""
    return [F.col(prefix + c).asc() for c in ("fetched_at", "page_no", "item_pos")]


def any_null(cols) -> Column:
    """True when any of the columns is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond
