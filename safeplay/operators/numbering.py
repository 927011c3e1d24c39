"""Gapless row numbers over a whole table, without a task that sees all rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safeplay.session import stored


def continued(df: DataFrame, part: str, row: str, column: str) -> DataFrame:
    """Numbers the rows of consecutive parts from 0 in ``column``.  ``row`` counts the rows within each value
    of ``part``, from any start; both are dropped.  One row per part is summed in one task and sent to all,
    so parts are meant to be files or tasks, not values of the data."""
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(part).agg(F.count("*").alias("__rows"), F.min(row).alias("__first"))
              .select(part, (F.coalesce(F.sum("__rows").over(before), F.lit(0)) - F.col("__first")).alias("__shift")))
    return (df.join(F.broadcast(starts), part).withColumn(column, F.col(row) + F.col("__shift"))
            .drop(part, row, "__shift"))


def numbered(df: DataFrame, order, column: str) -> DataFrame:
    """``df`` stored in ``order``, with each row's place from 0 in ``column``.

    The table is dealt out in ranges of ``order`` and sorted within each; a
    part's numbers start where those of the parts before it end.  Equal rows
    may be dealt to several tasks, in any order.
    """
    order = [*order, "__row"]
    in_order = (df.withColumn("__row", F.monotonically_increasing_id())
                .repartitionByRange(*order).sortWithinPartitions(*order)
                # The upper bits are the task's number, the lower 33 the row's place in the task.
                .withColumn("__row", F.monotonically_increasing_id()))
    in_order = stored(in_order, "numbered_rows").withColumn("__part", F.shiftright("__row", 33))
    return continued(in_order, "__part", "__row", column)
