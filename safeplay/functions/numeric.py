"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column) -> Column:
    """Whole-number share: part / total in double precision, times 100,
    rounded half to even (23 of 40 is 57.4999... and gives 57).  Null when
    total is 0 or null."""
    ratio = F.try_divide(part.cast("double"), total.cast("double"))
    return F.bround(ratio * F.lit(100.0), 0).cast("bigint")


def to_float32(c: Column) -> Column:
    """Round a double to the nearest 32-bit float and widen it back."""
    return c.cast("float").cast("double")
