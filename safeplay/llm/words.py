"""Words of a text as DataFrame expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: "Column | str") -> Column:
    """Runs of a-z, 0-9 and characters beyond ASCII, after lower-casing A-Z only; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
