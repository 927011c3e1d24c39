"""Column expressions shared by the register's jobs.

Each function takes and returns a ``Column`` built from Spark's own
functions, so the expressions stay inside whole-stage code generation.
"""

from safeplay.functions.dates import parse_date, parse_iso_date
from safeplay.functions.keys import (
    integer_code,
    is_digits,
    is_id,
    literal_code,
    normalized_code,
    normalized_part,
    to_id,
)
from safeplay.functions.numeric import percent, to_float32
from safeplay.functions.regions import region_of
from safeplay.functions.text import collapse_whitespace, empty_to_null

__all__ = [
    "collapse_whitespace", "empty_to_null", "integer_code", "is_digits", "is_id",
    "literal_code", "normalized_code", "normalized_part", "parse_date",
    "parse_iso_date", "percent", "region_of", "to_float32", "to_id",
]
