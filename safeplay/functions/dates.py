"""Strict date parsing for feed text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts the feeds use, each with the exact shape it must have.
DATE_FORMATS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
    (r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$", "yyyy.MM.dd"),
]


def parse_date(c: Column, formats=DATE_FORMATS) -> Column:
    """A real calendar date in one of the layouts, else null (Feb 30 is null)."""
    return F.coalesce(*[F.when(c.rlike(shape), F.try_to_date(c, fmt)) for shape, fmt in formats])


def parse_iso_date(c: Column) -> Column:
    """A real calendar date written yyyy-MM-dd, else null."""
    return parse_date(c, DATE_FORMATS[:1])
