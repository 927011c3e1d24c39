"""Region of an address, decided by the start of the address text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from safeplay import vocabulary as V


def region_aliases(literal: bool = False):
    """(region, prefix) pairs in matching order: each region's short name,
    then, for six regions, its official long name."""
    pairs = []
    for region in V.REGIONS:
        pairs.append((region, region))
        long_name = V.LONG_REGION_NAMES.get(region)
        if long_name and not (literal and region in V.LITERAL_UNMATCHED_LONG_NAMES):
            pairs.append((region, long_name))
    return pairs


def region_of(address: Column, literal: bool = False) -> Column:
    """The region whose short or long name is a prefix of the address, or null.

    Exact code points, case-sensitive, no trimming: ' 서울' matches nothing.
    ``literal=True`` reproduces the dashboard's filter, where 충청남도 never
    matches.
    """
    expr = None
    for region, prefix in region_aliases(literal):
        cond = address.startswith(prefix)
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return expr
