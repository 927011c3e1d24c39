"""Reusable DataFrame operators."""

from safeplay.operators.dedup import distinct_arrivals, first_per_key

__all__ = ["distinct_arrivals", "first_per_key"]
