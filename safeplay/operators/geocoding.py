"""Geocoding as equi-joins against stored geocoder answers.

A geocoder answer table keys candidate hits by address text (forward) or by
exact coordinates (reverse).  The best hit per key is chosen first, so the
lookup side has unique keys and the join cannot fan out, however often an
address repeats.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safeplay.operators.dedup import first_per_key
from safeplay.session import stored


def geocode(rows: DataFrame, hits: DataFrame, address: str = "address", resolver=None) -> DataFrame:
    """Rows with the coordinates of the best hit for their address text
    (lowest hit_no, then lowest lat, then lng); rows without a hit drop out.

    ``resolver``, when given, answers the addresses the stored hits miss: a
    function from a pandas DataFrame with an ``address`` column to one with
    ``address, lat, lng`` (rows it cannot answer are left out).  It runs with
    ``mapInPandas`` over the distinct missing addresses only, so each address
    is asked once, in parallel, however many rows carry it."""
    best = first_per_key(hits, "address", ["hit_no", "lat", "lng"]).select(
        F.col("address").alias(address), F.col("lat").alias("hit_lat"), F.col("lng").alias("hit_lng"))
    if resolver is not None:
        wanted = rows.select(F.col(address).alias("address")).where(F.col("address").isNotNull()).distinct()
        missing = wanted.join(best.withColumnRenamed(address, "address"), "address", "left_anti")

        def resolve(batches):
            for pdf in batches:
                out = resolver(pdf[["address"]])
                if len(out):
                    yield out[["address", "lat", "lng"]]

        resolved = missing.mapInPandas(resolve, "address string, lat double, lng double").select(
            F.col("address").alias(address), F.col("lat").alias("hit_lat"), F.col("lng").alias("hit_lng"))
        best = best.unionByName(resolved)
    # Stored, so that the rows of a frequent address can be split over many tasks.
    return rows.join(stored(best, "geocoding"), address, "inner")


def reverse_geocode(rows: DataFrame, hits: DataFrame, resolver=None) -> DataFrame:
    """Rows with the address of the best hit at exactly their coordinates
    (lowest hit_no, then lowest address); rows without a hit drop out.

    ``resolver``, when given, answers coordinate pairs the stored hits miss:
    a function from a pandas DataFrame with ``lat, lng`` to one with
    ``lat, lng, address``, run with ``mapInPandas`` over the distinct missing
    pairs only."""
    best = first_per_key(hits, ["lat", "lng"], ["hit_no", "address"]).select(
        "lat", "lng", F.col("address").alias("hit_address"))
    if resolver is not None:
        wanted = rows.select("lat", "lng").where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).distinct()
        missing = wanted.join(best, ["lat", "lng"], "left_anti")

        def resolve(batches):
            for pdf in batches:
                out = resolver(pdf[["lat", "lng"]])
                if len(out):
                    yield out[["lat", "lng", "address"]]

        resolved = missing.mapInPandas(resolve, "lat double, lng double, address string")
        best = best.unionByName(resolved.withColumnRenamed("address", "hit_address"))
    return rows.join(stored(best, "geocoding"), ["lat", "lng"], "inner")
