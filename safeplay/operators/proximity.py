"""Pairs of points on the earth within a distance, by a grid join.

Points are mapped to 3-D coordinates on a sphere and bucketed into cubes
whose side is the search distance.  The straight-line distance never exceeds
the great-circle distance, so two points within the distance lie in the same
or adjacent cubes: each point is matched only against the 27 cubes around
it, never against all points.  The exact haversine distance then decides.
"""


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8


def haversine_m(lat1, lng1, lat2, lng2, radius: float = EARTH_RADIUS_M) -> F.Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _cells(df: DataFrame, lat: str, lng: str, size_m: float, radius: float) -> DataFrame:
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lng))
    x = F.lit(radius) * F.cos(phi) * F.cos(lam)
    y = F.lit(radius) * F.cos(phi) * F.sin(lam)
    z = F.lit(radius) * F.sin(phi)
    return df.withColumns({
        "cx": F.floor(x / size_m), "cy": F.floor(y / size_m), "cz": F.floor(z / size_m)})


def pairs_within(points: DataFrame, max_m: float, id_col: str = "id", lat: str = "lat", lng: str = "lng",
                 radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Unordered pairs (id_a < id_b) of points at most ``max_m`` metres apart,
    with ``distance_m``."""
    size = max(float(max_m), 1e-6) * (1 + 1e-9)
    pts = _cells(points.select(id_col, lat, lng).where(F.col(lat).isNotNull() & F.col(lng).isNotNull()),
                 lat, lng, size, radius)
    offsets = F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k))
                        for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    a = pts.select(F.col(id_col).alias("id_a"), F.col(lat).alias("lat_a"), F.col(lng).alias("lng_a"),
                   "cx", "cy", "cz")
    b = (pts.select(F.col(id_col).alias("id_b"), F.col(lat).alias("lat_b"), F.col(lng).alias("lng_b"),
                    "cx", "cy", "cz", F.explode(offsets).alias("o"))
         .select("id_b", "lat_b", "lng_b",
                 (F.col("cx") + F.col("o")[0]).alias("cx"),
                 (F.col("cy") + F.col("o")[1]).alias("cy"),
                 (F.col("cz") + F.col("o")[2]).alias("cz")))
    cand = a.join(b, ["cx", "cy", "cz"]).where(F.col("id_a") < F.col("id_b"))
    dist = haversine_m(F.col("lat_a"), F.col("lng_a"), F.col("lat_b"), F.col("lng_b"), radius)
    return (cand.withColumn("distance_m", dist).where(F.col("distance_m") <= max_m)
            .select("id_a", "id_b", "distance_m"))


