"""Regional analytics of the published facility table.

All 17 regions are computed in one pass: every facility is labelled with its
region by one ``CASE`` expression, then counted with conditional aggregates.
Rankings are taken over aggregated counts (a handful of rows per region),
never over raw rows.  Results that must list every region start from the
fixed 17-row region list, so an empty region still gets its row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplay import vocabulary as V
from safeplay.functions import percent, region_of
from safeplay.operators.ranking import rank_within, spread_ranks
from safeplay.plans.tables import surface_rows


def region_list(spark: SparkSession) -> DataFrame:
    """The 17 regions as a one-column DataFrame."""
    return spark.createDataFrame([(r,) for r in V.REGIONS], "region string")


def with_region(facilities: DataFrame, literal: bool = False) -> DataFrame:
    """Add ``region`` from the address (null when no region name starts it)."""
    return facilities.withColumn("region", region_of(F.col("address"), literal))


def region_assignment(facility_table: DataFrame) -> DataFrame:
    return with_region(facility_table).select("facility_id", "region")


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0)))


CELL_COLUMNS = ["region", "ownership", "mandate", "setting", "place_code", "surface_code"]


def profile_cells(facility_table: DataFrame, literal: bool = False) -> DataFrame:
    """Facility counts per (region, ownership, mandate, setting, place code,
    surface code).

    Every regional figure is a sum over these cells, so the facility table
    is scanned and shuffled once, with a partial aggregation before the
    shuffle; the cells are bounded by the code lists, not by the number of
    facilities."""
    return with_region(facility_table, literal).groupBy(*CELL_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


CATEGORY_COLUMNS = ["private_count", "public_count", "mandatory_count", "non_mandatory_count",
                    "outdoor_count", "indoor_count"]


def _category_counts(cells: DataFrame) -> DataFrame:
    spark = cells.sparkSession
    counted = (cells.where(F.col("region").isNotNull())
               .groupBy("region").agg(
                   _count_if(F.col("ownership") == V.PRIVATE).alias("private_count"),
                   _count_if(F.col("ownership") == V.PUBLIC).alias("public_count"),
                   _count_if(F.col("mandate") == V.MANDATORY).alias("mandatory_count"),
                   _count_if(F.col("mandate") == V.NON_MANDATORY).alias("non_mandatory_count"),
                   _count_if(F.col("setting") == V.OUTDOOR).alias("outdoor_count"),
                   _count_if(F.col("setting") == V.INDOOR).alias("indoor_count")))
    return (region_list(spark).join(counted, "region", "left")
            .select("region", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in CATEGORY_COLUMNS]))


def category_counts(facility_table: DataFrame, literal: bool = False) -> DataFrame:
    """Six exact-value category counts for each of the 17 regions (0 when empty)."""
    return _category_counts(profile_cells(facility_table, literal))


def _shares(counts: DataFrame) -> DataFrame:
    total = F.col("private_count") + F.col("public_count")
    return counts.withColumns({
        "private_pct": percent(F.col("private_count"), total),
        "public_pct": percent(F.col("public_count"), total)})


def ownership_shares(facility_table: DataFrame, literal: bool = False) -> DataFrame:
    """Private and public whole-number shares over private plus public facilities."""
    return _shares(category_counts(facility_table, literal)).select("region", "private_pct", "public_pct")


def region_totals(facility_table: DataFrame) -> DataFrame:
    """Published facilities per region, all 17 regions (0 when empty)."""
    spark = facility_table.sparkSession
    counted = profile_cells(facility_table).groupBy("region").agg(F.sum("n").alias("n"))
    return (region_list(spark).join(counted, "region", "left")
            .select("region", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("facility_count")))


def place_names(place_types: DataFrame) -> DataFrame:
    """One name per place code: the lowest by code points."""
    return place_types.groupBy("place_code").agg(F.min("place_name").alias("place_name"))


def surface_names(clean_equipment: DataFrame) -> DataFrame:
    """One material class per surfacing code: the class most of its surfacing
    rows fall in, ties to the lowest by code points."""
    counted = (surface_rows(clean_equipment).where(F.col("type_code").isNotNull())
               .groupBy("type_code", "surface_name").agg(F.count(F.lit(1)).alias("n")))
    best = rank_within(counted, ["type_code"], [F.col("n").desc(), F.col("surface_name").asc()], 1)
    return best.select(F.col("type_code").alias("surface_code"), "surface_name")


def _code_counts(cells: DataFrame, code: str, by=("region",)) -> DataFrame:
    return (cells.where(F.col(code).isNotNull())
            .groupBy(*by, code).agg(F.sum("n").cast("bigint").alias("facility_count")))


def _top_places(cells: DataFrame, place_types: DataFrame, k: int) -> DataFrame:
    counts = _code_counts(cells.where(F.col("region").isNotNull()), "place_code")
    ranked = rank_within(counts, ["region"], [F.col("facility_count").desc(), F.col("place_code").asc()], k)
    named = ranked.join(place_names(place_types), "place_code", "left")
    return named.select("region", "rank", "place_code", "place_name", "facility_count")


def _surface_mix(cells: DataFrame, clean_equipment: DataFrame) -> DataFrame:
    counts = _code_counts(cells.where(F.col("region").isNotNull()), "surface_code")
    ranked = rank_within(counts, ["region"], [F.col("facility_count").desc(), F.col("surface_code").asc()])
    named = ranked.join(surface_names(clean_equipment), "surface_code", "left")
    return named.select("region", "rank", "surface_code", "surface_name", "facility_count")


def top_places(facility_table: DataFrame, place_types: DataFrame, k: int = 5) -> DataFrame:
    """The k most common place codes per region (count desc, code asc), named."""
    return _top_places(profile_cells(facility_table), place_types, k)


def surface_mix(facility_table: DataFrame, clean_equipment: DataFrame) -> DataFrame:
    """Every surfacing code per region ranked by facility count, with its material."""
    return _surface_mix(profile_cells(facility_table), clean_equipment)


PROFILE_COUNTS = ["mandatory_count", "non_mandatory_count", "outdoor_count", "indoor_count"]


def _profile_columns():
    cols = ["region", "private_pct", "public_pct"] + PROFILE_COUNTS
    cols += [f"place_{k}_name" for k in range(1, 6)] + [f"place_{k}_count" for k in range(1, 6)]
    cols += [f"surface_{k}_name" for k in range(1, 5)] + [f"surface_{k}_count" for k in range(1, 5)]
    return cols


PROFILE_COLUMNS = _profile_columns()


def region_profile(facility_table: DataFrame, place_types: DataFrame,
                   clean_equipment: DataFrame) -> DataFrame:
    """The dashboard's profile for all 17 regions: two shares, four counts,
    the top five places and the top four surfaces as fixed columns."""
    cells = profile_cells(facility_table)
    head = _shares(_category_counts(cells))
    places = spread_ranks(_top_places(cells, place_types, 5), ["region"], "place",
                          "place_name", "facility_count", 5)
    surfaces = spread_ranks(_surface_mix(cells, clean_equipment).where(F.col("rank") <= 4),
                            ["region"], "surface", "surface_name", "facility_count", 4)
    return (head.join(places, "region", "left").join(surfaces, "region", "left")
            .select(*PROFILE_COLUMNS))


def region_profile_literal(facility_table: DataFrame, place_types: DataFrame,
                           clean_equipment: DataFrame) -> DataFrame:
    """The profile as the legacy dashboard shows it: 충청남도 addresses
    are not counted for 충남, place and surface lists are national and equal
    in all rows, and surfaces are the first four codes in code order."""
    cells = profile_cells(facility_table, literal=True)
    head = _shares(_category_counts(cells))
    national = cells.withColumn("scope", F.lit("all"))
    places = rank_within(_code_counts(national, "place_code", ["scope"]), ["scope"],
                         [F.col("facility_count").desc(), F.col("place_code").asc()], 5)
    places = places.join(place_names(place_types), "place_code", "left")
    surfaces = rank_within(_code_counts(national, "surface_code", ["scope"]), ["scope"],
                           [F.col("surface_code").asc()], 4)
    surfaces = surfaces.join(surface_names(clean_equipment), "surface_code", "left")
    ranked = (places.select("rank", F.lit("place").alias("kind"), F.col("place_name").alias("name"),
                            "facility_count")
              .unionByName(surfaces.select("rank", F.lit("surface").alias("kind"),
                                           F.col("surface_name").alias("name"), "facility_count")))

    def pick(kind, k, col):
        return F.max(F.when((F.col("kind") == kind) & (F.col("rank") == k), F.col(col)))

    lists = ranked.agg(
        *[pick("place", k, "name").alias(f"place_{k}_name") for k in range(1, 6)],
        *[pick("place", k, "facility_count").cast("bigint").alias(f"place_{k}_count") for k in range(1, 6)],
        *[pick("surface", k, "name").alias(f"surface_{k}_name") for k in range(1, 5)],
        *[pick("surface", k, "facility_count").cast("bigint").alias(f"surface_{k}_count") for k in range(1, 5)])
    # The one row of national lists, repeated once per region.
    per_region = lists.select(F.explode(F.array(*[F.lit(r) for r in V.REGIONS])).alias("region"), "*")
    return head.join(per_region, "region", "left").select(*PROFILE_COLUMNS)


def profile_json(profile: DataFrame) -> DataFrame:
    """One compact JSON object per region; keys in column order, nulls kept."""
    fields = [c for c in profile.columns if c != "region"]
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return profile.select("region", doc.alias("profile"))


def category_cube(facility_table: DataFrame) -> DataFrame:
    """Facility counts for every subset of (region, ownership, setting,
    mandate), with ``grouping_id`` marking the dropped columns (8 region,
    4 ownership, 2 setting, 1 mandate)."""
    # Aggregate to distinct combinations first, so the 16-fold expansion of
    # the cube runs over a table bounded by the category values, not facilities.
    base = (with_region(facility_table).groupBy("region", "ownership", "setting", "mandate")
            .agg(F.count(F.lit(1)).alias("n")))
    return (base.cube("region", "ownership", "setting", "mandate")
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 F.sum("n").cast("bigint").alias("facility_count"))
            .select("grouping_id", "region", "ownership", "setting", "mandate", "facility_count"))
