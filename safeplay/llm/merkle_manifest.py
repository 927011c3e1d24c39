"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

The rows of each group (a source, say) are the leaves of a tree in which every
three neighbours are hashed into one parent; the roots of all groups form a last
tree above them.  Whoever knows the root can check a single row with the hashes
of its neighbours on each level, without reading the rest of the dataset.

Built levels are stored as rows that hold the digests of a few hundred
neighbours on several levels, and link to the row above.  A recursive query then
climbs from every leaf at once, appending the siblings that it passes and folding
the leaf's present hash with them.  As each step passes several levels, a climb
takes a few steps even from billions of rows.
"""

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safeplay.operators.numbering import numbered
from safeplay.session import stored

RUN = 3  # neighbours with one parent
LEVELS = 6  # levels that one stored row spans
SPREAD = RUN ** LEVELS

_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


class Manifest(NamedTuple):
    """``leaves`` (id, tree, place, leaf, present), the stored ``levels``, ``groups`` (tree, group, subroot)
    and the ``root``, which is null for an empty dataset."""

    leaves: DataFrame
    levels: DataFrame
    groups: DataFrame
    root: "str | None"


def row_digest(*columns: "Column | str") -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value; null is a dash."""
    def framed(column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def _hashed(nodes: list[bytes], levels: int) -> tuple[list[bytes], bytes]:
    """The digests on each level above ``nodes``, joined, and the node on top."""
    passed = []
    for _ in range(levels):
        passed.append(b"".join(nodes))
        runs = (nodes[n:n + RUN] for n in range(0, len(nodes), RUN))
        nodes = [hashlib.sha256("".join(d.hex() for d in run).encode()).digest() for run in runs]
    return passed, nodes[0]


def _spanned(nodes: pa.Array, levels: pa.Array) -> pa.Array:
    rows = (_hashed(n.as_py(), k.as_py()) for n, k in zip(nodes, levels))
    return pa.array([{"digests": digests, "top": top} for digests, top in rows],
                    pa.struct([("digests", pa.list_(pa.binary())), ("top", pa.binary())]))


def _levels(nodes: DataFrame, up: "tuple[Column, Column]") -> tuple[DataFrame, DataFrame]:
    """Builds the trees over ``nodes`` (tree, size, place, digest): all stored rows, and (tree, top).

    ``up`` is the tree and place of a finished tree's top in the tree above.
    """
    spanned = F.arrow_udf(_spanned, "struct<digests: array<binary>, top: binary>")
    largest, step, built = nodes.agg(F.max("size")).first()[0] or 0, 0, None
    while built is None or largest > 1:
        # How many levels there are until one node is left.
        height = sum((F.when(F.col("size") > RUN ** k, 1).otherwise(0) for k in range(LEVELS)), F.lit(0))
        neighbours = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda n: n["digest"])
        rows = (nodes.groupBy("tree", "size", F.expr(f"place div {SPREAD}").alias("span")).agg(neighbours.alias("nodes"))
                .select("tree", "size", "span", spanned("nodes", height).alias("s")))
        last = F.col("size") <= SPREAD
        rows = stored(rows.select(
            "tree", F.lit(step).alias("step"), "size", "span", "s.*",
            F.when(last, up[0]).otherwise(F.col("tree")).alias("up_tree"), F.when(last, 0).otherwise(step + 1).alias("up_step"),
            F.when(last, up[1]).otherwise(F.col("span")).alias("up_place")), "merkle_levels")
        built = rows if built is None else built.unionByName(rows)
        nodes = rows.where(~last).select("tree", F.ceil(F.col("size") / SPREAD).alias("size"),
                                         F.col("span").alias("place"), F.col("top").alias("digest"))
        largest, step = -(-largest // SPREAD), step + 1
    return built, built.where(F.col("size") <= SPREAD).select("tree", "top")


def build_manifest(rows: DataFrame, leaf: Column, present: "Column | None" = None, id: str = "doc_id",
                   group: str = "source") -> Manifest:
    """Builds the trees over ``rows``: in each group by id, and over the groups by name.

    ``leaf`` is the digest of a row as :func:`row_digest` makes it, and ``present``
    that of a later state of the row, which :func:`verified` then checks.  Null
    ids and a null group come first.  Rows of equal id stand in the order of their
    digests, repeated rows as often as they occur.  Other columns are ignored.
    """
    binary = lambda digest: F.unhex(digest)
    leaves = rows.select(F.col(id).alias("id"), F.col(group).alias("group"), binary(leaf).alias("leaf"),
                         binary(leaf if present is None else present).alias("present"))
    leaves = numbered(leaves, ["group", "id", "leaf"], "place")
    groups = leaves.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    groups = stored(numbered(groups, ["group"], "tree"), "merkle_groups")
    leaves = stored(leaves.alias("l").join(groups.alias("g"), F.col("l.group").eqNullSafe(F.col("g.group")))
                    .select("id", "tree", "size", (F.col("place") - F.col("first")).alias("place"), "leaf", "present"),
                    "merkle_leaves")

    above = F.lit(-1).cast("long")
    levels, tops = _levels(leaves.select("tree", "size", "place", F.col("leaf").alias("digest")), (above, F.col("tree")))
    roots = tops.select(above.alias("tree"), F.lit(groups.count()).alias("size"), F.col("tree").alias("place"),
                        F.col("top").alias("digest"))
    nothing = F.lit(None).cast("long")
    upper, top = _levels(roots, (nothing, nothing))
    root = top.first()
    return Manifest(leaves.drop("size"), levels.unionByName(upper),
                    groups.join(tops, "tree").select("tree", "group", F.lower(F.hex("top")).alias("subroot")),
                    root and root.top.hex())


# Siblings stand before and after a node in its run of three.  A step passes all levels of a stored row.
_CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT id, tree AS origin, leaf, tree, 0 AS step, place, X'' AS siblings, present AS folded FROM {{leaves}}
    UNION ALL
    SELECT id, origin, leaf, up_tree, up_step, up_place, passed.siblings, passed.folded FROM (
        SELECT c.id, c.origin, c.leaf, l.up_tree, l.up_step, l.up_place, aggregate(
            l.digests,
            named_struct('at', int(c.place % {SPREAD}), 'siblings', c.siblings, 'folded', c.folded),
            (node, level) -> transform(array(named_struct(
                'before', substring(level, 32 * (node.at - node.at % {RUN}) + 1, 32 * (node.at % {RUN})),
                'after', substring(level, 32 * (node.at + 1) + 1, 32 * ({RUN} - 1 - node.at % {RUN})))),
                beside -> named_struct(
                    'at', int(node.at div {RUN}),
                    'siblings', concat(node.siblings, beside.before, beside.after),
                    'folded', unhex(sha2(lower(hex(concat(beside.before, node.folded, beside.after))), 256))))[0]
            ) AS passed
        FROM climb c JOIN {{levels}} l ON l.tree = c.tree AND l.step = c.step AND l.span = c.place div {SPREAD}))
SELECT id, origin AS tree, leaf, siblings, folded FROM climb WHERE tree IS NULL
"""


def verified(manifest: Manifest) -> DataFrame:
    """Climbs from every leaf to the root: one row per leaf with its id, ``leaf``, ``subroot``, ``proof``
    (the digests of its siblings, from the bottom and from left to right), ``folded_root``
    (what the row's present digest leads to) and ``verified``, whether that is the root."""
    spark = manifest.leaves.sparkSession
    limit = spark.conf.get(_ROW_LIMIT)
    # A recursive query stops at a million rows otherwise.
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        climbed = stored(spark.sql(_CLIMB, leaves=manifest.leaves, levels=manifest.levels), "merkle_proofs")
    finally:
        spark.conf.set(_ROW_LIMIT, limit)
    text = lambda digest: F.lower(F.hex(digest))
    return (climbed.join(manifest.groups.select("tree", "subroot"), "tree")
            .select("id", text("leaf").alias("leaf"), "subroot", text("siblings").alias("proof"),
                    text("folded").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.lit(manifest.root)))
