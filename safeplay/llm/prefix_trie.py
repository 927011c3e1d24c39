"""The trie of conversation beginnings: which turns many conversations share.

A node is a distinct sequence of first turns.  Conversations that start with it
are its members, so a model that keeps what it worked out for a node saves the
node's tokens for every member but one.

Totals over subtrees are rolled up in bands of a fixed height.  Within a band a
node is copied to its ancestors there, at most one band's height of them.  The
totals of the roots of the band below are complete by then and count like
ordinary nodes.  A conversation of ``n`` turns thus takes about ``sqrt(n)`` rounds
and as many copies of a node, where climbing level by level would take ``n`` rounds, and
copying to all ancestors ``n`` copies.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from safeplay.session import stored

LEAST_HEIGHT = 16

NODE = ["depth", "low", "high"]  # a node's depth and the hash of its turns


class PrefixTrie(NamedTuple):
    """``nodes`` has one row per node, named by its ``conv_id`` (the smallest member) and ``depth``;
    ``ends`` has one row per conversation: ``end_id``, and the ``conv_id`` and ``depth`` of the node where it ends."""

    nodes: DataFrame
    ends: DataFrame


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def _node(*values) -> Column:
    return F.struct(*((F.lit(v) if isinstance(v, int) else v).cast(kind).alias(name)
                      for name, v, kind in zip(NODE, values, ("int", "long", "long"))))


def _prefixes(turns: DataFrame, height: int) -> DataFrame:
    """One row per turn: its conversation, node, ancestors in the band, and whether it is the last turn."""
    in_order = Window.partitionBy("member").orderBy("turn", "a", "b")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    rows = turns.withColumn("depth", F.row_number().over(in_order))
    # The hash of a sequence combines those of its turns at their places.
    rows = rows.select("member", "turn", "a", "b", "tokens", "depth",
                       F.bit_xor(F.xxhash64("a", "depth")).over(so_far).alias("low"),
                       F.bit_xor(F.xxhash64("b", "depth")).over(so_far).alias("high"))
    before = F.collect_list(_node(*map(F.col, NODE))).over(in_order.rowsBetween(-height, -1))
    rows = rows.withColumn("before", before).withColumn("last", F.lead("depth").over(in_order).isNull())
    in_band = (F.col("depth") - 1) % height + 1
    above = (F.when(F.col("depth") <= height, F.concat(F.array(_node(0, 0, 0)), "before"))
             .otherwise(F.slice("before", -in_band, in_band)))
    return rows.select("member", *NODE, "tokens", "last", above.alias("above"))


def _rolled_up(nodes: DataFrame, height: int, deepest: int) -> DataFrame:
    """``nodes`` with ``leaves`` and ``saved`` summed over their subtrees, from the lowest band to the highest."""
    done, below = [], None
    for top in range(deepest // height * height, -1, -height):
        band = nodes.where(F.col("depth").between(top, top + height - 1))
        parts = band.where(F.col("depth") > top)
        if below is not None:
            parts = parts.unionByName(below.where(F.col("depth") == top + height))
        sums = (parts.select("leaves", "saved", F.inline("above")).groupBy(*NODE)
                .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
        more = lambda name: (F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name)
        below = stored(band.join(sums, NODE, "left")
                       .select(*(more(c) if c in ("leaves", "saved") else c for c in nodes.columns)), "trie_bands")
        done.append(below)
    return reduce(DataFrame.unionByName, done)


def prefix_trie(turns: DataFrame, conversations: "DataFrame | None" = None, tokens=_words) -> PrefixTrie:
    """Builds the trie over rows of (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name further conversations, which have no turns
    and end at the root.  ``tokens`` gives the size of a text, in words by default.
    Columns of ``nodes``: conv_id, depth, ``parent_conv_id`` (null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (nodes without children in the subtree, the node
    included) and ``saved_tokens``, the sum over the subtree of each node's tokens
    times its members but one.

    Turns are taken by number, null first; those of equal number in a fixed order that
    depends on their content alone.  Repeated rows are repeated turns.  A null role
    or text is empty, rows without a conversation are ignored, and so are other
    columns.  Without any conversation there are no nodes.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # Texts are hashed where they are read and never shuffled.
    hashed = stored(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("member"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"), tokens(text).cast("long").alias("tokens")), "trie_turns")
    longest = hashed.groupBy("member").count().agg(F.max("count")).first()[0] or 0
    height = max(LEAST_HEIGHT, math.isqrt(longest))
    prefixes = stored(_prefixes(hashed, height), "trie_prefixes")

    ends = prefixes.where("last").select("member", *NODE)
    if conversations is not None:
        turnless = (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("member")).distinct()
                    .join(ends, "member", "left_anti"))
        ends = ends.unionByName(turnless.select("member", F.inline(F.array(_node(0, 0, 0)))))
    ends = stored(ends, "trie_ends")

    root = (ends.agg(F.min("member").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(F.inline(F.array(_node(0, 0, 0))), "conv_id", "n_convs", F.lit(0).cast("long").alias("tokens"),
                    F.slice(F.array(_node(0, 0, 0)), 1, 0).alias("above")))
    nodes = stored(prefixes.groupBy(*NODE).agg(
        F.min("member").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value("tokens").alias("tokens"),
        F.any_value("above").alias("above")).unionByName(root), "trie_nodes")
    parent = F.element_at("above", -1)
    children = nodes.where("depth > 0").groupBy(parent.alias("of")).agg(F.count("*").alias("n_children")).select("of.*", "n_children")
    n_children = F.coalesce("n_children", F.lit(0))
    nodes = stored(nodes.join(children, NODE, "left").select(
        *NODE, "conv_id", "n_convs", "above", n_children.alias("n_children"),
        F.when(n_children == 0, 1).otherwise(0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved")), "trie_nodes")

    totals = _rolled_up(nodes, height, longest)
    # Both sides are read from storage, so a node with very many children or members can be split over tasks.
    names = nodes.select(*NODE, F.col("conv_id").alias("name"))
    named = (totals.withColumn("up", F.when(F.col("depth") > 0, parent)).alias("n")
             .join(names.alias("p"), [F.col(f"n.up.{c}") == F.col(f"p.{c}") for c in NODE], "left"))
    return PrefixTrie(
        named.select("conv_id", F.col("n.depth").cast("long").alias("depth"), F.col("name").alias("parent_conv_id"), "n_convs",
                     "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens")),
        ends.join(names, NODE).select(F.col("member").alias("end_id"), F.col("name").alias("conv_id"),
                                      F.col("depth").cast("long").alias("depth")))


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (conversation, depth), blocks in groupby(rows, key=lambda row: row[:2]):
        digest = hashlib.sha256()
        for n, (*_, listed) in enumerate(blocks):
            digest.update(("," * (n > 0) + listed).encode())
        yield pa.RecordBatch.from_pylist([dict(conv_id=conversation, depth=depth, ends_sha256=digest.hexdigest())], _DIGESTS)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and comma-joined: (conv_id, depth, ends_sha256).

    Ids are first joined in blocks of at most 65,536, so that the task which digests
    a node, and has to do so from first to last, reads few rows even of a very common conversation.
    """
    listed = F.array_join(F.transform(F.array_sort(F.collect_list("end_id")), lambda i: i.cast("string")), ",")
    blocks = ends.groupBy("conv_id", "depth", F.shiftright("end_id", 16).alias("block")).agg(listed.alias("listed"))
    return (blocks.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "block")
            .select("conv_id", "depth", "listed").mapInArrow(_digest, "conv_id bigint, depth bigint, ends_sha256 string"))
