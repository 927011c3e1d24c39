"""Near-duplicate embeddings by cross-polytope hashing.

A pseudo-random rotation (sign flips and fast Hadamard transforms) turns a
vector, and the axis nearest to the result, with its sign, is a hash.  Two such
hashes name a bucket in each of ten tables.  A vector also goes to the buckets
that its second-nearest axes name (multiprobe), so that a pair at a cosine of
0.9 misses all tables with a probability of about one in a million.

Only pairs in a common bucket are compared, as matrix products in double
precision, so no pair below the threshold links.  A large bucket is dealt out
as blocks against blocks.  A pair counts in the first bucket that it shares, so
links can be summed per vector and pairs never leave their task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safeplay.operators.components import connected_components
from safeplay.session import stored

TABLES, PROBES = 10, 3
# Rows of a bucket in one block.
BLOCK = 1000


def _rotated(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform; the width is a power of two."""
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], size=x.shape[1])
        half = 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(x.shape)
            half *= 2
        x = x / np.sqrt(x.shape[1])
    return x


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """Bucket numbers of each row, ``PROBES`` for each table in turn."""
    rng = np.random.Generator(np.random.PCG64(17))
    width = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    keys = []
    for table in range(TABLES):
        best, second = [], []
        for _ in range(2):
            x = _rotated(padded, rng)
            top = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
            size = np.take_along_axis(np.abs(x), top, axis=1)
            top = np.where((size[:, :1] >= size[:, 1:]), top, top[:, ::-1])
            top = 2 * top + (np.take_along_axis(x, top, axis=1) < 0)
            best.append(top[:, 0])
            second.append(top[:, 1])
        for a, b in ((best[0], best[1]), (second[0], best[1]), (best[0], second[1])):
            keys.append(((vectors.shape[1] * TABLES + table) * 2 * width + a) * 2 * width + b)
    return np.stack(keys, axis=1)


def _bucket_lists(vectors: pa.Array) -> pa.Array:
    lengths = np.diff(vectors.offsets.to_numpy())
    keys = np.zeros((len(vectors), TABLES * PROBES), dtype=np.int64)
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        keys[rows] = bucket_keys(values[starts[rows][:, None] + np.arange(length)])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * TABLES * PROBES),
                                    pa.array(keys.ravel()))


def _linked(threshold: float):
    """Links inside each cell, whose rows arrive together: per vector the number of
    vectors first met here and the smallest id that links here connect it with."""

    def cell(rows: list[tuple]) -> "pa.RecordBatch | None":
        bucket, left, right = rows[0][0]
        ids = np.array([r[1] for r in rows])
        copies = np.array([r[2] for r in rows])
        block = np.array([r[3] for r in rows])
        buckets = np.stack([r[4] for r in rows])
        x = np.stack([r[5] for r in rows]).astype(np.float64)
        x /= np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True) \
            * np.abs(x).max(axis=1, keepdims=True)
        one, other = np.flatnonzero(block == left), np.flatnonzero(block == right)
        links, low, found = np.zeros(len(rows), dtype=np.int64), ids.copy(), []
        for part in np.array_split(one, len(one) // 256 + 1):
            a, b = np.nonzero(x[part] @ x[other].T >= threshold)
            a, b = part[a], other[b]
            keep = ids[a] < ids[b] if left == right else ids[a] != ids[b]
            found.append((a[keep], b[keep]))
        a, b = map(np.concatenate, zip(*found))
        if not len(a):
            return None
        for some in np.array_split(np.arange(len(a)), len(a) // 50_000 + 1):
            p, q = a[some], b[some]
            # A pair counts here if no smaller bucket holds both.
            first = np.full(len(p), np.iinfo(np.int64).max)
            for k in range(buckets.shape[1]):
                same = (buckets[q] == buckets[p, k][:, None]).any(axis=1)
                first = np.where(same, np.minimum(first, buckets[p, k]), first)
            p, q = p[first == bucket], q[first == bucket]
            np.add.at(links, p, copies[q])
            np.add.at(links, q, copies[p])
        while True:
            before = low.copy()
            np.minimum.at(low, a, low[b])
            np.minimum.at(low, b, low[a])
            if (low == before).all():
                break
        use = np.union1d(a, b)
        return pa.RecordBatch.from_arrays([pa.array(v[use].astype(np.int64)) for v in (ids, links, low)],
                                          names=["id", "links", "peer"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_key, rows = None, []
        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("bucket", "left", "right", "id", "copies", "block")]
            lists = [batch[name].to_numpy(zero_copy_only=False) for name in ("buckets", "vector")]
            for bucket, left, right, id, copies, block, buckets, vector in zip(*columns, *lists):
                if cell_key != (bucket, left, right):
                    if len(rows) > 1 and (out := cell(rows)):
                        yield out
                    cell_key, rows = (bucket, left, right), []
                rows.append((cell_key, id, copies, block, buckets, vector))
        if len(rows) > 1 and (out := cell(rows)):
            yield out

    return linked


def vector_duplicates(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding",
                      threshold: float = 0.9) -> DataFrame:
    """Links vectors whose cosine reaches ``threshold``.

    Returns one row per vector: its id (a bigint), ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable by links, its
    own included) and ``kept``, true for that smallest vector alone.  Null,
    empty and zero vectors and those with null or non-finite components have no
    links, and vectors of different length never link.  Equal vectors are
    compared once and always link.  Ids must be distinct and not null.
    """
    keep = lambda df: stored(df, "vector_duplicates")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = F.forall("vector", finite) & F.exists("vector", lambda v: v != 0)
    every = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector")).withColumn(
        "vector", F.when(usable, F.col("vector")))
    classes = keep(every.where("vector is not null").groupBy("vector")
                   .agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    hashed = keep(classes.withColumn("buckets", F.arrow_udf(_bucket_lists, "array<bigint>")("vector")))
    placed = hashed.withColumn("bucket", F.explode(F.array_distinct("buckets")))
    sizes = keep(placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
                 .select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    cells = (placed.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("against", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("left", F.least("block", "against")).withColumn("right", F.greatest("block", "against")))
    order = ["bucket", "left", "right"]
    links = keep(cells.select(*order, "id", "copies", "block", "buckets", "vector")
                 .repartition(*order).sortWithinPartitions(*order)
                 .mapInArrow(_linked(threshold), "id bigint, links bigint, peer bigint"))
    components = connected_components(links.where("id != peer").select("id", "peer").distinct(), "id", "peer")
    counted = (classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(components.withColumnRenamed("node", "id"), "id", "left")
               .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component")))
    return (every.join(keep(counted), "vector", "left")
            .select(F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id) == F.col("component_id")))
