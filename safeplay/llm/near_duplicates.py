"""Near-duplicate documents by one-permutation MinHash.

A text's shingle hashes fall into 128 bins by their leading bits, and the least
of each bin is its signature.  An empty bin copies another one that a fixed
sequence of draws, the same for all texts, finds filled (optimal
densification).  Signatures are cut into 32 bands of four bins; at a similarity
of 0.75, two texts share no band with a probability of five in a million.

Texts with equal shingle sets are one class and take part once.  A band's
bucket proposes a star, each member with the smallest, instead of all pairs.
Links are then confirmed on the full sets.

The members of buckets that still hold several components may have links that
no star proposed.  They are joined exactly, by prefix filter: with its shingles
ordered from rare to common, a text shares one of its first quarter with every
text that is similar enough.  Edited copies of one text that are no longer
similar to each other differ in just these rare shingles, so a large family of
them yields few pairs.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safeplay.llm.shingles import mixed, shingles
from safeplay.operators.components import connected_components
from safeplay.session import stored

BIN_BITS, BANDS = 7, 32
BINS = 1 << BIN_BITS
PERCENT = 75
# Documents compared with one partner in one go; more are dealt out over several tasks.
SHARE = 256
# Ids of compared documents (8 bytes each) sent whole to every task; more are joined by shuffling.
BROADCAST_IDS = 1_000_000

_DRAWS = np.random.Generator(np.random.PCG64(11)).integers(BINS, size=(4096, BINS))
_WEIGHTS = np.random.Generator(np.random.PCG64(13)).integers(1 << 63, dtype=np.uint64, size=(BANDS, BINS // BANDS))


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key per band for ascending, distinct shingle hashes (at least one)."""
    edges = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BIN_BITS)
    first = np.minimum(np.searchsorted(hashes, edges), len(hashes) - 1)
    values = hashes[first]
    filled = values >> np.uint64(64 - BIN_BITS) == np.arange(BINS, dtype=np.uint64)
    source = np.where(filled, np.arange(BINS), -1)
    for draw in _DRAWS:
        empty = source < 0
        if not empty.any():
            break
        source[empty] = np.where(filled[draw[empty]], draw[empty], -1)
    source[source < 0] = np.flatnonzero(filled)[0]
    signature = values[source].reshape(BANDS, -1)
    return mixed((signature * _WEIGHTS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketch(texts: pa.Array) -> pa.Array:
    counts, ids, bands = [], [], []
    for text in texts:
        hashes = shingles(text.as_py())
        counts.append(len(hashes))
        ids.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
        bands.append(band_keys(hashes) if len(hashes) else np.empty(0, dtype=np.int64))
    ends = np.cumsum([0, *map(len, bands)], dtype=np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands or [np.empty(0, np.int64)])))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), lists],
                                      ["n", "set_id", "bands"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Confirms links; the rows of a partner start with the partner itself."""
    partner, own = None, None
    for batch in batches:
        found = []
        for a, b, text in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["text"]):
            hashes = shingles(text.as_py())
            if a == b:
                partner, own = a, hashes
            elif partner == a:
                low, high = sorted((len(own), len(hashes)))
                if 100 * low >= PERCENT * high:
                    shared = len(np.intersect1d(own, hashes, assume_unique=True))
                    if 100 * shared >= PERCENT * (low + high - shared):
                        found.append((a, b))
        yield pa.RecordBatch.from_arrays([pa.array([x[n] for x in found], batch.schema.field(name).type)
                                          for n, name in enumerate("ab")], names=["a", "b"])


def _of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` with one of ``ids`` (distinct and stored); other texts stay unshuffled if ids are few."""
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")


def confirmed(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows (a, b) of ``pairs`` whose texts reach the similarity.

    ``texts`` has (id, text).  Texts travel to their partners, a partner with
    many pairs to several tasks; a task holds one partner's set at a time.
    """
    many = (pairs.groupBy("a").agg(F.count("*").alias("n")).where(F.col("n") > SHARE)
            .select("a", F.ceil(F.col("n") / SHARE).alias("parts")))
    dealt = pairs.join(many, "a", "left").select(
        "a", "b", F.coalesce(F.pmod(F.xxhash64("b"), "parts"), F.lit(0)).alias("part"))
    needed = dealt.unionByName(dealt.select("a", F.col("a").alias("b"), "part").distinct())
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "near_duplicates")
    rows = (needed.join(_of(texts, ids).select(F.col("id").alias("b"), "text"), "b")
            .repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("b")))
    return rows.select("a", "b", "text").mapInArrow(_compare, pairs.select("a", "b").schema)


def _prefix_pairs(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``members`` (id, n, component) in different components that can be similar enough.

    A pair shares a shingle that is among the rarest quarter of the larger set
    and among the rarest seventh of the smaller one, and after the first one that
    they share, both have enough shingles left to reach the similarity.
    """
    keep = lambda df: stored(df, "near_duplicates")
    hashes = F.arrow_udf(lambda column: pa.array([shingles(t.as_py()).view(np.int64) for t in column],
                                                 pa.list_(pa.int64())), "array<bigint>")
    tokens = keep(_of(texts, members.select("id")).select("id", F.explode(hashes("text")).alias("token")))
    common = keep(tokens.groupBy("token").agg(F.count("*").alias("uses")).where("uses > 1"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.coalesce("uses", F.lit(1)), "token"))
    first = (tokens.join(common, "token", "left").withColumn("rank", rank).join(members, "id")
             .where(f"uses > 1 and rank <= n - ceil(n * {PERCENT} / 100) + 1"))
    first = keep(first.withColumn("rarest", F.expr(f"rank <= n - ceil(n * {2 * PERCENT} / {100 + PERCENT}) + 1"))
                 .select("token", "id", "n", "component", "rank", "rarest"))
    return (first.alias("x").join(first.where("rarest").alias("y"), F.expr(f"""x.token = y.token
                and x.component != y.component and (x.n > y.n or x.n = y.n and x.id > y.id)
                and 100 * y.n >= {PERCENT} * x.n
                and {100 + PERCENT} * (1 + least(x.n - x.rank, y.n - y.rank)) >= {PERCENT} * (x.n + y.n)"""))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups documents that links of at least 75 % Jaccard similarity connect.

    Returns one row per document: its id, ``n_shingles``, ``component_id`` (the
    smallest id reachable by links, its own included) and ``kept``, which is
    true for that smallest document alone.  Other columns of ``docs`` are
    ignored.  Ids must be distinct and not null.  Null, empty and wordless
    texts have no shingles and no links; equal texts always link.
    """
    keep = lambda df: stored(df, "near_duplicates")
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    sketch = F.arrow_udf(_sketch, "struct<n: bigint, set_id: binary, bands: array<bigint>>")
    sketches = keep(texts.select("id", sketch("text").alias("s")).select("id", "s.*"))
    classes = keep(sketches.where("n > 0").groupBy("set_id", "n", "bands").agg(F.min("id").alias("id")))
    buckets = classes.select("id", "n", F.explode("bands").alias("bucket"))

    centres = keep(buckets.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("z"))
                   .where("a < z").drop("z"))
    stars = keep(buckets.join(centres, "bucket").where("a < id").select("a", F.col("id").alias("b")).distinct())
    links = keep(confirmed(texts, stars))
    components = connected_components(links, "a", "b")

    # Buckets that the stars left in several components.
    placed = buckets.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "bucket", "id", "n", F.coalesce("component", "id").alias("component"))
    split = keep(placed.join(centres.select("bucket"), "bucket").groupBy("bucket")
                 .agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high"))
    members = keep(placed.join(split.select("bucket"), "bucket").select("id", "n", "component").distinct())
    across = keep(_prefix_pairs(texts, members).join(stars, ["a", "b"], "left_anti"))
    more = keep(confirmed(texts, across))
    if not more.isEmpty():
        components = connected_components(links.unionByName(more), "a", "b")

    grouped = keep(classes.join(components.withColumnRenamed("node", "id"), "id", "left")
                   .select("set_id", F.coalesce("component", "id").alias("component")))
    return (sketches.join(grouped, "set_id", "left")
            .select(F.col("id").alias(id), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id) == F.col("component_id")))
