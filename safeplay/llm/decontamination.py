"""Benchmark passages inside training documents, found by winnowing.

Every run of six words is hashed, and the least hash of each eight consecutive
runs is kept as a fingerprint.  Two texts that share 13 consecutive words share
all eight runs inside them, choose the same least one, and so meet in a join of
fingerprints, whatever stands around the passage.  Each meeting is extended word
by word in both directions, comparing 64-bit word hashes, which discards chance
hits and finds the words to mark.  Items shorter than 13 words are fingerprinted as a whole.

Everything is DataFrame functions.  Documents are read once and never
shuffled with their text; only confirmed hits and one small row per document
reach the aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safeplay.llm.words import words
from safeplay.session import stored

WINDOW, GRAM = 13, 6
SPAN = WINDOW - GRAM  # words that a window can hold beside one run
# Benchmark fingerprints (about 0.4 kB each) sent whole to every task; more are joined by shuffling.
BROADCAST_ROWS = 200_000

# A choice is a hash whose low bits are replaced by its position, so that ties go left.
_POSITION_BITS = 28


def _following(array: str, by: int) -> Column:
    return F.slice(array, F.lit(by + 1), F.greatest(F.size(array) - by, F.lit(0)))


def _pairs(array: str, by: int, other: "str | None" = None) -> Column:
    """Hashes of each element with the one ``by`` places later; the last ones drop out."""
    both = F.zip_with(array, _following(other or array, by),
                      lambda a, b: F.when(a.isNotNull() & b.isNotNull(), F.xxhash64(a, b)))
    return F.filter(both, lambda x: x.isNotNull())


def _minima(array: str, by: int) -> Column:
    return F.zip_with(array, _following(array, by), lambda a, b: F.least(a, b))


def _around(at: Column) -> tuple[Column, Column]:
    """The word hashes before ``at`` (nearest first) and from it on, as far as a window reaches."""
    return (F.array(*(F.get("g1", at - k) for k in range(1, SPAN + 1))).alias("before"),
            F.array(*(F.get("g1", at + k) for k in range(WINDOW))).alias("after"))


def fingerprints(texts: DataFrame) -> DataFrame:
    """Adds ``g1``, the hash of each of ``words``, and ``prints``: the chosen runs, each with
    its hash, its place and the words around it."""
    f = (texts.withColumn("g1", F.transform("words", lambda w: F.xxhash64(w)))
         .withColumn("g2", _pairs("g1", 1)).withColumn("g4", _pairs("g2", 2)).withColumn("g6", _pairs("g4", 4, "g2")))
    choice = lambda x, i: F.shiftleft(F.shiftright(x, _POSITION_BITS), _POSITION_BITS).bitwiseOR(i.cast("long"))
    f = (f.withColumn("m", F.transform("g6", choice)).withColumn("m", _minima("m", 1))
         .withColumn("m", _minima("m", 2)).withColumn("m", _minima("m", 4)))
    at = F.transform(F.array_distinct("m"), lambda x: x.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int"))
    return f.withColumn("prints", F.transform(at, lambda p: F.struct(
        F.get("g6", p).alias("hash"), p.alias("at"), *_around(p)))).drop("g2", "g4", "g6", "m")


def whole_runs(length: int) -> Column:
    """All runs of ``length`` words, less than a window, as fingerprints of their own kind."""
    def run(x: Column, at: Column) -> Column:
        return F.struct(F.xxhash64(F.lit(length), x, *(F.get("g1", at + k) for k in range(1, length))).alias("hash"),
                        at.alias("at"), *_around(at))
    return F.transform(F.slice("g1", F.lit(1), F.greatest(F.size("g1") - (length - 1), F.lit(0))), run)


def _equal_words(a: str, b: str) -> Column:
    """How many leading elements two arrays share."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return (F.array_position(F.array_append(same, F.lit(False)), False) - 1).cast("int")


def contamination(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Words of each document that stand inside a passage of a benchmark item.

    A passage is any 13 consecutive words of an item, or a shorter item as a
    whole.  Returns one row per document: its id, ``n_words``, ``n_hit`` (words
    inside passages), ``items`` (ids of the items met, sorted as strings) and
    ``contaminated``: at least one word in twenty is hit.  Null and empty texts
    have no words and no hits; items without an id mark words but are not
    listed.  Document ids must be distinct and not null.
    """
    n = F.size("words")
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), words(item_text).alias("words"))
    items = fingerprints(items.withColumn("least", F.least(n, F.lit(WINDOW))).where("least > 0"))
    own = F.coalesce(*(F.when(F.col("least") == m, whole_runs(m)) for m in range(1, WINDOW)), F.col("prints"))
    wanted = stored(items.select("item", "least", F.inline(own)).distinct()
                    .select("item", "least", "hash", F.col("before").alias("i_before"), F.col("after").alias("i_after")),
                    "benchmark_fingerprints")
    short = sorted(r.least for r in wanted.where(F.col("least") < WINDOW).select("least").distinct().collect())
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    d = fingerprints(docs.select(F.col(id).alias("id"), words(text).alias("words")))
    none = F.array(F.lit(None).cast("long"))
    size_row = F.struct(F.lit(None).cast("long").alias("hash"), n.alias("at"), none.alias("before"), none.alias("after"))
    rows = d.select("id", F.inline(F.concat(F.array(size_row), "prints", *map(whole_runs, short))))
    met = (rows.join(wanted, "hash", "left").where(F.col("hash").isNull() | F.col("least").isNotNull())
           .withColumn("back", _equal_words("before", "i_before")).withColumn("on", _equal_words("after", "i_after"))
           .withColumn("hit", F.col("back") + F.col("on") >= F.col("least"))
           .where(F.col("hash").isNull() | F.col("hit")))
    stretch = F.struct((F.col("at") - F.col("back")).alias("start"), (F.col("at") + F.col("on")).alias("end"))
    nothing = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach"))
    covered = F.aggregate(F.array_sort("stretches"), nothing, lambda so_far, s: F.struct(
        (so_far["total"] + F.greatest(s["end"] - F.greatest(s["start"], so_far["reach"]), F.lit(0))).alias("total"),
        F.greatest(so_far["reach"], s["end"]).alias("reach")), lambda so_far: so_far["total"])
    return (met.groupBy("id")
            .agg(F.max(F.when(F.col("hash").isNull(), F.col("at"))).cast("long").alias("n_words"),
                 F.collect_set(F.when(F.col("hit"), stretch)).alias("stretches"),
                 F.sort_array(F.collect_set(F.when(F.col("hit"), F.col("item")))).alias("items"))
            .select(F.col("id").alias(id), "n_words", covered.cast("long").alias("n_hit"), "items")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))
