"""Toxicity scores by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.
A window of a document that compresses better with the toxic one resembles
toxic text.  For the lengths to be comparable:

- words are written as fixed-length codes of their beginnings and of the whole
  word, so that any known fragment saves the same number of bytes and inflected
  forms share fragments;
- the toxic dictionary holds what sets toxic text apart, followed by the whole
  ordinary dictionary, so that ordinary words cost the same in both.

One half of the learning sample trains the dictionaries; the other half fits
the thresholds, as a logistic curve over a document's length differences.
"""

import math
import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model learns from at most.
SAMPLE = 16_000
#: Pieces (1 kB of codes) of the sample's ordinary texts that train their dictionary, at most.
ORDINARY_PIECES = 20_000
#: Fragments need this much evidence (log-likelihood) to enter the toxic dictionary, which takes
#: this many at most, the strongest first.
EVIDENCE, MARKS = 24.0, 4096
TOXIC_BYTES, ORDINARY_BYTES = 8 << 10, 64 << 10
WINDOW = 16
REMEMBERED_WORDS = 300_000

_WORD = re.compile(r"[^\W\d_]+")


def fragments(word: str) -> list[str]:
    """A word's beginnings of four to seven letters, and the word itself with a mark at its end."""
    return [*dict.fromkeys(word[:n] for n in (4, 5, 6, 7)), word + "."]


def _code(fragment: str) -> bytes:
    return blake2b(fragment.encode(), digest_size=8).digest()


def _document_fragments(texts: pa.Array) -> pa.Array:
    return pa.array([list({f for w in set(_WORD.findall((t.as_py() or "").lower())) for f in fragments(w)})
                     for t in texts], pa.list_(pa.string()))


class Codes(dict):
    """The code of each word, remembered up to a limit."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        code = self[word] = b"".join(map(_code, fragments(word)))
        return code


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples, k=16, d=8, f=20, accel=1).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:size]


class Distance:
    """Compares how text windows compress with either dictionary."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.contents, self.codes = (ordinary, toxic + ordinary), Codes()
        self.compressors = None

    def __getstate__(self):
        return {"contents": self.contents, "codes": Codes(), "compressors": None}

    def features(self, text: str) -> list[float]:
        """The largest, the three largest, the mean and two sums of the length differences of all windows."""
        if not self.compressors:
            dictionaries = [zstandard.ZstdCompressionDict(c or b"none", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                            for c in self.contents]
            self.compressors = [zstandard.ZstdCompressor(level=3, dict_data=d, write_content_size=False,
                                                         write_dict_id=False) for d in dictionaries]
        ordinary, toxic = (c.compress for c in self.compressors)
        codes = list(map(self.codes.__getitem__, _WORD.findall(text.lower())))
        windows = [b"".join(codes[k:k + WINDOW]) for k in range(0, len(codes), WINDOW)] or [b""]
        saved = np.sort([len(ordinary(w)) - len(toxic(w)) for w in windows])[::-1]
        total = float(saved.sum())
        sizes = [float(saved[0]), float(saved[:3].sum()), total / len(saved), total / math.sqrt(len(saved)), total]
        return [math.sqrt(max(0.0, sizes[0])), *(math.asinh(s / 4) for s in sizes)]


class ToxicityModel:
    """A fitted scorer; ``score`` makes a column between 0 and 1."""

    def __init__(self, distance: Distance, weights: np.ndarray):
        self.distance, self.weights = distance, weights

    def score(self, text: "Column | str") -> Column:
        """Likelihood that a whole text is toxic; null counts as empty."""
        distance, weights = self.distance, self.weights

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            x = np.array([[*distance.features(t.as_py() or ""), 1.0] for t in texts]).reshape(-1, len(weights))
            return pa.array(1 / (1 + np.exp(-np.clip(x @ weights, -500, 500))))

        return scored(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                 label: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Learns from the documents that ``labels`` marks 0 or 1.

    At most ``sample`` labels are used, chosen by a hash of their id; rows with a
    null id or label are ignored.  A document with several labels, or an id with
    several documents, counts once for each pair.  What enters the dictionaries is
    bounded by :data:`ORDINARY_PIECES` and :data:`MARKS`, also in the order of the hash.  With no toxic or no ordinary example every
    text gets the same score, the share of toxic labels.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(id).isNotNull())
              .select(F.col(id).alias("id"), F.col(label).cast("int").alias("y"))
              .withColumn("order", F.xxhash64("id")).orderBy("order", "id", "y").limit(sample))
    known = (docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
             .join(F.broadcast(chosen), "id").withColumn("half", F.pmod("order", F.lit(2)))
             .select("id", "order", "text", "y", "half")).persist()
    try:
        return _fit(known)
    finally:
        known.unpersist()


def _fit(known: DataFrame) -> ToxicityModel:
    sizes = {(r.half, r.y): r.n for r in known.groupBy("half", "y").agg(F.count("*").alias("n")).collect()}
    share = (sum(n for (_, y), n in sizes.items() if y) + 0.5) / (sum(sizes.values()) + 1)
    flat = np.array([0.0] * 6 + [math.log(share / (1 - share))])
    if len(sizes) < 4:
        return ToxicityModel(Distance(b"", b""), flat)
    ordinary_n, toxic_n = sizes[0, 0], sizes[0, 1]
    parts = F.arrow_udf(_document_fragments, "array<string>")
    rate = (F.col("t") / toxic_n) / ((F.col("o") + 0.5) / ordinary_n)
    marks = (known.where("half = 0").select("y", F.explode(parts("text")).alias("fragment")).groupBy("fragment")
             .agg(F.sum("y").alias("t"), F.sum(1 - F.col("y")).alias("o")).where((F.col("t") > 0) & (rate > 3))
             .withColumn("evidence", F.col("t") * F.log(rate)).where(F.col("evidence") >= EVIDENCE)
             .orderBy(F.desc("evidence"), "fragment").limit(MARKS).select("fragment"))
    marked = {_code(r.fragment) for r in marks.collect()}

    codes, samples = Codes(), ([], [])
    for row in known.where("half = 0").select("text", "y", "order").orderBy("order", "y", "text").toLocalIterator():
        stream = b"".join(map(codes.__getitem__, _WORD.findall(row.text.lower())))
        if row.y:
            stream = b"".join(c for k in range(0, len(stream), 8) if (c := stream[k:k + 8]) in marked)
        elif len(samples[0]) >= ORDINARY_PIECES:
            continue
        samples[row.y].extend(stream[k:k + 1024] for k in range(0, len(stream), 1024))
    distance = Distance(_dictionary(samples[0], ORDINARY_BYTES), _dictionary(samples[1], TOXIC_BYTES))

    features = F.arrow_udf(lambda texts: pa.array([distance.features(t.as_py()) for t in texts]), "array<double>")
    # Sorted here, as Spark would compute the features twice to sort by range.
    rows = sorted(known.where("half = 1").select("id", "y", features("text").alias("x")).collect())
    x, y = np.array([[*r.x, 1.0] for r in rows]), np.array([r.y for r in rows])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([0.1] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ weights)
    return ToxicityModel(distance, weights)
