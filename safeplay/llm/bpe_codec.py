"""Byte-level BPE encoding and decoding with a segment tree.

Merging a pre-token repeatedly joins its leftmost pair of lowest rank.  The
ranks of all adjacent pairs are the leaves of a segment tree whose inner nodes
hold minima, so the root names the next merge and each merge updates three
leaves in logarithmic time.  A long unbroken string therefore costs
``n log n`` instead of the square of its length.  The trees of many pre-tokens
are rows of one array and advance together, one merge each per step.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from safeplay.llm.vocabulary import PRETOKENS, ByteVocabulary, cut_texts, is_word

# Texts that are encoded and decoded together.
ROWS = 256
# Pieces whose ids a worker remembers, at some 250 bytes each.
REMEMBERED = 150_000


class Merger:
    """Merges pre-tokens by the pair ranks of one vocabulary."""

    def __init__(self, vocabulary: ByteVocabulary):
        left, right, merged = vocabulary.merges.T
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, merged.astype(np.int32)
        self.none = len(keys)
        self.byte_ids = vocabulary.byte_ids

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``none`` where a pair does not merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], self.none)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as consecutive 32-bit integers."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        bits = np.maximum(3, np.ceil(np.log2(np.maximum(lengths, 1)))).astype(np.int64)
        out = np.empty(len(words), dtype=object)
        for width in np.unique(bits).tolist():
            # Few long words at a time keep the arrays small.
            rows = np.flatnonzero(bits == width)
            for some in np.array_split(rows, len(rows) // max(1, (1 << 19) >> width) + 1):
                out[some] = self._merge_rows([words[n] for n in some.tolist()], width)
        return out.tolist()

    def _merge_rows(self, words: list[bytes], bits: int) -> np.ndarray:
        count, width = len(words), 1 << bits
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=count)
        # Symbols by row and position; -1 is "nothing here", as is the last column.
        symbols = np.full((count, width + 1), -1, dtype=np.int32)
        symbols[:, :width][np.arange(width) < lengths[:, None]] = \
            self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        after = np.broadcast_to(np.arange(1, width + 2), symbols.shape).ravel().copy()
        before = np.broadcast_to(np.arange(-1, width), symbols.shape).ravel().copy()
        # A leaf is the pair's rank followed by its position: ties go to the left.
        tree = np.empty((count, 2 * width), dtype=np.int64)
        tree[:, width:] = self._rank(symbols[:, :-1], symbols[:, 1:]) << bits | np.arange(width)
        for level in range(bits - 1, -1, -1):
            lo, hi = 1 << level, 2 << level
            tree[:, lo:hi] = np.minimum(tree[:, 2 * lo:2 * hi:2], tree[:, 2 * lo + 1:2 * hi:2])
        symbols, tree = symbols.ravel(), tree.ravel()
        stop, alive = self.none << bits, np.arange(count)
        while True:
            top = tree[alive * 2 * width + 1]
            alive, top = alive[top < stop], top[top < stop]
            if not alive.size:
                break
            row, root = alive * (width + 1), alive * 2 * width
            i, merged = top & (width - 1), self.merged[top >> bits]
            gone = after[row + i]
            right, left = after[row + gone], before[row + i]
            symbols[row + i], symbols[row + gone] = merged, -1
            after[row + i] = right
            before[row + right] = i
            has_left = left >= 0
            l_row, l_at = row[has_left], left[has_left]
            base = np.concatenate([root, root, root[has_left]])
            node = np.concatenate([gone, i, l_at])
            value = np.concatenate([np.full(len(alive), self.none), self._rank(merged, symbols[row + right]),
                                    self._rank(symbols[l_row + l_at], merged[has_left])]) << bits | node
            node = node + width
            tree[base + node] = value
            for _ in range(bits):
                node >>= 1
                child = base + 2 * node
                tree[base + node] = np.minimum(tree[child], tree[child + 1])
        kept = symbols.reshape(count, width + 1) >= 0
        flat = symbols[kept.ravel()].tobytes()
        ends = (np.cumsum(kept.sum(axis=1)) * 4).tolist()
        ids = np.empty(count, dtype=object)
        ids[:] = [flat[a:b] for a, b in zip([0, *ends], ends)]
        return ids


class Codec:
    """Encodes texts to token ids and back for one vocabulary."""

    def __init__(self, vocabulary: ByteVocabulary):
        self.vocabulary, self.merger, self.known = vocabulary, Merger(vocabulary), {}

    def _learn(self, unknown: list[str]) -> None:
        # Most pieces are one word, which the pre-token pattern would keep whole.
        words = [p for p in unknown if is_word(p)]
        self.known.update(zip(words, self.merger.merge([w.encode() for w in words])))
        mixed = {p: PRETOKENS.findall(p) for p in unknown if p not in self.known}
        tokens = list({t for of in mixed.values() for t in of if t not in self.known})
        ids = dict(zip(tokens, self.merger.merge([t.encode() for t in tokens])))
        for piece, of in mixed.items():
            self.known[piece] = b"".join([ids[t] if t in ids else self.known[t] for t in of])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as consecutive 32-bit integers."""
        specials = self.vocabulary.specials
        return [b"".join(np.int32(specials[part]).tobytes() if special
                         else b"".join(map(self.known.__getitem__, part)) for special, part in text)
                for text in cut_texts(texts, self.vocabulary, self.known, self._learn, REMEMBERED)]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        return b"".join(map(self.vocabulary.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_CODECS = {}


def _codec(shared) -> Codec:
    """One codec, and so one memory of pieces, per Python worker and vocabulary."""
    if shared.value not in _CODECS:
        _CODECS[shared.value] = Codec(shared.value)
    return _CODECS[shared.value]


class BpeCodec:
    """Column functions that encode and decode with one vocabulary file.

    >>> codec = BpeCodec(spark, "tokenizer.json")
    >>> docs.withColumn("ids", codec.encode("text")).withColumn("back", codec.decode("ids"))

    Special strings inside a text become their special token.  A null text
    encodes to null and null ids decode to null; an empty text has no ids.
    Rows stay where they are: there is no shuffle, and a lost executor only
    repeats its own tasks.
    """

    def __init__(self, spark: SparkSession, vocabulary_path: str):
        self._shared = spark.sparkContext.broadcast(ByteVocabulary(vocabulary_path))

    def encode(self, text: "Column | str") -> Column:
        """Token ids of a text column as ``array<int>``."""
        shared = self._shared

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            rows = _codec(shared).encode([t or "" for t in texts.to_pylist()])
            ends = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(rows), dtype=np.int32))
            return pa.ListArray.from_arrays(pa.array(ends), values, mask=texts.is_null())

        # Else Spark would encode again inside each expression that reads the ids.
        return encoded.asNondeterministic()(text)

    def decode(self, ids: "Column | str") -> Column:
        """The text of an ``array<int>`` column of token ids."""
        shared = self._shared

        @F.arrow_udf("string")
        def decoded(rows: pa.Array) -> pa.Array:
            codec = _codec(shared)
            return pa.array((codec.decode(r.values.to_pylist()) if r.is_valid else None for r in rows),
                            type=pa.string())

        return decoded(ids)

    def round_trip(self, text: "Column | str") -> Column:
        """``encode`` and ``decode`` in one step: ``struct<ids, decoded>``, whose fields are null for a null text.

        One Python worker does both, some rows at a time, and forgets the pieces it
        remembered when its task ends.  Its memory is that of one vocabulary and a few rows.
        """
        shared = self._shared

        @F.arrow_udf("struct<ids: array<int>, decoded: string>")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(shared.value)
            for batch in batches:
                for start in range(0, len(batch), ROWS):
                    texts = batch[start:start + ROWS].to_pylist()
                    rows = [np.frombuffer(r, dtype=np.int32) for r in codec.encode([t or "" for t in texts])]
                    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
                    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)),
                                                   mask=pa.array([t is None for t in texts]))
                    decoded = pa.array((None if t is None else codec.decode(r.tolist()) for t, r in zip(texts, rows)),
                                       pa.string())
                    yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return both.asNondeterministic()(text)
