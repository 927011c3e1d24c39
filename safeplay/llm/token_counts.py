"""Token counts of whole texts, merging only what is not a whole token.

Most pre-tokens of a text are entries of the vocabulary.  Before the job
starts, every vocabulary string is encoded alone, which proves for each one
whether it stays a single token (an entry can also be unreachable, when its
parts merge in another order).  Tasks then count such pre-tokens directly and
run merges for the others only.
"""

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from safeplay.llm.bpe_codec import Merger
from safeplay.llm.vocabulary import PRETOKENS, ByteVocabulary, cut_texts


def whole_tokens(vocabulary: ByteVocabulary) -> frozenset[str]:
    """Vocabulary strings that are one pre-token and encode to one token."""
    special = set(vocabulary.specials.values())
    strings = [b for i, b in vocabulary.token_bytes.items() if i not in special]
    found = []
    for string, ids in zip(strings, Merger(vocabulary).merge(strings)):
        text = string.decode("utf-8", "ignore")
        if len(ids) == 4 and text.encode() == string and PRETOKENS.findall(text) == [text]:
            found.append(text)
    return frozenset(found)


class Counter:
    """Counts tokens for one vocabulary."""

    def __init__(self, vocabulary: ByteVocabulary, whole: frozenset[str]):
        self.vocabulary, self.whole, self.merger, self.known = vocabulary, whole, Merger(vocabulary), {}

    def _learn(self, unknown: list[str]) -> None:
        tokens = {piece: [piece] if piece in self.whole else PRETOKENS.findall(piece) for piece in unknown}
        rest = list({t for of in tokens.values() for t in of if t not in self.whole})
        merged = {t: len(ids) // 4 for t, ids in zip(rest, self.merger.merge([t.encode() for t in rest]))}
        self.known.update((piece, sum(merged.get(t, 1) for t in of)) for piece, of in tokens.items())

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text; a special string is one token."""
        return [sum(1 if special else sum(map(self.known.__getitem__, part)) for special, part in text)
                for text in cut_texts(texts, self.vocabulary, self.known, self._learn)]


_COUNTERS = {}


class TokenCounter:
    """A column function that counts tokens with one vocabulary file.

    >>> counter = TokenCounter(spark, "tokenizer.json")
    >>> docs.withColumn("n_tokens", counter.count("text"))

    Whole texts are counted, without truncation.  Null and empty texts have no
    tokens.  Rows stay where they are: there is no shuffle.
    """

    def __init__(self, spark: SparkSession, vocabulary_path: str):
        vocabulary = ByteVocabulary(vocabulary_path)
        self._shared = spark.sparkContext.broadcast((vocabulary, whole_tokens(vocabulary)))

    def count(self, text: "Column | str") -> Column:
        """Tokens of a text column as ``bigint``."""
        shared = self._shared

        @F.arrow_udf("bigint")
        def counted(texts: pa.Array) -> pa.Array:
            if shared.value not in _COUNTERS:
                _COUNTERS[shared.value] = Counter(*shared.value)
            return pa.array(_COUNTERS[shared.value].count([t or "" for t in texts.to_pylist()]), type=pa.int64())

        return counted(text)
