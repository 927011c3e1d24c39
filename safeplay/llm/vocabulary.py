"""A byte-level BPE vocabulary read from a ``tokenizer.json`` file.

Spark's driver reads the file once; tasks receive the parsed vocabulary as a
broadcast, whose size is bounded by the vocabulary (tens of thousands of
entries), never by the documents.
"""

import json
import re
from functools import cached_property

import numpy as np
import regex

# How byte-level BPE cuts text before merging: contractions, words, numbers,
# other symbols (each with at most one leading space) and white space.
PRETOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# A space between white space and white space (or the end) belongs to a longer
# run, so a text that holds one cannot be cut at every single space.
_INNER_SPACE = re.compile(r"\s (?=\s|\Z)")

# Pieces that a Python worker remembers results for; forgotten when full.
REMEMBERED_PIECES = 400_000


def byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte: itself where it is printable,
    otherwise the next free code point from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class ByteVocabulary:
    """Token bytes, merge ranks and special strings of one vocabulary."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, pre = spec["model"], spec.get("pre_tokenizer") or {}
        if (model.get("type") != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space")
                or spec.get("normalizer") or model.get("ignore_merges")):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        letters = byte_letters()
        ids = model["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items()
                            if token not in self.specials}
        self.token_bytes |= {i: s.encode() for s, i in self.specials.items()}
        self.byte_ids = np.zeros(256, dtype=np.int32)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        #: Pairs that merge, as (left id, right id, merged id) by ascending rank.
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], dtype=np.int64)

    @cached_property
    def _special_pattern(self):
        longest_first = sorted(self.specials, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_special_pattern"}

    def sections(self, text: str):
        """(is special, string) for the special strings in ``text`` and the
        ordinary text around them."""
        if not any(s in text for s in self.specials):
            return [(False, text)]
        return [(bool(n % 2), part) for n, part in enumerate(self._special_pattern.split(text)) if part]


def grouped(texts: list, chars: int = 1_000_000):
    """Consecutive slices of ``texts`` of about ``chars`` characters each, so
    that what is worked out for a slice stays small; one text is never cut."""
    start = total = 0
    for n, text in enumerate(texts):
        total += len(text or "")
        if total >= chars:
            yield texts[start:n + 1]
            start, total = n + 1, 0
    if start < len(texts):
        yield texts[start:]


def pieces(text: str) -> list[str]:
    """``text`` cut into pieces that can be tokenized one by one.

    A space that follows or precedes a visible character always starts a new
    pre-token, so an ordinary text splits at its spaces, far faster than by the
    full pattern.  Other texts are cut into the pre-tokens themselves.
    """
    if _INNER_SPACE.search(text):
        return PRETOKENS.findall(text)
    first, *rest = text.split(" ")
    return [first, *[" " + r for r in rest]] if first else [" " + r for r in rest]


def is_word(piece: str) -> bool:
    """Whether a piece is letters only, with at most one leading space, and so one pre-token."""
    return piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha())


def cut_texts(texts: list[str], vocabulary: ByteVocabulary, known: dict, learn, remembered: int = REMEMBERED_PIECES):
    """Cuts each text into (is special, special string or list of pieces).

    Pieces that ``known`` lacks are first handed to ``learn``, many at a time,
    which must add them.  ``known`` stays bounded by what one slice of texts
    adds to ``remembered`` pieces.
    """
    for group in grouped(texts):
        if len(known) > remembered:
            known.clear()
        cut = [[(special, part if special else pieces(part)) for special, part in vocabulary.sections(text)]
               for text in group]
        seen = set().union(*(part for text in cut for special, part in text if not special))
        learn([piece for piece in seen if piece not in known])
        yield from cut
