"""Secrets in texts: known forms, and strings that compression finds novel.

Keys and passwords are random, so they compress badly even when the compressor
knows the code around them.  For each long string near a word such as "key" or
"auth", the surrounding text is compressed with and without the string, primed
with a dictionary of English words and programming identifiers.  The added bytes
per character are the string's novelty.  Names and paths add little; random
strings are reported.

The codes of the compressor are fixed, so a random string adds about one byte per
character whatever its length, its alphabet and the text around it.  Other long
strings are left out of the surroundings, so that a secret counts each time it
stands there.
"""

import builtins
import keyword
import re
import zlib
from collections import Counter
from functools import cache
from pydoc_data.topics import topics

from pyspark.sql import Column

from safeplay.llm.spans import Span, span_column, without_overlaps

KNOWN_KINDS = ("assign", "access", "hex")

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# "=" only pads the end, so that a name and the value assigned to it are two strings.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}|[A-Za-z0-9+/_-]{15}=|[A-Za-z0-9+/_-]{14}==")
_SENSITIVE = re.compile(r"(?ai:auth|bearer|cred|key|pass|private|pwd|secret|signature|token)")
_NEAR, _SURROUNDINGS, _PIECE = 40, 300, 500
# Bytes added per character: about 1 for random strings, 0.3 to 0.75 for most names made of known words.
NOVELTY = 0.8


@cache
def _primed():
    """A compressor, one per Python worker, primed with the words of the Python manual, common ones last, and common words of configuration files."""
    manual = Counter(w for page in topics.values() for w in re.findall("[a-z]{4,}", page.lower()))
    words = [*dir(builtins), *keyword.kwlist, *dir(str), *dir(dict), *sorted(manual, key=lambda w: (manual[w], w)),
             *_NAMES, "authorization", "certificate", "client_id", "connection_string", "credentials", "environment",
             "/usr/share/doc/", "/home/user/projects/", "private_key", "public_key", "username"]
    return zlib.compressobj(9, zlib.DEFLATED, -15, 9, zlib.Z_FIXED, " ".join(words).lower().encode()[-32_000:])


def novelty(before: str, candidate: str, after: str) -> float:
    """Compressed bytes that ``candidate`` adds to its surroundings, per character; case does not count.

    Long strings are measured in pieces, as chance repeats grow with the length.
    """
    def size(s: str) -> int:
        compressor = _primed().copy()
        return len(compressor.compress(s.lower().encode())) + len(compressor.flush())

    alone = size(before + after)
    pieces = (candidate[k:k + _PIECE] for k in range(0, len(candidate), _PIECE))
    return sum(size(before + after + piece) - alone for piece in pieces) / len(candidate)


def known_secrets(text: str) -> list[Span]:
    """Assigned passwords and keys, access key ids and long hexadecimal strings."""
    found, lowered = [], text.lower()
    if any(name in lowered for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text by start, then kind; novel strings are of kind "novel"
    and never overlap a known form.  A string that closely follows a novel one, as in
    a list or a key of several lines, needs no sensitive word of its own."""
    known, novel, plain, reach = known_secrets(text), [], None, -1
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        if start <= reach or _SENSITIVE.search(text, max(0, start - _NEAR), start):
            plain = plain or _CANDIDATE.sub(lambda other: " " * len(other[0]), text)
            if novelty(plain[max(0, start - _SURROUNDINGS):start], m[0], plain[end:end + _SURROUNDINGS]) >= NOVELTY:
                novel.append(("novel", start, end))
                reach = end + _NEAR
    order = (*KNOWN_KINDS, "novel")
    return sorted(known + without_overlaps(novel, known), key=lambda s: (s[1], order.index(s[0])))


def secrets(text: "Column | str") -> Column:
    """Secrets of a text column as spans; null and empty texts have none."""
    return span_column(find_secrets, text)
