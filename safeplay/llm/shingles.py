"""Five-word shingles of a text as sorted 64-bit hashes.

All shingles of a text are hashed at once from running sums over its bytes:
the hash of a stretch is the difference of two sums, shifted to the origin.
"""

import numpy as np

WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1 << 63, dtype=np.uint64, size=256)
_powers = np.ones((2, 1), dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        factors = np.ones((2, 2 * n), dtype=np.uint64)
        factors[0, 1:], factors[1, 1:] = _BASE, _INVERSE
        _powers = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers


def shingles(text: "str | None") -> np.ndarray:
    """Distinct shingle hashes in ascending order.

    Words are what ASCII white space separates, with A-Z in lower case.  A text
    of one to four words is one shingle; a null text or one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    power, inverse = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(WORDS, len(words)) - 1:]
    first = starts[:len(last)]
    return np.unique(mixed((sums[last] - sums[first]) * inverse[first]))
