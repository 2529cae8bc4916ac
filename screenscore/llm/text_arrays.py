"""Word positions and hashes of one text, as numpy arrays over its UTF-8 bytes.

Words are the longest runs of bytes outside a set of gap bytes.  ``WHITESPACE``
(space and the control characters 9 to 13) gives words that keep their
punctuation; ``NON_LETTERS`` also ends words at ASCII punctuation.
"""

from __future__ import annotations

import numpy as np


def byte_set(members) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


WHITESPACE = byte_set([32, *range(9, 14)])
NON_LETTERS = byte_set(b for b in range(128) if not chr(b).isalnum())

_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones((2, 1), dtype=np.uint64)


def _power_tables(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse, 0 to n - 1."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, 2 * n), dtype=np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text; none for null."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def word_spans(data: np.ndarray, gaps: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the words."""
    edges = np.flatnonzero(np.diff(gaps[data], prepend=True, append=True))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes anywhere."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * powers[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, given the words' hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return words[:0]
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + count]
    return mixed(total + np.uint64(size))
