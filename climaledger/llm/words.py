"""Vectorised word and shingle hashes of whole texts.

Words are maximal runs of bytes other than space and the control characters
9 to 13, with A-Z lower-cased.  All hashes are 64-bit values that depend on
nothing but the words, so every task computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# A fixed random 64-bit value per (lower-cased) byte.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    0, 1 << 63, 256, dtype=np.uint64)[_LOWER] | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Finaliser that spreads every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(kind: str, size: int) -> np.ndarray:
    """The first ``size`` powers of the rolling multiplier ("up") or its inverse ("down")."""
    if len(_powers[kind]) < size:
        base = np.full(max(size, 1 << 16), _MULTIPLIER if kind == "up" else _INVERSE, np.uint64)
        base[0] = 1
        _powers[kind] = np.multiply.accumulate(base)
    return _powers[kind][:size]


def rolling_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers("up", len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers("down", len(sums))[starts])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of a text start and end."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, in text order."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data)
    return span_hashes(rolling_sums(_BYTE_VALUES[data]), starts, ends)


def shingle_hashes(text: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles.

    A text with fewer than ``size`` words has one shingle, the whole word
    sequence; a text without words has none.
    """
    return next(shingle_sets([text], size))


def shingle_sets(texts: Iterable[bytes], size: int = 5, chunk: int = 1 << 19
                 ) -> Iterator[np.ndarray]:
    """``shingle_hashes`` of many texts, hashed together in chunks of some bytes."""
    texts = iter(texts)
    while True:
        taken, total = [], 0
        for text in texts:
            taken.append(text)
            total += len(text) + 1
            if total >= chunk:
                break
        if not taken:
            return
        data = np.frombuffer(b"\n".join(taken), np.uint8)
        starts, ends = word_spans(data)
        words = span_hashes(rolling_sums(_BYTE_VALUES[data]), starts, ends)
        limits = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in taken)])).tolist()
        full = _combined(words, size)
        for a, b in zip(limits, limits[1:]):
            yield np.unique(full[a:b - size + 1] if b - a >= size else _combined(words[a:b], b - a))


def _combined(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` words in a row."""
    count = max(0, len(words) - width + 1) if width else 0
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(_MULTIPLIER) + words[i:i + count]
    return mix(total)
