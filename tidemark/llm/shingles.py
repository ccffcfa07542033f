"""Hashes of word shingles, computed for a whole text at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WORDS_AT_ONCE = 50_000

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        size = max(1 << 16, 1 << (count - 1).bit_length())
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:count]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order.

    ``np.unique`` hashes them, which takes many times longer than sorting when they are hashes.
    """
    values = np.sort(values)
    first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the SplitMix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slice_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``data[start:end]``, equal for equal bytes wherever they
    lie: differences of one running polynomial sum, so no slice is copied."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    letters = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    np.cumsum(letters * _powers_of(BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers_of(INVERSE, len(data) + 1)[starts])


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a text whose words one space parts."""
    spaces = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 32)
    return np.concatenate(([0], spaces + 1)), np.concatenate((spaces, [len(data)]))


def shingle_hashes(text: str | None, size: int = 5) -> np.ndarray:
    """Hashes of all shingles of ``size`` words of a text, repeats included.

    Case and white space do not count.  A shorter text has one shingle, all its words;
    a null text or one without words has none.
    """
    words = (text or "").lower().split()
    parts = []
    for first in range(0, max(1, len(words) - size + 1), WORDS_AT_ONCE):
        data = " ".join(words[first : first + WORDS_AT_ONCE + size - 1]).encode("utf-8", "surrogatepass")
        if data:
            starts, ends = word_bounds(data)
            span = min(size, len(starts))
            parts.append(slice_hashes(data, starts[: len(starts) - span + 1], ends[span - 1 :]))
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)


def line_hashes(lines: list[str], size: int, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """For every line of ``least`` words or more its number and shingle hashes, as
    ``shingle_hashes`` gives them, computed for many lines at once."""
    held: list[tuple[int, int, int]] = []  # line, first word, words
    words: list[str] = []

    def hashed() -> Iterator[tuple[int, np.ndarray]]:
        data = " ".join(words).encode("utf-8", "surrogatepass")
        starts, ends = word_bounds(data)
        hashes = slice_hashes(data, starts[: len(starts) - size + 1], ends[size - 1 :])
        for number, first, count in held:
            yield number, hashes[first : first + count - size + 1]

    for number, line in enumerate(lines):
        if len(line) < 2 * least - 1:
            continue
        own = line.lower().split()
        if len(own) > WORDS_AT_ONCE:
            yield number, shingle_hashes(line, size)
        elif len(own) >= max(size, least):
            held.append((number, len(words), len(own)))
            words += own
            if len(words) > WORDS_AT_ONCE:
                yield from hashed()
                held, words = [], []
    if held:
        yield from hashed()
