"""Word shingles of many texts at once, as 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import functools

import numpy as np

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
MULTIPLIER = 0x9E3779B97F4A7C15


@functools.lru_cache
def _powers(back: bool) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's first 65,536 powers, and those of its 65,536th power: one of each makes any power.

    Workers keep them between tasks, so they must not grow with the texts.
    """
    factor = pow(MULTIPLIER, -1, 1 << 64) if back else MULTIPLIER
    steps = np.array([[factor], [pow(factor, 1 << 16, 1 << 64)]], np.uint64).repeat(1 << 16, 1)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def mixed(x: np.ndarray) -> np.ndarray:
    """Other bits for every input, each depending on all of the input's."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def shingles(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the number of the text each is from.

    Words are what white space (bytes 9 to 13 and 32) separates, with A-Z in lower
    case.  A text with fewer words has one shingle, all of them; without words, none.
    """
    words = [t.encode().lower().split() for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    data = np.frombuffer(b" ".join(b" ".join(w) for w in words if w) + b" ", np.uint8)
    text = np.repeat(np.arange(len(texts)), counts)
    if not len(text):
        return np.empty(0, np.uint64), text
    # A run's hash: its bytes' sum, each times a power of its place, moved to place 0.
    low, high = _powers(False)
    powers = np.multiply.outer(high[: (data.size >> 16) + 1], low).ravel()[: data.size]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTES[data] * powers)])
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = np.repeat(np.cumsum(counts), counts)  # one past the last word of each word's text
    at = np.arange(len(text))
    whole = np.repeat(np.cumsum(counts) - counts, counts) == at
    first = np.flatnonzero((at + size <= last) | whole)
    end = ends[np.minimum(first + size, last[first]) - 1]
    start = starts[first]
    low, high = _powers(True)
    return mixed((sums[end] - sums[start]) * low[start & 0xFFFF] * high[start >> 16]), text[first]


def sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles of each text, sorted, with the text's number."""
    hashes, text = shingles(texts, size)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]


def signatures(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash values of each set, given where the sets start in ``hashes``."""
    out = np.empty((len(starts), size), np.uint64)
    seeds = np.random.default_rng(0).integers(1, 1 << 63, (2, size), np.uint64) | np.uint64(1)
    for k in range(size if len(starts) else 0):
        x = (hashes ^ seeds[0, k]) * seeds[1, k]
        out[:, k] = np.minimum.reduceat(x ^ (x >> np.uint64(32)), starts)
    return out
