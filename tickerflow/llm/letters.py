"""Words of many texts at once, as arrays of code points."""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np


@functools.lru_cache
def folded() -> np.ndarray:
    """By code point: its lower case if it is a letter, else 0."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


class Words(NamedTuple):
    letters: np.ndarray  # lower-case code points of all texts in a row, 0 for anything else
    starts: np.ndarray  # of each word in ``letters``
    ends: np.ndarray
    text: np.ndarray  # the number of the text that each word is in
    first: np.ndarray  # where each text starts in ``letters``


def words_of(texts: list[str]) -> Words:
    """Words are runs of letters."""
    points = np.frombuffer(("\0" + "\0".join(texts) + "\0").encode("utf-32-le", "surrogatepass"), "<u4")
    letters = folded()[points]
    edges = np.diff((letters > 0).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
    first = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(letters, starts, ends, np.searchsorted(first, starts, "right") - 1, first[:-1])


class Steps:
    """Walks through many sequences side by side: all first items, all second ones, and so on."""

    def __init__(self, sequence_of: np.ndarray, sequences: int):
        sizes = np.bincount(sequence_of, minlength=sequences)
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(-sizes, kind="stable")
        self.starts, sizes = starts[order], sizes[order]
        self.length = int(sizes[0]) if sequences else 0
        # How many sequences are longer than t, for each t.
        self.active = np.searchsorted(-sizes, -np.arange(self.length), "left").tolist()

    def forward(self):
        for t, n in enumerate(self.active):
            yield t, self.starts[:n] + t

    def backward(self):
        for t in range(self.length - 1, -1, -1):
            yield t, self.starts[: self.active[t]] + t
