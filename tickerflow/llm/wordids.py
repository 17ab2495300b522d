"""Token ids of whole texts by the tokenizers library, remembered by word."""

from __future__ import annotations

import contextlib
import ctypes
import functools
import gc
import itertools
import os
import string
import threading
import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words, about 200 bytes each. Workers hold on to them between tasks, while others need the memory.
REMEMBERED = 300_000
#: How many stay when there are more: those met first, as most common words are.
KEPT = 100_000
#: Seconds after its last text when a worker drops an encoder, which holds 100 MB and more.
UNUSED = 10
PUNCTUATION = string.punctuation
#: By byte: printed ASCII characters, and what surely begins a visible character. 0xC2 and 0xE1 to 0xE3 begin all wide spaces.
PRINTED = np.isin(np.arange(256), np.arange(33, 127))
LETTERS = np.isin(np.arange(256), list(string.ascii_letters.encode()))
MARKS = np.isin(np.arange(256), list(PUNCTUATION.encode()))
VISIBLE = PRINTED | (np.arange(256) > 0xC2) & ~np.isin(np.arange(256), [0xE1, 0xE2, 0xE3])


class WordEncoder:
    """Encodes texts exactly as the library does, each different word only once.

    None of the supported vocabularies has a token that runs on past a word into
    the white space behind it, so a text's ids are those of its parts, cut in front
    of a space that a visible character follows, around a line end between two
    visible characters, and between a word of ASCII letters and the marks behind it.
    Texts that spell out a special token, which is never made of letters alone, are encoded whole.
    Arrow finds the different parts of many texts and puts their ids in place.
    Ids come as little-endian unsigned integers, of 2 bytes where the vocabulary allows it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        normal = self.tokenizer.normalizer
        self.tokenizer.model._resize_cache(0)  # words are remembered here
        self.lower = normal is not None and normal.normalize_str("A") == "a"
        self.spaced = self._library(" a") != self._library("a")  # else white space is dropped
        self.known: dict[str, bytes] = {}
        self.used = time.monotonic()

    def _library(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype).tobytes()

    def _ask(self, parts: set[str]) -> None:
        """Adds what isn't known yet.

        A word of ASCII letters is one piece to the library, so its merges are asked
        for directly; all else goes through the library's text rules, many parts at
        once with a special token between them.
        """
        new = parts - self.known.keys()
        words = [t for t in new if t.isascii() and t.removeprefix(" ").isalpha()]
        spelled = "\n".join(words).replace(" ", "\u0120" if self.spaced else "")
        tokenize = self.tokenizer.model.tokenize
        found = [[t.id for t in tokenize(w)] for w in (spelled.lower() if self.lower else spelled).split("\n")] if words else []
        ids = np.fromiter(itertools.chain.from_iterable(found), self.dtype)
        self._add(words, ids, np.cumsum([len(f) for f in found], dtype=np.int64))

        rest = new.difference(words)
        whole = {t for t in rest if any(s in t for s in self.special)}
        self.known.update((t, self._library(t)) for t in whole)
        rest = list(rest - whole)
        between, number = self.special[-1], self.tokenizer.token_to_id(self.special[-1])
        for i in range(0, len(rest), 2000):
            some = rest[i : i + 2000]
            ids = np.frombuffer(self._library(between.join(some)), self.dtype)
            self._add(some, ids, np.append(np.flatnonzero(ids == number), ids.size), 1)

    def _add(self, parts: list[str], ids: np.ndarray, ends: np.ndarray, skipped: int = 0) -> None:
        """Knows each part's ids, given where they end and how many ids to skip behind them."""
        raw, ends = ids.tobytes(), (ends * self.dtype.itemsize).tolist()
        self.known.update(zip(parts, [raw[a:b] for a, b in zip([0, *(e + skipped * self.dtype.itemsize for e in ends)], ends)]))

    def _learn(self, parts: list[str]) -> None:
        """Knows ``parts`` afterwards; a word with marks behind it costs no new call if the word is known."""
        new = set(parts) - self.known.keys()
        asked, split = {part for part in new if part.isascii()}, []
        for part in new - asked:
            word = part.rstrip(PUNCTUATION)
            if word.removeprefix(" ").isalpha() and "\u0130" not in word:  # its lower case ends in a mark
                plain = word if self.spaced else word.removeprefix(" ")
                asked.add(plain)
                if plain != part:
                    split.append((part, plain, part[len(word) :]))
            else:
                asked.add(part)
        asked.update(marks for _, _, marks in split if marks)
        self._ask(asked)
        self.known.update([(part, self.known[word] + (self.known[marks] if marks else b"")) for part, word, marks in split])

    def _cuts(self, texts: pa.Array, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the parts of all texts start in ``data``, given where the texts do."""
        cut = np.zeros(data.size + 1, bool)
        visible = VISIBLE[data[1:]]
        ends = at[1:][np.diff(at) > 0] - 1
        visible[ends[:-1]] = False  # what follows is another text
        cut[:-2] = (data[:-1] == 32) & visible
        lines = np.flatnonzero((data[1:-1] == 10) & PRINTED[data[:-2]] & visible[1:]) + 1
        lines = lines[~np.isin(lines, at)]
        cut[lines] = cut[lines + 1] = True
        cut[at] = True
        cut[_word_ends(data, np.flatnonzero(cut))] = True
        special = functools.reduce(pc.or_, [pc.match_substring(texts, s) for s in self.special])
        for i in np.flatnonzero(special.to_numpy(zero_copy_only=False)).tolist():
            cut[at[i] : at[i + 1]] = False
        cut[at] = True
        return np.flatnonzero(cut)

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """The ids of each text; a null text has none."""
        texts = pc.fill_null((texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).cast(pa.large_string()), "")
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        if at[0] == at[-1]:
            return [b""] * len(texts)
        data, at = np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]], at - at[0]
        collecting = gc.isenabled()
        gc.disable()  # many short-lived lists and no cycles
        try:
            cuts = self._cuts(texts, data, at)
            parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
            different = parts.dictionary.to_pylist()
            self._learn(different)
            ids = pa.array([self.known[p] for p in different], pa.large_binary()).take(parts.indices)
            if len(self.known) > REMEMBERED:
                self.known = dict(itertools.islice(self.known.items(), KEPT))
        finally:
            self.used = time.monotonic()
            if collecting:
                gc.enable()
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(cuts, at)].tolist()
        raw = memoryview(ids.buffers()[2] or b"")
        return [bytes(raw[a:b]) for a, b in zip(ends, ends[1:])]


def _word_ends(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Where the marks start in those parts that are ASCII letters, maybe behind a space, and then marks.

    Parts of more than 255 bytes stay whole, so that single bytes can hold the counts.
    """
    starts, ends = cuts[:-1], cuts[1:]
    first = starts + (data[starts] == 32)
    sizes = ends - first
    letters, marks = LETTERS[data], MARKS[data]
    turns = np.append(letters[:-1] & marks[1:], False)
    n_letters, n_marks, n_turns = (np.add.reduceat(x.view(np.uint8), starts, dtype=np.uint8) for x in (letters, marks, turns))
    one_turn = (n_turns == 1) & marks[ends - 1] & (sizes < 256)
    one_turn &= letters[np.minimum(first, data.size - 1)] & (n_letters.astype(np.int64) + n_marks == sizes)
    return (first + n_letters)[one_turn]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a vocabulary file; workers keep it between tasks, but not for long once they do other work."""
    own = _encoders.get(path)
    if own is None:
        own = _encoders[path] = WordEncoder(path)
        threading.Thread(target=_forget_unused, args=(path,), daemon=True).start()
    return own


def _forget_unused(path: str) -> None:
    while (left := _encoders[path].used + UNUSED - time.monotonic()) > 0:
        time.sleep(left)
    del _encoders[path]
    give_back_memory()


def give_back_memory() -> None:
    """Hands freed memory back to the system.

    Arrow and the C library keep it otherwise, and workers stay while other steps need the room.
    """
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError):  # only glibc has it
        ctypes.CDLL(None).malloc_trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str, chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each part holds about ``chars`` bytes of text, one row at least.

    What the work on a part has freed goes back to the system before the next one.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + chars, "right")))
            yield batch.slice(at, upto - at)
            give_back_memory()
            at = upto
