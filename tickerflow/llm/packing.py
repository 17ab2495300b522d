"""Packing tokenised documents into fixed windows: order-preserving dynamic programming."""

from __future__ import annotations

import os
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.tables import read
from tickerflow.llm.wordids import encoder, slices

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
COLUMNS = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in SCHEMA.split(", ")])
SENTENCE_CUT, FORCED_CUT, SEQUENCE = 8, 256, 8
TOKENS_AT_ONCE = 1_000_000
#: Bytes of text encoded at once, each taking about 10 bytes of a worker's memory meanwhile.
ENCODED = 2_000_000


def packed(documents: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Packs the token ids of all ``documents`` into sequences of at most ``size`` ids.

    Takes ``doc_id, text``; a null text is an empty one, and every document gets
    ``end_id`` at its end.  Returns one row per piece: ``doc_id, start, length,
    ids, doc_tokens, sequence_id, offset``.  ``ids`` are the piece's token ids, each
    a little-endian number of 4 bytes.  Pieces of a sequence follow one another from
    offset 0, so their ids joined by offset are the sequence; each id lies in one piece.

    Documents keep the order in which they are read.  Sequences end at the end of
    a document or sentence, or elsewhere only where a sentence is longer than
    ``size``.  Among all such choices the one with the least cost is taken:
    padding up to ``size`` (none at a power of two), plus a fixed number of ids for
    each cut inside a document and for each sequence.  Rows are packed where they
    are read, a bounded number of ids at a time; the last sequence of each portion
    is carried over into the next, so only the end of a task's input may be short.
    """

    def run(batches):
        pack = _Packer(vocabulary, size, (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40)
        tail = np.array([end_id], pack.encoder.dtype)
        for batch in slices(batches, "text", ENCODED):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), pack.encoder.encode(batch["text"])):
                pack.add(doc_id, np.concatenate([np.frombuffer(ids, pack.encoder.dtype), tail]))
                if pack.waiting >= TOKENS_AT_ONCE:
                    yield pack.flush(False)
        yield pack.flush(True)

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)


class _Packer:
    """The documents that wait for a sequence, and the number of the next one."""

    def __init__(self, vocabulary: str, size: int, first: int):
        self.encoder, self.size, self.next = encoder(vocabulary), size, first
        tokens = self.encoder.tokenizer
        self.ends = np.zeros(tokens.get_vocab_size() + 1, bool)
        self.ends[[i for t, i in tokens.get_vocab().items() if t.removesuffix("</w>").endswith((".", "!", "?", "Ċ", "\n"))]] = True
        self.docs: list[tuple[int | None, int, np.ndarray]] = []  # id, ids already packed, all ids
        self.waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, ids))
        self.waiting += len(ids)

    def flush(self, last: bool) -> pa.RecordBatch:
        """The pieces of all finished sequences; without ``last`` one stays open."""
        if not self.docs:
            return pa.RecordBatch.from_pylist([], COLUMNS)
        flat = np.concatenate([ids[done:] for _, done, ids in self.docs])
        doc_ends = np.cumsum([len(ids) - done for _, done, ids in self.docs])
        cuts = best_cuts(flat.size, doc_ends, np.flatnonzero(self.ends[flat]) + 1, self.size)
        upto = cuts[-1] if last or len(cuts) < 3 else cuts[-2]
        cuts = cuts[cuts <= upto]
        bounds = np.union1d(cuts, doc_ends[doc_ends <= upto])
        starts, lengths = bounds[:-1] if bounds[0] == 0 else np.concatenate([[0], bounds[:-1]]), np.diff(np.union1d(bounds, [0]))
        doc, window = np.searchsorted(doc_ends, starts, "right"), np.searchsorted(cuts, starts, "right") - 1
        wide = flat.astype("<u4").tobytes()
        pieces = [wide[4 * a : 4 * (a + n)] for a, n in zip(starts.tolist(), lengths.tolist())]
        sizes, before = np.array([len(ids) for _, _, ids in self.docs]), np.array([done for _, done, _ in self.docs])
        first = np.concatenate([[0], doc_ends[:-1]])
        columns = [pa.array([self.docs[i][0] for i in doc.tolist()], pa.int64()), starts - first[doc] + before[doc], lengths, pieces, sizes[doc], self.next + window, starts - cuts[window]]
        self.next += len(cuts) - 1
        k = int(np.searchsorted(doc_ends, upto, "right"))
        rest = self.docs[k:]
        if rest and upto > first[k]:
            rest[0] = rest[0][0], int(rest[0][1] + upto - first[k]), rest[0][2]
        self.docs, self.waiting = rest, int(flat.size - upto)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, COLUMNS)], schema=COLUMNS)


def best_cuts(total: int, doc_ends: np.ndarray, sentence_ends: np.ndarray, size: int) -> np.ndarray:
    """Where the cheapest sequences over ``total`` ids begin and end, 0 and ``total`` included."""
    price = np.full(total + 1, -1)  # of ending a sequence there; -1 where none may end
    price[[0, total]] = price[sentence_ends] = SENTENCE_CUT
    price[doc_ends] = 0
    places = np.flatnonzero(price >= 0)
    for i in np.flatnonzero(np.diff(places) > size):
        price[places[i] + size : places[i + 1] : size] = FORCED_CUT
    at = np.flatnonzero(price >= 0)
    number = np.full(total + 1, -1)
    number[at] = np.arange(at.size)
    price = price[at] + SEQUENCE
    exact: dict[int, list[int]] = {}  # places that lie a power of two before another
    for power in range(size.bit_length()):
        if (n := 1 << power) < size:
            later = int(np.searchsorted(at, n))
            i = number[at[later:] - n]
            for j in np.flatnonzero(i >= 0).tolist():
                exact.setdefault(j + later, []).append(int(i[j]))
    at_, price_ = at.tolist(), price.tolist()
    cost, before = [0] * len(at_), [0] * len(at_)
    window = deque([(0, 0)])  # cost + place, rising: the first is the best start within reach
    for j in range(1, len(at_)):
        here = at_[j]
        while at_[window[0][1]] < here - size:
            window.popleft()
        least, i = window[0]
        least += size - here
        for k in exact.get(j, ()):
            if cost[k] < least:
                least, i = cost[k], k
        cost[j], before[j] = least + price_[j], i
        key = cost[j] + here
        while window and window[-1][0] >= key:
            window.pop()
        window.append((key, j))
    path = [len(at_) - 1]
    while path[-1]:
        path.append(before[path[-1]])
    return at[path[::-1]]


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 ids of the byte-level vocabulary, with a checksum of each piece's ids."""
    pieces = packed(read(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
