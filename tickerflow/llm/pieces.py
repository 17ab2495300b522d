"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies."""

from __future__ import annotations

import functools
import hashlib
import heapq
import os
import re
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickerflow.llm.tables import read
from tickerflow.llm.wordids import slices

REMEMBERED_WORDS = 700_000
WORD = re.compile(" +[^ ]+| +$")
NORMAL, USER_DEFINED, BYTE = 1, 4, 6


class PieceEncoder:
    """Merges symbols of a word by a score-ordered agenda of adjacent pairs.

    The vocabulary must be of merge type, leave texts as they are but for the mark
    that stands for a space, put one such mark in front, and fall back to bytes.
    No piece may go on past a word into the mark behind it; then words are encoded
    each on its own, and only once.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        normal, trained = model.normalizer_spec, model.trainer_spec
        plain = normal.add_dummy_prefix and normal.escape_whitespaces and not normal.remove_extra_whitespaces and not normal.precompiled_charsmap
        if trained.model_type != 2 or not trained.byte_fallback or trained.treat_whitespace_as_suffix or not plain or any(p.type == USER_DEFINED or re.search("[^▁]▁", p.piece) for p in model.pieces):
            raise ValueError(f"{path} is no plain merge-type vocabulary with byte fallback")
        self.library = SentencePieceProcessor(model_file=path)
        self.scored = {p.piece: (-p.score, i) for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.byte = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.known: dict[str, tuple[tuple[int, ...], str]] = {}

    def merged(self, word: str) -> list[int]:
        """Ids of one word: the best pair of neighbours merges first, of equals the leftmost."""
        symbols, scored = list(word), self.scored
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        agenda = [(scored[pair][0], i, pair) for i in range(len(word) - 1) if (pair := word[i : i + 2]) in scored]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if not symbols[i] or j == len(word) or symbols[i] + symbols[j] != pair:
                continue  # one of the two has merged with another meanwhile
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < len(word):
                before[k] = i
                if (new := pair + symbols[k]) in scored:
                    heapq.heappush(agenda, (scored[new][0], i, new))
            if (h := before[i]) >= 0 and (new := symbols[h] + pair) in scored:
                heapq.heappush(agenda, (scored[new][0], h, new))
        return [i for s in symbols if s for i in ([scored[s][1]] if s in scored else [self.byte[b] for b in s.encode()])]

    def encode(self, text: str) -> list[tuple[tuple[int, ...], str]]:
        """Ids of each word in turn, as numbers and as text."""
        if not text:
            return []
        if "▁" in text or "  " in text or text[0] == " " or text[-1] == " ":
            words = [w[1:] for w in WORD.findall(" " + text.replace("▁", " "))]
        else:
            words = text.split(" ")
        known = self.known
        for word in words:
            if word not in known:
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                    return self.encode(text) if len(words) < REMEMBERED_WORDS else [self._word(w) for w in words]
                known[word] = self._word(word)
        return [known[w] for w in words]

    def _word(self, word: str) -> tuple[tuple[int, ...], str]:
        ids = tuple(self.merged("▁" + word.replace(" ", "▁")))
        return ids, ",".join(map(str, ids))


@functools.lru_cache
def encoder(path: str) -> PieceEncoder:
    """This process's encoder for a vocabulary file; workers keep it between tasks."""
    return PieceEncoder(path)


def with_pieces(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every row of ``documents``; a null text is an empty one."""

    def run(batches):
        for batch in slices(batches, "text"):
            own = encoder(vocabulary)
            ids = [list(chain.from_iterable(i for i, _ in own.encode(t or ""))) for t in batch["text"].to_pylist()]
            decoded = [own.library.decode(i) if i else "" for i in ids]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def piece_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row, without moving the ids."""

    def run(batches):
        for batch in slices(batches, "text"):
            own, counts, sums, texts = encoder(vocabulary), [], [], []
            for text in batch["text"].to_pylist():
                words = own.encode(text or "")
                ids = list(chain.from_iterable([i for i, _ in words]))
                counts.append(len(ids))
                sums.append(hashlib.sha256(",".join([s for _, s in words]).encode()).hexdigest())
                texts.append(hashlib.sha256((own.library.decode(ids) if ids else "").encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(sums, pa.string()), pa.array(texts, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def library_differences(documents: DataFrame, vocabulary: str) -> DataFrame:
    """The ``doc_id`` of every row that the sentencepiece library encodes otherwise."""

    def run(batches):
        for batch in slices(batches, "text"):
            own, texts = encoder(vocabulary), [t or "" for t in batch["text"].to_pylist()]
            right = own.library.encode(texts, num_threads=1)
            same = [list(chain.from_iterable(i for i, _ in own.encode(t))) == r for t, r in zip(texts, right)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].filter(pa.array([not s for s in same]))], names=["doc_id"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of the ids of all ``documents``, and of the texts these ids decode to."""
    return piece_digests(read(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
