"""Language of texts and of the spans within them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.letters import Steps, words_of
from tickerflow.llm.tables import read
from tickerflow.llm.wordids import slices

BUCKETS = 1 << 16
SWITCH = 15.0  # what a change of language costs, in nats
# First code points of blocks whose letters belong to one script, up to the next entry.
SCRIPTS = {0x0: "latin", 0x370: "greek", 0x400: "cyrillic", 0x530: "armenian", 0x590: "hebrew", 0x600: "arabic", 0x900: "devanagari", 0x980: "bengali", 0xA00: "gurmukhi", 0xA80: "gujarati", 0xB00: "oriya", 0xB80: "tamil", 0xC00: "telugu", 0xC80: "kannada", 0xD00: "malayalam", 0xD80: "sinhala", 0xE00: "thai", 0xE80: "lao", 0xF00: "tibetan", 0x1000: "burmese", 0x10A0: "georgian", 0x1100: "hangul", 0x1200: "ethiopic", 0x1780: "khmer", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "other", 0x3400: "han", 0xA000: "other", 0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "latin", 0xFB1D: "hebrew", 0xFB50: "arabic", 0xFE00: "other", 0x20000: "han", 0x323B0: "other"}
SCRIPT_STARTS, SCRIPT_NAMES = np.array(list(SCRIPTS)), sorted(set(SCRIPTS.values()))
SCRIPT_NUMBERS = np.array([SCRIPT_NAMES.index(s) for s in SCRIPTS.values()])
SPANS = "array<struct<start:int,end:int,lang:string>>"


def _grams(letters: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A number below ``BUCKETS`` for each letter with its two neighbours."""
    x = letters.astype(np.uint64)
    mixed = x[at - 1] * np.uint64(0x9E3779B97F4A7C15) + x[at] * np.uint64(0xC2B2AE3D27D4EB4F) + x[at + 1] * np.uint64(0x165667B19E3779F9)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(np.int64)


def _script(points: np.ndarray) -> np.ndarray:
    return SCRIPT_NUMBERS[np.searchsorted(SCRIPT_STARTS, points, "right") - 1]


class LanguageModel:
    """Log-probabilities of letter triples, and which scripts each language uses."""

    def __init__(self, languages: list[str], grams: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        self.scores = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * BUCKETS)).astype(np.float32)
        uses = scripts / np.maximum(scripts.sum(axis=0), 1) >= 0.01
        # A script that no language uses rules none out.
        self.excluded = np.where(uses | ~uses.any(axis=1, keepdims=True), 0, -100).astype(np.float32)

    def label(self, texts: list[str]):
        """The words of all texts, and the language number of each."""
        words = words_of(texts)
        if not len(words.starts):
            return words, np.empty(0, np.int64)
        at = np.flatnonzero(words.letters)
        first = np.searchsorted(at, words.starts)
        scores = np.add.reduceat(self.scores[_grams(words.letters, at)], first, axis=0) + self.excluded[_script(words.letters[words.starts])]
        steps = Steps(words.text, len(texts))
        best, came = np.zeros((len(texts), len(self.languages)), np.float32), np.empty(scores.shape, np.int8 if len(self.languages) < 128 else np.int32)
        own = np.arange(len(self.languages))
        for t, i in steps.forward():
            if t:
                past = best[: len(i)]
                top = past.argmax(axis=1)
                switch = past.max(axis=1) - SWITCH
                moved = switch[:, None] > past
                came[i] = np.where(moved, top[:, None], own)
                past = np.where(moved, switch[:, None], past)
                best[: len(i)] = past + scores[i] - top_of(past)
            else:
                best[: len(i)] = scores[i]
        labels, state = np.empty(len(scores), np.int64), np.zeros(len(texts), np.int64)
        ended = best.argmax(axis=1)
        done = 0
        for _, i in steps.backward():
            state[done : len(i)] = ended[done : len(i)]
            done = max(done, len(i))
            labels[i] = state[: len(i)]
            state[: len(i)] = came[i, state[: len(i)]]
        return words, labels


def top_of(values: np.ndarray) -> np.ndarray:
    """The highest value of each row, taken away so that sums over long texts stay exact."""
    return values.max(axis=1, keepdims=True)


def learn_languages(examples: DataFrame, most: int = 30_000) -> LanguageModel:
    """Learns from ``doc_id, text, lang``: about ``most`` rows, chosen by a hash of ``doc_id``.

    Each language may give an equal part of them, and gives all it has if that is less.
    """
    examples = examples.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row.lang: row["count"] for row in examples.groupBy("lang").count().collect()}
    if sizes:
        shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, most / len(sizes) / n)])
        examples = examples.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)

    def count(batches):
        for batch in slices(batches, "text"):
            langs, texts = np.array(batch["lang"].to_pylist(), object), batch["text"].to_pylist()
            for lang in set(langs):
                words = words_of([t for t, own in zip(texts, langs) if own == lang])
                at = np.flatnonzero(words.letters)
                n = np.concatenate([np.bincount(_grams(words.letters, at), minlength=BUCKETS), np.bincount(_script(words.letters[at]), minlength=len(SCRIPT_NAMES))])
                seen = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(n[seen])], names=["lang", "item", "n"])

    counts = examples.select("lang", "text").mapInArrow(count, "lang string, item long, n long").groupBy("lang", "item").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique()) or ["und"]
    table = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    table[counts["item"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    return LanguageModel(languages, table[:BUCKETS], table[BUCKETS:])


def with_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` of every row of ``documents``.

    Each word is scored in every language whose script it is written in; the best
    path through these scores, where each change of language has its price, labels
    the words.  ``lang_pred`` holds most letters, ``score`` is its share of them, and
    ``spans`` are the stretches of one language (code points, end exclusive).
    Texts without a letter get ``und``, score 0 and no span.
    """
    model = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches, "text"):
            texts, languages = [t or "" for t in batch["text"].to_pylist()], model.value.languages
            words, labels = model.value.label(texts)
            letters = np.zeros((len(texts), len(languages)))
            np.add.at(letters, (words.text, labels), words.ends - words.starts)
            total = letters.sum(axis=1)
            best = letters.argmax(axis=1)
            score = letters.max(axis=1) / np.maximum(total, 1)
            new = np.flatnonzero(np.diff(words.text, prepend=-1) | np.diff(labels, prepend=-1))
            last = np.append(new[1:], len(labels)) - 1
            spans = [[] for _ in texts]
            for i, a, b, k in zip(words.text[new].tolist(), (words.starts[new] - words.first[words.text[new]]).tolist(), (words.ends[last] - words.first[words.text[new]]).tolist() if len(new) else [], labels[new].tolist()):
                spans[i].append({"start": a, "end": b, "lang": languages[k]})
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
            names = [languages[k] if n else "und" for k, n in zip(best.tolist(), total.tolist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(score), pa.array(spans, kind)], names=["doc_id", "lang_pred", "score", "spans"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, f"doc_id long, lang_pred string, score double, spans {SPANS}")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of all ``documents``, learned from three quarters of them."""
    documents = read(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(documents.where(~held_out))
    return with_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
