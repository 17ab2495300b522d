"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.letters import Steps, Words, words_of
from tickerflow.llm.tables import read
from tickerflow.llm.wordids import slices

STEM = 5
SPANS = "array<struct<start:int,end:int>>"
#: Bytes of text scored at once, each taking about 50 bytes of a worker's memory meanwhile.
SCORED = 2_000_000


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two keys per word: of the whole word, and of its first ``STEM`` letters."""
    at = np.flatnonzero(words.letters)
    first = np.searchsorted(at, words.starts)
    sizes = words.ends - words.starts
    place = (np.arange(len(at)) - np.repeat(first, sizes)).astype(np.uint64)
    x = (words.letters[at].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ (place * np.uint64(0xC2B2AE3D27D4EB4F))
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    whole = np.add.reduceat(x, first) if len(first) else x
    stem = np.add.reduceat(np.where(place < STEM, x, np.uint64(0)), first) + np.uint64(1) if len(first) else x
    return whole.view(np.int64), stem.view(np.int64)


class ToxicTagger:
    """A chain of two states, clean and toxic, over the words of a text.

    A word's evidence is how much more often it, and words that begin like it,
    stand in toxic documents (log odds).  Weights of both, a bias, and the strength
    with which neighbours share a state are fitted by ``fit``.
    """

    def __init__(self, keys: np.ndarray, odds: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.odds = keys[order], odds[order]
        self.weights = np.array([1.0, 0.5, -4.0, 0.0])  # word, stem, bias, same state as before
        self.slope, self.middle = 1.0, 0.0  # from the highest log odds in a document to its score

    def evidence(self, words: Words) -> np.ndarray:
        found = []
        for keys in features(words):
            i = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
            found.append(np.where(self.keys[i] == keys, self.odds[i], 0.0) if len(self.keys) else np.zeros(len(keys)))
        return np.stack([*found, np.ones(len(words.starts))], axis=1)

    def marginals(self, evidence: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By forward and backward passes: log odds that each word is toxic, the chance
        that it shares its state with the word before (0 for a first word), and for each
        text minus the log of the chance that no word of it is toxic."""
        ratio = np.exp(np.clip(evidence @ self.weights[:3], -30, 30))
        same = np.exp(self.weights[3])
        steps = Steps(text, texts)
        ahead, behind = np.ones(len(ratio)), np.ones(len(ratio))  # toxic to clean, up to a word and after it
        carried = np.ones(texts)
        for t, i in steps.forward():
            past = carried[: len(i)]
            ahead[i] = carried[: len(i)] = np.clip(ratio[i] * ((1 + same * past) / (same + past) if t else 1), 1e-30, 1e30)
        carried = np.ones(texts)
        for _, i in steps.backward():
            behind[i] = future = carried[: len(i)]
            future = future * ratio[i]
            carried[: len(i)] = (1 + same * future) / (same + future)
        later = np.flatnonzero(np.diff(text, prepend=-1) == 0)
        past, here = ahead[later - 1], ratio[later] * behind[later]
        together = np.zeros(len(ratio))
        together[later] = same * (1 + past * here) / (same * (1 + past * here) + past + here)
        last = np.flatnonzero(np.diff(text, append=texts))
        some = np.bincount(text[later], np.log1p(past / same), texts) + np.bincount(text[last], np.log1p(ahead[last]), texts)
        return np.log(ahead) + np.log(behind), together, some

    def fit(self, texts: list[str], toxic: np.ndarray, usual: float = 0.5, rounds: int = 60) -> None:
        """Learns from documents' labels alone, then calibrates scores.

        A clean document has no toxic word, a toxic one has at least one, whichever it
        is; the weights make this as likely as they can.  Scores are calibrated for
        texts of which the share ``usual`` is toxic, whatever it is here.
        """
        words = words_of(texts)
        if not len(words.starts) or toxic.all() or not toxic.any():
            return
        evidence = self.evidence(words)
        later = np.diff(words.text, prepend=-1) == 0
        moment, speed = np.zeros(4), np.zeros(4)
        for step in range(1, rounds + 1):
            logit, together, some = self.marginals(evidence, words.text, len(texts))
            # How much each document gains from a word more likely to be toxic.
            gain = np.where(toxic, 1 / np.expm1(np.clip(some, 1e-9, 500)), -1.0)[words.text]
            slope = np.append((gain / (1 + np.exp(-logit))) @ evidence, (gain * (together - 1))[later].sum()) / len(texts) - 0.001 * self.weights
            moment, speed = 0.8 * moment + 0.2 * slope, 0.95 * speed + 0.05 * slope**2
            self.weights += 0.3 * (moment / (1 - 0.8**step)) / (np.sqrt(speed / (1 - 0.95**step)) + 1e-6)
        top = self.highest(self.marginals(evidence, words.text, len(texts))[0], words.text, len(texts))
        weight = np.where(toxic, usual / toxic.mean(), (1 - usual) / (1 - toxic.mean()))
        for _ in range(300):
            gap = weight * (toxic - 1 / (1 + np.exp(-(self.slope * (top - self.middle)))))
            self.slope = max(0.05, self.slope + 0.01 * (gap * (top - self.middle)).mean())
            self.middle -= 0.3 * gap.mean()

    @staticmethod
    def highest(logit: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        top = np.full(texts, -15.0)
        np.maximum.at(top, text, logit)
        return np.clip(top, -15, 15)

    def score(self, texts: list[str]):
        words = words_of(texts)
        logit, *_ = self.marginals(self.evidence(words), words.text, len(texts))
        return words, logit, 1 / (1 + np.exp(-self.slope * (self.highest(logit, words.text, len(texts)) - self.middle)))


def learn_toxicity(documents: DataFrame, labels: DataFrame, most: int = 24_000, fitted: int = 1_500, longest: int = 50_000) -> ToxicTagger:
    """Learns from ``doc_id, text`` and ``doc_id, toxic``.

    Evidence comes from about ``most`` labelled rows, weights from ``fitted`` of
    them, half toxic, with at most ``longest`` characters; a hash of ``doc_id`` chooses
    them.  So the driver holds a bounded amount of text, and only the chosen labels
    are sent to the tasks that read texts.  Rows without text or label don't count.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    n = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    share, order = min(1, most / max(sum(n.values()), 1)), F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    texts = documents.where("text IS NOT NULL").select("doc_id", "text")
    chosen = texts.join(F.broadcast(labels.where(order < share)), "doc_id")

    def count(batches):
        for batch in slices(batches, "text"):
            words = words_of(batch["text"].to_pylist())
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            pairs = [np.unique(np.stack([keys, words.text]), axis=1) for keys in features(words)]
            keys, text = np.concatenate(pairs, axis=1)
            different, which = np.unique(keys, return_inverse=True)
            bad = np.bincount(which, toxic[text], len(different)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(different), pa.array(bad), pa.array(np.bincount(which, minlength=len(different)) - bad)], names=["key", "bad", "good"])

    bad, good = n.get(True, 0) * share + 1, n.get(False, 0) * share + 1
    counts = chosen.select("text", "toxic").mapInArrow(count, "key long, bad long, good long").groupBy("key").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    odds = F.log((F.col("bad") + 0.5) / bad) - F.log((F.col("good") + 0.5) / good)
    doubt = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    # What few documents show counts for less.  The chosen rows bound how many keys pass.
    known = counts.withColumn("odds", odds - 1.5 * doubt).where("bad >= 4 AND odds > 1.5").select("key", "odds").toPandas()
    tagger = ToxicTagger(known["key"].to_numpy(np.int64), known["odds"].to_numpy(float))
    even = F.when(F.col("toxic"), min(1, fitted / 2 / max(n.get(True, 0), 1))).otherwise(min(1, fitted / 2 / max(n.get(False, 0), 1)))
    sample = texts.where(F.char_length("text") <= longest).join(F.broadcast(labels.where(order < even)), "doc_id").select("text", "toxic").toPandas()
    tagger.fit(sample["text"].tolist(), sample["toxic"].to_numpy(bool), n.get(True, 0) / max(sum(n.values()), 1))
    return tagger


def with_toxicity(documents: DataFrame, tagger: ToxicTagger) -> DataFrame:
    """``doc_id, score, spans`` of every row of ``documents``.

    ``score`` (0 to 1) rises with the most toxic word's marginal; ``spans`` are the
    words more likely toxic than not (code points, end exclusive).  Null and empty
    texts, and those without a letter, get the lowest score and no span.
    """
    tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    def run(batches):
        for batch in slices(batches, "text", SCORED):
            texts = [t or "" for t in batch["text"].to_pylist()]
            words, logit, score = tagger.value.score(texts)
            spans = [[] for _ in texts]
            for k in np.flatnonzero(logit > 0).tolist():
                i = int(words.text[k])
                spans[i].append({"start": int(words.starts[k] - words.first[i]), "end": int(words.ends[k] - words.first[i])})
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score), pa.array(spans, kind)], names=["doc_id", "score", "spans"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, f"doc_id long, score double, spans {SPANS}")


def learned_from_labels(spark: SparkSession, tables: str, documents: DataFrame) -> ToxicTagger:
    """Learns from ``labels``, but for the third of its rows that is held out."""
    return learn_toxicity(documents, read(spark, tables, "labels").where(~_held_out()))


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all ``documents``; ``predicted`` is 1 from a score of 0.7."""
    documents = read(spark, tables, "documents")
    scored = with_toxicity(documents, learned_from_labels(spark, tables, documents))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")
