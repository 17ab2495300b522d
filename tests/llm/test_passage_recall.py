"""Share of copied runs of words that are found, against a search for equal runs; all texts are made up."""

from __future__ import annotations

import random

from tickerflow.llm import passages


def test_copied_runs_of_fifty_words_are_found(spark):
    rng = random.Random(12)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(900)]

    def prose(n: int) -> list[str]:
        return [w + ("." if rng.random() < 0.08 else "") for w in rng.choices(vocabulary, k=n)]

    shared = [prose(rng.randint(55, 90)) for _ in range(60)]
    rows = [(i, " ".join(prose(rng.randint(20, 80)) + (shared[i % 60] if i % 4 else []) + prose(rng.randint(20, 80)))) for i in range(400)]
    rows += [(500, "again " * 80), (501, "again " * 80 + "and more of it"), (502, None), (503, "")]
    seen, copied = set(), set()
    for i, text in rows:
        words = (text or "").split()
        runs = {tuple(words[k : k + 50]) for k in range(len(words) - 49)}
        copied |= {i} if runs & seen else set()
        seen |= runs
    found = {r.doc_id for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(copied) > 200 and len(found & copied) >= 0.95 * len(copied) and found <= copied
    assert not passages.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count()
