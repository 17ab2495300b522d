"""Fixed patterns against plain regular expressions, and texts with very many matches; all data is made up."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from tickerflow.llm import personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def base_spans(text: str) -> list[tuple[int, int, int]]:
    return sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if valid(kind, m[0]))


def test_fixed_patterns_equal_plain_ones_on_random_texts(spark, monkeypatch):
    monkeypatch.setattr(personal, "CHUNK", 3)
    rng = random.Random(8)
    parts = ["a", "b.c", "@", ".", "-", " ", "+", "1", "25", "300", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "x@y.org", "é", "🙂", "\n", "(", ")", "%"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal.personal_data(docs)
    got = {r.doc_id: sorted((s.start, s.kind, s.end) for s in r.base) for r in rows.collect()}
    assert got == {i: base_spans(t) for i, t in enumerate(texts)}

    names = [f"[{kind}]" for kind in personal.KINDS]
    spans = {r.doc_id: sorted((s.start, s.kind, s.end) for s in [*r.base, *r.added]) for r in rows.collect()}
    for row in personal.masked(docs, rows).collect():
        want, at = "", 0
        for start, kind, end in spans[row.doc_id]:
            if start >= at:
                want += texts[row.doc_id][at:start] + names[kind]
            at = max(at, end)
        assert row.text == want + texts[row.doc_id][at:]


def test_long_words_before_an_identifier_count_whole(spark):
    text = "a" * 50 + " " + "b" * 40 + " me@example.org"
    found = spark.createDataFrame([(text,)], "text string").select(F.explode(personal.base_matches(F.col("text"))).alias("m")).first().m
    assert found.context == text.rsplit(" ", 1)[0]


def test_a_text_with_very_many_matches_takes_seconds(spark):
    n = 60_000
    text = " ".join(f"user id ref-{i:08d} from u{i}@example.org" for i in range(n))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    begin = time.monotonic()
    found = personal.personal_data(docs)
    assert found.select(F.size("base")).first()[0] == n
    hidden = personal.masked(docs, found).first().text
    assert hidden.count("[email]") == n and "@" not in hidden
    assert time.monotonic() - begin < 120
