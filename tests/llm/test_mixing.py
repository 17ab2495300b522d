"""Mixing sources by weight, on small made-up sizes."""

from __future__ import annotations

from collections import Counter

import pytest

from tickerflow.llm import mixing

SIZES = "row long, doc_id long, source string, size long, block string"


def sized(spark, sources: dict[str | None, list[int]]):
    rows = [(source, size) for source, sizes in sources.items() for size in sizes]
    return spark.createDataFrame([(i, i // 2, source, size, "x") for i, (source, size) in enumerate(rows)], SIZES)


SOURCES = {"b": [50_000, 3, 0, 7000], "a": [900] * 40, None: [12, 1], "c": [], "hot": [400] * 500, "é": [0], "tiny": [1]}


def test_targets_stop_at_twice_a_source_and_share_the_rest(spark):
    goals = {r.group: r.target for r in mixing.targets(sized(spark, {"a": [100], "b": [1000], "c": [1000], None: [0]}), (3, 1, 2), 1.5, 2).collect()}
    assert goals == {"=a": 200.0, "=b": pytest.approx(2950 / 3), "=c": pytest.approx(5900 / 3), "~": 0.0}


def test_every_source_meets_its_target_and_no_document_repeats_too_often(spark):
    sizes = sized(spark, SOURCES)
    goals = mixing.targets(sizes, (3, 1, 2), 1.5, 2)
    pieces = mixing.mixed(sizes, goals).collect()
    docs = {r.row: r for r in sizes.collect()}
    taken, reads = Counter(), Counter()
    for p in pieces:
        assert 0 < p.length and p.start + p.length <= docs[p.row].size
        taken[docs[p.row].source] += p.length
        reads.update((p.row, w) for w in range(p.start, p.start + p.length))
    assert {g.group: int(g.target) for g in goals.collect()} == {mixing_key(s): taken[s] for s in SOURCES if SOURCES[s]}
    assert max(reads.values()) == 2
    assert sorted(pieces) == sorted(mixing.mixed(sizes.repartition(7), goals).collect())
    # Turns follow each other without gaps, and places fill a turn without gaps.
    turns = {}
    for p in sorted(pieces):
        assert turns.get(p.turn, 0) == p.place
        turns[p.turn] = p.place + p.length
    assert sorted(turns) == list(range(len(turns)))


def mixing_key(source: str | None) -> str:
    return "~" if source is None else f"={source}"


def test_shares_are_even_in_every_stretch(spark):
    needs = {"=a": 300, "=b": 100, "=c": 7, "=d": 0, "~": 593}
    rows = mixing.schedule(spark.createDataFrame(list(needs.items()), "group string, slots long")).collect()
    assert Counter(r.group for r in rows) == {g: n for g, n in needs.items() if n}
    order = [r.group for r in sorted(rows, key=lambda r: r.turn)]
    for group, n in needs.items():
        assert [r.turn for r in sorted((r for r in rows if r.group == group), key=lambda r: r.block)] == [i for i, g in enumerate(order) if g == group]
        for stretch in (50, 200):
            counts = [order[i : i + stretch].count(group) for i in range(0, 1000 - stretch, 17)]
            assert max(abs(c - stretch * n / 1000) for c in counts) < 4


def test_no_rows_and_no_words(spark):
    for sources in ({}, {"a": [0, 0]}):
        sizes = sized(spark, sources)
        assert mixing.mixed(sizes, mixing.targets(sizes, (3, 1, 2), 1.5, 2)).collect() == []
