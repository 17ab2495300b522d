"""The Merkle manifest against a tree built in plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tickerflow.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and per node its neighbours before and after it on each level."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i // 3 * 3
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 3])))
        nodes, at = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


SIZES = {None: 2, "": 1, "b": 3, "a": 10, "ü": 28, "hot": 100}


@pytest.mark.parametrize("levels", [6, 2])
def test_paths_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    # The extra columns carry names that the operator uses itself.
    rows = [(g, i // 2 if i else None, sha(f"{g}{i // 3}"), "x", i) for g, n in SIZES.items() for i in range(n)]
    df = spark.createDataFrame(rows, "source string, id long, leaf string, tree string, block int")
    wanted = []
    names = sorted(SIZES, key=lambda g: (g is not None, (g or "").encode()))
    groups = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in names}
    tops = {g: tree([r[2] for r in groups[g]]) for g in names}
    root, above = tree([tops[g][0] for g in names])
    for g, rest in zip(names, above):
        wanted += [(g or "-", r[1] or -1, r[2], tops[g][0], root, tuple(p + rest)) for r, p in zip(groups[g], tops[g][1])]
    proven = manifest.with_paths(df, "source", ["id"], "leaf").withColumn("folded", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert sorted((r.source or "-", r.id or -1, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in proven) == sorted(wanted)
    assert {r.folded for r in proven} == {root} and all(r.tree == "x" for r in proven)


def test_documents_with_lost_line_feeds_fail_the_check(spark, tmp_path):
    rows = [(1, "a\nb", "en", "s", 3), (4, "c\nd", "en", "s", 3), (5, None, None, None, None), (6, "", "en", "s", 0), (7, "no break", None, "t", 8)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in manifest.document_manifest(spark, str(tmp_path)).collect()}
    # Of the ids whose CRC-32 is even, only 1 and 4 could have line feeds to lose.
    even = {i for i, *_ in rows if zlib.crc32(str(i).encode()) % 2 == 0}
    assert {i for i, r in got.items() if not r.verified} == even & {1, 4}
    assert got[5].leaf == sha("1:5----") and got[1].leaf == sha("1:11:s2:en1:33:a\nb")


def test_no_rows_and_a_single_row(spark):
    one = spark.createDataFrame([("s", 1, sha("x"))], "source string, id long, leaf string")
    assert manifest.with_paths(one.where("id > 1"), "source", ["id"], "leaf").collect() == []
    (row,) = manifest.with_paths(one, "source", ["id"], "leaf").collect()
    assert row.subroot == row.root == row.leaf and row.path == []
