"""Whitening against numpy on small made-up vectors."""

from __future__ import annotations

import numpy as np

from tickerflow.llm import whitening

SCHEMA = "vec_id long, x array<long>, n int"


def test_components_equal_those_of_numpy(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(i, x[7].tolist(), 0) for i in range(300, 400)]
    odd = [(500, None, 0), (501, [], 0), (502, [1, 2], 0)]
    got = whitening.whitened(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), most=4).toPandas()
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    every = np.array([v for _, v, _ in rows])
    wanted = (every - sums / n) @ axes / np.sqrt(values)
    got = got.sort_values(["vec_id", "component"])
    found = got["whitened"].to_numpy().reshape(-1, 4)
    signs = np.sign((found * wanted).sum(0))
    assert np.allclose(found, wanted * signs, atol=1e-8)
    assert got["component"].tolist() == [1, 2, 3, 4] * len(rows) and set(got["n"]) == {n}
    assert (got["deviation"].to_numpy().reshape(-1, 4).T == ((n * every - sums) ** 2).sum(1)).all()
    assert np.allclose(got["explained"].to_numpy()[:4], values / np.trace(np.cov(distinct.T, bias=True)))
    assert got["identity_error"].max() < 1e-9


def test_huge_values_are_summed_exactly(spark):
    rows = [(1, [2**61, 0], 0), (2, [-(2**61), 4], 0), (3, [0, 2], 0)]
    got = whitening.whitened(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id", "component").collect()
    assert {r.deviation for r in got if r.vec_id != 3} == {None} and {r.deviation for r in got if r.vec_id == 3} == {0}
    assert np.isclose(abs(got[0].whitened), np.sqrt(1.5))


def test_no_rows_and_equal_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert whitening.whitened(none).collect() == []
    same = whitening.whitened(spark.createDataFrame([(None, [3, 4], 0), (2, [3, 4], 0)], SCHEMA)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 0, 0.0, 0.0)] * 4
