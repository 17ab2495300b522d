"""Share of links found among vectors that crowd together, against brute force, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from tickerflow.llm import vectors_near


def pairs(rng: np.random.Generator, n: int, dense: float, links: int, size: int = 64) -> np.ndarray:
    """``n`` unit vectors, the first share of them around one direction, and a neighbour just within reach for some of each."""
    v = rng.standard_normal((n, size))
    centre = rng.standard_normal(size)
    crowd = int(n * dense)
    v[:crowd] = v[:crowd] / np.linalg.norm(v[:crowd], axis=1, keepdims=True) * 0.3**0.5 + centre / np.linalg.norm(centre) * 0.7**0.5
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    of = v[np.linspace(0, n - 1, links).astype(int)]
    side = rng.standard_normal(of.shape)
    side -= (side * of).sum(axis=1, keepdims=True) * of
    return np.concatenate([v, of * 0.91 + side / np.linalg.norm(side, axis=1, keepdims=True) * (1 - 0.91**2) ** 0.5])


@pytest.mark.parametrize("n, dense, links", [(20_000, 0.0, 1000), (20_000, 0.35, 1500), (440, 0.0, 60)])
def test_nearly_all_links_are_joined(spark, n, dense, links):
    v = pairs(np.random.default_rng(4), n, dense, links)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200" if n < 1000 else before)
    try:
        rows = vectors_near.near_vectors(spark.createDataFrame(list(enumerate(v.tolist())), "vec_id long, embedding array<double>")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    group = np.empty(len(v), np.int64)
    group[[r.vec_id for r in rows]] = [r.component_id for r in rows]
    a, b = np.concatenate([np.argwhere(v[i : i + 1000] @ v.T >= 0.9) + [i, 0] for i in range(0, len(v), 1000)]).T
    a, b = a[a < b], b[a < b]
    assert len(a) >= links and (group[a] == group[b]).mean() >= 0.99
