"""Research jobs: SQL statements on the tables, and brute force on small made-up prices."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickerflow.jobs import research, research_sql
from tickerflow.operators.running import last_known, running_total
from tickerflow.plans import as_of, returns, similarity

CASES = [
    (research.total_return_history, research_sql.TOTAL_RETURN_HISTORY_SQL),
    (research.momentum_backtest, research_sql.MOMENTUM_BACKTEST_SQL),
    (research.correlated_symbols, research_sql.CORRELATED_SYMBOLS_SQL),
]
START = dt.date(2024, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, statement):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), tables, statement)


def _priced(spark, series: dict[str, list[float | None]]):
    """Made-up daily returns; None leaves a day out."""
    rows = [(s, START + dt.timedelta(i), v) for s, values in series.items() for i, v in enumerate(values) if v is not None]
    return spark.createDataFrame(rows, "symbol string, date date, daily_return double")


def test_running_values_cross_the_borders_of_parts(spark):
    rng = np.random.default_rng(1)
    rows = [(("a", "b", "c")[min(i % 10, 2)], i // 2, int(v)) for i, v in enumerate(rng.integers(0, 9, 400))]
    df = spark.createDataFrame(rows, "g string, i long, v long").repartition(7)
    sums = running_total(df, "g", ["i", "v"], F.col("v")).collect()
    assert len(sums) == 400
    for r in sums:
        group = [x for x in rows if x[0] == r.g]
        assert r.total == sum(x[2] for x in group)
        # Rows alike in their order may take each other's place.
        below, upto = (sum(x[2] for x in group if compare(x[1:])) for compare in (lambda o: o < (r.i, r.v), lambda o: o <= (r.i, r.v)))
        assert below + r.v <= r.upto <= upto
    known = last_known(df, "g", ["i", "v"], F.when(F.col("v") == 3, F.struct("i", "v"))).collect()
    for r in known:
        assert (r.upto and r.upto.i) == max((i for g, i, v in rows if g == r.g and v == 3 and (i, v) <= (r.i, r.v)), default=None)


def test_trades_get_the_last_close_known(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h, tzinfo=dt.timezone.utc)
    bars = [("A", day(1), 1.0), ("A", day(2), None), ("A", day(5, 9), 5.0), ("B", day(1), 9.0)]
    history = spark.createDataFrame([(s, int(t.timestamp()), t.date(), c) for s, t, c in bars], "symbol string, timestamp long, date date, close double")
    made = [(1, "A", day(1, 23)), (2, "A", day(2)), (3, "A", day(6, 8)), (4, "A", day(6, 9)), (4, "A", day(6, 9)), (5, "C", day(9)), (6, None, day(9)), (7, "B", None)]
    trades = spark.createDataFrame(made, "event_id long, symbol string, at timestamp")
    got = sorted((r.event_id, r.close, r.bar_date and r.bar_date.day) for r in as_of.last_closes(trades, history).collect())
    assert got == [(1, None, None), (2, 1.0, 1), (3, 1.0, 1), (4, 5.0, 5), (4, 5.0, 5), (5, None, None), (6, None, None), (7, None, None)]


def _cost(r: np.ndarray, ends: tuple[int, ...]) -> float:
    return sum((b - a) * math.log(max(np.mean(r[a:b] ** 2), 1e-12)) + math.log(len(r)) for a, b in itertools.pairwise((0, *ends)))


def test_regimes_cost_least_of_all_divisions():
    rng = np.random.default_rng(2)
    for n in range(3, 17):
        for scale in (1.0, 1e-6, 0.0):
            r = rng.normal(size=n) * np.where(np.arange(n) < n // 2, scale, 0.1)
            every = (c + (n,) for k in range(n // 3) for c in itertools.combinations(range(1, n), k))
            least = min(_cost(r, ends) for ends in every if min(np.diff((0, *ends))) >= 3)
            ends = returns.best_division(r, 3)
            assert min(np.diff([0, *ends])) >= 3 and math.isclose(_cost(r, tuple(ends)), least, abs_tol=1e-7)


def test_regimes_find_a_change_and_leave_short_histories_out(spark):
    calm, wild = [0.001, -0.001] * 20, [0.05, -0.05] * 15
    rows = returns.regimes(_priced(spark, {"A": calm + wild, "B": calm[:19], "C": [0.0] * 20})).orderBy("symbol", "regime").collect()
    day = lambda i: START + dt.timedelta(i)
    assert [tuple(r)[:5] for r in rows] == [("A", 1, day(0), day(39), 40), ("A", 2, day(40), day(69), 30), ("C", 1, day(0), day(19), 20)]
    assert np.allclose([r.volatility for r in rows], [0.001, 0.05, 1e-6])


def test_quantiles_are_within_their_error_in_rank(spark):
    rng = np.random.default_rng(3)
    series = {"A": rng.normal(size=9000).tolist(), "B": [1.0] * 5 + [2.0], "C": rng.integers(0, 4, 300).astype(float).tolist()}
    sketches = returns.return_sketches(_priced(spark, series))
    assert sketches.count() > 300  # of many months, which add up
    rows = returns.return_quantiles(sketches).orderBy("symbol", "probability").collect()
    assert len(rows) == 21
    for r in rows:
        values, n = sorted(series[r.symbol]), len(series[r.symbol])
        low, high = (math.floor(r.probability * n - 1 - n / 100), math.ceil(r.probability * n + 1 + n / 100))
        assert r.returns == n and values[max(low, 1) - 1] <= r.value <= values[min(high, n) - 1]


def test_correlations_in_blocks_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_SYMBOLS", 4)
    rng = np.random.default_rng(6)
    common = rng.normal(size=90)
    series = {f"S{i}": [v if rng.random() < 0.9 else None for v in (common * i / 9 + rng.normal(size=90)).tolist()] for i in range(12)}
    series |= {"copy": series["S3"], "flat": [0.01] * 90, "late flat": rng.normal(size=20).tolist() + [0.5] * 70, "short": common[:30].tolist()}
    wanted = {}
    for a, b in itertools.permutations(series, 2):
        both = np.array([(x, y) for x, y in zip(series[a], series[b]) if x is not None and y is not None])
        if len(both) >= 60 and (both.min(0) < both.max(0)).all():
            wanted.setdefault(a, []).append((-round(np.corrcoef(both.T)[0, 1], 6), b, len(both)))
    got = {}
    for r in similarity.correlated_symbols(_priced(spark, series), partners=5).orderBy("symbol", "rank").collect():
        got.setdefault(r.symbol, []).append((-r.correlation, r.other_symbol, r.days))
    assert got == {s: sorted(found)[:5] for s, found in wanted.items()} and "flat" not in got


def test_correlated_symbols_can_be_counted(spark):
    series = {"A": [0.1, 0.2, 0.4] * 20, "B": [0.3, 0.1, 0.2] * 20}
    assert similarity.correlated_symbols(_priced(spark, series)).count() == 2


def test_similar_runs_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    closes = {s: np.round(np.cumsum(rng.normal(size=60)) + 50, 2).tolist() for s in "ABC"} | {"flat": [5.0] * 60, "new": [1.0, 2.0]}
    rows = [(s, START + dt.timedelta(i), c) for s, values in closes.items() for i, c in enumerate(values)]
    history = spark.createDataFrame(rows + [("A", START - dt.timedelta(1), None)], "symbol string, date date, close double")
    shape = lambda v: (np.array(v) - np.mean(v)) / np.std(v)
    pattern, got = shape(closes["A"][-6:]), {r.symbol: r for r in similarity.similar_runs(history, "A", 6).collect()}
    assert got.keys() == set("ABC")
    for s, r in got.items():
        distances = [np.linalg.norm(shape(closes[s][i : i + 6]) - pattern) for i in range(49)]
        i = int(np.argmin(distances))
        assert (r.start_date - START).days == i and (r.end_date - START).days == i + 5 and math.isclose(r.distance, distances[i], abs_tol=1e-9)
        assert math.isclose(r.next_return, closes[s][i + 11] / closes[s][i + 5] - 1)
    assert similarity.similar_runs(history, "flat", 6).collect() == similarity.similar_runs(history, "none", 6).collect() == []
