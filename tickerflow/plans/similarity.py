"""Symbols that move alike, and earlier prices shaped like the latest."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.storage import stored

BLOCK_SYMBOLS = 1024
PARTNERS = "symbol string, other_symbol string, correlation double, days long"


def correlated_symbols(priced: DataFrame, partners: int = 10, least_days: int = 60) -> DataFrame:
    """For each symbol the ``partners`` whose daily returns correlate most with its own.

    Correlations are over the dates that both have, at least ``least_days``, rounded to 6 decimals;
    equal ones rank by name.  Symbols whose returns are all equal on those dates have none.

    Every pair has to be compared.  Symbols are dealt into blocks, and each pair of blocks is one
    task's matrix products; it returns no more than each symbol's best, so pairs are never rows.
    """
    series = F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), "daily_return")))
    symbols = priced.where("daily_return IS NOT NULL").groupBy("symbol").agg(series.alias("s"))
    symbols = stored(symbols.select("symbol", F.col("s.day").alias("days"), F.col("s.daily_return").alias("returns")), "return-series")
    blocks = max(math.ceil(symbols.count() / BLOCK_SYMBOLS), 1)
    symbols = symbols.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"))
    # Each pair of blocks is compared once, for both sides.
    left = symbols.withColumnRenamed("block", "a").withColumn("b", F.explode(F.sequence("a", F.lit(blocks - 1))))
    # Names of its own keep Spark from taking the right side's columns for unused ones.
    right = symbols.selectExpr("symbol other_symbol", "days other_days", "returns other_returns", "block b").withColumn("a", F.explode(F.sequence(F.lit(0), "b")))
    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(_best_partners(partners, least_days), PARTNERS)
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "other_symbol"))
    return found.withColumn("rank", rank).where(F.col("rank") <= partners).select("symbol", "rank", "other_symbol", "correlation", "days")


def _matrix(table: pa.Table, days: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, returns scaled to mean 0 and variance 1 (0 where missing), and where they are known."""
    values, known = np.zeros((len(days), table.num_rows)), np.zeros((len(days), table.num_rows), bool)
    for i, (at, returns) in enumerate(zip(table["days"].to_pylist(), table["returns"].to_pylist())):
        at, returns = np.searchsorted(days, at), np.array(returns)
        spread = returns.std() if returns.min() < returns.max() else 0.0
        values[at, i], known[at, i] = (returns - returns.mean()) / (spread or 1.0), True
    return np.array(table["symbol"].to_pylist(), object), values, known


def correlations(x: np.ndarray, known_x: np.ndarray, y: np.ndarray, known_y: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of every column of ``x`` with every one of ``y`` over common rows, NaN where undefined."""
    kx, ky = known_x.astype(float), known_y.astype(float)
    n = kx.T @ ky
    sx, sy, sxy = x.T @ ky, kx.T @ y, x.T @ y
    vx, vy = n * ((x * x).T @ ky) - sx * sx, n * (kx.T @ (y * y)) - sy * sy
    with np.errstate(all="ignore"):
        r = (n * sxy - sx * sy) / np.sqrt(vx * vy)
    r[n < least] = np.nan
    # Where little variance is left, rounding may hide that there is none: look at the values themselves.
    for i, j in zip(*np.nonzero((n >= least) & (np.minimum(vx, vy) < 1e-6 * n * n))):
        both = known_x[:, i] & known_y[:, j]
        p, q = x[both, i], y[both, j]
        constant = p.min() == p.max() or q.min() == q.max()
        r[i, j] = np.nan if constant else np.corrcoef(p, q)[0, 1]
    return r, n


def _best_partners(partners: int, least: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            right = right.rename_columns([name.removeprefix("other_") for name in right.column_names])
            days = np.unique(np.concatenate([t["days"].combine_chunks().flatten().to_numpy() for t in (left, right)]))
            (a, x, known_x), (b, y, known_y) = _matrix(left, days), _matrix(right, days)
            r, n = correlations(x, known_x, y, known_y, least)
            r = np.round(np.clip(r, -1, 1), 6) + 0.0
            same_block = left["a"][0] == left["b"][0]
            for names, others, rs, ns in [(a, b, r, n)] + ([] if same_block else [(b, a, r.T, n.T)]):
                by_name = np.argsort(others)
                for i, name in enumerate(names):
                    order = by_name[np.argsort(-rs[i, by_name], kind="stable")]
                    order = [j for j in order[: partners + 1] if others[j] != name and not np.isnan(rs[i, j])][:partners]
                    out += [(name, others[j], rs[i, j], int(ns[i, j])) for j in order]
        columns = list(zip(*out)) or [[]] * 4
        types = (pa.string(), pa.string(), pa.float64(), pa.int64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["symbol", "other_symbol", "correlation", "days"])

    return run


def _shape(closes: Column, length: int) -> Column:
    """Closes minus their mean, divided by their standard deviation; null where all are equal."""
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
    centred = F.transform(closes, lambda v: v - total(closes) / length)
    spread = lambda c: F.sqrt(total(F.transform(c, lambda v: v * v)) / length)
    scaled = F.get(F.transform(F.array(centred), lambda c: F.get(F.transform(F.array(spread(c)), lambda s: F.transform(c, lambda v: v / s)), F.lit(0))), F.lit(0))
    return F.when(F.array_min(closes) < F.array_max(closes), scaled)


def similar_runs(history: DataFrame, symbol: str, length: int = 20) -> DataFrame:
    """In every symbol's past, the ``length`` closes shaped most like the latest ones of ``symbol``.

    Runs end before the pattern begins.  ``next_return`` is what the following ``length`` bars
    brought.  Each bar is read with the ones before it; only the pattern, ``length`` numbers,
    travels to all tasks.  Without a pattern there are no rows.
    """
    by_day = Window.partitionBy("symbol").orderBy("date")
    here = by_day.rowsBetween(1 - length, 0)
    priced = history.where("close IS NOT NULL").select("symbol", "date", "close")
    runs = priced.select(
        "symbol",
        F.min("date").over(here).alias("start_date"),
        F.col("date").alias("end_date"),
        F.collect_list("close").over(here).alias("closes"),
        F.when(F.col("close") != 0, F.lead("close", length).over(by_day) / F.col("close") - 1).alias("next_return"),
    ).where(F.size("closes") == length)
    runs = stored(runs.withColumn("shape", _shape(F.col("closes"), length)).where("shape IS NOT NULL").drop("closes"), "price-runs")
    pattern = runs.where(F.col("symbol") == symbol).orderBy(F.desc("end_date")).first()
    if pattern is None:
        return runs.where("false").select("symbol", "start_date", "end_date", F.lit(0.0).alias("distance"), "next_return")
    apart = F.zip_with("shape", F.array(*map(F.lit, pattern.shape)), lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(apart, F.lit(0.0), lambda a, v: a + v))
    past = runs.where(F.col("end_date") < pattern.start_date)
    nearest = past.groupBy("symbol").agg(F.min(F.struct(distance.alias("distance"), "end_date", "start_date", "next_return")).alias("r"))
    return nearest.select("symbol", "r.start_date", "r.end_date", "r.distance", "r.next_return")
