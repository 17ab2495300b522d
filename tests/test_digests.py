"""Differences between two bar stores, found through their digests."""

from __future__ import annotations

import datetime
import os

import pytest

from tests.compare import assert_same_rows
from tickerflow.jobs import quality, quality_sql
from tickerflow.plans.digests import differing_months, write_digests

BARS = "symbol string, timestamp bigint, close double, high double, low double, open double, volume bigint, date date"
JANUARY, MARCH = datetime.date(2024, 1, 5), datetime.date(2024, 3, 5)


def bar(symbol, date, close=1.0, high=2.0):
    return (symbol, 7, close, high, 0.5, 1.0, 10, date)


def differences(spark, folder, left, right):
    for name, rows in (("left", left), ("right", right)):
        write_digests(spark.createDataFrame(rows, BARS), f"{folder}/{name}")
    rows = differing_months(spark, f"{folder}/left", f"{folder}/right").collect()
    return {(r.symbol, r.month and r.month.month): (r.left_rows, r.right_rows) for r in rows}


def test_only_differing_months_are_found(spark, tmp_path):
    same = [bar("A", JANUARY), bar("A", MARCH), bar(None, None), bar("C", None)]
    left = [*same, bar("B", JANUARY), bar("B", JANUARY), bar("D", MARCH, None, 3.0), bar("E", None)]
    right = [*same[::-1], bar("B", JANUARY), bar("D", MARCH, 3.0, None), bar("F", JANUARY)]
    want = {("B", 1): (2, 1), ("D", 3): (1, 1), ("E", None): (1, 0), ("F", 1): (0, 1)}
    assert differences(spark, tmp_path, left, right) == want


def test_equal_and_empty_stores(spark, tmp_path):
    rows = [bar("A", JANUARY), bar("A", JANUARY)]
    assert differences(spark, tmp_path / "equal", rows, rows) == {}
    assert differences(spark, tmp_path / "empty", [], []) == {}
    assert differences(spark, tmp_path / "one", rows, []) == {("A", 1): (2, 0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_differences_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(quality.store_differences(spark, tables), tables, quality_sql.STORE_DIFFERENCES_SQL)
