"""The price history: laws and hand-stated rows on small made-up snapshots, and SQL statements on the tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickerflow.jobs import history as jobs
from tickerflow.jobs import history_sql as sql
from tickerflow.jobs import research_sql
from tickerflow.plans import history
from tickerflow.plans.pipeline import Stores
from tickerflow.storage import new_name, new_run_dir

CASES = [
    (jobs.price_history, sql.PRICE_HISTORY_SQL),
    (jobs.price_versions, research_sql.PRICE_VERSIONS_SQL),
    (jobs.period_bars, sql.PERIOD_BARS_SQL),
    (jobs.price_indicators, sql.PRICE_INDICATORS_SQL),
    (jobs.symbol_dimension, sql.SYMBOL_DIMENSION_SQL),
    (jobs.exchange_index, sql.EXCHANGE_INDEX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, statement):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), tables, statement)


DAY = 86400


def _snapshot(payload_id: int, run: int, closes: dict[int, float | None], symbol: str = "AAAA") -> tuple:
    """A made-up stored document with one bar per day of January 2024."""
    start = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    values = list(closes.values())
    quote = {m: values for m in ("close", "high", "low", "open")} | {"volume": [payload_id] * len(values)}
    doc = {"meta": {"symbol": symbol}, "timestamp": [start + (d - 1) * DAY for d in closes], "indicators": {"quote": [quote]}}
    return payload_id, dt.date(2024, 2, run), dt.datetime(2024, 3, payload_id), f"raw/{payload_id}", json.dumps(doc)


def _landed(spark, rows):
    return spark.createDataFrame(rows, "payload_id long, run_date date, landed_at timestamp, object_key string, payload string")


def _extended(spark, *loads):
    """The history after each of ``loads`` (lists of snapshots) was added in turn."""
    table, stores = f"tickerflow.{new_name('history_test')}", Stores.under(new_run_dir(spark, "history-test"))
    for rows in loads:
        result = history.extend_history(spark, _landed(spark, rows), table, stores)
    return {(r.symbol, r.date.day): (r.close, r.payload_id) for r in result.collect()}


def test_history_keeps_old_days_and_prefers_priced_then_newest_bars(spark):
    older = _snapshot(1, 1, {1: 10.0, 2: 11.0, 3: None})
    newer = _snapshot(2, 5, {2: None, 3: None, 4: 13.0})
    late = _snapshot(3, 2, {2: 99.0, 4: 99.0})  # of an older run than ``newer``, landed after it
    wanted = {("AAAA", 1): (10.0, 1), ("AAAA", 2): (99.0, 3), ("AAAA", 3): (None, 2), ("AAAA", 4): (13.0, 2)}
    assert _extended(spark, [older, newer, late]) == wanted
    assert _extended(spark, [newer], [late, older], [newer, older]) == wanted


def test_indicators_on_hand_stated_rows(spark):
    rows = [("A", dt.date(2024, 1, d), c) for d, c in [(1, 10.0), (2, 0.0), (5, 5.0), (6, 10.0), (8, 5.0)]]
    out = history.indicators(spark.createDataFrame(rows, "symbol string, date date, close double"), n=2).orderBy("date").collect()
    assert [r.daily_return for r in out] == [None, -1.0, None, 1.0, -0.5]
    assert [r.average_close for r in out] == [None, 5.0, 2.5, 7.5, 7.5]
    assert [r.volatility for r in out][:4] == [None] * 4 and math.isclose(out[4].volatility, 1.5 / math.sqrt(2))


def test_months_without_new_bars_keep_their_files(spark):
    table, stores = f"tickerflow.{new_name('history_test')}", Stores.under(new_run_dir(spark, "history-test"))
    files = lambda: {f for (f,) in spark.table(table).select(F.input_file_name()).distinct().collect()}
    history.extend_history(spark, _landed(spark, [_snapshot(1, 1, {1: 10.0, 40: 11.0})]), table, stores)
    before = files()
    history.extend_history(spark, _landed(spark, [_snapshot(2, 2, {2: 12.0})]), table, stores)
    assert {f for f in before if "month=2024-02" in f} == {f for f in files() if "month=2024-02" in f} != set()
    bars = jobs.price_indicators(spark, "no such folder", standing=table).collect()
    assert sorted((r.date.month, r.date.day, r.close) for r in bars) == [(1, 1, 10.0), (1, 2, 12.0), (2, 9, 11.0)]


def test_versions_on_hand_stated_landings(spark):
    # Landed in March on the day of their id; the third repeats the first one's prices.
    landed = [_snapshot(1, 1, {1: 10.0, 2: None}), _snapshot(2, 2, {1: 11.0, 2: 20.0}), _snapshot(3, 3, {1: 10.0})]
    for i, row in enumerate(landed):
        landed[i] = row[:4] + (row[4].replace(f'"volume": [{row[0]}', '"volume": [7'),)
    stores = Stores.under(new_run_dir(spark, "versions-test"))
    rows = history.store_versions(spark, _landed(spark, landed), f"tickerflow.{new_name('versions_test')}", stores).collect()
    got = sorted((r.date.day, r.known_from.day, r.known_until and r.known_until.day, r.close) for r in rows)
    assert got == [(1, 1, 2, 10.0), (1, 2, 3, 11.0), (1, 3, None, 10.0), (2, 1, 2, None), (2, 2, None, 20.0)]
