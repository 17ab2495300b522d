"""Load jobs' final tables against their SQL statements, on sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from tickerflow.jobs import loads
from tickerflow.jobs import loads_sql as sql
from tickerflow.jobs import reports_sql

CASES = [
    (loads.format_prices, reports_sql.DOCUMENT_BARS_SQL),
    (loads.list_formatted_files, sql.LIST_FORMATTED_FILES_SQL),
    (loads.read_formatted_csv, sql.READ_FORMATTED_CSV_SQL),
    (loads.write_formatted_csv, sql.WRITE_FORMATTED_CSV_SQL),
    (loads.ensure_warehouse_table, sql.ENSURE_WAREHOUSE_TABLE_SQL),
    (loads.warehouse_full_refresh, sql.WAREHOUSE_FULL_REFRESH_SQL),
    (loads.warehouse_symbol_refresh, sql.WAREHOUSE_SYMBOL_REFRESH_SQL),
    (loads.snapshot_refresh, sql.SNAPSHOT_REFRESH_SQL),
    (loads.daily_price_load, sql.DAILY_PRICE_LOAD_SQL),
    (loads.single_symbol_load, sql.SINGLE_SYMBOL_LOAD_SQL),
    (loads.daily_runs_replay, sql.DAILY_RUNS_REPLAY_SQL),
    (loads.csv_warehouse_load, sql.CSV_WAREHOUSE_LOAD_SQL),
    (loads.load_reconciliation, sql.LOAD_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, statement):
    assert_same_rows(job(spark, sf001), sf001, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, statement):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), odd, statement)
