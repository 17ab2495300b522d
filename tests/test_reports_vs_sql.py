"""Report jobs against their SQL statements, on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from tickerflow.jobs import reports
from tickerflow.jobs import reports_sql as sql

CASES = [
    (reports.active_symbols, sql.ACTIVE_SYMBOLS_SQL),
    (reports.request_url, sql.REQUEST_URL_SQL),
    (reports.object_paths, sql.OBJECT_PATHS_SQL),
    (reports.epoch_to_date, sql.EPOCH_DATES_SQL),
    (reports.api_available, sql.API_AVAILABLE_SQL),
    (reports.gate_by_day, sql.GATE_BY_DAY_SQL),
    (reports.extract_symbol, sql.EXTRACT_SYMBOL_SQL),
    (reports.reject_bad_payloads, sql.REJECTED_RESPONSES_SQL),
    (reports.rejects_by_reason, sql.REJECTS_BY_REASON_SQL),
    (reports.run_outcome, sql.RUN_OUTCOMES_SQL),
    (reports.unfetched_symbols, sql.UNFETCHED_SYMBOLS_SQL),
    (reports.reject_bad_documents, sql.REJECTED_DOCUMENTS_SQL),
    (reports.quote_shape_audit, sql.QUOTE_SHAPES_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, statement):
    assert_same_rows(job(spark, sf001), sf001, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, statement):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), odd, statement)
