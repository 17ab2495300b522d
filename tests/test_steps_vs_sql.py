"""The flattening steps against their SQL statements, on sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from tickerflow.jobs import steps
from tickerflow.jobs import steps_sql as sql

CASES = [
    (steps.explode_quotes, sql.EXPLODE_QUOTES_SQL),
    (steps.expand_quote_struct, sql.EXPAND_QUOTE_STRUCT_SQL),
    (steps.zip_price_arrays_job, sql.ZIP_PRICE_ARRAYS_SQL),
    (steps.explode_bars, sql.EXPLODE_BARS_SQL),
    (steps.project_bars, sql.PROJECT_BARS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_sql(spark, sf001, job, statement):
    assert_same_rows(job(spark, sf001), sf001, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_sql_on_odd_rows(spark, data_root, job, statement):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), odd, statement)
