"""Quality jobs against their SQL statements, on sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from tickerflow.jobs import quality
from tickerflow.jobs import quality_sql as sql

CASES = [
    (quality.duplicate_bars, sql.DUPLICATE_BARS_SQL),
    (quality.bar_gaps, sql.BAR_GAPS_SQL),
    (quality.snapshot_restatements, sql.SNAPSHOT_RESTATEMENTS_SQL),
    (quality.price_sanity, sql.PRICE_SANITY_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_job_matches_sql(spark, sf001, job, statement):
    assert_same_rows(job(spark, sf001), sf001, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_job_matches_sql_on_odd_rows(spark, data_root, job, statement):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), odd, statement)
