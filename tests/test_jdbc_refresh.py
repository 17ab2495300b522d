"""The JDBC refresh's order of steps and statements, with the database replaced by fakes."""

from __future__ import annotations

import datetime as dt

from tickerflow.schemas import WAREHOUSE_SCHEMA
from tickerflow.sinks.jdbc import load_jdbc, replace_statements


def test_statements_keep_the_table_and_copy_from_staging():
    stmts = replace_statements("dw.stock_market", "dw.stock_market_staging", ["symbol", "close"])
    assert stmts == [
        "DELETE FROM dw.stock_market",
        'INSERT INTO dw.stock_market ("symbol", "close") SELECT "symbol", "close" FROM dw.stock_market_staging',
    ]
    assert not any(s.upper().startswith(("DROP", "CREATE", "TRUNCATE")) for s in stmts)


def test_rows_are_staged_before_the_one_transaction(spark):
    calls = []
    bars = spark.createDataFrame([("A", 1, 1.0, 1.0, 1.0, 1.0, 1, dt.date(2024, 1, 2))], WAREHOUSE_SCHEMA)

    def stage(df, url, staging, properties, **kw):
        calls.append(("stage", staging, df.count()))

    def transact(session, url, properties, statements):
        calls.append(("transact", tuple(statements)))

    # Made-up connection settings; nothing connects to them.
    load_jdbc(bars, "jdbc:example://db/prices", "dw.stock_market", {"user": "etl"}, stage=stage, transact=transact)
    assert calls[0] == ("stage", "dw.stock_market_staging", 1)
    assert calls[1][0] == "transact" and calls[1][1][0] == "DELETE FROM dw.stock_market"
    assert len(calls) == 2
