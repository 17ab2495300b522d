"""Physical-plan properties the jobs rely on at scale, read from ``explain``."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tickerflow.operators.parse import judge_responses, parse_responses
from tickerflow.operators.select import keep_ids, newest_keys
from tickerflow.plans.pipeline import RESPONSE_COLUMNS
from tickerflow.plans.responses import extract_symbols


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _responses(spark, sf001):
    return spark.read.parquet(f"{sf001}/chart_responses.parquet").select(*RESPONSE_COLUMNS)


def test_run_date_filter_reaches_the_scan(spark, sf001):
    day = _responses(spark, sf001).filter(F.col("run_date") == F.lit("2024-03-28").cast("date"))
    plan = _plan(judge_responses(day).filter(F.col("reason").isNull()).select("symbol"))
    assert "EqualTo(run_date,2024-03-28)" in plan
    # The reason filter stays above the parse instead of copying it.
    top = plan.split("(1) Scan parquet")[0]
    assert top.index("Filter") < top.index("Generate")


def test_newest_keys_aggregates_before_the_exchange(spark, sf001):
    facts = judge_responses(_responses(spark, sf001)).select("symbol", "run_date", "fetched_at", "response_id")
    plan = _plan(newest_keys(facts, "symbol", ["run_date", "fetched_at"], "response_id"))
    tree = plan.split("\n\n")[0]
    exchange = tree.index("Exchange")
    assert "Aggregate" in tree[exchange:], "a partial aggregate must sit below the exchange"
    details = plan.split("\n\n")[1:]
    shuffled = [block for block in details if ") Exchange" in block.split("\n")[0]]
    assert shuffled and all("body" not in block for block in shuffled), "no body may cross the exchange"


def test_winner_semi_join_is_broadcast_below_the_second_parse(spark, sf001):
    src = _responses(spark, sf001)
    ids = spark.range(0, 10).select(F.col("id").alias("response_id"))
    plan = _plan(parse_responses(keep_ids(src, ids, "response_id")))
    tree = plan.split("\n\n")[0]
    assert "BroadcastHashJoin LeftSemi" in tree
    assert tree.index("Generate") < tree.index("BroadcastHashJoin"), "the join must run before the parse"


def test_symbols_are_extracted_with_one_envelope_parse(spark, sf001):
    plan = extract_symbols(_responses(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(v,ArrayType(ArrayType(StructType(StructField(chart") == 1
