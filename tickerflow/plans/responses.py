"""Chart responses: unwrapping, quarantine and per-run reports.

Recorded responses may arrive twice, byte for byte, under one
``response_id``.  Reports drop the wide body first and deduplicate the narrow
rows, so copies never drag bodies through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.symbols import clean_symbol
from tickerflow.operators.parse import (
    computed_once,
    document_symbol,
    first_result,
    judge_responses,
    unwrap_responses,
)
from tickerflow.operators.select import BROADCAST_ROW_LIMIT


def dedupe_copies(rows: DataFrame, id_col: str, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """One row per ``id_col`` where rows sharing an id are exact copies.

    Ids are counted on the id column alone; rows whose id occurs once pass
    through without a shuffle, and only the copies are deduplicated through
    one.  That holds while there are at most ``limit`` repeated ids, which are
    broadcast; with more, all rows go through one shuffle instead.
    """
    repeated = (
        rows.groupBy(id_col).count().filter(F.col("count") > 1).select(id_col).checkpoint(eager=True)
    )
    if repeated.count() > limit:
        return rows.dropDuplicates([id_col])
    repeated = F.broadcast(repeated)
    single = rows.join(repeated, on=id_col, how="left_anti")
    copies = rows.join(repeated, on=id_col, how="left_semi").dropDuplicates([id_col])
    return single.unionByName(copies)


def unwrap_chart_results(responses: DataFrame) -> DataFrame:
    """The first element of ``chart.result`` of each response, whole, as JSON text."""
    unique = dedupe_copies(responses.select("response_id", "run_date", "requested_symbol", "body"), "response_id")
    return unique.select("response_id", "run_date", "requested_symbol", first_result(F.col("body")).alias("payload"))


def extract_symbols(responses: DataFrame) -> DataFrame:
    """``meta.symbol`` of the first chart result, next to the requested symbol.

    Only responses whose body is JSON with a non-empty ``chart.result`` array
    give a row.  The symbol is read with a schema holding ``meta.symbol``
    alone, so a type break elsewhere in the document does not hide it.
    """
    slim = unwrap_responses(responses.select("response_id", "requested_symbol", "body")).filter("_env_reason IS NULL")
    meta = F.from_json(F.col("payload"), "meta struct<symbol: variant>", {"mode": "PERMISSIVE"})
    named = computed_once(slim, _doc=meta)
    out = named.select("response_id", "requested_symbol", document_symbol(F.col("_doc")).alias("symbol"))
    return out.dropDuplicates(["response_id"])


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Narrow per-response facts: ids, dates, request symbol, storage symbol, reason.

    One row per ``response_id``; ``reason`` is NULL for accepted responses.
    """
    parsed = judge_responses(responses.select("response_id", "run_date", "requested_symbol", "fetched_at", "body"))
    slim = parsed.select("response_id", "run_date", "requested_symbol", "fetched_at", "symbol", "reason")
    return slim.dropDuplicates(["response_id"])


def rejected_responses(responses: DataFrame, keep_body: bool = False) -> DataFrame:
    """Responses that cannot yield bars, each with its first reason.

    With ``keep_body`` the rejected body is kept next to its reason, for the
    quarantine store; the report itself carries only narrow columns.
    """
    cols = ["response_id", "run_date", "requested_symbol", "reason"] + (["body"] if keep_body else [])
    parsed = judge_responses(responses.select("response_id", "run_date", "requested_symbol", "body"))
    rejected = parsed.filter(F.col("reason").isNotNull()).select(*cols)
    if keep_body:
        # Bodies are wide: materialise the rejects once and let only the
        # repeated ids go through a shuffle.
        return dedupe_copies(rejected.checkpoint(eager=True), "response_id")
    return rejected.dropDuplicates(["response_id"])


def rejects_by_reason(responses: DataFrame) -> DataFrame:
    """Rejected responses per run date and reason, with the distinct request symbols."""
    rejected = rejected_responses(responses)
    return rejected.groupBy("run_date", "reason").agg(
        F.count_distinct("response_id").alias("rejected"),
        F.count_distinct(clean_symbol(F.col("requested_symbol"))).alias("symbols"),
    )


def run_outcomes(responses: DataFrame) -> DataFrame:
    """Outcome per run date and request symbol: ``accepted`` or the newest response's reason."""
    facts = response_outcomes(responses).withColumn("symbol", clean_symbol(F.col("requested_symbol")))
    grouped = facts.groupBy("run_date", "symbol").agg(
        F.count(F.lit(1)).alias("responses"),
        F.max(F.col("reason").isNull()).alias("_any_accepted"),
        F.max(F.struct("fetched_at", "response_id", "reason")).alias("_newest"),
    )
    return grouped.select(
        "run_date",
        "symbol",
        "responses",
        F.when(F.col("_any_accepted"), F.lit("accepted")).otherwise(F.col("_newest.reason")).alias("outcome"),
    )


def unfetched_symbols(active: DataFrame, responses: DataFrame, run_date=None) -> DataFrame:
    """Active symbols without an accepted chart on ``run_date`` (default: the latest run).

    ``last_accepted_run`` is the latest run date that did deliver one.
    """
    facts = response_outcomes(responses).filter(F.col("reason").isNull()).select("symbol", "run_date")
    if run_date is None:
        run_date = responses.agg(F.max("run_date")).first()[0]
    last = facts.groupBy("symbol").agg(F.max("run_date").alias("last_accepted_run"))
    delivered_on_day = facts.filter(F.col("run_date") == F.lit(run_date)).select("symbol").distinct()
    missing = active.select("symbol").join(delivered_on_day, on="symbol", how="left_anti")
    return missing.join(last, on="symbol", how="left").select("symbol", "last_accepted_run")
