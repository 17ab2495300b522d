"""The daily price pipeline: pick each symbol's newest good chart, land it, format it, load it.

Selection works in two passes so that chart bodies never cross a shuffle:

1. every response (or stored document) is parsed and judged in a narrow
   stage; only ``(symbol, ordering fields, id)`` of accepted ones go on, and a
   partial aggregate reduces them to the newest id per symbol (a hot symbol
   collapses to one row per task before the exchange);
2. the winners' ids, checkpointed and size-checked, filter the input with a
   join before the second parse, so only winners are parsed again.

Bars are then produced by the narrow flattening job and stored once, because
three sinks (CSV area, warehouse, report) read them.  What several steps read is
stored as Parquet, each document once and as text.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators.flatten import format_documents
from tickerflow.operators.parse import judge_responses, parse_documents, unwrap_responses
from tickerflow.operators.select import newest_keys, take_newest
from tickerflow.plans.documents import format_outcomes, split_outcomes
from tickerflow.plans.responses import dedupe_copies
from tickerflow.schemas import BAR_COLUMNS
from tickerflow.sinks import files, warehouse
from tickerflow.sources import formatted_csv
from tickerflow.storage import stored

log = logging.getLogger(__name__)

RESPONSE_COLUMNS = ("response_id", "run_date", "requested_symbol", "fetched_at", "body")
DOCUMENT_COLUMNS = ("payload_id", "run_date", "landed_at", "object_key", "payload")
BAR_OUTPUT_COLUMNS = ("symbol",) + BAR_COLUMNS


@dataclass
class Selection:
    """Newest accepted chart per symbol.

    ``docs`` holds ``symbol``, the id column and ``payload`` (document JSON text,
    one line); ``rejects`` holds the judged-bad inputs
    with their ``reason``.
    """

    docs: DataFrame
    rejects: DataFrame


def newest_responses(responses: DataFrame, order: tuple[str, ...] = ("run_date", "fetched_at"), symbol: str | None = None) -> Selection:
    """Per storage symbol, the accepted response that is newest by ``order`` then id.

    With ``symbol`` only that symbol (compared exactly) is considered.
    Repeated copies of a response count once.  Every body is parsed once into
    a narrow, checkpointed fact table (ids, keys, reason, and the body only for
    rejected responses); winners are parsed a second time, alone.
    """
    src = responses.select(*RESPONSE_COLUMNS)
    judged = judge_responses(src)
    facts = judged.select(
        "response_id", "run_date", "requested_symbol", "fetched_at", "symbol", "reason",
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
    )
    facts = stored(facts, "response-facts")
    rejects = dedupe_copies(facts.filter(F.col("reason").isNotNull()).drop("symbol"), "response_id")
    accepted = facts.filter(F.col("reason").isNull())
    if symbol is not None:
        accepted = accepted.filter(F.col("symbol") == F.lit(symbol))
    keys = accepted.select("symbol", *order, "response_id")
    winners = stored(newest_keys(keys, "symbol", list(order), "response_id"), "newest-responses")
    chosen = unwrap_responses(take_newest(src, winners, "response_id")).dropDuplicates(["response_id"])
    docs = chosen.select("symbol", "response_id", "run_date", "fetched_at", "payload")
    return Selection(docs=stored(docs, "newest-documents"), rejects=rejects)


def newest_documents(
    landed: DataFrame, order: tuple[str, ...] = ("run_date", "landed_at"), only_latest_run: bool = False
) -> Selection:
    """Per storage symbol, the accepted stored document that is newest by ``order`` then id.

    With ``only_latest_run``, only documents of the greatest ``run_date``
    count.  As for responses, every document is judged once and winners are
    parsed again alone.
    """
    src = landed.select(*DOCUMENT_COLUMNS)
    if only_latest_run:
        latest = src.agg(F.max("run_date")).first()[0]
        src = src.filter(F.col("run_date") == F.lit(latest))
    judged = parse_documents(src)
    facts = judged.select(
        "payload_id", "run_date", "landed_at", "object_key", "symbol", "reason",
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
    )
    facts = stored(facts, "document-facts")
    rejects = facts.filter(F.col("reason").isNotNull()).drop("symbol", "landed_at")
    keys = facts.filter(F.col("reason").isNull()).select("symbol", *order, "payload_id")
    winners = stored(newest_keys(keys, "symbol", list(order), "payload_id"), "newest-ids")
    docs = take_newest(src, winners, "payload_id").select("symbol", "payload_id", "run_date", "landed_at", "payload")
    return Selection(docs=stored(docs, "newest-documents"), rejects=rejects)


def fetched_responses(fetched: DataFrame, run_date) -> DataFrame:
    """Fetch results shaped as the response table a daily run reads.

    ``fetched`` is the output of ``sources.fetch.fetch_charts``.  Fetching is
    not repeatable (a new request, a new time), so the responses are
    checkpointed once here and every later read sees the same rows.  The id is
    a 64-bit hash of URL and fetch time.
    """
    responses = fetched.select(
        F.xxhash64("url", "fetched_at").alias("response_id"),
        F.lit(run_date).cast("date").alias("run_date"),
        F.col("symbol").alias("requested_symbol"),
        "url",
        "fetched_at",
        "status",
        "body",
        "error",
    )
    return responses.checkpoint(eager=True)


def bars_of(selection: Selection, tz: str | None = None) -> DataFrame:
    """Bars of the selected documents (symbol and the seven bar columns)."""
    parsed = parse_documents(selection.docs.select("payload"))
    return format_documents(parsed, keep=("symbol",), tz=tz)


@dataclass
class RunResult:
    """What one run produced: the bars loaded, the rejects set aside and the gate's state."""

    bars: DataFrame
    rejects: DataFrame
    gate_opened: bool | None


@dataclass
class Stores:
    """Where a run writes: raw documents, formatted CSV, quarantine and warehouse versions."""

    raw: str
    formatted: str
    quarantine: str
    versions: str

    @classmethod
    def under(cls, root: str) -> Stores:
        root = root.rstrip("/")
        return cls(f"{root}/raw", f"{root}/formatted", f"{root}/quarantine", f"{root}/warehouse")


def quarantine(rejects: DataFrame, uri: str) -> None:
    """Keeps rejected inputs next to their reason, replacing only the runs written."""
    (
        rejects.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(uri)
    )


def format_and_store(landed: DataFrame, stores: Stores, tz: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Formats stored documents in one pass: CSV per symbol, quarantined rejects.

    Returns ``(bars, rejects)``, both read from one stored outcome table.  Accepted symbols without any bar get their CSV folder emptied.
    """
    outcomes = stored(format_outcomes(landed, tz), "outcomes")
    bars, rejects, emptied = split_outcomes(outcomes)
    files.write_formatted(bars.drop("payload_id"), stores.formatted, emptied=emptied)
    quarantine(rejects, stores.quarantine)
    return bars, rejects


def land_and_format(selection: Selection, stores: Stores, tz: str | None = None) -> DataFrame:
    """Lands the selected documents, writes their bars as CSV and returns the bars.

    Bars are stored once, so the CSV write, the warehouse load and the caller
    all read the same materialised rows.  Accepted symbols without bars get
    their CSV folder emptied.
    """
    files.land_raw(selection.docs.select("symbol", F.col("payload").alias("document")), stores.raw)
    bars = stored(bars_of(selection, tz), "bars")
    empty = selection.docs.select("symbol").join(bars.select("symbol").distinct(), on="symbol", how="left_anti")
    files.write_formatted(bars, stores.formatted, emptied=empty)
    return bars


def daily_run(
    spark: SparkSession,
    responses: DataFrame,
    run_date,
    table: str,
    stores: Stores,
    gate: bool | None = None,
    require_gate: bool = True,
) -> RunResult:
    """One daily run for all symbols: the run date's responses to a fully replaced table.

    ``gate`` is the availability gate's decision for the day.  A closed gate stops
    the run before anything is written; without ``require_gate`` it is logged and
    the recorded responses are used.
    """
    if gate is False:
        if require_gate:
            raise RuntimeError(f"provider not reported available on {run_date}")
        log.warning("provider not reported available on %s; using the recorded responses", run_date)
    day = responses.filter(F.col("run_date") == F.lit(run_date))
    selection = newest_responses(day, order=("fetched_at",))
    quarantine(selection.rejects, stores.quarantine)
    bars = land_and_format(selection, stores)
    warehouse.replace_all(spark, table, bars, stores.versions)
    return RunResult(bars=bars, rejects=selection.rejects, gate_opened=gate)


def replay_runs(spark: SparkSession, responses: DataFrame, table: str, stores: Stores) -> RunResult:
    """Applies every run in run-date order, each replacing only the symbols it loaded.

    The end state equals applying runs one by one: each symbol ends with its
    newest accepted response by run date, then fetch time, then id, so a late
    fetch of an older run never displaces a newer run.  The whole history is
    reduced in one pass and each touched symbol is replaced once, in a table with
    one folder per symbol.
    """
    selection = newest_responses(responses, order=("run_date", "fetched_at"))
    quarantine(selection.rejects, stores.quarantine)
    bars = land_and_format(selection, stores)
    warehouse.replace_symbols(spark, table, bars, selection.docs.select("symbol"))
    return RunResult(bars=bars, rejects=selection.rejects, gate_opened=None)


def single_symbol_run(spark: SparkSession, responses: DataFrame, symbol: str, table: str, stores: Stores) -> RunResult:
    """The one-symbol run: its newest accepted chart replaces everything in the seven-column table."""
    selection = newest_responses(responses, order=("run_date", "fetched_at"), symbol=symbol)
    bars = land_and_format(selection, stores)
    warehouse.replace_all(spark, table, bars.select(*BAR_COLUMNS), stores.versions)
    return RunResult(bars=bars, rejects=selection.rejects, gate_opened=None)


def refresh_from_documents(
    spark: SparkSession, landed: DataFrame, table: str, stores: Stores, latest_run_only: bool = False, replace: str = "symbols"
) -> RunResult:
    """Refreshes the warehouse from stored documents.

    Each symbol with an accepted document gets the bars of its newest one (by
    run date, landing time, id); with ``replace="symbols"`` every other symbol
    of the per-symbol table keeps its files, with ``replace="all"`` the table holds the new bars only.
    A symbol whose newest document has no bars ends with none.
    """
    selection = newest_documents(landed, only_latest_run=latest_run_only)
    quarantine(selection.rejects, stores.quarantine)
    bars = stored(bars_of(selection), "bars")
    if replace == "all":
        warehouse.replace_all(spark, table, bars, stores.versions)
    else:
        warehouse.replace_symbols(spark, table, bars, selection.docs.select("symbol"))
    return RunResult(bars=bars, rejects=selection.rejects, gate_opened=None)


@dataclass
class CsvLoadResult:
    """Bars loaded from the formatted area, and a report of folders and files left out."""

    bars: DataFrame
    report: DataFrame


def csv_parts_to_load(listing: DataFrame) -> DataFrame:
    """CSV files of each symbol's chosen folder (partitioned layout, else legacy)."""
    chosen = formatted_csv.chosen_folders(listing)
    if chosen.count() <= warehouse.BROADCAST_SYMBOLS:
        chosen = F.broadcast(chosen)
    located = formatted_csv.with_folders(listing)
    return located.join(chosen.select("symbol", "folder"), on=["symbol", "folder"], how="left_semi")


def load_formatted_listing(spark: SparkSession, listing: DataFrame, table: str, versions: str) -> CsvLoadResult:
    """Loads the formatted CSV area into the warehouse, replacing all of its rows.

    ``listing`` has one row per file with ``path`` and ``content``.  Each
    symbol's chosen folder is read whole; one bad line in any of its parts
    rejects the symbol.  The report lists folders without a CSV part
    (``no_csv``) and rejected symbols with each failing file (``bad_file``).
    """
    parts = csv_parts_to_load(listing.select("file_id", "path", "content"))
    rows, refused = formatted_csv.parse_parts(parts.select("file_id", "path", "content"))
    rejected = refused.select("symbol").distinct()
    bars = rows.join(rejected, on="symbol", how="left_anti").select(*BAR_OUTPUT_COLUMNS)
    folders = formatted_csv.summarize_folders(listing)
    no_csv = folders.filter(F.col("csv_files") == 0).select(
        "symbol", "layout", F.lit("no_csv").alias("problem"), F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("int").alias("first_bad_line"),
    )
    bad = refused.select("symbol", F.lit(None).cast("string").alias("layout"), F.lit("bad_file").alias("problem"), "path", "first_bad_line")
    bars = stored(bars, "csv-bars")
    warehouse.replace_all(spark, table, bars, versions)
    return CsvLoadResult(bars=bars, report=no_csv.unionByName(bad))
