"""Jobs that write: landing, CSV export, warehouse creation and refreshes, daily runs.

Each run writes under a fresh folder of the session's shared directory and
registers a warehouse table of its own, so runs never collide.  Full loads attach
the current warehouse contents (``warehouse_rows``) as the table's first version
without copying and write new versions next to it; jobs that refresh single
symbols load them into a table with one folder per symbol first.  The input files
are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.paths import raw_key
from tickerflow.jobs.common import table
from tickerflow.plans import pipeline
from tickerflow.plans.health import gate_opened
from tickerflow.plans.pipeline import Stores
from tickerflow.sinks import files, warehouse
from tickerflow.sources import formatted_csv, raw_store
from tickerflow.storage import new_name, new_run_dir

BAR_OUTPUT = ("symbol", "timestamp", "close", "high", "low", "open", "volume", "date")


def _attach_warehouse(spark: SparkSession, tables: str) -> str:
    """A catalog table holding the current warehouse rows, attached in place."""
    name = f"tickerflow.{new_name('stock_market')}"
    warehouse.ensure_table(spark, name, f"{tables.rstrip('/')}/warehouse_rows.parquet")
    return name


def _warehouse_by_symbol(spark: SparkSession, tables: str) -> str:
    """A catalog table that is refreshed by symbol, holding the current warehouse rows."""
    name = f"tickerflow.{new_name('stock_market')}"
    warehouse.ensure_symbol_table(spark, name, new_run_dir(spark, "by-symbol"), warehouse.SHARED_FOLDERS)
    warehouse.replace_symbols(spark, name, table(spark, tables, "warehouse_rows"))
    return name


def land_raw_json(spark: SparkSession, tables: str) -> DataFrame:
    """Lands each symbol's newest accepted chart document as one JSON line; returns the store."""
    stores = Stores.under(new_run_dir(spark, "land-raw"))
    selection = pipeline.newest_responses(table(spark, tables, "chart_responses", spread=True))
    files.land_raw(selection.docs.select("symbol", F.col("payload").alias("document")), stores.raw)
    stored = raw_store.read_raw(spark, stores.raw)
    return stored.select("symbol", raw_key(F.col("symbol")).alias("object_key"), "document")


def format_prices(spark: SparkSession, tables: str) -> DataFrame:
    """The formatting job: bars of every accepted stored document, with their UTC date.

    Documents are read with the declared schema in one pass; bars are written
    as headed CSV per symbol, rejected documents go to the quarantine store
    with their reason, and the bars are returned.
    """
    stores = Stores.under(new_run_dir(spark, "format"))
    bars, _ = pipeline.format_and_store(table(spark, tables, "landed_payloads", spread=True), stores)
    return bars.select("payload_id", *BAR_OUTPUT)


def write_formatted_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the bars of every accepted stored document as headed CSV per symbol; returns them read back."""
    stores = Stores.under(new_run_dir(spark, "formatted"))
    pipeline.format_and_store(table(spark, tables, "landed_payloads", spread=True), stores)
    return formatted_csv.read_store(spark, stores.formatted).select(*BAR_OUTPUT)


def list_formatted_files(spark: SparkSession, tables: str) -> DataFrame:
    """Per symbol folder of the formatted area: CSV parts, first part, success marker."""
    return formatted_csv.summarize_folders(table(spark, tables, "formatted_files", spread=True))


def read_formatted_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Typed bars of every CSV part; files holding a bad line give no rows and are reported."""
    rows, refused = formatted_csv.parse_parts(table(spark, tables, "formatted_files", spread=True).select("file_id", "path", "content"))
    refused.write.parquet(f"{new_run_dir(spark, 'refused-files')}/report")
    return rows


def ensure_warehouse_table(spark: SparkSession, tables: str) -> DataFrame:
    """Creates database and table when absent, twice, over the existing table; returns its rows."""
    name = _attach_warehouse(spark, tables)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(F.col("col_name") == "Location").first()[1]
    warehouse.ensure_table(spark, name, location)
    warehouse.ensure_table(spark, name, location)
    return warehouse.read_table(spark, name)


def warehouse_full_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Replaces every warehouse row with the latest run's bars from the stored documents."""
    name = _attach_warehouse(spark, tables)
    stores = Stores.under(new_run_dir(spark, "full-refresh"))
    pipeline.refresh_from_documents(
        spark, table(spark, tables, "landed_payloads", spread=True), name, stores, latest_run_only=True, replace="all"
    )
    return warehouse.read_table(spark, name)


def warehouse_symbol_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Replaces only the symbols of the latest run's documents; other symbols keep their rows."""
    name = _warehouse_by_symbol(spark, tables)
    stores = Stores.under(new_run_dir(spark, "symbol-refresh"))
    pipeline.refresh_from_documents(
        spark, table(spark, tables, "landed_payloads", spread=True), name, stores, latest_run_only=True, replace="symbols"
    )
    return warehouse.read_table(spark, name)


def snapshot_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Each symbol with a stored document ends with the bars of its newest landed snapshot."""
    name = _warehouse_by_symbol(spark, tables)
    stores = Stores.under(new_run_dir(spark, "snapshot-refresh"))
    pipeline.refresh_from_documents(spark, table(spark, tables, "landed_payloads", spread=True), name, stores, replace="symbols")
    return warehouse.read_table(spark, name)


def daily_price_load(spark: SparkSession, tables: str, run_date=None) -> DataFrame:
    """One daily run (default: the latest run date) replacing the whole warehouse table."""
    responses = table(spark, tables, "chart_responses", spread=True)
    if run_date is None:
        run_date = responses.agg(F.max("run_date")).first()[0]
    gate = gate_opened(table(spark, tables, "health_responses"), run_date)
    name = _attach_warehouse(spark, tables)
    stores = Stores.under(new_run_dir(spark, "daily-load"))
    pipeline.daily_run(spark, responses, run_date, name, stores, gate=gate, require_gate=False)
    return warehouse.read_table(spark, name)


def single_symbol_load(spark: SparkSession, tables: str, symbol: str = "XQV") -> DataFrame:
    """The one-symbol run into the seven-column table, replacing everything in it."""
    name = f"tickerflow.{new_name('stock_market')}"
    root = new_run_dir(spark, "single-symbol")
    warehouse.ensure_table(spark, name, f"{root}/warehouse/v-0", with_symbol=False)
    pipeline.single_symbol_run(spark, table(spark, tables, "chart_responses", spread=True), symbol, name, Stores.under(root))
    return warehouse.read_table(spark, name, with_symbol=False)


def daily_runs_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Every daily run applied in order to the current warehouse; returns the final table."""
    name = _warehouse_by_symbol(spark, tables)
    stores = Stores.under(new_run_dir(spark, "replay"))
    pipeline.replay_runs(spark, table(spark, tables, "chart_responses", spread=True), name, stores)
    return warehouse.read_table(spark, name)


def csv_warehouse_load(spark: SparkSession, tables: str) -> DataFrame:
    """Loads every symbol's formatted CSV parts into the warehouse, replacing all rows."""
    name = _attach_warehouse(spark, tables)
    root = new_run_dir(spark, "csv-load")
    result = pipeline.load_formatted_listing(spark, table(spark, tables, "formatted_files", spread=True), name, f"{root}/warehouse")
    result.report.write.parquet(f"{root}/report")
    return warehouse.read_table(spark, name)


def load_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Per symbol: do the formatted CSV area and the warehouse hold the same bars?"""
    from tickerflow.plans.reconcile import reconcile

    return reconcile(table(spark, tables, "formatted_files", spread=True), table(spark, tables, "warehouse_rows"))


def fetch_charts(spark: SparkSession, tables: str, timeout: float = 5.0) -> DataFrame:
    """Fetches every active symbol's chart from every enabled endpoint, keeping status, body and error."""
    from tickerflow.plans.symbols import active_symbols
    from tickerflow.sources.fetch import chart_requests
    from tickerflow.sources.fetch import fetch_charts as fetch

    requests = chart_requests(active_symbols(table(spark, tables, "tickers")), table(spark, tables, "api_endpoints"))
    return fetch(requests, timeout=timeout, partitions=spark.sparkContext.defaultParallelism)
