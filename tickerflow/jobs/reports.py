"""Report jobs: symbol lists, paths, gate decisions, validation and quality reports.

They read the input tables and return a DataFrame; the validation report
also keeps the rejected bodies in a quarantine store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.jobs.common import table
from tickerflow.plans import documents, health, responses, symbols
from tickerflow.plans.pipeline import quarantine
from tickerflow.storage import new_run_dir


def active_symbols(spark: SparkSession, tables: str) -> DataFrame:
    """The run's symbol list: active tickers, cleaned and listed once."""
    return symbols.active_symbols(table(spark, tables, "tickers"))


def request_url(spark: SparkSession, tables: str) -> DataFrame:
    """Chart request URL of every ticker for every enabled provider endpoint."""
    urls = symbols.request_urls(table(spark, tables, "tickers"), table(spark, tables, "api_endpoints"))
    return urls.select("ticker_id", "endpoint_id", "url")


def object_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Raw key and formatted folders of every symbol, and the symbol decoded back."""
    return symbols.object_paths(table(spark, tables, "tickers"))


def epoch_to_date(spark: SparkSession, tables: str, zone: str = "America/New_York") -> DataFrame:
    """UTC and local calendar dates of every bar timestamp in the warehouse."""
    return symbols.epoch_dates(table(spark, tables, "warehouse_rows"), zone)


def api_available(spark: SparkSession, tables: str) -> DataFrame:
    """Availability decision of every recorded health probe."""
    return health.probe_availability(table(spark, tables, "health_responses"))


def gate_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the availability gate opened, per endpoint and day."""
    return health.gate_by_day(table(spark, tables, "health_responses"), table(spark, tables, "api_endpoints"))


def unwrap_chart_result(spark: SparkSession, tables: str) -> DataFrame:
    """The chart document inside each response envelope."""
    return responses.unwrap_chart_results(table(spark, tables, "chart_responses", spread=True))


def extract_symbol(spark: SparkSession, tables: str) -> DataFrame:
    """Storage symbol of each response's document, next to the requested symbol."""
    return responses.extract_symbols(table(spark, tables, "chart_responses", spread=True))


def reject_bad_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Chart responses set aside, each with its reason; the bodies go to a quarantine store."""
    rejected = responses.rejected_responses(table(spark, tables, "chart_responses", spread=True), keep_body=True)
    quarantine(rejected, f"{new_run_dir(spark, 'quarantine')}/responses")
    return rejected.drop("body")


def rejects_by_reason(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of rejected responses per run date and reason."""
    return responses.rejects_by_reason(table(spark, tables, "chart_responses", spread=True))


def run_outcome(spark: SparkSession, tables: str) -> DataFrame:
    """Outcome of each requested symbol per daily run."""
    return responses.run_outcomes(table(spark, tables, "chart_responses", spread=True))


def unfetched_symbols(spark: SparkSession, tables: str) -> DataFrame:
    """Active symbols with no usable chart on the latest run, with their last good run."""
    active = symbols.active_symbols(table(spark, tables, "tickers"))
    return responses.unfetched_symbols(active, table(spark, tables, "chart_responses", spread=True))


def reject_bad_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Stored documents set aside, each with its reason."""
    return documents.rejected_documents(table(spark, tables, "landed_payloads", spread=True))


def read_raw_json(spark: SparkSession, tables: str) -> DataFrame:
    """Stored documents typed by the declared schema, corrupt ones flagged."""
    return documents.typed_documents(table(spark, tables, "landed_payloads", spread=True))


def payload_json_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Stored documents normalised to one line of JSON."""
    return documents.normalized_documents(table(spark, tables, "landed_payloads", spread=True))


def quote_shape_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Array lengths per quote block of every stored document."""
    return documents.quote_shapes(table(spark, tables, "landed_payloads", spread=True))
