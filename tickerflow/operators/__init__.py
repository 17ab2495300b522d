"""DataFrame-to-DataFrame operators: parsing, validation, flattening, selection."""

from tickerflow.operators.flatten import (
    explode_bars,
    explode_quotes,
    expand_quote,
    format_documents,
    project_bars,
    zip_price_arrays,
)
from tickerflow.operators.parse import (
    computed_once,
    document_reason,
    document_symbol,
    envelope_reason,
    first_result,
    judge_responses,
    parse_document,
    parse_documents,
    parse_responses,
    split_accepted,
)
from tickerflow.operators.select import keep_ids, newest_keys

__all__ = [
    "computed_once",
    "document_reason",
    "document_symbol",
    "envelope_reason",
    "expand_quote",
    "explode_bars",
    "explode_quotes",
    "first_result",
    "format_documents",
    "judge_responses",
    "keep_ids",
    "newest_keys",
    "parse_document",
    "parse_documents",
    "parse_responses",
    "project_bars",
    "split_accepted",
    "zip_price_arrays",
]
