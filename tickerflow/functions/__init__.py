"""Column expressions: dates, object paths, request URLs and JSON checks."""

from tickerflow.functions.dates import epoch_to_local_date, epoch_to_utc_date
from tickerflow.functions.json import health_is_available, normalize_json
from tickerflow.functions.paths import (
    escape_path_segment,
    formatted_folder,
    legacy_folder,
    raw_key,
    symbol_from_folder,
    unescape_path_segment,
)
from tickerflow.functions.urls import chart_url

__all__ = [
    "chart_url",
    "epoch_to_local_date",
    "epoch_to_utc_date",
    "escape_path_segment",
    "formatted_folder",
    "health_is_available",
    "legacy_folder",
    "normalize_json",
    "raw_key",
    "symbol_from_folder",
    "unescape_path_segment",
]
