"""Chart request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chart_url(host: Column, chart_path: Column, symbol: Column, interval: Column, span: Column) -> Column:
    """Joins host, path, symbol and the query string as they are.

    No separator is added and nothing is escaped, so a path without a final
    slash runs straight into the symbol, as the provider settings say.
    """
    return F.concat(host, chart_path, symbol, F.lit("?interval="), interval, F.lit("&range="), span)
