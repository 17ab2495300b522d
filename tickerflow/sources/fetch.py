"""Fetching chart documents from the price provider, in parallel on the executors.

Requests are rows (symbol, URL, headers); each partition's rows are fetched
by an Arrow-batched ``mapInPandas`` function, so the number of partitions
sets how many requests run at once against the provider.  Every request gets
a timeout, and the status, body and transport error become columns: a failed
symbol is an error row, never a failed job.  The transport is injectable (a
plain function), which keeps the code testable offline; the default one uses
only the standard library, since executors may lack this package.

A retried task repeats its requests, so fetch results should be written once
(land them) before anything else reads them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = (
    "symbol string, url string, status int, body string, error string, fetched_at timestamp"
)

#: Responses that a task holds before it hands them on.
BODIES_HELD = 50

# (url, headers, timeout seconds) -> (HTTP status or None, body text or None, error text or None)
Transport = Callable[[str, dict, float], tuple]


def http_transport() -> Transport:
    """A GET transport using only the standard library; HTTP errors keep their status and body.

    It is built inside a function so that it is shipped to the executors by
    value and does not need this package installed there.
    """

    def send(url: str, headers: dict, timeout: float) -> tuple:
        import urllib.error
        import urllib.request

        req = urllib.request.Request(url, headers=headers, method="GET")
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp is not None else None
            return err.code, body, None
        except Exception as err:
            return None, None, f"{type(err).__name__}: {err}"

    return send


def fetch_charts(
    requests: DataFrame,
    transport: Transport | None = None,
    timeout: float = 10.0,
    partitions: int | None = None,
) -> DataFrame:
    """One response row per request row.

    ``requests`` holds ``symbol``, ``url`` and ``headers`` (array of
    name/value structs).  ``partitions`` bounds the requests in flight at
    once; by default the input's partitioning is kept.
    """
    send = transport or http_transport()

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd

        chunks = (batch.iloc[at : at + BODIES_HELD] for batch in batches for at in range(0, len(batch), BODIES_HELD))
        for chunk in chunks:
            rows = []
            for symbol, url, headers in zip(chunk["symbol"], chunk["url"], chunk["headers"]):
                pairs = {h["name"]: h["value"] for h in headers} if headers is not None else {}
                status, body, error = send(url, pairs, timeout)
                rows.append((symbol, url, status, body, error, pd.Timestamp.now(tz="UTC")))
            out = pd.DataFrame(rows, columns=["symbol", "url", "status", "body", "error", "fetched_at"])
            out["status"] = out["status"].astype("Int32")
            yield out

    src = requests.select("symbol", "url", "headers")
    if partitions:
        src = src.repartition(partitions)
    return src.mapInPandas(fetch, FETCH_SCHEMA)


def chart_requests(symbols: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Requests for every symbol against every enabled endpoint (endpoints broadcast)."""
    from tickerflow.functions.urls import chart_url
    from tickerflow.plans.symbols import enabled_endpoints

    e = enabled_endpoints(endpoints)
    pairs = symbols.select("symbol").join(e, on=F.lit(True), how="inner")
    return pairs.select(
        "symbol",
        "endpoint_id",
        chart_url(F.col("host"), F.col("chart_path"), F.col("symbol"), F.col("chart_interval"), F.col("chart_range")).alias("url"),
        "headers",
    )
