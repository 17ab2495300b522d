"""The availability gate: is the price provider up before a run fetches?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.dates import epoch_to_utc_date
from tickerflow.functions.json import health_is_available
from tickerflow.plans.symbols import MAX_ENDPOINTS


def probe_availability(health: DataFrame) -> DataFrame:
    """One row per recorded probe with ``available``, as the run's gate decides it."""
    return health.select("check_id", "endpoint_id", "checked_at", health_is_available(F.col("body")).alias("available"))


def gate_by_day(health: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per endpoint and UTC day of the probes: would the gate have opened?

    The day is computed from epoch seconds, not from the session time zone.
    Probes are aggregated before the (broadcast) lookup of the endpoint host.
    """
    probes = probe_availability(health).withColumn(
        "day", epoch_to_utc_date(F.unix_seconds(F.col("checked_at")))
    )
    daily = probes.groupBy("endpoint_id", "day").agg(
        F.count(F.lit(1)).alias("probes"),
        F.count(F.when(F.col("available"), F.lit(1))).alias("available_probes"),
        F.min(F.when(F.col("available"), F.col("checked_at"))).alias("first_available_at"),
    )
    hosts = endpoints.select("endpoint_id", "host")
    if endpoints.count() <= MAX_ENDPOINTS:
        hosts = F.broadcast(hosts)
    return daily.join(hosts, on="endpoint_id", how="left").select(
        "endpoint_id",
        "day",
        "host",
        "probes",
        "available_probes",
        (F.col("available_probes") > 0).alias("opened"),
        "first_available_at",
    )


def gate_opened(health: DataFrame, day: dt.date) -> bool:
    """True when any probe of ``day`` (UTC) found the provider available."""
    probes = probe_availability(health).filter(
        epoch_to_utc_date(F.unix_seconds(F.col("checked_at"))) == F.lit(day)
    )
    return probes.filter(F.col("available")).limit(1).count() > 0
