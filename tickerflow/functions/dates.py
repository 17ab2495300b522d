"""Calendar dates of epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
FIRST_DAY, LAST_DAY = -719162, 2932896  # 0001-01-01 and 9999-12-31, from 1970-01-01


def epoch_to_utc_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, NULL for NULL and outside the years 1 to 9999.

    Floor division by the day length, so the result does not depend on
    ``spark.sql.session.timeZone``.
    """
    days = F.floor(seconds / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(F.when(days.between(FIRST_DAY, LAST_DAY), days).try_cast("int"))


def epoch_to_local_date(seconds: Column, zone: str) -> Column:
    """Calendar date of epoch seconds in a named zone, with that zone's DST rules.

    The instant is built as a zone-less UTC wall clock and converted to the
    zone's wall clock, so the session time zone never enters the computation.
    NULL outside the years 1 to 9999 and on their first and last day.
    """
    within = seconds.between((FIRST_DAY + 1) * SECONDS_PER_DAY, LAST_DAY * SECONDS_PER_DAY - 1)
    seconds = F.when(within, seconds)
    utc_wall = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return local_wall.cast("date")
