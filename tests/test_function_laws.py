"""Laws of the column functions, checked on generated values against plain Python."""

from __future__ import annotations

import datetime as dt
import zoneinfo

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerflow.functions.dates import epoch_to_local_date, epoch_to_utc_date
from tickerflow.functions.paths import escape_path_segment, formatted_folder, symbol_from_folder, unescape_path_segment

ZONES = ["America/New_York", "Europe/London", "Pacific/Auckland", "Asia/Shanghai"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=-2_000_000_000, max_value=4_000_000_000), min_size=1, max_size=40))
def test_dates_match_python(spark, seconds):
    # Include the instants either side of each generated one, to hit day and DST edges.
    values = sorted({s + d for s in seconds for d in (-1, 0, 1)})
    df = spark.createDataFrame([(v,) for v in values], "ts bigint")
    cols = [epoch_to_utc_date(F.col("ts")).alias("utc")] + [epoch_to_local_date(F.col("ts"), z).alias(z) for z in ZONES]
    for row in df.select("ts", *cols).collect():
        assert row["utc"] == dt.datetime.fromtimestamp(row["ts"], dt.timezone.utc).date()
        for z in ZONES:
            assert row[z] == dt.datetime.fromtimestamp(row["ts"], zoneinfo.ZoneInfo(z)).date(), (row["ts"], z)


def test_dst_changes_in_new_york(spark):
    # 2024-03-10 07:00 UTC is 03:00 EDT; 2024-11-03 05:59:59 UTC is 01:59:59 EDT.
    rows = [(1710054000,), (1710053999,), (1730613599,), (1730617200,)]
    got = spark.createDataFrame(rows, "ts bigint").select(epoch_to_local_date(F.col("ts"), "America/New_York").alias("d"))
    assert [r.d for r in got.collect()] == [dt.date(2024, 3, 10), dt.date(2024, 3, 10), dt.date(2024, 11, 3), dt.date(2024, 11, 3)]


symbols = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), min_size=1, max_size=12)


@settings(max_examples=10, deadline=None)
@given(st.lists(symbols, min_size=1, max_size=30))
def test_escaping_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = df.select(
        "s",
        escape_path_segment(F.col("s")).alias("e"),
        unescape_path_segment(escape_path_segment(F.col("s"))).alias("back"),
        symbol_from_folder(formatted_folder(F.col("s"))).alias("recovered"),
    )
    for row in out.collect():
        assert row.back == row.s
        assert row.recovered == row.s
        assert "/" not in row.e and "=" not in row.e and "^" not in row.e


def test_unescape_keeps_a_percent_without_hex_digits(spark):
    df = spark.createDataFrame([("50%",), ("%zz",), ("%5E%3D",), ("%C3%A9",)], "s string")
    assert [r.u for r in df.select(unescape_path_segment(F.col("s")).alias("u")).collect()] == ["50%", "%zz", "^=", "é"]
