"""Declared schemas of the chart document, the bar rows and the warehouse table.

Every reader in the package uses these declarations instead of schema
inference: inference costs an extra pass over the data and types an empty
or all-null array as ``array<string>``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The parts of a chart document that the jobs read.  ``meta.symbol`` is parsed
# as a variant so that a number or an object in its place can be told apart
# from a JSON string; every other field is typed strictly, so that a fractional
# volume, a price written as a string or a truncated document sets the corrupt
# record column instead of silently becoming NULL.
PAYLOAD_DDL = (
    "meta struct<symbol: variant>, "
    "timestamp array<bigint>, "
    "indicators struct<quote: array<struct<"
    "close: array<double>, high: array<double>, low: array<double>, "
    "open: array<double>, volume: array<bigint>>>>, "
    "_corrupt_record string"
)

# The chart response envelope: only ``chart.result`` is read, each element kept
# as its JSON text so that the first document survives whole.
ENVELOPE_DDL = "chart struct<result: array<string>>, _corrupt_record string"

# The same envelope with every result element typed as a document, for judging
# responses in one parse.  A type break in any element (not only the first)
# flags the row, which is then judged exactly by the two-step path.
DOCUMENT_TYPE_DDL = (
    "struct<meta: struct<symbol: variant>, timestamp: array<bigint>, "
    "indicators: struct<quote: array<struct<close: array<double>, high: array<double>, "
    "low: array<double>, open: array<double>, volume: array<bigint>>>>>"
)
TYPED_ENVELOPE_DDL = f"chart struct<result: array<{DOCUMENT_TYPE_DDL}>>, _corrupt_record string"

# Typed quote block and document, as exposed to callers after validation.
QUOTE_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("close", T.ArrayType(T.DoubleType())),
            T.StructField("high", T.ArrayType(T.DoubleType())),
            T.StructField("low", T.ArrayType(T.DoubleType())),
            T.StructField("open", T.ArrayType(T.DoubleType())),
            T.StructField("volume", T.ArrayType(T.LongType())),
        ]
    )
)

# Strict JSON: no single-quoted strings and no bare NaN/Infinity tokens, which
# Spark's parser would otherwise accept.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

MEASURES = ("close", "high", "low", "open", "volume")

# Column order of one bar.  close, high, low, open is the order of the
# formatted CSV files and of the warehouse table.
BAR_COLUMNS = ("timestamp", "close", "high", "low", "open", "volume", "date")

BAR_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)

# Warehouse rows carry the symbol first.
WAREHOUSE_COLUMNS = ("symbol",) + BAR_COLUMNS

WAREHOUSE_SCHEMA = T.StructType([T.StructField("symbol", T.StringType())] + BAR_SCHEMA.fields)

WAREHOUSE_DDL = (
    "symbol string, timestamp bigint, close double, high double, low double, "
    "open double, volume bigint, date date"
)

# Reasons a chart response or a stored document is set aside, in order of
# precedence.
REASONS = ("malformed", "no_result", "no_symbol", "no_timestamp", "no_quote", "missing_measure")
