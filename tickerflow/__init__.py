"""tickerflow: daily market-price ingestion on Spark.

Fetches chart documents for a list of ticker symbols, validates and lands
them, flattens their parallel price arrays into daily open/high/low/close/
volume bars, writes headed CSV per symbol and refreshes a warehouse table,
as batch jobs or incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
