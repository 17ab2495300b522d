"""Runnable jobs: each takes a Spark session and the folder of the input tables.

The input folder holds one Parquet dataset per table, named
``<table>.parquet``.  Jobs that write put their output under the session's
checkpoint directory (see ``tickerflow.storage``) and return it read back.
"""
