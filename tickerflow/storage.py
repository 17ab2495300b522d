"""Where jobs keep their working data.

Jobs that write (landed documents, CSV, warehouse versions, stream
checkpoints) put their data under the session's checkpoint directory, the
folder the cluster shares between executors.  Only when the session has none
and runs in local mode is a private folder created and set as the checkpoint
directory, which is what tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; set up a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerflow-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared directory for one run of job ``name``."""
    return f"{shared_dir(spark)}/tickerflow/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared directory and read back.

    Like a checkpoint, this cuts the lineage; unlike one, every later reader
    scans only the columns it uses.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_name(prefix: str) -> str:
    """A unique catalog identifier (letters, digits, underscores)."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
