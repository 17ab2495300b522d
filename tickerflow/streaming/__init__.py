"""Incremental jobs on Structured Streaming.

Every stream reads new files of a source folder, keeps its progress in a
checkpoint and resumes from it after a stop.  Work per micro-batch goes
through ``foreachBatch`` and is idempotent, so a batch re-run after a failure
(between its writes and the checkpoint commit) leaves the same result:
formatted bars and rejects are written to folders named after the batch id,
and warehouse refreshes only replace symbols whose snapshot is newer than
the one already applied.
"""

__all__ = []
