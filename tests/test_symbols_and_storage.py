"""Symbol cleaning and run folders."""

from __future__ import annotations
from tickerflow.storage import new_name, new_run_dir, shared_dir


def test_run_folders_live_under_the_shared_directory_and_never_repeat(spark):
    root = shared_dir(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b
    assert new_name("t") != new_name("t")
