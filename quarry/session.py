"""Session settings the library relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that iterative jobs checkpoint into.

    Taken from the running context, else from the ``spark.checkpoint.dir`` setting. It must
    be storage every executor can reach (HDFS, object storage, a shared mount), because a
    reliable checkpoint is what lets a long iterative job survive lost executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        # In local mode every task runs in this process, so a private folder is shared storage.
        folder = tempfile.mkdtemp(prefix="quarry-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a folder on shared storage "
        "that every executor can write to."
    )
