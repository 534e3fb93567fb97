"""Where jobs put the folders they write: under the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names shared storage that every executor
and a restarted driver can reach; tables, models and streaming checkpoints
written there survive the loss of any one machine. Only when the session has no
checkpoint folder (a local run or a test) is a fresh local one created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a fresh local one only if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aloft-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the checkpoint folder, for one run's output."""
    return f"{checkpoint_root(spark)}/aloft/{name}-{uuid.uuid4().hex[:12]}"
