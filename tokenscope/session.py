"""Session-level helpers: the shared scratch area for written intermediates.

Jobs that must write (sinks, checkpoints, saved models) put their files under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach. Only a local session
(``local[...]`` master) without one gets a private temporary folder; on a cluster a missing
setting is an error, since a folder on one machine is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, setting a private one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tokenscope-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint directory (not created until written)."""
    return f"{checkpoint_root(spark)}/tokenscope/{label}-{uuid.uuid4().hex[:12]}"
