"""Where jobs write their tables.

Jobs that save tables (snapshots, exports, streaming state) write under the
shared folder the cluster names in ``spark.checkpoint.dir``; it must be
reachable by every executor. Each run takes a fresh sub-folder, so no run
overwrites another's output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    In local mode, where the one machine's disk is what every task sees, a
    session without the setting gets a fresh folder of its own; on a cluster
    the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root and context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="pricebook-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it to a folder shared by all executors"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/pricebook/{job}/{uuid.uuid4().hex}"
