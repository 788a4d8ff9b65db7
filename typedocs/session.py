"""Session helpers shared by the jobs: checkpoint folder and scratch folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``). Only a local-mode session without that setting gets
    a fresh folder of its own; a cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="typedocs-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
    )


def scratch_name(purpose: str) -> str:
    """A name that no other run has."""
    return f"{purpose}-{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint folder for one run.

    Nothing is created here; writers create it. Each call gives a new name, so
    runs never share or clear each other's output.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/typedocs/{scratch_name(purpose)}"
