"""Session-level settings the jobs read."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


class MissingCheckpointDir(RuntimeError):
    """No shared checkpoint folder is configured on a cluster."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster's setting is always used.  Only a local session without one
    gets a fresh folder of its own; on a cluster a machine-local folder would
    not survive the loss of an executor, so a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise MissingCheckpointDir("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="tablerank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for one job's output."""
    import posixpath
    import uuid

    return posixpath.join(checkpoint_dir(spark), "tablerank-output", f"{name}-{uuid.uuid4().hex}")
