"""Session helpers: the shared checkpoint folder and fresh work folders under it."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads the folder already set on the context, else ``spark.checkpoint.dir``
    from the configuration (and applies it). Raises when neither is set: the
    library never falls back to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
    )


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder below the checkpoint root for one run's stored stages."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
