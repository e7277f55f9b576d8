"""Session helpers: the shared work folder and a session for command-line runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in spark.checkpoint.dir.

    Jobs write their outputs, state and lineage cuts below it. In local mode
    without that setting a fresh folder is made and registered; on a cluster
    the setting is required, since a machine-local folder would lose data when
    an executor is lost.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="reelgraph-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job below the shared folder."""
    return os.path.join(shared_dir(spark), "reelgraph", f"{job}-{uuid.uuid4().hex[:12]}")


def job_dir(spark: SparkSession, job: str) -> str:
    """The stable folder of a restartable job (state, progress, results) below the shared folder."""
    return os.path.join(shared_dir(spark), "reelgraph", job)


def local_session(cores: int = 8, app: str = "reelgraph") -> SparkSession:
    """A single-machine session with adaptive execution on, for trying the jobs out."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
