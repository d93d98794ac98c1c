"""Session helpers: a local session for scripts and tests, and shared scratch space.

Jobs that need to cut lineage or keep streaming checkpoints write under the
folder named by ``spark.checkpoint.dir``.  On a cluster that folder must be a
shared file system; only a local master may fall back to a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "reelstats") -> SparkSession:
    """Build (or reuse) a local session with adaptive execution and no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder of this session, setting one only when unset.

    The cluster's ``spark.checkpoint.dir`` wins.  When nothing is configured and
    the master is local (tests, laptops) a fresh temporary folder is used; on a
    cluster an unset checkpoint folder is an error, since executors cannot share
    a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
        configured = tempfile.mkdtemp(prefix="reelstats-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the checkpoint root, for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
