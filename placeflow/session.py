"""Session settings and the shared folder that jobs write into.

Jobs cut long lineage by writing tables, and keep job outputs, under the
folder the cluster names in ``spark.checkpoint.dir``. A local session that has
none gets a fresh folder of its own; a cluster session without one is an error,
because a machine-local folder would be lost with its executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app_name: str = "placeflow") -> SparkSession:
    """A local session with the settings the jobs are written for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up on first use.

    Read from the session; a fresh local folder is used only when the session
    runs in local mode and names none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder on the cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="placeflow-checkpoint-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one job run under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/placeflow/{job}-{uuid.uuid4().hex[:12]}"
