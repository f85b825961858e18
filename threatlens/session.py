"""Session and workspace helpers.

Jobs that write tables (sinks, snapshots, streaming checkpoints) need a folder that
every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; the library reads it from the session and never falls
back to a machine-local folder there. Only a ``local[...]`` session without a
configured folder gets a private temporary one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.threatlens.workspace"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "threatlens",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, adaptive execution."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current or None


def workspace(spark: SparkSession) -> str:
    """Root folder for tables this library writes on its own behalf.

    Order: ``spark.threatlens.workspace``; a ``threatlens`` folder under the
    session's checkpoint folder; for a local session only, a fresh temporary folder
    that also becomes the checkpoint folder. A cluster session with neither setting
    is an error, because a machine-local folder would not survive a lost executor.
    """
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured
    shared = checkpoint_dir(spark)
    if shared:
        root = shared.rstrip("/") + "/threatlens"
    else:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir (or spark.threatlens.workspace) to a shared folder")
        root = tempfile.mkdtemp(prefix="threatlens-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    spark.conf.set(WORKSPACE_CONF, root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the workspace for one run of one job."""
    return f"{workspace(spark).rstrip('/')}/{label}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder; returns it."""
    root = workspace(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark) or f"{root.rstrip('/')}/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def run_together(jobs: Iterable[Callable[[], object]], threads: int = 4) -> None:
    """Runs independent jobs from a few driver threads, so that short ones share the cluster.
    The first error is raised after all have ended."""
    with ThreadPoolExecutor(threads) as pool:
        for job in [pool.submit(job) for job in jobs]:
            job.result()
