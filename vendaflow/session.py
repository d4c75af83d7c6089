"""Session helpers: building a session for scripts and tests, and locating the
shared folder where jobs write tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps without zone are read and
# written as TIMESTAMP_NTZ, so the session zone only matters for zoned helper
# functions; pinning it to UTC keeps those helpers exact.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of iterative fits are removed once unreferenced, so a
    # long-running stream does not fill the checkpoint folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vendaflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master=None`` leaves the master to spark-submit (cluster runs)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the cluster.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  Only a local-mode session without the setting gets
    a fresh private folder; a cluster session without it is a configuration
    error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vendaflow-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one run's tables, beside the checkpoints.

    Each call returns a path that did not exist before, so runs never collide
    and nothing has to be deleted.
    """
    base = checkpoint_dir(spark).rstrip("/")
    # The scheme stays, so tables lie in the same file system as the checkpoints.
    parent = os.path.dirname(base) if base.count("/") > 1 else base
    return f"{parent}/vendaflow-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Checkpoint ``df`` (cutting its lineage) while computing it only once.

    An eager checkpoint runs one job to count and a second to write the
    checkpoint files, recomputing the input; caching it for the duration
    makes the second job read the cache instead.
    """
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
