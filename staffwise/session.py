"""Session settings and the shared work folder for jobs that write tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing and
# skew-join splitting), UTC timestamps, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.bucketing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "staffwise") -> SparkSession:
    """A session for local runs and tests; on a cluster use the cluster's own session."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write (snapshots, audits, stream state).

    It is the session's checkpoint directory (``spark.checkpoint.dir``), which a
    cluster points at shared storage. Only a local session without one, as in
    a test run, gets a fresh local folder; a cluster session without one is
    an error, because a machine-local folder is not visible to executors and
    does not survive their loss.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
        elif spark.sparkContext.master.startswith("local"):
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="staffwise-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write their tables under it")
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    import uuid

    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"
