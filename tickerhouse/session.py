"""Spark session settings and the job workspace.

Jobs write their tables under a workspace folder. On a cluster that folder must be
shared storage, so it is taken from the session: ``tickerhouse.output.dir`` when set,
else ``spark.checkpoint.dir``. Without either, jobs that write fail and say so.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Settings every job expects; AQE re-plans joins and coalesces shuffle partitions
# at run time, and skew-join splitting handles a symbol that holds a large share.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "tickerhouse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(input_bytes: int, partition_bytes: int = 256 << 20, cores: int | None = None) -> dict[str, str]:
    """Settings sized for a given input volume (e.g. 100 TB on a large cluster).

    Shuffles start with about one partition per ``partition_bytes`` of input (at
    least 2x the cores) and AQE coalesces them to the advisory size at
    run time; scans read splits of the same size; skew splitting triggers at 4x the
    median partition above that size, so a symbol holding a third of the bars is cut
    into many tasks.
    """
    partitions = max(input_bytes // partition_bytes, 2 * (cores or 100), 200)
    size = str(partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
    }


def apply_job_conf(spark: SparkSession) -> None:
    """Set the per-session options the writers rely on (safe to call repeatedly)."""
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output, as named by the session's settings."""
    for key in ("tickerhouse.output.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    raise ValueError("jobs write tables that all executors read: set tickerhouse.output.dir or "
                     "spark.checkpoint.dir to a folder on shared storage")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; runs never share or clear folders."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/tickerhouse/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
