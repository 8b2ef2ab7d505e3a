"""Session settings that the jobs rely on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct results, whatever the cluster's defaults:
# - all dates, hours and weeks are UTC;
# - a JSON payload with a repeated key keeps its last value instead of failing to parse.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings recommended for the scale the jobs are written for: adaptive execution re-plans joins from runtime
# sizes, splits skewed join partitions (hot workspaces, the busy service account) and coalesces small shuffles.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def ensure_settings(spark: SparkSession) -> SparkSession:
    """Set the session settings that results depend on. Cheap; safe to call before every job."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "trailbeam", master: str | None = None, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the required and recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_SETTINGS, **REQUIRED_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return ensure_settings(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and stream state: the cluster's ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only a local-mode session without the
    setting gets a fresh temporary folder of its own, which is then registered as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="trailbeam-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
