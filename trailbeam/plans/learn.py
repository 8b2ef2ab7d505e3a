"""Learning jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailbeam.operators import learn as ops
from trailbeam.session import ensure_settings
from trailbeam.sources.tables import read_tables


def classify_missing_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted change severity for every event with a summary, learnt from the labelled ones."""
    ensure_settings(spark)
    (log,) = read_tables(spark, folder, "audit_log")
    return ops.classify_missing_severity(log.select("event_id", "event_data"))


def workflow_failure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Failure probability of every recorded workflow run."""
    ensure_settings(spark)
    log, history = read_tables(spark, folder, "audit_log", "workflow_history")
    return ops.workflow_failure_risk(history, log)
