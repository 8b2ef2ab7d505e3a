"""Workflow-history jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailbeam.operators import workflows as ops
from trailbeam.session import ensure_settings, job_dir
from trailbeam.sources.snapshot import write_snapshot
from trailbeam.sources.tables import read_tables


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    ensure_settings(spark)
    return read_tables(spark, folder, *names)


def build_workflow_history(spark: SparkSession, folder: str) -> DataFrame:
    """One derived run per workflow trail of the log."""
    (log,) = _read(spark, folder, "audit_log")
    return ops.build_workflow_history(log)


def record_workflow_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded history with the derived runs upserted, written as a new snapshot of workflow_history."""
    log, history = _read(spark, folder, "audit_log", "workflow_history")
    merged = ops.record_workflow_runs(ops.build_workflow_history(log), history)
    snapshot = write_snapshot(spark, f"{job_dir(spark, 'workflow-runs')}/tables", {"workflow_history": merged})
    return spark.read.parquet(f"{snapshot}/workflow_history").select(*ops.RUN_COLUMNS)


def reconcile_workflow_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each recorded run compared with the run the log implies."""
    log, history = _read(spark, folder, "audit_log", "workflow_history")
    return ops.reconcile_workflow_history(log, ops.build_workflow_history(log), history)


def workflow_process_map(spark: SparkSession, folder: str) -> DataFrame:
    """How workflows run: every step from one event type to the next, with its frequency and mean duration."""
    (log,) = _read(spark, folder, "audit_log")
    return ops.workflow_process_map(log)


WORKFLOW_PROCESS_MAP_SQL = """
WITH e AS (SELECT correlation_id AS c, event_type AS t, "timestamp" AS ts,
                  lag(event_type) OVER w AS before, lag("timestamp") OVER w AS before_ts,
                  row_number() OVER w AS i, lead(event_id) OVER w AS after
           FROM audit_log WHERE correlation_id IS NOT NULL
           WINDOW w AS (PARTITION BY correlation_id ORDER BY "timestamp", event_id)),
steps AS (SELECT c, before AS from_type, t AS to_type, (epoch_us(ts) - epoch_us(before_ts)) / 1e6 AS s FROM e
          UNION ALL SELECT c, t, NULL, NULL FROM e WHERE after IS NULL)
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT c) AS workflows, avg(s) AS mean_seconds
FROM steps GROUP BY from_type, to_type
"""
