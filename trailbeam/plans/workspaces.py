"""Workspace configuration and workflow-history jobs over a folder of tables, with their parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailbeam.operators import workspaces as ops
from trailbeam.session import ensure_settings
from trailbeam.sources.tables import read_tables, scan_table as read_declared, table_path

AS_OF = "2024-03-15T00:00:00Z"


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    ensure_settings(spark)
    return read_tables(spark, folder, *names)


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The workspaces table read with its declared schema and descriptions."""
    ensure_settings(spark)
    return read_declared(spark, table_path(folder, "workspaces"), "workspaces")


SCAN_TABLE_SQL = """
SELECT id, workspace_id, user_id, name, frameworks, jurisdiction, modules, github_repo, active, settings,
       created_at, updated_at FROM workspaces
"""


def find_workspaces(spark: SparkSession, folder: str) -> DataFrame:
    """Active workspaces in the EU."""
    (ws,) = _read(spark, folder, "workspaces")
    selected = ops.find_workspaces(ws, active=True, jurisdiction="EU")
    return selected.select("workspace_id", "user_id", "name", "jurisdiction")


FIND_WORKSPACES_SQL = """
SELECT workspace_id, user_id, name, jurisdiction FROM workspaces WHERE active AND jurisdiction = 'EU'
"""


def workspaces_by_framework(spark: SparkSession, folder: str) -> DataFrame:
    """Workspaces following SOC2 or HIPAA, marking those that follow both."""
    (ws,) = _read(spark, folder, "workspaces")
    return ops.workspaces_by_framework(ws, ["SOC2", "HIPAA"])


WORKSPACES_BY_FRAMEWORK_SQL = """
SELECT workspace_id, frameworks, list_contains(frameworks, 'SOC2') AND list_contains(frameworks, 'HIPAA') AS has_all
FROM workspaces WHERE list_contains(frameworks, 'SOC2') OR list_contains(frameworks, 'HIPAA')
"""


def find_integrations(spark: SparkSession, folder: str) -> DataFrame:
    """Enabled integrations of the scan platform."""
    (ints,) = _read(spark, folder, "platform_integrations")
    selected = ops.find_integrations(ints, platform="scan", enabled=True)
    return selected.select("id", "workspace_id", "platform", "last_sync")


FIND_INTEGRATIONS_SQL = """
SELECT id, workspace_id, platform, last_sync FROM platform_integrations WHERE enabled AND platform = 'scan'
"""


def find_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Enabled subscriptions to regulatory updates."""
    (subs,) = _read(spark, folder, "event_subscriptions")
    return ops.find_subscriptions(subs, event_type="RegulatoryUpdate", enabled=True).select(
        "id", "workspace_id", "event_type", "platform", "filters"
    )


FIND_SUBSCRIPTIONS_SQL = """
SELECT id, workspace_id, event_type, platform, filters FROM event_subscriptions
WHERE enabled AND event_type = 'RegulatoryUpdate'
"""


def find_workflows(spark: SparkSession, folder: str) -> DataFrame:
    """Failed workflow runs."""
    (history,) = _read(spark, folder, "workflow_history")
    return ops.find_workflows(history, status="failed").select(
        "workflow_id",
        "workspace_id",
        "workflow_type",
        "trigger_event_id",
        "started_at",
        "completed_at",
        "error_message",
    )


FIND_WORKFLOWS_SQL = """
SELECT workflow_id, workspace_id, workflow_type, trigger_event_id, started_at, completed_at, error_message
FROM workflow_history WHERE status = 'failed'
"""


def active_workspaces_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per active workspace."""
    ws, ints, subs = _read(spark, folder, "workspaces", "platform_integrations", "event_subscriptions")
    return ops.active_workspaces_summary(ws, ints, subs)


def rules_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Enabled rules reacting to regulatory updates, ranked per workspace."""
    (rules,) = _read(spark, folder, "automation_rules")
    return ops.rules_by_priority(rules, event_type="RegulatoryUpdate", enabled=True)


RULES_BY_PRIORITY_SQL = """
SELECT id, workspace_id, rule_name, priority,
       CAST(row_number() OVER (PARTITION BY workspace_id ORDER BY priority DESC NULLS LAST, id) AS INTEGER) AS rank
FROM automation_rules WHERE enabled AND event_type = 'RegulatoryUpdate'
"""


def latest_workflows(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most recently started runs."""
    (history,) = _read(spark, folder, "workflow_history")
    return ops.latest_workflows(history, 20)


LATEST_WORKFLOWS_SQL = """
SELECT workflow_id, workspace_id, workflow_type, status, started_at FROM workflow_history
ORDER BY started_at DESC, workflow_id ASC LIMIT 20
"""


def owner_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per owner: workspaces, active ones, frameworks and jurisdictions."""
    (ws,) = _read(spark, folder, "workspaces")
    return ops.owner_rollup(ws)


OWNER_ROLLUP_SQL = """
WITH f AS (SELECT user_id, list_sort(list_distinct(flatten(list(frameworks)))) AS frameworks
           FROM workspaces GROUP BY user_id)
SELECT w.user_id, count(*) AS workspace_count, count(*) FILTER (WHERE active) AS active_count,
       any_value(f.frameworks) AS frameworks, list_sort(list_distinct(list(jurisdiction))) AS jurisdictions
FROM workspaces w JOIN f USING (user_id) GROUP BY w.user_id
"""


def integration_sync_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Enabled integrations not synced in the week before 2024-03-15."""
    (ints,) = _read(spark, folder, "platform_integrations")
    return ops.integration_sync_staleness(ints, AS_OF, 7)


INTEGRATION_SYNC_STALENESS_SQL = """
SELECT id, workspace_id, platform, last_sync,
       (epoch_us(TIMESTAMPTZ '2024-03-15 00:00:00+00') - epoch_us(last_sync)) / 86400000000.0 AS days_since_sync
FROM platform_integrations
WHERE enabled AND (last_sync IS NULL OR last_sync < TIMESTAMPTZ '2024-03-08 00:00:00+00')
"""


def subscription_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Enabled subscriptions whose platform has no enabled integration in an active workspace."""
    ws, ints, subs = _read(spark, folder, "workspaces", "platform_integrations", "event_subscriptions")
    return ops.subscription_coverage_gaps(ws, ints, subs)


SUBSCRIPTION_COVERAGE_GAPS_SQL = """
SELECT s.id, s.workspace_id, s.event_type, s.platform FROM event_subscriptions s
WHERE s.enabled AND s.workspace_id IN (SELECT workspace_id FROM workspaces WHERE active)
  AND NOT EXISTS (SELECT 1 FROM platform_integrations i
                  WHERE i.enabled AND i.workspace_id = s.workspace_id AND i.platform = s.platform)
"""


def stalled_workflows(spark: SparkSession, folder: str) -> DataFrame:
    """Runs still open more than a day before 2024-03-15."""
    (history,) = _read(spark, folder, "workflow_history")
    return ops.stalled_workflows(history, AS_OF, 24)


STALLED_WORKFLOWS_SQL = """
SELECT workflow_id, workspace_id, workflow_type, status, started_at,
       (epoch_us(TIMESTAMPTZ '2024-03-15 00:00:00+00') - epoch_us(started_at)) / 3600000000.0 AS hours_open
FROM workflow_history
WHERE status IN ('started', 'in_progress') AND started_at < TIMESTAMPTZ '2024-03-14 00:00:00+00'
"""


def workflow_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Run counts and durations per workflow type and status."""
    (history,) = _read(spark, folder, "workflow_history")
    return ops.workflow_duration_stats(history)


WORKFLOW_DURATION_STATS_SQL = """
SELECT workflow_type, status, count(*) AS runs,
       avg((epoch_us(completed_at) - epoch_us(started_at)) / 60000000.0) AS avg_minutes,
       max((epoch_us(completed_at) - epoch_us(started_at)) / 60000000.0) AS max_minutes
FROM workflow_history WHERE completed_at IS NOT NULL GROUP BY ALL
"""


def workflow_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Run-duration percentiles per workflow type."""
    (history,) = _read(spark, folder, "workflow_history")
    return ops.workflow_duration_quantiles(history)


def orphan_workflow_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded runs whose trigger event is not stored."""
    log, history = _read(spark, folder, "audit_log", "workflow_history")
    return ops.orphan_workflow_triggers(log, history)


ORPHAN_WORKFLOW_TRIGGERS_SQL = """
SELECT workflow_id, trigger_event_id, started_at FROM workflow_history h
WHERE NOT EXISTS (SELECT 1 FROM audit_log a WHERE lower(a.event_id) = lower(h.trigger_event_id))
"""
