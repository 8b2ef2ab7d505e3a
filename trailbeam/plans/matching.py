"""Matching and automation jobs over a folder of tables, with their parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailbeam.operators import matching as ops
from trailbeam.session import ensure_settings
from trailbeam.sources.tables import read_tables

AS_OF = "2024-03-15T00:00:00Z"

_EVENT_COLUMNS = ("event_id", "event_type", "platform", "timestamp", "correlation_id", "event_data")


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    ensure_settings(spark)
    return read_tables(spark, folder, *names)


def match_context(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Tables and matched pairs shared by the automation jobs. ``pairs`` carries the event columns and the payload
    fields that enabled subscriptions and rules ask about."""
    log, ws, subs, rules, ints = _read(
        spark, folder, "audit_log", "workspaces", "event_subscriptions", "automation_rules", "platform_integrations"
    )
    paths = ops.criteria_paths(
        (subs.where(F.col("enabled")), "filters"), (rules.where(F.col("enabled")), "conditions")
    )
    events = ops.event_keys(log.select(*_EVENT_COLUMNS), paths)
    return {"log": log, "ws": ws, "subs": subs, "rules": rules, "ints": ints, "pairs": ops.match_pairs(events, ws)}


def match_workspaces(spark: SparkSession, folder: str) -> DataFrame:
    """Every (event, active workspace) pair the event concerns."""
    log, ws = _read(spark, folder, "audit_log", "workspaces")
    return ops.match_workspaces(log, ws)


_MATCH_CTE = """
WITH ev AS (
  SELECT event_id, event_type, platform, "timestamp",
         json_extract_string(try_cast(event_data AS JSON), '$.workspace_id') AS addr,
         json_extract_string(try_cast(event_data AS JSON), '$.jurisdiction.framework') AS fw,
         json_extract_string(try_cast(event_data AS JSON), '$.jurisdiction.region') AS region,
         json_extract_string(try_cast(event_data AS JSON), '$.risk_context.change_severity') AS severity
  FROM audit_log
), aw AS (SELECT * FROM workspaces WHERE active),
pairs AS (
  SELECT ev.*, aw.workspace_id, 'addressed' AS match_kind FROM ev JOIN aw ON ev.addr = aw.workspace_id
  UNION ALL
  SELECT ev.*, aw.workspace_id, 'jurisdiction' AS match_kind FROM ev JOIN aw
    ON ev.addr IS NULL AND list_contains(aw.frameworks, ev.fw) AND aw.jurisdiction = ev.region
)
"""

MATCH_WORKSPACES_SQL = _MATCH_CTE + "SELECT event_id, workspace_id, match_kind FROM pairs"


def match_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs delivered to an enabled subscription whose filters pass."""
    ctx = match_context(spark, folder)
    return ops.match_subscriptions(ctx["pairs"], ctx["subs"]).select("event_id", "workspace_id", "subscription_id")


def match_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Fired rules per matched pair, ranked by priority."""
    ctx = match_context(spark, folder)
    return ops.match_rules(ctx["pairs"], ctx["rules"]).select("event_id", "workspace_id", "rule_id", "rank")


def _planned(spark: SparkSession, folder: str) -> DataFrame:
    ctx = match_context(spark, folder)
    firings = ops.match_rules(ctx["pairs"], ctx["rules"])
    return ops.plan_actions(firings, ops.rule_actions(ctx["rules"], ctx["ints"]))


PLAN_COLUMNS = ("trigger_event_id", "workspace_id", "rule_id", "action_index", "action_type", "action_platform")


def plan_actions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per action to perform for a fired rule on an enabled platform."""
    return _planned(spark, folder).select(*PLAN_COLUMNS)


def explain_missing_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Whether automation planned an action for each event and workspace that belong together, or what stopped it."""
    return ops.explain_actions(*_read(spark, folder, "audit_log", "workspaces", "automation_rules", "platform_integrations"))


def stamp_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministic version 7 ids for the events that planned actions become."""
    return ops.stamp_event_ids(_planned(spark, folder)).select(
        "trigger_event_id", "rule_id", "action_index", F.col("action_event_id").alias("event_id")
    )


def publish_action_events(spark: SparkSession, folder: str) -> DataFrame:
    """Planned actions encoded as events keyed by correlation id, written to an event-topic folder.

    Returns the published rows. The folder is a new one under the shared folder; a retry writes the same ids.
    """
    from trailbeam.session import job_dir
    from trailbeam.sources.topic import publish_events

    events = ops.action_events(ops.stamp_event_ids(_planned(spark, folder)))
    target = job_dir(spark, "action-topic")
    publish_events(events, target)
    return spark.read.parquet(target).select(
        "trigger_event_id", "rule_id", "action_index", "event_id", "event_type", "platform", "workspace_id",
        "correlation_id", "timestamp", "msg_key", "value",
    )


def workspace_event_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Each workspace's matched events of the week before 2024-03-15 (and later)."""
    log, ws = _read(spark, folder, "audit_log", "workspaces")
    return ops.workspace_event_feed(log, ws, AS_OF, 7)


WORKSPACE_EVENT_FEED_SQL = _MATCH_CTE + """
SELECT workspace_id, event_id, event_type, "timestamp", severity FROM pairs
WHERE "timestamp" >= TIMESTAMPTZ '2024-03-08 00:00:00+00'
"""


def workspace_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Matched violations and gaps per active workspace."""
    log, ws = _read(spark, folder, "audit_log", "workspaces")
    return ops.workspace_risk_summary(log, ws)


WORKSPACE_RISK_SUMMARY_SQL = _MATCH_CTE + """
, f AS (SELECT * FROM pairs WHERE event_type IN ('ViolationFound', 'GapIdentified'))
SELECT aw.workspace_id,
       count(f.event_id) FILTER (WHERE f.event_type = 'ViolationFound') AS violations,
       count(f.event_id) FILTER (WHERE f.event_type = 'GapIdentified') AS gaps,
       count(f.event_id) FILTER (WHERE f.severity = 'critical') AS critical,
       count(f.event_id) FILTER (WHERE f.severity = 'high') AS high,
       max(f."timestamp") AS last_finding_ts
FROM aw LEFT JOIN f ON f.workspace_id = aw.workspace_id GROUP BY aw.workspace_id
"""


def framework_region_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Regulatory updates per framework and region, with severe ones and exposed workspaces."""
    log, ws = _read(spark, folder, "audit_log", "workspaces")
    return ops.framework_region_exposure(log, ws)


FRAMEWORK_REGION_EXPOSURE_SQL = _MATCH_CTE + """
, u AS (SELECT fw, region, count(*) AS update_count,
               count(*) FILTER (WHERE severity IN ('high', 'critical')) AS severe_count
        FROM ev WHERE event_type = 'RegulatoryUpdate' AND fw IS NOT NULL AND region IS NOT NULL GROUP BY ALL)
SELECT u.fw AS framework, u.region, u.update_count, u.severe_count,
       (SELECT count(*) FROM aw WHERE list_contains(aw.frameworks, u.fw) AND aw.jurisdiction = u.region)
         AS exposed_workspaces
FROM u
"""


def rule_firing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each rule fires, and how often it ranks first."""
    ctx = match_context(spark, folder)
    return ops.rule_firing_counts(ops.match_rules(ctx["pairs"], ctx["rules"]))


def subscription_delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily deliveries per subscription."""
    ctx = match_context(spark, folder)
    return ops.subscription_delivery_counts(ops.match_subscriptions(ctx["pairs"], ctx["subs"]))


def workspace_action_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Planned actions per workspace and platform, and how many are not yet followed in their trail."""
    ctx = match_context(spark, folder)
    planned = ops.plan_actions(ops.match_rules(ctx["pairs"], ctx["rules"]), ops.rule_actions(ctx["rules"], ctx["ints"]))
    return ops.action_backlog(planned, ctx["log"])


def spec_regeneration_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting time of every affected workspace after each regulatory update."""
    log, ws = _read(spark, folder, "audit_log", "workspaces")
    return ops.spec_regeneration_delay(log, ws)


SPEC_REGENERATION_DELAY_SQL = _MATCH_CTE + """
, answers AS (SELECT addr, "timestamp" AS answered FROM ev WHERE event_type IN ('SpecGenerated', 'SpecUpdated')),
updates AS (SELECT event_id, workspace_id, "timestamp" AS update_time FROM pairs WHERE event_type = 'RegulatoryUpdate')
SELECT event_id, workspace_id, update_time, min(answered) AS answer_time,
       (epoch_us(min(answered)) - epoch_us(update_time)) / 1e6 AS delay_seconds
FROM updates LEFT JOIN answers ON addr = workspace_id AND answered >= update_time
GROUP BY event_id, workspace_id, update_time
"""
