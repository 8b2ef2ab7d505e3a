"""Queries over workspace configuration: selections, summaries and consistency reports.

Configuration tables are small next to the log, but the same rules apply: children are aggregated before they
are joined to their workspace, and every join is an equi-join that adaptive execution may broadcast when the
measured side is under the threshold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailbeam.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, seconds_between, utc_literal
from trailbeam.operators.audit import lookup_events
from trailbeam.operators.ordering import number_in_buckets

# Rules per ranking bucket within one priority of one workspace.
RANK_BLOCK = 4096


def find_workspaces(
    ws: DataFrame,
    workspace_id: str | None = None,
    user_id: str | None = None,
    active: bool | None = None,
    jurisdiction: str | None = None,
) -> DataFrame:
    """Workspaces selected by key, owner, active flag and jurisdiction, all compared exactly."""
    out = ws
    for column, value in (
        ("workspace_id", workspace_id),
        ("user_id", user_id),
        ("active", active),
        ("jurisdiction", jurisdiction),
    ):
        if value is not None:
            out = out.filter(F.col(column) == F.lit(value))
    return out


def workspaces_by_framework(ws: DataFrame, frameworks: Sequence[str]) -> DataFrame:
    """Workspaces following any of ``frameworks`` (exact match), with ``has_all`` when they follow every one."""
    wanted = F.array(*[F.lit(f) for f in frameworks])
    any_match = F.exists(wanted, lambda f: F.coalesce(F.array_contains("frameworks", f), F.lit(False)))
    all_match = F.forall(wanted, lambda f: F.coalesce(F.array_contains("frameworks", f), F.lit(False)))
    return ws.where(any_match).select("workspace_id", "frameworks", all_match.alias("has_all"))


def find_integrations(
    integrations: DataFrame,
    workspace_id: str | None = None,
    platform: str | None = None,
    enabled: bool | None = None,
) -> DataFrame:
    out = integrations
    for column, value in (("workspace_id", workspace_id), ("platform", platform), ("enabled", enabled)):
        if value is not None:
            out = out.filter(F.col(column) == F.lit(value))
    return out


def find_subscriptions(
    subs: DataFrame,
    workspace_id: str | None = None,
    event_type: str | None = None,
    enabled: bool | None = None,
) -> DataFrame:
    out = subs
    for column, value in (("workspace_id", workspace_id), ("event_type", event_type), ("enabled", enabled)):
        if value is not None:
            out = out.filter(F.col(column) == F.lit(value))
    return out


def find_workflows(
    history: DataFrame,
    workflow_id: str | None = None,
    workspace_id: str | None = None,
    status: str | None = None,
    trigger_event_id: str | None = None,
) -> DataFrame:
    out = history
    for column, value in (
        ("workflow_id", workflow_id),
        ("workspace_id", workspace_id),
        ("status", status),
        ("trigger_event_id", trigger_event_id),
    ):
        if value is not None:
            out = out.filter(F.col(column) == F.lit(value))
    return out


def active_workspaces_summary(ws: DataFrame, integrations: DataFrame, subs: DataFrame) -> DataFrame:
    """One row per active workspace with its module count and enabled integrations and subscribed event types.

    Children are counted per workspace before the join (workspace_id is unique), so neither child multiplies the
    other. ``active_subscriptions`` counts distinct event types, whatever their platform.
    """
    ints = (
        integrations.where(F.col("enabled"))
        .groupBy("workspace_id")
        .agg(F.countDistinct("platform").alias("active_integrations"))
    )
    sub_types = (
        subs.where(F.col("enabled"))
        .groupBy("workspace_id")
        .agg(F.countDistinct("event_type").alias("active_subscriptions"))
    )
    return (
        ws.where(F.col("active"))
        .join(ints, "workspace_id", "left")
        .join(sub_types, "workspace_id", "left")
        .select(
            "workspace_id",
            "name",
            "user_id",
            "frameworks",
            "jurisdiction",
            F.size("modules").cast("int").alias("module_count"),
            "github_repo",
            F.coalesce("active_integrations", F.lit(0)).cast("long").alias("active_integrations"),
            F.coalesce("active_subscriptions", F.lit(0)).cast("long").alias("active_subscriptions"),
        )
    )


def rules_by_priority(
    rules: DataFrame,
    workspace_id: str | None = None,
    event_type: str | None = None,
    enabled: bool | None = True,
) -> DataFrame:
    """Selected rules ranked within their workspace by priority (highest first, NULL last), then id."""
    out = rules
    for column, value in (("workspace_id", workspace_id), ("event_type", event_type), ("enabled", enabled)):
        if value is not None:
            out = out.filter(F.col(column) == F.lit(value))
    # Buckets follow the ranking order (non-null priorities first, higher first, then blocks of ids), so a
    # workspace with very many rules is ranked across many tasks.
    bucket = F.struct(
        F.col("priority").isNull().alias("no_priority"),
        (-F.col("priority")).alias("neg_priority"),
        F.floor(F.col("id") / RANK_BLOCK).alias("block"),
    )
    order = [F.desc_nulls_last("priority"), F.asc("id")]
    rows = out.select("id", "workspace_id", "rule_name", "priority")
    ranked = number_in_buckets(rows, "workspace_id", bucket, order, "rank")
    return ranked.select("id", "workspace_id", "rule_name", "priority", F.col("rank").cast("int"))


def latest_workflows(history: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently started runs (ties by workflow_id ascending)."""
    return (
        history.select("workflow_id", "workspace_id", "workflow_type", "status", "started_at")
        .orderBy(F.desc("started_at"), F.asc("workflow_id"))
        .limit(n)
    )


def owner_rollup(ws: DataFrame) -> DataFrame:
    """Per owner: workspaces, active ones, and the sorted distinct frameworks and jurisdictions they cover.

    Frameworks are exploded and de-duplicated per owner before they are collected, so a collected list is bounded
    by the framework vocabulary, not by the owner's number of workspaces.
    """
    counts = ws.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("workspace_count"), F.count_if(F.col("active")).alias("active_count")
    )
    fws = (
        ws.select("user_id", F.explode("frameworks").alias("fw"))
        .where(F.col("fw").isNotNull())
        .distinct()
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list("fw")).alias("frameworks"))
    )
    jurs = (
        ws.select("user_id", "jurisdiction")
        .distinct()
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list("jurisdiction")).alias("jurisdictions"))
    )
    empty = F.array().cast("array<string>")
    return (
        counts.join(fws, "user_id", "left")
        .join(jurs, "user_id", "left")
        .select(
            "user_id",
            "workspace_count",
            "active_count",
            F.coalesce("frameworks", empty).alias("frameworks"),
            F.coalesce("jurisdictions", empty).alias("jurisdictions"),
        )
    )


def integration_sync_staleness(
    integrations: DataFrame, as_of: str | dt.datetime, stale_days: int = 7
) -> DataFrame:
    """Enabled integrations never synced, or last synced before ``as_of - stale_days``."""
    now = utc_literal(as_of)
    cutoff = now - F.make_dt_interval(F.lit(stale_days))
    return integrations.where(
        F.col("enabled") & (F.col("last_sync").isNull() | (F.col("last_sync") < cutoff))
    ).select(
        "id",
        "workspace_id",
        "platform",
        "last_sync",
        ((F.unix_micros(now) - F.unix_micros("last_sync")) / float(MICROS_PER_DAY)).alias("days_since_sync"),
    )


def subscription_coverage_gaps(ws: DataFrame, integrations: DataFrame, subs: DataFrame) -> DataFrame:
    """Enabled subscriptions of active workspaces with no enabled integration on the subscription's platform."""
    active = ws.where(F.col("active")).select("workspace_id")
    enabled_ints = integrations.where(F.col("enabled")).select("workspace_id", "platform")
    return (
        subs.where(F.col("enabled"))
        .join(active, "workspace_id", "left_semi")
        .join(enabled_ints, ["workspace_id", "platform"], "left_anti")
        .select("id", "workspace_id", "event_type", "platform")
    )


def stalled_workflows(history: DataFrame, as_of: str | dt.datetime, open_hours: int = 24) -> DataFrame:
    """Runs still ``started`` or ``in_progress`` more than ``open_hours`` after they started."""
    now = utc_literal(as_of)
    cutoff = now - F.make_dt_interval(F.lit(0), F.lit(open_hours))
    return history.where(
        F.col("status").isin("started", "in_progress") & (F.col("started_at") < cutoff)
    ).select(
        "workflow_id",
        "workspace_id",
        "workflow_type",
        "status",
        "started_at",
        ((F.unix_micros(now) - F.unix_micros("started_at")) / float(MICROS_PER_HOUR)).alias("hours_open"),
    )


def _durations(history: DataFrame) -> DataFrame:
    return history.where(F.col("completed_at").isNotNull()).withColumn(
        "minutes", seconds_between("completed_at", "started_at") / 60.0
    )


def workflow_duration_stats(history: DataFrame) -> DataFrame:
    """Per workflow type and status, over completed runs: runs, mean and longest duration in minutes."""
    return _durations(history).groupBy("workflow_type", "status").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("minutes").alias("avg_minutes"), F.max("minutes").alias("max_minutes")
    )


def workflow_duration_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per workflow type: completed runs and approximate median, 90th and 99th percentile duration in minutes."""
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        _durations(history)
        .groupBy("workflow_type")
        .agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
        .select("workflow_type", "runs", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def orphan_workflow_triggers(log: DataFrame, history: DataFrame) -> DataFrame:
    """Recorded runs whose trigger event is not in the log, comparing ids without case."""
    # The log is reduced to the named triggers first, so only their ids are joined.
    ids = lookup_events(log.select("event_id"), history, "trigger_event_id").select(F.lower("event_id").alias("__key"))
    return history.join(ids, F.lower(history["trigger_event_id"]) == ids["__key"], "left_anti").select(
        "workflow_id", "trigger_event_id", "started_at"
    )
