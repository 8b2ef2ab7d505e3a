"""Event-to-workspace automation: match events to workspaces, deliver them to subscriptions, fire rules, plan
actions, and encode actions as new events.

Matching rules:

- An event whose payload names a ``workspace_id`` matches only that workspace (``addressed``).
- Any other event matches every workspace whose frameworks contain its payload ``jurisdiction.framework`` and whose
  jurisdiction equals its ``jurisdiction.region`` (``jurisdiction``). A missing framework or region matches nothing.
- Only active workspaces match.

Both kinds are one equi-join on a tagged key: the workspace side lists ``(addressed, workspace_id)`` and one
``(jurisdiction, framework, region)`` row per distinct framework, the event side carries the one key that applies
to it. Each event is scanned and parsed once, there is no Cartesian product, and a hot workspace or a popular
(framework, region) is split across tasks by adaptive skew-join handling.

Subscription filters and rule conditions are JSON criteria (see :mod:`trailbeam.functions.json`). The payload
values the configuration asks about are extracted once per event into a small map, so the payload itself never
travels through the matching shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailbeam.functions import json as J
from trailbeam.functions.time import seconds_between, utc_date, utc_literal
from trailbeam.functions.uuid import uuid7
from trailbeam.operators.ordering import next_time

ADDRESSED = "addressed"
JURISDICTION = "jurisdiction"


def criteria_paths(*configs: tuple[DataFrame, str]) -> list[str]:
    """Distinct dotted payload paths named by criteria columns of configuration tables.

    The list is bounded by the configuration's vocabulary of paths, not by the number of events, so it is
    collected to the driver to build the per-event field map.
    """
    frames = [
        df.select(F.explode(F.map_keys(J.criteria_map(column))).alias("key")) for df, column in configs
    ]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return sorted(r["key"] for r in union.distinct().collect())


def event_keys(log: DataFrame, paths: list[str] | None = None) -> DataFrame:
    """Events with the payload fields matching needs, parsed once.

    Columns: event identity, ``addr`` (payload workspace_id), ``framework``, ``region``, ``severity``, the match
    key ``(kind, k1, k2)`` and, when ``paths`` is given, ``fields``: the payload text at each path.
    """
    v = "__payload"
    parsed = J.with_parsed(log, "event_data", v)
    cols = {
        "addr": J.path_text(v, J.WORKSPACE_PATH),
        "framework": J.path_text(v, J.FRAMEWORK_PATH),
        "region": J.path_text(v, J.REGION_PATH),
        "severity": J.path_text(v, J.SEVERITY_PATH),
    }
    if paths is not None:
        cols["fields"] = J.extract_fields(v, paths)
    out = parsed.withColumns(cols)
    addressed = F.col("addr").isNotNull()
    by_place = F.col("framework").isNotNull() & F.col("region").isNotNull()
    out = out.withColumns(
        {
            "kind": F.when(addressed, F.lit(ADDRESSED)).when(by_place, F.lit(JURISDICTION)),
            "k1": F.when(addressed, F.col("addr")).when(by_place, F.col("framework")),
            "k2": F.when(addressed, F.lit("")).when(by_place, F.col("region")),
        }
    )
    return out.drop(v, "event_data")


def workspace_keys(ws: DataFrame, *extra: str) -> DataFrame:
    """Match keys of active workspaces: one addressed key each, one jurisdiction key per distinct framework. ``extra``
    columns are kept."""
    active = ws.where(F.col("active"))
    addressed = active.select(
        "workspace_id", F.lit(ADDRESSED).alias("kind"), F.col("workspace_id").alias("k1"), F.lit("").alias("k2"), *extra
    )
    placed = active.select(
        "workspace_id",
        F.lit(JURISDICTION).alias("kind"),
        F.explode(F.array_distinct("frameworks")).alias("k1"),
        F.col("jurisdiction").alias("k2"),
        *extra,
    ).where(F.col("k1").isNotNull() & F.col("k2").isNotNull())
    return addressed.unionByName(placed)


def match_pairs(events: DataFrame, ws: DataFrame) -> DataFrame:
    """Join :func:`event_keys` output to active workspaces; keeps the event columns, adds ``match_kind``."""
    keyed = events.where(F.col("kind").isNotNull())
    return keyed.join(workspace_keys(ws), ["kind", "k1", "k2"], "inner").withColumnRenamed("kind", "match_kind").drop(
        "k1", "k2"
    )


def match_workspaces(log: DataFrame, ws: DataFrame) -> DataFrame:
    """One row per (event, active workspace) it concerns: ``event_id, workspace_id, match_kind``."""
    return match_pairs(event_keys(log.select("event_id", "event_data")), ws).select(
        "event_id", "workspace_id", "match_kind"
    )


def enabled_subscriptions(subs: DataFrame) -> DataFrame:
    return subs.where(F.col("enabled")).select(
        F.col("id").alias("subscription_id"), "workspace_id", "event_type", "platform",
        J.criteria_entries("filters").alias("criteria"),
    )


def enabled_rules(rules: DataFrame, *extra: str) -> DataFrame:
    return rules.where(F.col("enabled")).select(
        F.col("id").alias("rule_id"), "workspace_id", "event_type", "priority",
        J.criteria_entries("conditions").alias("criteria"), *extra,
    )


def match_subscriptions(pairs: DataFrame, subs: DataFrame) -> DataFrame:
    """Pairs wanted by an enabled subscription of the workspace (same event type and platform) whose filters pass.

    ``pairs`` must carry ``event_type``, ``platform`` and ``fields`` (see :func:`event_keys`).
    """
    joined = pairs.join(enabled_subscriptions(subs), ["workspace_id", "event_type", "platform"], "inner")
    return joined.where(J.criteria_pass_fields(F.col("criteria"), F.col("fields"))).drop("criteria")


def match_rules(pairs: DataFrame, rules: DataFrame) -> DataFrame:
    """Enabled rules of the pair's workspace for the event's type whose conditions pass, ranked per pair.

    ``rank`` numbers a pair's fired rules from 1 by priority (highest first, NULL last), then rule id. The ranking
    window is partitioned per (event, workspace), so it is bounded by the rules of one workspace and type.
    """
    joined = pairs.join(enabled_rules(rules), ["workspace_id", "event_type"], "inner")
    fired = joined.where(J.criteria_pass_fields(F.col("criteria"), F.col("fields"))).drop("criteria")
    w = Window.partitionBy("event_id", "workspace_id").orderBy(F.desc_nulls_last("priority"), F.asc("rule_id"))
    return fired.withColumn("rank", F.row_number().over(w).cast("int"))


def with_listed_actions(rules: DataFrame) -> DataFrame:
    """One row per element of the ``actions`` list, with ``action_index``, ``action_type`` and ``action_platform``."""
    elements = F.posexplode(F.try_variant_get(J.parse("actions"), "$", "array<variant>")).alias("action_index", "action")
    return (
        rules.select("*", elements)
        .withColumn("action_type", J.path_text("action", "type"))
        .withColumn("action_platform", J.path_text("action", "platform"))
        .withColumn("action_index", F.col("action_index").cast("int"))
        .drop("actions", "action")
    )


def rule_actions(rules: DataFrame, integrations: DataFrame) -> DataFrame:
    """One row per element of each enabled rule's action list whose platform has an enabled integration in the
    rule's workspace. Computed on the configuration side, before any event is joined."""
    enabled_only = rules.where(F.col("enabled")).withColumnRenamed("id", "rule_id")
    actions = with_listed_actions(enabled_only).select(
        "rule_id", "workspace_id", "action_index", "action_type", "action_platform"
    )
    enabled = integrations.where(F.col("enabled")).select("workspace_id", F.col("platform").alias("action_platform"))
    return actions.join(enabled, ["workspace_id", "action_platform"], "left_semi")


def plan_actions(firings: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per (fired rule, enabled action): what to do, for which workspace, triggered by which event."""
    return firings.join(actions.drop("workspace_id"), "rule_id", "inner").withColumnRenamed(
        "event_id", "trigger_event_id"
    )


def explain_actions(log: DataFrame, ws: DataFrame, rules: DataFrame, integrations: DataFrame) -> DataFrame:
    """For every event and workspace that belong together: ``outcome``, ``planned`` or the first thing that stopped automation.

    Inactive workspaces count too, and so do frameworks and regions that differ in case or outer white space only
    (``inactive``, ``spelling``). A workspace's rules for one event type travel as one array, so no pair is repeated per rule.
    """
    paths = criteria_paths((rules.where(F.col("enabled")), "conditions"))
    events = event_keys(log.select("event_id", "event_type", "event_data"), paths).where(F.col("kind").isNotNull())
    by_place = F.col("kind") == JURISDICTION
    loose = events.withColumns({key: F.when(by_place, _tidy(F.col(key))).otherwise(F.col(key)) for key in ("k1", "k2")})
    everyone = ws.select(
        "workspace_id",
        F.lit(True).alias("active"),
        F.transform("frameworks", _tidy).alias("frameworks"),
        _tidy(F.col("jurisdiction")).alias("jurisdiction"),
        F.struct("active", "frameworks", "jurisdiction").alias("given"),
    )
    same = F.array_contains("given.frameworks", F.col("framework")) & (F.col("given.jurisdiction") == F.col("region"))
    pairs = loose.join(workspace_keys(everyone, "given"), ["kind", "k1", "k2"]).select(
        "event_id", "event_type", "workspace_id", "fields", F.col("given.active").alias("active"),
        (~by_place | F.coalesce(same, F.lit(False))).alias("exact"),
    )
    fired = F.filter("rules", lambda rule: rule["enabled"] & J.criteria_pass_fields(rule["criteria"], F.col("fields")))
    outcome = (
        F.when(~F.col("active"), "inactive")
        .when(~F.col("exact"), "spelling")
        .when(F.col("rules").isNull(), "no_rule")
        .when(~F.exists("rules", lambda rule: rule["enabled"]), "rule_disabled")
        .when(F.size("fired") == 0, "conditions")
        .when(~F.exists("fired", lambda rule: rule["listed"]), "no_action")
        .when(~F.exists("fired", lambda rule: rule["possible"]), "no_integration")
        .otherwise("planned")
    )
    explained = pairs.join(_rules_by_type(rules, integrations), ["workspace_id", "event_type"], "left").withColumn("fired", fired)
    return explained.select("event_id", "workspace_id", outcome.alias("outcome"))


def _tidy(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def _rules_by_type(rules: DataFrame, integrations: DataFrame) -> DataFrame:
    """Each workspace's rules for an event type: whether they are enabled, list actions, and have one that is possible."""
    listed = with_listed_actions(rules).select("id").distinct().withColumn("listed", F.lit(True))
    possible = rule_actions(rules, integrations).select(F.col("rule_id").alias("id")).distinct().withColumn("possible", F.lit(True))
    known = rules.join(listed, "id", "left").join(possible, "id", "left").fillna(False, ["listed", "possible"])
    rule = F.struct("enabled", "listed", "possible", J.criteria_entries("conditions").alias("criteria"))
    return known.select("workspace_id", "event_type", rule.alias("rule")).groupBy("workspace_id", "event_type").agg(
        F.collect_list("rule").alias("rules")
    )


def stamp_event_ids(actions: DataFrame) -> DataFrame:
    """Give each planned action a version 7 event id from its trigger's time and (trigger, rule, position)."""
    return actions.withColumn(
        "action_event_id",
        uuid7(F.col("timestamp"), F.lower("trigger_event_id"), F.col("rule_id"), F.col("action_index")),
    )


def action_events(actions: DataFrame) -> DataFrame:
    """Encode stamped actions as events ready to publish, keyed by the trigger's correlation id.

    The payload names its cause (``causation_id``) and the rule that produced it (``rule_id``), which is how the
    monitor recognises its own events and never matches them again.
    """
    iso = F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    value = F.to_json(
        F.struct(
            F.col("action_event_id").alias("event_id"),
            F.lit(1).alias("event_version"),
            F.col("action_type").alias("event_type"),
            F.col("action_platform").alias("platform"),
            iso.alias("timestamp"),
            F.col("correlation_id").alias("correlation_id"),
            F.col("workspace_id").alias("workspace_id"),
            F.col("trigger_event_id").alias("causation_id"),
            F.col("rule_id").alias("rule_id"),
        )
    )
    return actions.select(
        "trigger_event_id",
        "rule_id",
        "action_index",
        F.col("action_event_id").alias("event_id"),
        F.col("action_type").alias("event_type"),
        F.col("action_platform").alias("platform"),
        "workspace_id",
        "correlation_id",
        "timestamp",
        F.col("correlation_id").alias("msg_key"),
        value.alias("value"),
    )


def without_action_events(log: DataFrame) -> DataFrame:
    """Drop events that actions produced (payload carries both ``rule_id`` and ``causation_id``)."""
    v = J.parse("event_data")
    produced = J.member_present(v, "rule_id") & J.member_present(v, "causation_id")
    return log.where(~F.coalesce(produced, F.lit(False)))


def workspace_event_feed(log: DataFrame, ws: DataFrame, as_of: str | dt.datetime, days: int = 7) -> DataFrame:
    """Each workspace's matched events from ``as_of - days`` on (no upper bound)."""
    since = utc_literal(as_of) - F.make_dt_interval(F.lit(days))
    recent = log.where(F.col("timestamp") >= since).select("event_id", "event_type", "timestamp", "event_data")
    return match_pairs(event_keys(recent), ws).select("workspace_id", "event_id", "event_type", "timestamp", "severity")


FINDING_TYPES = ("ViolationFound", "GapIdentified")


def workspace_risk_summary(log: DataFrame, ws: DataFrame) -> DataFrame:
    """Per active workspace: matched violations and gaps, how many are critical or high, and the latest one."""
    findings = log.where(F.col("event_type").isin(*FINDING_TYPES)).select(
        "event_id", "event_type", "timestamp", "event_data"
    )
    pairs = match_pairs(event_keys(findings), ws)
    per_ws = pairs.groupBy("workspace_id").agg(
        F.count_if(F.col("event_type") == "ViolationFound").alias("violations"),
        F.count_if(F.col("event_type") == "GapIdentified").alias("gaps"),
        F.count_if(F.col("severity") == "critical").alias("critical"),
        F.count_if(F.col("severity") == "high").alias("high"),
        F.max("timestamp").alias("last_finding_ts"),
    )
    zero = F.lit(0).cast("long")
    return (
        ws.where(F.col("active"))
        .select("workspace_id")
        .join(per_ws, "workspace_id", "left")
        .select(
            "workspace_id",
            *[F.coalesce(c, zero).alias(c) for c in ("violations", "gaps", "critical", "high")],
            "last_finding_ts",
        )
    )


def framework_region_exposure(log: DataFrame, ws: DataFrame) -> DataFrame:
    """Per (framework, region) named by regulatory updates: updates, severe ones, and exposed active workspaces."""
    updates = event_keys(log.where(F.col("event_type") == "RegulatoryUpdate").select("event_id", "event_data")).where(
        F.col("framework").isNotNull() & F.col("region").isNotNull()
    )
    per_place = updates.groupBy("framework", "region").agg(
        F.count(F.lit(1)).alias("update_count"),
        F.count_if(F.col("severity").isin("high", "critical")).alias("severe_count"),
    )
    exposed = (
        ws.where(F.col("active"))
        .select(
            "workspace_id",
            F.explode(F.array_distinct("frameworks")).alias("framework"),
            F.col("jurisdiction").alias("region"),
        )
        .groupBy("framework", "region")
        .agg(F.count(F.lit(1)).alias("exposed_workspaces"))
    )
    return per_place.join(exposed, ["framework", "region"], "left").select(
        "framework", "region", "update_count", "severe_count",
        F.coalesce("exposed_workspaces", F.lit(0).cast("long")).alias("exposed_workspaces"),
    )


def rule_firing_counts(firings: DataFrame) -> DataFrame:
    """How often each rule fires and how often it ranks first."""
    return firings.groupBy("rule_id", "workspace_id").agg(
        F.count(F.lit(1)).alias("firings"), F.count_if(F.col("rank") == 1).alias("top_ranked")
    )


def subscription_delivery_counts(deliveries: DataFrame) -> DataFrame:
    """Deliveries per subscription and UTC event day."""
    return (
        deliveries.select("subscription_id", utc_date("timestamp").alias("event_date"))
        .groupBy("subscription_id", "event_date")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )


def critical_alerts(pairs: DataFrame) -> DataFrame:
    """Matched pairs whose payload severity is exactly ``critical``."""
    return pairs.where(F.col("severity") == "critical").select("event_id", "workspace_id", "event_type", "timestamp")


def action_backlog(actions: DataFrame, log: DataFrame) -> DataFrame:
    """Per workspace and action platform: planned actions, and those not yet followed in their trail.

    An action counts as followed when the trigger's trail (correlation id) holds an event of the action's type on
    the action's platform stored after the trigger. Actions of triggers without a trail are never followed. The
    check is an anti join on (trail, type, platform) with a time condition, so no trail is paired with itself
    whole.
    """
    later = log.where(F.col("correlation_id").isNotNull()).select(
        F.col("correlation_id").alias("__trail"),
        F.col("event_type").alias("__type"),
        F.col("platform").alias("__platform"),
        F.col("timestamp").alias("__ts"),
    )
    cond = (
        (F.col("correlation_id") == F.col("__trail"))
        & (F.col("action_type") == F.col("__type"))
        & (F.col("action_platform") == F.col("__platform"))
        & (F.col("__ts") > F.col("timestamp"))
    )
    pending = actions.join(later, cond, "left_anti").groupBy("workspace_id", "action_platform").agg(
        F.count(F.lit(1)).alias("pending")
    )
    planned = actions.groupBy("workspace_id", "action_platform").agg(F.count(F.lit(1)).alias("planned"))
    return planned.join(pending, ["workspace_id", "action_platform"], "left").select(
        "workspace_id", "action_platform", "planned", F.coalesce("pending", F.lit(0).cast("long")).alias("pending")
    )


def spec_regeneration_delay(log: DataFrame, ws: DataFrame) -> DataFrame:
    """How long each active workspace waits for a new or updated spec after a regulatory update that concerns it.

    The answer is the workspace's earliest spec event at or after the update, by event time; one may answer several
    updates. Updates without an answer stay, with NULLs.
    """
    wanted = F.col("event_type").isin("RegulatoryUpdate", "SpecGenerated", "SpecUpdated")
    events = event_keys(log.where(wanted).select("event_id", "event_type", "timestamp", "event_data"))
    is_update = F.col("event_type") == "RegulatoryUpdate"
    updates = match_pairs(events.where(is_update), ws).select("workspace_id", "event_id", "timestamp")
    answers = events.where(~is_update & F.col("addr").isNotNull()).select(
        F.col("addr").alias("workspace_id"), F.lit(None).cast("string").alias("event_id"), "timestamp"
    )
    waits = next_time(updates.unionByName(answers), "workspace_id", "timestamp", F.col("event_id").isNull(), "answer_time")
    return waits.where("event_id IS NOT NULL").select(
        "event_id",
        "workspace_id",
        F.col("timestamp").alias("update_time"),
        "answer_time",
        seconds_between("answer_time", "timestamp").alias("delay_seconds"),
    )
