"""What configuration changes mean for automation: plans compared, and plans under the configuration of an event's time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailbeam.functions import json as J
from trailbeam.operators import matching as M
from trailbeam.operators.config_history import VALIDITY, in_force

ACTION = ["trigger_event_id", "rule_id", "action_index"]
EFFECT = ["workspace_id", "action_type", "action_platform"]
EVENT = ["event_id", "event_type", "platform", "timestamp", "correlation_id", "event_data"]


def plan_all(log: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Every action that the rules of one configuration decide on for the log's events."""
    rules = tables["automation_rules"]
    paths = M.criteria_paths((rules.where("enabled"), "conditions"))
    pairs = M.match_pairs(M.event_keys(log.select(*EVENT), paths), tables["workspaces"])
    return M.plan_actions(M.match_rules(pairs, rules), M.rule_actions(rules, tables["platform_integrations"]))


def compare_plans(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per workspace, action type and platform: actions in each plan, and those in one of them only."""
    sides = before.select(*ACTION, *EFFECT, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select(*ACTION, *EFFECT, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    actions = sides.groupBy(*EFFECT, *ACTION).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return actions.groupBy(*EFFECT).agg(
        F.sum("old").alias("actions_before"),
        F.sum("new").alias("actions_after"),
        F.count_if(F.col("new") > F.col("old")).alias("added"),
        F.count_if(F.col("old") > F.col("new")).alias("removed"),
    )


def plan_in_time(events: DataFrame, versions: dict[str, DataFrame]) -> DataFrame:
    """Actions per event, workspace, type and platform under the configuration in force at each event's ``timestamp``.

    ``versions`` are tables with ``valid_from`` and ``valid_to``. Each join is on the same keys as in a plan for a single
    configuration; of the versions that meet an event there, only the one of its time stays.
    """
    rules = versions["automation_rules"]
    paths = M.criteria_paths((rules.where("enabled"), "conditions"))
    keyed = M.event_keys(events.select(*EVENT), paths).where("kind IS NOT NULL")

    def of_its_time(joined: DataFrame) -> DataFrame:
        return joined.where(in_force("timestamp")).drop(*VALIDITY)

    pairs = of_its_time(keyed.join(M.workspace_keys(versions["workspaces"], *VALIDITY), ["kind", "k1", "k2"]))
    asked = of_its_time(pairs.join(M.enabled_rules(rules, "actions", *VALIDITY), ["workspace_id", "event_type"]))
    fired = asked.where(J.criteria_pass_fields(F.col("criteria"), F.col("fields"))).drop("criteria", "fields")
    integrations = versions["platform_integrations"].where("enabled")
    enabled = integrations.select("workspace_id", F.col("platform").alias("action_platform"), *VALIDITY)
    planned = of_its_time(M.with_listed_actions(fired).join(enabled, ["workspace_id", "action_platform"]))
    return planned.groupBy("event_id", *EFFECT).agg(F.count(F.lit(1)).alias("action_count"))
