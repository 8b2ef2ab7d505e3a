"""Graph jobs: causation chains over the log, and rule loops over automation rules.

Both are iterative joins. Each iteration's result is checkpointed into the shared folder, so lineage stays short
and a lost executor recomputes one iteration, not the whole loop.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailbeam.functions import json as J


def _cut(df: DataFrame) -> DataFrame:
    from trailbeam.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def causation_roots(log: DataFrame) -> DataFrame:
    """Each event's root cause and the number of parent steps to it.

    An event's parent is the stored event whose event_id equals its payload ``causation_id`` ignoring case (a
    missing, null, non-string or unknown id means no parent). Roots have depth 0. Events on a cycle of parents,
    or leading into one, get NULL root and depth.

    Pointer jumping: every unresolved event keeps a jump target and the distance to it; each round it either
    reaches a resolved event (and takes its root) or doubles its jump by taking its target's target. Chains of any
    length resolve in about log2(length) rounds. On a chain every distance from 1 to its length occurs, so a
    round that resolves nothing proves that all remaining events lie on or lead into cycles, and the loop stops.
    """
    nodes = log.select(
        "event_id",
        F.lower("event_id").alias("key"),
        J.member_string(J.parse("event_data"), "causation_id").alias("cause"),
    )
    keys = nodes.groupBy("key").agg(F.min("event_id").alias("parent_id")).withColumnRenamed("key", "__ck")
    with_parent = nodes.join(keys, F.lower(nodes["cause"]) == F.col("__ck"), "left").select("event_id", "parent_id")
    with_parent = _cut(with_parent)
    roots = with_parent.where(F.col("parent_id").isNull()).select(
        "event_id", F.col("event_id").alias("root_event_id"), F.lit(0).alias("depth")
    )
    active = with_parent.where(F.col("parent_id").isNotNull()).select(
        "event_id", F.col("parent_id").alias("target"), F.lit(1).alias("dist")
    )
    active = _cut(active)
    total = active.count()
    bound = math.ceil(math.log2(total + 1)) + 2
    # Resolved events are kept as one checkpointed part per round and never rewritten.
    parts = [_cut(roots)]
    for _ in range(bound):
        if total == 0:
            break
        resolved = reduce(DataFrame.unionByName, parts)
        hit = active.join(
            resolved.select(F.col("event_id").alias("target"), "root_event_id", F.col("depth").alias("d2")), "target"
        )
        newly = _cut(hit.select("event_id", "root_event_id", (F.col("dist") + F.col("d2")).alias("depth")))
        if newly.count() == 0:
            break
        parts.append(newly)
        still = active.join(newly.select("event_id"), "event_id", "left_anti")
        jumped = still.join(
            active.select(F.col("event_id").alias("target"), F.col("target").alias("t2"), F.col("dist").alias("d2")),
            "target",
        ).select("event_id", F.col("t2").alias("target"), (F.col("dist") + F.col("d2")).alias("dist"))
        active = _cut(jumped)
        total = active.count()
    unresolved = active.select(
        "event_id", F.lit(None).cast("string").alias("root_event_id"), F.lit(None).cast("int").alias("depth")
    )
    resolved = reduce(DataFrame.unionByName, parts)
    return resolved.select("event_id", "root_event_id", F.col("depth").cast("int")).unionByName(unresolved)


def rule_loop_detection(rules: DataFrame) -> DataFrame:
    """Enabled rules that can trigger themselves again through other rules' actions, with their cycle size.

    Within a workspace, rule A points to rule B when an action of A has B's event type. All rules of one event
    type share their incoming edges, so reachability is computed on the much smaller graph of event types (per
    workspace, bounded by the type vocabulary) by repeated squaring of the edge table. A rule lies on a cycle when
    one of its action types leads back to its own type; the rules on cycles whose types are mutually reachable
    form one strongly connected component, whose size is reported.
    """
    enabled = rules.where(F.col("enabled")).select(F.col("id").alias("rule_id"), "workspace_id", "event_type", "actions")
    action_types = enabled.select(
        "rule_id",
        "workspace_id",
        "event_type",
        F.explode(F.try_variant_get(J.parse("actions"), "$", "array<variant>")).alias("a"),
    ).select("rule_id", "workspace_id", "event_type", J.path_text("a", "type").alias("action_type"))
    has_rules = enabled.select("workspace_id", F.col("event_type").alias("action_type")).distinct()
    acts = action_types.join(has_rules, ["workspace_id", "action_type"], "left_semi")
    edges = acts.select("workspace_id", F.col("event_type").alias("src"), F.col("action_type").alias("dst")).distinct()
    reach = _cut(edges)
    size = reach.count()
    while True:
        step = reach.alias("a").join(
            reach.alias("b"),
            (F.col("a.workspace_id") == F.col("b.workspace_id")) & (F.col("a.dst") == F.col("b.src")),
        ).select(F.col("a.workspace_id").alias("workspace_id"), F.col("a.src").alias("src"), F.col("b.dst").alias("dst"))
        grown = _cut(reach.unionByName(step).distinct())
        new_size = grown.count()
        reach = grown
        if new_size == size:
            break
        size = new_size
    # A rule is on a cycle when one of its action types is its own type or reaches it.
    back = reach.select("workspace_id", F.col("src").alias("action_type"), F.col("dst").alias("event_type"))
    loops_via = acts.join(back, ["workspace_id", "action_type", "event_type"], "left_semi")
    self_loops = acts.where(F.col("action_type") == F.col("event_type"))
    on_cycle = loops_via.unionByName(self_loops).select("rule_id", "workspace_id", "event_type").distinct()
    # Component label of a type on a cycle: the smallest type mutually reachable with it (itself included).
    mutual = (
        reach.alias("x")
        .join(
            reach.alias("y"),
            (F.col("x.workspace_id") == F.col("y.workspace_id"))
            & (F.col("x.src") == F.col("y.dst"))
            & (F.col("x.dst") == F.col("y.src")),
        )
        .select(F.col("x.workspace_id").alias("workspace_id"), F.col("x.src").alias("event_type"), F.col("x.dst").alias("other"))
    )
    labels = mutual.groupBy("workspace_id", "event_type").agg(F.min("other").alias("other"))
    labelled = on_cycle.join(labels, ["workspace_id", "event_type"], "left").withColumn(
        "component", F.least(F.col("event_type"), F.coalesce("other", F.col("event_type")))
    )
    sizes = labelled.groupBy("workspace_id", "component").agg(F.count(F.lit(1)).alias("cycle_size"))
    return labelled.join(sizes, ["workspace_id", "component"]).select(
        "rule_id", "workspace_id", F.col("cycle_size").cast("int")
    )
