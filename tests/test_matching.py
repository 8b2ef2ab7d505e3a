"""Matching, subscriptions, rules and actions agree with plain-Python versions of the rules."""

from __future__ import annotations

import re

import pytest

from tests import brute
from trailbeam.operators.matching import explain_actions
from trailbeam.plans import matching


@pytest.fixture(scope="module")
def tables(sf001):
    return {t: brute.load(sf001, t) for t in (
        "audit_log", "workspaces", "event_subscriptions", "automation_rules", "platform_integrations")}


@pytest.fixture(scope="module")
def pairs(tables):
    return brute.match_pairs(tables["audit_log"], tables["workspaces"])


def test_match_workspaces(spark, sf001, pairs):
    got = {tuple(r) for r in matching.match_workspaces(spark, sf001).collect()}
    want = {(e["event_id"], ws, kind) for e, ws, kind, _ in pairs}
    assert got == want and len(got) > 0


def test_match_subscriptions(spark, sf001, tables, pairs):
    got = {tuple(r) for r in matching.match_subscriptions(spark, sf001).collect()}
    assert got == brute.match_subscriptions(pairs, tables["event_subscriptions"])


def test_match_rules_and_actions(spark, sf001, tables, pairs):
    firings = brute.match_rules(pairs, tables["automation_rules"])
    got = sorted(tuple(r) for r in matching.match_rules(spark, sf001).collect())
    assert got == sorted(firings)
    planned = {tuple(r) for r in matching.plan_actions(spark, sf001).collect()}
    assert planned == brute.plan_actions(firings, tables["automation_rules"], tables["platform_integrations"])


def test_stamped_ids_are_uuid7_and_stable(spark, sf001):
    first = {(r[0], r[1], r[2]): r[3] for r in matching.stamp_event_ids(spark, sf001).collect()}
    again = {(r[0], r[1], r[2]): r[3] for r in matching.stamp_event_ids(spark, sf001).collect()}
    assert first == again and first
    assert len(set(first.values())) == len(first)
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-7[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(v) for v in first.values())


def test_stamped_ids_differ_from_stored_ids(spark, sf001, tables):
    stored = {e["event_id"].lower() for e in tables["audit_log"]}
    stamped = {r["event_id"] for r in matching.stamp_event_ids(spark, sf001).collect()}
    assert stamped and not (stamped & stored)


def test_action_backlog(spark, sf001, tables, pairs):
    from collections import Counter

    firings = brute.match_rules(pairs, tables["automation_rules"])
    planned = brute.plan_actions(firings, tables["automation_rules"], tables["platform_integrations"])
    events = {e["event_id"]: e for e in tables["audit_log"]}
    by_trail = {}
    for e in tables["audit_log"]:
        if e["correlation_id"] is not None:
            by_trail.setdefault(e["correlation_id"], []).append(e)
    want_planned, want_pending = Counter(), Counter()
    for trigger, ws, _, _, action_type, action_platform in planned:
        t = events[trigger]
        want_planned[(ws, action_platform)] += 1
        followed = any(
            x["event_type"] == action_type and x["platform"] == action_platform and x["timestamp"] > t["timestamp"]
            for x in by_trail.get(t["correlation_id"], [])
        )
        if not followed:
            want_pending[(ws, action_platform)] += 1
    got = {(r[0], r[1]): (r["planned"], r["pending"]) for r in matching.workspace_action_backlog(spark, sf001).collect()}
    assert got == {k: (v, want_pending[k]) for k, v in want_planned.items()}


def test_published_action_events(spark, sf001, tables):
    import json

    events = {e["event_id"]: e for e in tables["audit_log"]}
    rows = matching.publish_action_events(spark, sf001).collect()
    assert rows
    for r in rows:
        value = json.loads(r["value"])
        trigger = events[r["trigger_event_id"]]
        assert value["event_id"] == r["event_id"] and value["event_version"] == 1
        assert value["causation_id"] == r["trigger_event_id"] and value["rule_id"] == r["rule_id"]
        assert (value["event_type"], value["platform"], value["workspace_id"]) == (r["event_type"], r["platform"], r["workspace_id"])
        assert r["msg_key"] == r["correlation_id"] == trigger["correlation_id"]
        assert ("correlation_id" in value) == (trigger["correlation_id"] is not None)
        assert value["timestamp"].endswith("Z")


def test_planned_outcomes_are_the_planned_actions(spark, sf001):
    explained = matching.explain_missing_actions(spark, sf001).collect()
    assert len({(r["event_id"], r["workspace_id"]) for r in explained}) == len(explained)
    planned = {(r["trigger_event_id"], r["workspace_id"]) for r in matching.plan_actions(spark, sf001).collect()}
    assert {(r["event_id"], r["workspace_id"]) for r in explained if r["outcome"] == "planned"} == planned


def test_each_cause_of_a_missing_action(spark):
    """Made-up events, one type for each cause."""
    place = '{"jurisdiction": {"framework": "%s", "region": "EU"}, "risk": "low"}'
    types = ["NoRule", "Disabled", "Conditions", "NoAction", "NoIntegration", "Planned"]
    log = [(name, name, place % "GDPR") for name in types]
    log += [("spelt", "Planned", place % "gdpr\\t"), ("addressed", "Planned", '{"workspace_id": "off"}'), ("none", "Planned", "{}")]
    spaces = [("on", True, ["GDPR", None], "EU"), ("off", False, ["SOX"], "EU"), ("elsewhere", True, ["GDPR"], None)]
    act = '[{"type": "Notify", "platform": "%s"}]'
    rules = [
        (1, "on", "Disabled", False, "{}", act % "mail", 1),
        (2, "on", "Conditions", True, '{"risk": ["high"]}', act % "mail", 1),
        (3, "on", "NoAction", True, "{}", "[]", 1),
        (4, "on", "NoIntegration", True, "{}", act % "chat", 1),
        (5, "on", "Planned", True, '{"risk": ["high"]}', "[]", 1),
        (6, "on", "Planned", True, '{"risk": ["low"]}', act % "mail", None),
    ]
    found = explain_actions(
        spark.createDataFrame(log, "event_id string, event_type string, event_data string"),
        spark.createDataFrame(spaces, "workspace_id string, active boolean, frameworks array<string>, jurisdiction string"),
        spark.createDataFrame(
            rules, "id long, workspace_id string, event_type string, enabled boolean, conditions string, actions string, priority int"
        ),
        spark.createDataFrame([("on", "mail", True), ("on", "chat", False)], "workspace_id string, platform string, enabled boolean"),
    )
    assert sorted(map(tuple, found.collect())) == sorted(
        [
            ("NoRule", "on", "no_rule"), ("Disabled", "on", "rule_disabled"), ("Conditions", "on", "conditions"),
            ("NoAction", "on", "no_action"), ("NoIntegration", "on", "no_integration"), ("Planned", "on", "planned"),
            ("spelt", "on", "spelling"), ("addressed", "off", "inactive"),
        ]
    )
