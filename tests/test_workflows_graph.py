"""Derived workflow runs, causation chains and rule loops agree with plain-Python versions."""

from __future__ import annotations

import pytest

from tests import brute
from trailbeam.operators import workflows as ops
from trailbeam.plans import graph, workflows
from trailbeam.sources.tables import read_tables


@pytest.fixture(scope="module")
def log(sf001):
    return brute.load(sf001, "audit_log")


def test_build_workflow_history(spark, sf001, log):
    want = brute.workflow_runs(log)
    got = {r["workflow_id"]: tuple(r)[1:] for r in workflows.build_workflow_history(spark, sf001).collect()}
    norm = lambda d: {k: tuple(x.replace(tzinfo=None) if hasattr(x, "tzinfo") and x is not None else x for x in v) for k, v in d.items()}
    assert norm(got) == norm(want) and want


def test_causation_roots(spark, sf001, log):
    want = brute.causation_roots(log)
    got = {r["event_id"]: (r["root_event_id"], r["depth"]) for r in graph.causation_roots(spark, sf001).collect()}
    assert got == want


def test_causation_cycles_and_long_chains(spark):
    # Made-up events: a chain of 40, a 3-cycle with a tail, a self-cycle and an unknown cause.
    rows = [(f"e{i:03d}", '{"causation_id": "E%03d"}' % (i - 1) if i else "{}") for i in range(40)]
    rows += [("c1", '{"causation_id": "c3"}'), ("c2", '{"causation_id": "c1"}'), ("c3", '{"causation_id": "c2"}'),
             ("t1", '{"causation_id": "c1"}'), ("s1", '{"causation_id": "s1"}'), ("u1", '{"causation_id": "nope"}'),
             ("n1", '{"causation_id": 5}')]
    df = spark.createDataFrame(rows, "event_id string, event_data string")
    got = {r["event_id"]: (r["root_event_id"], r["depth"]) for r in graph.ops.causation_roots(df).collect()}
    assert got["e039"] == ("e000", 39) and got["e000"] == ("e000", 0)
    assert all(got[k] == (None, None) for k in ("c1", "c2", "c3", "t1", "s1"))
    assert got["u1"] == ("u1", 0) and got["n1"] == ("n1", 0)


def test_rule_loop_detection(spark, sf001):
    want = brute.rule_loops(brute.load(sf001, "automation_rules"))
    got = {r["rule_id"]: (r["workspace_id"], r["cycle_size"]) for r in graph.rule_loop_detection(spark, sf001).collect()}
    assert got == want


def test_record_and_reconcile(spark, sf001, log):
    runs = brute.workflow_runs(log)
    by_trigger = {v[0].lower(): (k, v) for k, v in runs.items()}
    stored = {e["event_id"].lower() for e in log}
    history = brute.load(sf001, "workflow_history")
    merged = {r["workflow_id"]: r for r in workflows.record_workflow_runs(spark, sf001).collect()}
    matched_triggers = set()
    for h in history:
        key = h["trigger_event_id"].lower()
        got = merged[h["workflow_id"]]
        if key in by_trigger and h["status"] not in ("completed", "failed"):
            matched_triggers.add(key)
            _, run = by_trigger[key]
            assert (got["status"], got["error_message"]) == (run[3], run[6])
        else:
            if key in by_trigger:
                matched_triggers.add(key)
            assert got["status"] == h["status"]
    inserted = {k for k, v in runs.items() if v[0].lower() not in {h["trigger_event_id"].lower() for h in history}}
    assert inserted <= set(merged) and len(merged) == len(history) + len(inserted)

    findings = {r["workflow_id"]: (r["finding"], r["derived_status"]) for r in workflows.reconcile_workflow_history(spark, sf001).collect()}
    for h in history:
        key = h["trigger_event_id"].lower()
        if key not in stored:
            want = ("missing_trigger", None)
        elif key not in by_trigger:
            want = ("no_run", None)
        else:
            status = by_trigger[key][1][3]
            want = ("status_mismatch" if status != h["status"] else "ok", status)
        assert findings[h["workflow_id"]] == want


def test_scan_table_keeps_descriptions(spark, sf001):
    from trailbeam.plans.workspaces import scan_table

    df = scan_table(spark, sf001)
    assert all(f.metadata.get("comment") and f.metadata.get("table_comment") for f in df.schema.fields)
    assert [f.name for f in df.schema.fields][:3] == ["id", "workspace_id", "user_id"]


def test_recording_keeps_every_column_and_settles(spark, sf0001):
    log, history = read_tables(spark, sf0001, "audit_log", "workflow_history")
    runs = ops.build_workflow_history(log)
    merged = ops.record_workflow_runs(runs, history).checkpoint()
    assert merged.columns == history.columns
    kept = ["id", "workflow_id", "steps", "result", "started_at", "created_at"]
    assert history.select(*kept).exceptAll(merged.select(*kept)).count() == 0
    assert merged.where("id is null or steps is null or created_at is null").count() == 0
    assert merged.select("id").distinct().count() == merged.count() > history.count()
    assert ops.record_workflow_runs(runs, merged).exceptAll(merged).count() == 0
