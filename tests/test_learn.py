"""Held-out quality of the learning jobs, measured the way their purpose states it."""

from __future__ import annotations

from pyspark.sql import functions as F

from trailbeam.operators import learn as ops
from trailbeam.plans import learn
from trailbeam.sources.tables import read_tables


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_severity_accuracy_on_held_out(spark, sf001):
    predicted = learn.classify_missing_severity(spark, sf001)
    (log,) = read_tables(spark, sf001, "audit_log")
    truth = ops.severity_examples(log).where(F.col("label").isNotNull() & ops.held_out("event_id"))
    joined = truth.join(predicted, "event_id").collect()
    assert len(joined) >= 200
    accuracy = sum(r["label"] == r["predicted"] for r in joined) / len(joined)
    assert accuracy >= 0.6, accuracy
    by_summary = {}
    for r in predicted.join(ops.severity_examples(log), "event_id").collect():
        by_summary.setdefault(r["summary"], set()).add(r["predicted"])
    assert all(len(v) == 1 for v in by_summary.values())


def test_failure_risk_auc_on_held_out(spark, sf001):
    risk = learn.workflow_failure_risk(spark, sf001)
    (history,) = read_tables(spark, sf001, "workflow_history")
    held = history.where(F.col("status").isin("failed", "completed") & ops.held_out("workflow_id"))
    rows = held.join(risk, "workflow_id").collect()
    pairs = [(r["failure_probability"], 1 if r["status"] == "failed" else 0) for r in rows]
    assert all(0.0 <= p <= 1.0 for p, _ in pairs)
    assert _auc(pairs) >= 0.6, _auc(pairs)
    assert risk.count() == history.count()
