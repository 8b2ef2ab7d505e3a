"""Approximate jobs keep their stated error bounds against exact answers computed here."""

from __future__ import annotations

import bisect
from collections import defaultdict

from tests import brute
from trailbeam.plans import audit, workspaces


def _rank_ok(values: list[float], answer: float, q: float, tol: float = 0.01) -> bool:
    values = sorted(values)
    share = bisect.bisect_right(values, answer) / len(values)
    return answer in values and abs(share - q) <= tol + 1.0 / len(values)


def test_distinct_estimates_within_five_percent(spark, sf001):
    exact = {(r["event_date"], r["platform"]): r["active_users"] for r in audit.daily_active_users(spark, sf001).collect()}
    for r in audit.approx_daily_active_users(spark, sf001).collect():
        e = exact[(r["event_date"], r["platform"])]
        assert abs(r["active_users"] - e) <= 0.05 * e
    exact = {(r[0], r[1], r[2]): r["workflow_count"] for r in audit.event_statistics(spark, sf001).collect()}
    for r in audit.approx_workflows_per_day(spark, sf001).collect():
        e = exact[(r[0], r[1], r[2])]
        assert abs(r["workflow_count"] - e) <= 0.05 * e


def test_quantile_ranks(spark, sf001):
    log = brute.load(sf001, "audit_log")
    sizes, lags = defaultdict(list), defaultdict(list)
    for e in log:
        sizes[e["event_type"]].append(len(e["event_data"]))
        lags[e["platform"]].append((e["created_at"] - e["timestamp"]).total_seconds())
    for r in audit.payload_size_quantiles(spark, sf001).collect():
        v = sizes[r["event_type"]]
        assert r["max_chars"] == max(v) and r["event_count"] == len(v)
        assert _rank_ok(v, r["p50_chars"], 0.5) and _rank_ok(v, r["p95_chars"], 0.95)
    for r in audit.ingest_lag_quantiles(spark, sf001).collect():
        v = [round(x, 6) for x in lags[r["platform"]]]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(v, round(r[name], 6), q)
    runs = defaultdict(list)
    for h in brute.load(sf001, "workflow_history"):
        if h["completed_at"] is not None:
            runs[h["workflow_type"]].append(round((h["completed_at"] - h["started_at"]).total_seconds() / 60.0, 6))
    for r in workspaces.workflow_duration_quantiles(spark, sf001).collect():
        v = runs[r["workflow_type"]]
        assert r["runs"] == len(v)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(v, round(r[name], 6), q)


def test_all_null_group_estimates_zero(spark):
    import datetime as dt

    from trailbeam.operators import audit as ops
    from trailbeam.sources.tables import TABLES

    when = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, f"e{i}", 1, "LawFetched", "scan", when, None, None, "{}", when) for i in range(5)]
    df = spark.createDataFrame(rows, TABLES["audit_log"].schema)
    assert ops.approx_daily_active_users(df).first()["active_users"] == 0
    assert ops.approx_workflows_per_day(df).first()["workflow_count"] == 0
