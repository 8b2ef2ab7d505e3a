"""Edge cases on small tables built here: made-up rows, and three common sample workspaces."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tests import brute
from trailbeam.operators import audit, ingest, matching, workflows
from trailbeam.plans import workspaces as workspace_jobs
from trailbeam.sources.tables import EVENT_MESSAGES, TABLES

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def log_df(spark, rows):
    """rows: (id, event_id, event_type, platform, timestamp, correlation_id, payload dict)."""
    data = [
        (i, e, 1, t, p, ts(when), c, None, json.dumps(dict(payload, event_id=e)), ts(when))
        for i, e, t, p, when, c, payload in rows
    ]
    return spark.createDataFrame(data, TABLES["audit_log"].schema)


def sample_workspaces(spark):
    now = ts("2024-01-01T00:00:00")
    rows = [
        (1, "ws_healthcare_app", "user_123", "Healthcare Application", ["HIPAA", "SOC2"], "US",
         ["DATABASE", "API", "AUTHENTICATION", "ENCRYPTION"], "yourorg/healthcare-app", True, None, now, now),
        (2, "ws_fintech_platform", "user_456", "FinTech Platform", ["PCI_DSS", "SOC2"], "US",
         ["PAYMENT_PROCESSING", "DATABASE", "API", "ENCRYPTION"], "yourorg/fintech-platform", True, None, now, now),
        (3, "ws_saas_product", "user_789", "SaaS Product", ["GDPR", "ISO27001"], "EU",
         ["DATABASE", "USER_INTERFACE", "API", "DATA_STORAGE"], "yourorg/saas-product", True, None, now, now),
    ]
    return spark.createDataFrame(rows, TABLES["workspaces"].schema)


def test_unaddressed_event_matches_by_framework_and_region(spark):
    log = log_df(spark, [(1, "a", "RegulatoryUpdate", "scraper", "2024-01-02T00:00:00", None,
                          {"jurisdiction": {"framework": "SOC2", "region": "US"}})])
    got = {(r["workspace_id"], r["match_kind"]) for r in matching.match_workspaces(log, sample_workspaces(spark)).collect()}
    assert got == {("ws_healthcare_app", "jurisdiction"), ("ws_fintech_platform", "jurisdiction")}


def test_summary_of_sample_workspaces_without_children(spark):
    ws = sample_workspaces(spark)
    empty_ints = spark.createDataFrame([], TABLES["platform_integrations"].schema)
    empty_subs = spark.createDataFrame([], TABLES["event_subscriptions"].schema)
    rows = {r["workspace_id"]: r for r in audit_summary(ws, empty_ints, empty_subs)}
    assert len(rows) == 3
    assert all(r["module_count"] == 4 and r["active_integrations"] == 0 and r["active_subscriptions"] == 0 for r in rows.values())


def audit_summary(ws, ints, subs):
    from trailbeam.operators.workspaces import active_workspaces_summary

    return active_workspaces_summary(ws, ints, subs).collect()


def test_latest_events_tie_keeps_larger_event_id(spark):
    rows = [(i, f"e{i}", "LawFetched", "scraper", "2024-01-0%dT00:00:00" % (1 + i % 3), None, {}) for i in range(12)]
    rows.append((99, "zz", "LawFetched", "scraper", "2024-01-01T00:00:00", None, {}))
    got = [r["event_id"] for r in audit.latest_events(log_df(spark, rows), 10).collect()]
    assert len(got) == 10 and got[-2:] == ["zz", "e9"] and "e6" not in got


def test_recent_window_bounds(spark):
    as_of = "2024-01-28T00:00:00Z"
    log = log_df(spark, [
        (1, "in", "LawFetched", "scraper", "2024-01-21T00:00:00", None, {}),
        (2, "out", "LawFetched", "scraper", "2024-01-20T23:59:59.999999", None, {}),
        (3, "future", "LawFetched", "scraper", "2024-01-29T00:00:00", None, {}),
    ])
    assert {r["event_id"] for r in audit.recent_events(log, as_of).collect()} == {"in", "future"}


def test_utc_date_of_offset_timestamp(spark):
    df = spark.createDataFrame([("2024-01-01T23:30:00-02:00",)], "s string")
    from trailbeam.functions.time import utc_date

    assert df.select(utc_date(F.try_to_timestamp("s")).alias("d")).first()["d"] == dt.date(2024, 1, 2)


def test_all_null_correlation_gives_zero_workflows(spark):
    log = log_df(spark, [(1, "a", "LawFetched", "scraper", "2024-01-01T00:00:00", None, {})])
    assert audit.event_statistics(log).first()["workflow_count"] == 0


def test_failed_completion(spark):
    log = log_df(spark, [
        (1, "a", "RegulatoryUpdate", "scraper", "2024-01-01T00:00:00", "c1", {"workspace_id": "w"}),
        (2, "b", "WorkflowStarted", "code", "2024-01-01T00:01:00", "c1", {"workflow_type": "spec_regeneration"}),
        (3, "c", "WorkflowComplete", "code", "2024-01-01T00:02:00", "c1", {"error_message": "boom"}),
    ])
    run = workflows.build_workflow_history(log).first()
    assert (run["status"], run["error_message"], run["step_count"], run["trigger_event_id"]) == ("failed", "boom", 2, "a")


def _messages(spark, bodies):
    rows = [(0, i, None, b, ts("2024-03-10T00:00:00")) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TABLES["event_messages"].schema)


def test_platform_length_limit_and_duplicates(spark):
    base = {"event_version": 1, "event_type": "LawFetched", "timestamp": "2024-03-01T00:00:00Z"}
    ok = dict(base, event_id="018e0000-0000-7000-8000-000000000001", platform="p" * 50)
    long = dict(base, event_id="018e0000-0000-7000-8000-000000000002", platform="p" * 51)
    upper = dict(ok, event_id=ok["event_id"].upper())
    changed = dict(ok, platform="scan")
    msgs = _messages(spark, [json.dumps(ok), json.dumps(long), json.dumps(upper), json.dumps(changed), "{} x"])
    empty_log = spark.createDataFrame([], TABLES["audit_log"].schema)
    got = [r["outcome"] for r in ingest.ingest_outcomes(msgs, empty_log, floor=0).orderBy("msg_offset").collect()]
    assert got == ["stored", "invalid", "duplicate", "conflict", "malformed"]


def _requests(spark, rows):
    data = [(i, t, op, key, json.dumps(data) if data is not None else None, "tester", ts(f"2024-03-15T00:00:{i:02d}"))
            for i, t, op, key, data in rows]
    return spark.createDataFrame(data, TABLES["change_requests"].schema)


def test_empty_inputs_keep_schemas(spark):
    empty_log = spark.createDataFrame([], TABLES["audit_log"].schema)
    assert audit.event_statistics(empty_log).columns == ["platform", "event_type", "event_date", "event_count", "workflow_count"]
    assert audit.event_statistics(empty_log).count() == 0
    assert audit.user_sessions(empty_log).count() == 0


def test_strict_message_fields(spark):
    """Made-up messages: a decimal version, and an id and a time that end in a line break."""
    good = {
        "event_id": "0190c0de-0000-7000-8000-000000000001",
        "event_type": "LawFetched",
        "event_version": 1,
        "platform": "scraper",
        "timestamp": "2024-03-10T10:00:00Z",
    }
    bodies = [json.dumps(good)] + [
        json.dumps(good | {"event_id": good["event_id"] + "\n"}),
        json.dumps(good | {"timestamp": good["timestamp"] + "\n"}),
        json.dumps(good).replace('"event_version": 1', '"event_version": 1.0'),
    ]
    rows = [(0, offset, None, body, dt.datetime(2024, 3, 10)) for offset, body in enumerate(bodies)]
    messages = spark.createDataFrame(rows, EVENT_MESSAGES.schema)
    reasons = {row["msg_offset"]: row["reasons"] for row in ingest.validate_events(ingest.decode_events(messages)).collect()}
    assert not reasons[0] and all(reasons[offset] for offset in (1, 2, 3))


def test_active_workspaces_summary_counts(spark, sf0001):
    tables = {name: brute.load(sf0001, name) for name in ("workspaces", "platform_integrations", "event_subscriptions")}
    expected = {
        ws["workspace_id"]: (
            len(ws["modules"]),
            len({i["platform"] for i in tables["platform_integrations"] if i["enabled"] and i["workspace_id"] == ws["workspace_id"]}),
            len({s["event_type"] for s in tables["event_subscriptions"] if s["enabled"] and s["workspace_id"] == ws["workspace_id"]}),
        )
        for ws in tables["workspaces"]
        if ws["active"]
    }
    rows = workspace_jobs.active_workspaces_summary(spark, sf0001).collect()
    assert len(rows) == len(expected)
    assert {r["workspace_id"]: (r["module_count"], r["active_integrations"], r["active_subscriptions"]) for r in rows} == expected
