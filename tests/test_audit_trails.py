"""Seals, process maps and waiting times on small made-up logs: each change to a log shows, and busy keys stay exact."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from trailbeam.operators.audit import hourly_volume_spikes
from trailbeam.operators.matching import spec_regeneration_delay
from trailbeam.operators.seals import broken_seals, seal_days
from trailbeam.operators.workflows import workflow_process_map
from trailbeam.sources.tables import AUDIT_LOG, TABLES

START = dt.datetime(2024, 3, 1)


def log_of(spark, events):
    """``(event_type, minute, correlation_id, payload)`` rows, stored ten minutes after they happen."""
    rows = [
        (i, f"e{i:05d}", 1, kind, "scan", START + dt.timedelta(minutes=minute), trail, None, json.dumps(payload or {}),
         START + dt.timedelta(minutes=minute + 10))
        for i, (kind, minute, trail, payload) in enumerate(events)
    ]
    return spark.createDataFrame(rows, AUDIT_LOG.schema)


def test_a_changed_event_breaks_its_day_and_all_later_ones(spark):
    log = log_of(spark, [("LawFetched", 240 * i, None, {"n": i}) for i in range(60)])
    sealed = seal_days(log)
    days = [r["sealed_day"] for r in sealed.orderBy("sealed_day").collect()]
    assert len(days) == 10 and sealed.agg(F.sum("event_count")).first()[0] == 60
    assert broken_seals(sealed, log.repartition(7)).isEmpty()
    for tampered in (
        log.withColumn("user_id", F.when(F.col("id") == 20, "x")),
        log.where("id != 20"),
        log.unionByName(log.where("id = 20").withColumn("id", F.lit(999).cast("long"))),
    ):
        broken = {r["sealed_day"]: r["changed"] for r in broken_seals(sealed, tampered).collect()}
        assert broken == {day: day == days[3] for day in days[3:]}
    later = log.where("id = 0").withColumn("created_at", F.lit(START + dt.timedelta(days=50)))
    assert broken_seals(sealed, log.unionByName(later)).isEmpty()
    assert seal_days(log.where("false")).count() == 0


def test_long_trails_keep_every_step(spark):
    rng = random.Random(3)
    events = [(rng.choice("ABC"), rng.choice([0, 7, 59, 60, 400]) + 90 * (i // 5), "long", None) for i in range(900)]
    events += [("A", 5, "single", None), ("B", 5, None, None)]
    found = workflow_process_map(log_of(spark, events)).collect()
    trail = sorted((minute, i, kind) for i, (kind, minute, name, _) in enumerate(events) if name == "long")
    steps = [(a[2], b[2], 60 * (b[0] - a[0])) for a, b in zip(trail, trail[1:], strict=False)]
    for row in found:
        times = [t for a, b, t in steps if (a, b) == (row["from_type"], row["to_type"])]
        if times:
            assert (row["transitions"], row["workflows"]) == (len(times), 1)
            assert abs(row["mean_seconds"] - sum(times) / len(times)) < 1e-6
    assert sum(r["transitions"] for r in found if r["from_type"] is None) == 2
    assert sum(r["transitions"] for r in found if r["to_type"] is None) == 2
    assert sum(r["transitions"] for r in found if r["from_type"] and r["to_type"]) == 899


def test_waiting_times_with_ties_shared_answers_and_a_busy_workspace(spark):
    rng = random.Random(4)
    columns = TABLES["workspaces"].column_names
    row = {"active": True, "frameworks": ["SOC2"], "jurisdiction": "EU"}
    ws = spark.createDataFrame([tuple({**row, "workspace_id": w}.get(c) for c in columns) for w in ("busy", "quiet")], TABLES["workspaces"].schema)
    place = {"jurisdiction": {"framework": "SOC2", "region": "EU"}}
    updates = [("RegulatoryUpdate", rng.randrange(0, 5000, 10), None, place if i % 9 == 0 else {"workspace_id": "busy"}) for i in range(900)]
    answers = [(rng.choice(["SpecGenerated", "SpecUpdated"]), rng.randrange(0, 4000, 10), None, {"workspace_id": "busy"}) for _ in range(60)]
    found = spec_regeneration_delay(log_of(spark, updates + answers), ws).collect()
    expected = {}
    for i, (_, minute, _, payload) in enumerate(updates):
        after = [m for _, m, _, _ in answers if m >= minute]
        expected[f"e{i:05d}", "busy"] = 60.0 * (min(after) - minute) if after else None
        if payload is place:
            expected[f"e{i:05d}", "quiet"] = None
    assert {(r["event_id"], r["workspace_id"]): r["delay_seconds"] for r in found} == expected
    assert 0.0 in expected.values() and len(found) == len(expected)


def test_a_stray_far_event_does_not_disturb_volume_spikes(spark):
    events = [("A", 60 * hour, None, None) for hour in range(48)] + [("A", 60 * 48, None, None)] * 9
    log = log_of(spark, events)
    far = log.where("id = 0").withColumn("timestamp", F.lit(dt.datetime(9999, 1, 1)))
    (spike,) = hourly_volume_spikes(log.unionByName(far)).where("year(hour_start) < 9999").collect()
    assert (spike["event_count"], spike["baseline_mean"], spike["baseline_stddev"]) == (9, 1.0, 0.0)
