"""Jobs that split hot keys give exact answers when one user holds a third of the rows (made-up events)."""

from __future__ import annotations

import datetime as dt
import random

from trailbeam.operators import audit
from trailbeam.sources.tables import TABLES

UTC = dt.timezone.utc


def _log(spark):
    random.seed(7)
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for i in range(3000):
        user = "hot" if i % 3 == 0 else f"u{i % 97}"
        # Gaps of up to ~70 minutes, several events sharing a timestamp, spanning many hour buckets.
        when = start + dt.timedelta(minutes=random.choice([0, 1, 5, 29, 30, 31, 70]) * (i // 7), seconds=i % 5)
        rows.append((i, f"e{i:05d}", 1, "LawFetched", "scan", when, f"c{i % 11}", user, "{}", when))
    return spark.createDataFrame(rows, TABLES["audit_log"].schema), rows


def test_hot_user_numbering_and_sessions(spark):
    df, rows = _log(spark)
    by_user = {}
    for r in rows:
        by_user.setdefault(r[7], []).append((r[5], r[1]))
    want_seq = {}
    want_sessions = set()
    for user, events in by_user.items():
        events.sort()
        for n, (_, eid) in enumerate(events, 1):
            want_seq[eid] = (user, n)
        first = prev = events[0][0]
        count = 0
        for when, _ in events:
            if when - prev > dt.timedelta(minutes=30):
                want_sessions.add((user, first, prev, count))
                first, count = when, 0
            prev, count = when, count + 1
        want_sessions.add((user, first, prev, count))
    got_seq = {r["event_id"]: (r["user_id"], r["seq"]) for r in audit.user_trail(df).collect()}
    assert got_seq == want_seq
    norm = lambda t: t.replace(tzinfo=None) if t.tzinfo is None else t.astimezone(UTC).replace(tzinfo=None)
    got_sessions = {(r[0], norm(r[1]), norm(r[2]), r[3]) for r in audit.user_sessions(df).collect()}
    assert got_sessions == {(u, norm(a), norm(b), n) for u, a, b, n in want_sessions}


def test_hot_workspace_rule_ranks(spark):
    from trailbeam.operators.workspaces import rules_by_priority

    random.seed(3)
    now = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (i, "hot" if i % 3 else f"w{i % 7}", "r", "T", "{}", "[]", True, random.choice([None, 0, 1, 5, -2]), now, now)
        for i in range(1, 20000)
    ]
    df = spark.createDataFrame(rows, TABLES["automation_rules"].schema)
    got = {r["id"]: r["rank"] for r in rules_by_priority(df, event_type="T").collect()}
    want, by_ws = {}, {}
    for r in rows:
        by_ws.setdefault(r[1], []).append(r)
    for rs in by_ws.values():
        rs.sort(key=lambda r: (r[7] is None, -(r[7] or 0), r[0]))
        want.update({r[0]: n for n, r in enumerate(rs, 1)})
    assert got == want
