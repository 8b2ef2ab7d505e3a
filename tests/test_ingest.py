"""Ingest stages and the streaming job agree with a plain-Python version of the outcome rules."""

from __future__ import annotations

from collections import Counter

import pytest

from tests import brute
from trailbeam.plans import ingest


@pytest.fixture(scope="module")
def expected(sf001):
    return brute.ingest_outcomes(brute.load(sf001, "event_messages"), brute.load(sf001, "audit_log"))


def _outcomes(df):
    return {(r["msg_partition"], r["msg_offset"]): (r["outcome"], r["event_id"]) for r in df.collect()}


def test_batch_outcomes_match(spark, sf001, expected):
    from trailbeam.operators import ingest as ops
    from trailbeam.sources.tables import read_tables

    raw, log = read_tables(spark, sf001, "event_messages", "audit_log")
    got = _outcomes(ops.ingest_outcomes(raw, log))
    assert got == expected
    assert set(Counter(o for o, _ in expected.values())) == set(ops.OUTCOMES)


def test_counts_keep_identity(spark, sf001, expected):
    row = ingest.ingest_counts(spark, sf001).first()
    n = Counter(o for o, _ in expected.values())
    assert row["stored"] == n["stored"]
    assert row["consumed"] == row["stored"] + row["storage_errors"]
    assert row["malformed"] == n["malformed"] and row["unrouted"] == n["unrouted"]
    errors = {r["error_type"]: r["error_count"] for r in ingest.ingest_errors(spark, sf001).collect()}
    assert errors == {"storage": row["storage_errors"], "malformed": n["malformed"], "unrouted": n["unrouted"]}


def test_stream_equals_batch(spark, sf001, expected):
    got = ingest.ingest_event_stream(spark, sf001)
    assert _outcomes(got) == expected
    ids = [r["id"] for r in got.where("outcome = 'stored'").collect()]
    base_max = spark.read.parquet(f"{sf001}/audit_log.parquet").agg({"id": "max"}).first()[0]
    assert len(ids) == len(set(ids)) and min(ids) > base_max


def test_resume_after_stop_equals_one_run(spark, sf001, expected):
    got = ingest.resume_ingest_after_stop(spark, sf001)
    rows = got.collect()
    assert len(rows) == len(expected)
    assert _outcomes(got) == expected
    ids = [r["id"] for r in rows if r["outcome"] == "stored"]
    base_max = spark.read.parquet(f"{sf001}/audit_log.parquet").agg({"id": "max"}).first()[0]
    assert len(ids) == len(set(ids)) and min(ids) > base_max


def test_replay_turns_stored_into_duplicates(spark, sf001, expected):
    got = _outcomes(ingest.replay_event_stream(spark, sf001))
    want = {pos: ("duplicate" if o == "stored" else o, k) for pos, (o, k) in expected.items()}
    assert got == want


def test_decode_route_validate_fields(spark, sf001):
    import datetime as dt

    want = brute.decode(brute.load(sf001, "event_messages"))

    def norm_ts(x):
        if x is None:
            return None
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None) if x.tzinfo else x

    got = {(r[0], r[1]): tuple(r)[2:] for r in ingest.decode_events(spark, sf001).collect()}
    assert set(got) == set(want)
    for pos, row in got.items():
        w = want[pos]
        assert row[:4] == w[:4] and norm_ts(row[4]) == norm_ts(w[4]) and row[5:] == w[5:8], pos
    routed = {(r[0], r[1]): (r["event_type"], r["routed"]) for r in ingest.route_event_types(spark, sf001).collect()}
    assert routed == {p: (w[2], w[8]) for p, w in want.items()}
    checked = {(r[0], r[1]): (r["valid"], list(r["reasons"])) for r in ingest.validate_events(spark, sf001).collect()}
    assert checked == {p: (not w[9], w[9]) for p, w in want.items() if w[8]}


def test_read_event_source_delivers_each_position_once(spark, sf001):
    raw = brute.load(sf001, "event_messages")
    want = {}
    for m in raw:
        want.setdefault((m["msg_partition"], m["msg_offset"]), (m["msg_key"], m["value"]))
    got = ingest.read_event_source(spark, sf001).collect()
    assert len(got) == len(want)
    assert {(r["msg_partition"], r["msg_offset"]): (r["msg_key"], r["value"]) for r in got} == want


def test_quarantine_report_totals(spark, sf001, expected):
    from collections import Counter

    rows = ingest.quarantine_report(spark, sf001).collect()
    totals = Counter()
    for r in rows:
        totals[r["outcome"]] += r["messages"]
    want = Counter(o for o, _ in expected.values())
    del want["stored"]
    assert totals == want


def test_dedup_matches(spark, sf001, expected):
    got = {(r["msg_partition"], r["msg_offset"]): (r["outcome"], r["event_id"]) for r in ingest.dedup_events(spark, sf001).collect()}
    rename = {"stored": "new", "duplicate": "duplicate", "conflict": "conflict"}
    assert got == {pos: (rename[o], key) for pos, (o, key) in expected.items() if o in rename}


def test_append_keeps_old_rows_and_adds_stored_messages(spark, sf001, expected):
    old = spark.read.parquet(f"{sf001}/audit_log.parquet")
    log = ingest.append_events(spark, sf001).persist()
    assert old.select(*log.columns).exceptAll(log).count() == 0
    stored = {key: pos for pos, (o, key) in expected.items() if o == "stored"}
    bodies = {(m["msg_partition"], m["msg_offset"]): m["value"] for m in brute.load(sf001, "event_messages")}
    added = log.join(old, "event_id", "left_anti").collect()
    assert log.count() == old.count() + len(stored)
    assert {r["event_id"]: r["event_data"] for r in added} == {key: bodies[pos] for key, pos in stored.items()}
    assert all(r["created_at"] is not None and r["event_type"] in r["event_data"] for r in added)
    log.unpersist()


def test_old_ids_do_not_widen_the_scan(spark):
    from trailbeam.operators import ingest as ops

    ids = [f"{time:012x}-7000-8000-000000000000" for time in (1, *range(10**12, 10**12 + 10**11, 10**8))]
    keys = spark.createDataFrame([(i[:8] + "-" + i[8:],) for i in ids], "key string")
    ranges = ops.id_ranges(keys)
    assert 2 <= len(ranges) <= ops.MAX_RANGES and ranges[0] == ("000000", "000000") and ranges[1][0] > "00"
    covered = ops.within_id_ranges(keys.selectExpr("upper(key) AS event_id"), "event_id", keys)
    assert covered.count() == len(ids)
    assert ops.within_id_ranges(keys, "key", keys.where("false")).count() == 0
