"""Edge cases of the JSON column helpers on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trailbeam.functions import json as J

# Made-up message bodies for the test, including deliberately broken JSON.
OBJECT_CASES = [
    ('{"a":1}', True),
    ('  {"a":1}  ', True),
    ('{"a":1}\n', True),
    ("{}", True),
    ('{"a":1, "a":2}', True),
    ('{"a":[{"b":"}]"}]}', True),
    ('{"a":[{"b":1}] }', True),
    ('{"a":1} x', False),
    ('{"a":1}{"b":2}', False),
    ("{} {}", False),
    ('{"a":1},0]', False),
    ('{"a":1}, ', False),
    ('{"a":1}]', False),
    ('{"a":1}][', False),
    ('{"a":1} ] [', False),
    ('{"a":[{"b":1}]} ]', False),
    ('{"a":"x\\\\"}"}', False),
    ("[1]", False),
    ('"s"', False),
    ('{"a":', False),
    ("not json", False),
    (None, False),
]


def test_single_object(spark):
    df = spark.createDataFrame(OBJECT_CASES, "v string, want boolean")
    got = {r["v"]: r["got"] for r in df.select("v", J.is_single_object("v").alias("got")).collect()}
    assert got == dict(OBJECT_CASES)


@pytest.mark.parametrize(
    "payload,path,want",
    [
        ("{}", "jurisdiction.framework", None),
        ('{"jurisdiction":null}', "jurisdiction.framework", None),
        ('{"jurisdiction":"US"}', "jurisdiction.framework", None),
        ('{"jurisdiction":{"framework":" soc2"}}', "jurisdiction.framework", " soc2"),
        ('{"risk_context":{"score":2.5}}', "risk_context.score", "2.5"),
        ('{"a":1,"a":2}', "a", "2"),
        ('{"a":true}', "a", "true"),
    ],
)
def test_path_text(spark, payload, path, want):
    row = spark.createDataFrame([(payload,)], "p string").select(J.path_text(J.parse("p"), path).alias("x")).first()
    assert row["x"] == want


def test_member_types(spark):
    # Envelope members of the wrong JSON type read as NULL; a quoted version is not an integer.
    df = spark.createDataFrame([('{"event_id":5,"event_version":"1","platform":"scan","n":null}',)], "p string")
    v = J.parse("p")
    row = df.select(
        J.member_string(v, "event_id").alias("eid"),
        J.member_integer(v, "event_version").alias("ver"),
        J.member_string(v, "platform").alias("plat"),
        J.member_present(v, "n").alias("n_present"),
        J.member_present(v, "missing").alias("m_present"),
    ).first()
    assert (row["eid"], row["ver"], row["plat"], row["n_present"], row["m_present"]) == (None, None, "scan", True, False)


@pytest.mark.parametrize(
    "criteria,payload,want",
    [
        (None, "{}", True),
        ("{}", "{}", True),
        ('{"a.b":["x","y"]}', '{"a":{"b":"y"}}', True),
        ('{"a.b":"x"}', '{"a":{"b":"y"}}', False),
        ('{"a.b":[]}', '{"a":{"b":"y"}}', False),
        ('{"a.b":"x"}', '{"a":{}}', False),
        ('{"n":5}', '{"n":5}', True),
        ('{"a":"x","b":"y"}', '{"a":"x"}', False),
        ("[1]", "{}", False),
    ],
)
def test_criteria(spark, criteria, payload, want):
    df = spark.createDataFrame([(criteria, payload)], "c string, p string")
    row = df.select(J.criteria_pass(J.criteria_entries("c"), J.parse("p")).alias("ok")).first()
    fields = J.extract_fields(J.parse("p"), ["a.b", "n", "a", "b"])
    row2 = df.select(J.criteria_pass_fields(J.criteria_entries("c"), fields).alias("ok")).first()
    assert row["ok"] is want and row2["ok"] is want


def test_canonical_payload_ignores_order_space_and_id_case(spark):
    df = spark.createDataFrame(
        [('{"event_id":"AB","x":[1, 2.50],"y":{"b":1,"a":2}}', '{ "y":{"a":2,"b":1}, "x":[1,2.5], "event_id":"ab"}')],
        "a string, b string",
    )
    row = df.select(
        (J.canonical_payload("a", F.lit("ab")) == J.canonical_payload("b", F.lit("ab"))).alias("same")
    ).first()
    assert row["same"] is True


def test_canonical_payload_of_parsed_text_is_the_same(spark):
    texts = ['{"event_id":"ab", "x":2.50}', '{"event_id":"AB","x":1}', '{"x":1}', '{"event_id":7}', '{"event_id":"AB","event_id":"ab"}']
    df = spark.createDataFrame([(t,) for t in texts], "a string").withColumn("v", J.parse("a"))
    for row in df.select(J.canonical_payload("a", F.lit("ab")), J.canonical_payload("a", F.lit("ab"), "v")).collect():
        assert row[0] == row[1] is not None
