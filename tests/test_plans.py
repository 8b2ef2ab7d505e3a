"""Physical plans have the shape the jobs are written for: pruned scans, no Cartesian products, one parse."""

from __future__ import annotations

from pyspark.sql import functions as F

from trailbeam.functions.json import is_single_object
from trailbeam.plans import audit, matching


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_reaches_the_scan(spark, sf001):
    plan = _plan(audit.recent_events(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_projection_prunes_payload(spark, sf001):
    plan = _plan(audit.event_statistics(spark, sf001))
    assert "event_data" not in plan


def test_matching_has_no_cartesian_product_and_parses_once(spark, sf001):
    plan = _plan(matching.match_rules(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("parseJson(event_data") == 1


def test_hot_user_numbering_windows_are_partitioned_by_bucket(spark, sf001):
    plan = _plan(audit.user_trail(spark, sf001))
    assert "hashpartitioning(user_id" in plan and "__bucket" in plan


def test_object_check_parses_once(spark):
    messages = spark.range(1).select(F.col("id").cast("string").alias("value"))
    assert _plan(messages.select(is_single_object("value"))).count("parseJson") == 1
