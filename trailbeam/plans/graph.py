"""Graph jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailbeam.operators import graph as ops
from trailbeam.session import ensure_settings
from trailbeam.sources.tables import read_tables


def causation_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Root cause and chain length of every stored event."""
    ensure_settings(spark)
    (log,) = read_tables(spark, folder, "audit_log")
    return ops.causation_roots(log)


def rule_loop_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Enabled rules that can trigger themselves again, with the size of their cycle."""
    ensure_settings(spark)
    (rules,) = read_tables(spark, folder, "automation_rules")
    return ops.rule_loop_detection(rules)
