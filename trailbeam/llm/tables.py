"""Intermediate tables of the document operators, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailbeam.session import job_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read and not a recomputation, and it gives the planner the
    table's true size: joins with it are broadcast only while that size is under the session's threshold.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
