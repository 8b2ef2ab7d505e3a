"""Number rows in a global order without a window over all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailbeam.llm.tables import stored

ROW_BITS = 33  # monotonically_increasing_id counts the rows of a partition in this many low bits


def numbered(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Add ``position``, each row's place from 0 among its group's rows in ``order``, without gaps.

    Rows are laid out in ranges of ``(group, order)`` and stored with their place in their range, so a large group
    spreads over many tasks. The only window runs over one row for each range and group. ``group`` must not be null;
    rows equal in all of ``order`` are interchangeable. ``df`` is read twice, so costly input should be stored first.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = stored(
        df.repartitionByRange(ranges, F.col(group), *order)
        .sortWithinPartitions(F.col(group), *order)
        .withColumn("__row", F.monotonically_increasing_id())
        .withColumn("__range", F.shiftright("__row", ROW_BITS)),
        name,
    )
    earlier = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        laid.groupBy(group, "__range")
        .agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n"))
        .select(group, "__range", (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"))
    )
    return (
        laid.join(stored(shifts, f"{name}-ranges"), [group, "__range"])
        .withColumn("position", F.col("__row") + F.col("__shift"))
        .drop("__row", "__range", "__shift")
    )
