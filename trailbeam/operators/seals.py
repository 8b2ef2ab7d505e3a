"""Seals over the immutable log: a chain of daily hashes that proves any later change to a stored event.

Every event is hashed with all its columns, every minute of storing over its events in id order, every day over its
minutes, and every day's seal over the previous seal and the day's hash. Changing, removing or inserting an event changes
the seal of its day and of all later days, but events stored on later days change no earlier seal.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailbeam.functions.time import MICROS_PER_MINUTE, floor_micros, utc_date
from trailbeam.operators.ingest import LOG_COLUMNS

SEALS = "sealed_day date, event_count long, day_hash string, seal string"


def event_hash(log: DataFrame) -> Column:
    """SHA-256 over a stored event: each column as its length in characters, a colon and its value, or ``-`` for NULL."""
    parts = []
    for name in LOG_COLUMNS:
        value = F.unix_micros(name) if log.schema[name].dataType.typeName() == "timestamp" else F.col(name)
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.char_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _joined(items: Column) -> Column:
    """SHA-256 of the second fields, joined in order of the first."""
    return F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(items)), lambda item: item["hash"]), ""), 256)


def seal_days(log: DataFrame) -> DataFrame:
    """One row per UTC day on which events were stored: ``sealed_day, event_count, day_hash, seal``.

    The largest unit of work is the 64-character hashes of one minute. The chain itself runs over one row per day, which
    the calendar bounds, on the driver.
    """
    minutes = (
        log.select(floor_micros("created_at", MICROS_PER_MINUTE).alias("minute"), F.struct("id", event_hash(log).alias("hash")).alias("row"))
        .groupBy("minute")
        .agg(F.count(F.lit(1)).alias("events"), _joined(F.col("row")).alias("hash"))
    )
    days = minutes.groupBy(utc_date("minute").alias("day")).agg(
        F.sum("events").alias("events"), _joined(F.struct("minute", "hash")).alias("hash")
    )
    chain, seal = [], ""
    for day, events, day_hash in sorted(days.collect()):
        seal = sha256((seal + day_hash).encode()).hexdigest()
        chain.append((day, events, day_hash, seal))
    return log.sparkSession.createDataFrame(chain, SEALS)


def broken_seals(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Sealed days whose seal no longer agrees with the log, and days that the log has gained before the last sealed one.

    ``changed`` tells the days whose own events differ; the others only follow a changed day.
    """
    now = seal_days(log).select("sealed_day", F.col("day_hash").alias("hash_now"), F.col("seal").alias("seal_now"))
    last = stored.agg(F.max("sealed_day")).first()[0]
    return (
        stored.join(now.where(F.col("sealed_day") <= F.lit(last)), "sealed_day", "full")
        .where(~F.col("seal").eqNullSafe(F.col("seal_now")))
        .select("sealed_day", (~F.col("day_hash").eqNullSafe(F.col("hash_now"))).alias("changed"))
    )
