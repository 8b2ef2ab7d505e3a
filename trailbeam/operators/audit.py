"""Queries over the stored audit log: the log's own views, lookups, filters, profiles and time series.

Every function takes the log as a DataFrame with the ``audit_log`` schema and returns a DataFrame. Filters are
written on stored columns so they reach the Parquet scan; payload paths are read from ``event_data`` only where a
query needs them, which keeps the payload column out of every other scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailbeam.functions import json as J
from trailbeam.functions.time import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_micros,
    iso_week_monday,
    seconds_between,
    utc_date,
    utc_hour,
    utc_literal,
)
from trailbeam.operators.ordering import number_within

PLATFORMS = ("scraper", "code", "scan", "review")

# Relative accuracy for approximate quantiles: 1 / 10,000 keeps every answer's rank within 0.01% of its target.
QUANTILE_ACCURACY = 10_000
# Sketch size for approximate distinct counts: DataSketches HLL with 2^14 buckets (about 0.8% standard error).
# Small groups stay in the sketch's exact coupon lists, so they are not subject to register collisions.
DISTINCT_LG_K = 14


def with_payload(log: DataFrame, **paths: str) -> DataFrame:
    """Add one text column per named payload path, parsing ``event_data`` once."""
    v = "__payload"
    out = J.with_parsed(log, "event_data", v)
    out = out.withColumns({name: J.path_text(v, path) for name, path in paths.items()})
    return out.drop(v)


def event_statistics(log: DataFrame) -> DataFrame:
    """Per platform, event type and UTC day: the number of events and of distinct workflows (correlation ids).

    A workflow spanning two days counts on both, so workflow counts do not add up across days. Spark plans the
    distinct count as a partial aggregation on ``(group, correlation_id)`` before the shuffle.
    """
    return (
        log.select("platform", "event_type", utc_date("timestamp").alias("event_date"), "correlation_id")
        .groupBy("platform", "event_type", "event_date")
        .agg(F.count(F.lit(1)).alias("event_count"), F.countDistinct("correlation_id").alias("workflow_count"))
    )


def approx_distinct(column: str, lg_k: int = DISTINCT_LG_K) -> F.Column:
    """Estimated number of distinct non-null values (a mergeable HLL sketch per group; partial aggregation)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_workflows_per_day(log: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """:func:`event_statistics` with a sketch estimate of distinct workflows: one pass, no distinct shuffle."""
    return (
        log.select("platform", "event_type", utc_date("timestamp").alias("event_date"), "correlation_id")
        .groupBy("platform", "event_type", "event_date")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            approx_distinct("correlation_id", lg_k).alias("workflow_count"),
        )
    )


def project_payload(log: DataFrame) -> DataFrame:
    """Lift workspace, framework, region and severity out of every payload as plain columns."""
    return with_payload(
        log.select("event_id", "event_data"),
        workspace_id=J.WORKSPACE_PATH,
        framework=J.FRAMEWORK_PATH,
        region=J.REGION_PATH,
        severity=J.SEVERITY_PATH,
    ).select("event_id", "workspace_id", "framework", "region", "severity")


def recent_events(log: DataFrame, as_of: str | dt.datetime, days: int = 7) -> DataFrame:
    """Events from ``as_of - days`` on (inclusive, no upper bound), newest first, with payload fields lifted."""
    since = utc_literal(as_of) - F.make_dt_interval(F.lit(days))
    picked = log.filter(F.col("timestamp") >= since).select(
        "event_id", "event_type", "platform", "timestamp", "correlation_id", "event_data"
    )
    return (
        with_payload(picked, workspace_id=J.WORKSPACE_PATH, framework=J.FRAMEWORK_PATH, severity=J.SEVERITY_PATH)
        .drop("event_data")
        .orderBy(F.desc("timestamp"), F.desc("event_id"))
    )


def latest_events(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest events; a tie at the cut-off keeps the larger event_id. Planned as a per-task top-k."""
    return (
        log.select("event_id", "event_type", "platform", "timestamp")
        .orderBy(F.desc("timestamp"), F.desc("event_id"))
        .limit(n)
    )


def lookup_events(log: DataFrame, ids: DataFrame, id_col: str = "event_id") -> DataFrame:
    """Stored events whose event_id equals one of ``ids`` ignoring case; each event once.

    A left semi join: the id table is never multiplied into the result, and adaptive execution broadcasts it
    only when its measured size is under the broadcast threshold.
    """
    keys = ids.select(F.lower(F.col(id_col)).alias("__key")).where(F.col("__key").isNotNull())
    return log.join(keys, F.lower(log["event_id"]) == keys["__key"], "left_semi")


def filter_events(log: DataFrame, platform: str | None = None, event_type: str | None = None) -> DataFrame:
    """Events of one platform and/or one event type, compared exactly."""
    out = log
    if platform is not None:
        out = out.filter(F.col("platform") == platform)
    if event_type is not None:
        out = out.filter(F.col("event_type") == event_type)
    return out


def events_between(log: DataFrame, start: str | dt.datetime, end: str | dt.datetime) -> DataFrame:
    """Events with ``start <= timestamp < end`` on event time."""
    return log.filter((F.col("timestamp") >= utc_literal(start)) & (F.col("timestamp") < utc_literal(end)))


def correlation_trail(log: DataFrame) -> DataFrame:
    """Every workflow trail's events numbered from 1 by timestamp, then event_id."""
    trails = log.where(F.col("correlation_id").isNotNull()).select(
        "correlation_id", "event_id", "event_type", "platform", "timestamp"
    )
    return number_within(trails, "correlation_id", "timestamp", "event_id").select(
        "correlation_id", F.col("seq").cast("int").alias("seq"), "event_id", "event_type", "platform", "timestamp"
    )


def user_trail(log: DataFrame) -> DataFrame:
    """Every user's events numbered from 1 by timestamp, then event_id. Hot users are split by hour."""
    users = log.where(F.col("user_id").isNotNull()).select("user_id", "event_id", "event_type", "platform", "timestamp")
    return number_within(users, "user_id", "timestamp", "event_id").select(
        "user_id", F.col("seq").cast("long").alias("seq"), "event_id", "event_type", "platform", "timestamp"
    )


def filter_payload(
    log: DataFrame,
    framework: str | None = None,
    region: str | None = None,
    severities: Sequence[str] | None = None,
) -> DataFrame:
    """Events whose payload framework, region and severity match exactly; a NULL value never matches."""
    out = with_payload(
        log.select("event_id", "timestamp", "event_data"),
        framework=J.FRAMEWORK_PATH,
        region=J.REGION_PATH,
        severity=J.SEVERITY_PATH,
    )
    if framework is not None:
        out = out.filter(F.col("framework") == framework)
    if region is not None:
        out = out.filter(F.col("region") == region)
    if severities is not None:
        out = out.filter(F.col("severity").isin(list(severities)))
    return out.select("event_id", "timestamp", "framework", "region", "severity")


def event_type_platform_pivot(log: DataFrame, platforms: Sequence[str] = PLATFORMS) -> DataFrame:
    """Counts per event type with one column per platform and ``other`` for any other value (NULL included)."""
    cols = [F.count_if(F.col("platform") == p).alias(p) for p in platforms]
    known = F.coalesce(F.col("platform").isin(list(platforms)), F.lit(False))
    return log.groupBy("event_type").agg(*cols, F.count_if(~known).alias("other"))


def event_version_usage(log: DataFrame) -> DataFrame:
    """Per event type and schema version: rows, first and last event time."""
    return log.groupBy("event_type", "event_version").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def severity_trend_by_framework(log: DataFrame) -> DataFrame:
    """Weekly (ISO, Monday start) counts per payload framework and severity; a NULL severity is its own group."""
    lifted = with_payload(
        log.select("timestamp", "event_data"), framework=J.FRAMEWORK_PATH, severity=J.SEVERITY_PATH
    ).where(F.col("framework").isNotNull())
    return (
        lifted.select(iso_week_monday(utc_date("timestamp")).alias("week_start"), "framework", "severity")
        .groupBy("week_start", "framework", "severity")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def daily_active_users(log: DataFrame) -> DataFrame:
    """Distinct users and events per UTC day and platform."""
    return (
        log.select(utc_date("timestamp").alias("event_date"), "platform", "user_id")
        .groupBy("event_date", "platform")
        .agg(F.countDistinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("event_count"))
    )


def approx_daily_active_users(log: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """:func:`daily_active_users` with a sketch estimate of distinct users."""
    return (
        log.select(utc_date("timestamp").alias("event_date"), "platform", "user_id")
        .groupBy("event_date", "platform")
        .agg(approx_distinct("user_id", lg_k).alias("active_users"), F.count(F.lit(1)).alias("event_count"))
    )


def nearest_rank_quantiles(values: DataFrame, group: str, value: str, targets: dict[str, float]) -> DataFrame:
    """Per group, for each target q the value whose share of the group at or below it is closest to q.

    Works on a histogram of distinct values per group (pre-aggregated map-side), so its size is bounded by the
    number of distinct values, not rows. Exact, and unlike the smallest value reaching q it stays within the
    tolerance when a block of tied values straddles q.
    """
    hist = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = hist.select(
        group,
        value,
        (F.sum("__n").over(running) / F.sum("__n").over(Window.partitionBy(group))).alias("__share"),
    )
    return shares.groupBy(group).agg(
        *[
            F.min(F.struct(F.abs(F.col("__share") - q).alias("d"), F.col(value).alias("v")))["v"].alias(name)
            for name, q in targets.items()
        ]
    )


def payload_size_quantiles(log: DataFrame) -> DataFrame:
    """Payload length in characters per event type: median and 95th percentile by nearest rank, exact maximum."""
    sized = log.select("event_type", F.length("event_data").alias("n"))
    counts = sized.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"), F.max("n").alias("max_chars"))
    q = nearest_rank_quantiles(sized, "event_type", "n", {"p50_chars": 0.5, "p95_chars": 0.95})
    return counts.join(q, "event_type").select(
        "event_type",
        "event_count",
        F.col("p50_chars").cast("int"),
        F.col("p95_chars").cast("int"),
        F.col("max_chars").cast("int"),
    )


def top_correlation_trails(log: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` busiest trails by stored events (ties by correlation_id), with type count and time span."""
    return (
        log.where(F.col("correlation_id").isNotNull())
        .groupBy("correlation_id")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.countDistinct("event_type").alias("distinct_types"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .orderBy(F.desc("event_count"), F.asc("correlation_id"))
        .limit(n)
    )


def hourly_volume_spikes(
    log: DataFrame, baseline_hours: int = 168, min_baseline_hours: int = 24, sigmas: float = 3.0
) -> DataFrame:
    """Hours in which a platform stored more than ``mean + sigmas * stddev`` of its previous week's hourly counts.

    Counts are pre-aggregated to one row per (platform, non-empty hour). Empty hours add nothing to a sum, so the baseline
    needs only their number: the hours of the previous week since the log's first one. A stray event in a far year thus
    costs one row.
    """
    hourly = (
        log.select("platform", utc_hour("timestamp").alias("hour_start"))
        .groupBy("platform", "hour_start")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .withColumn("hour", F.expr("unix_micros(hour_start) div 3600000000"))
    )
    start = log.agg(F.unix_micros(F.min("timestamp"))).first()[0] or 0  # a scalar, from a scan of one column
    week = Window.partitionBy("platform").orderBy("hour").rangeBetween(-baseline_hours, -1)
    count = F.col("event_count").cast("decimal(19,0)")
    total, squares = (F.coalesce(F.sum(x).over(week), F.lit(0)).cast("decimal(38,0)") for x in (count, count * count))
    hours = F.least(F.lit(baseline_hours), F.col("hour") - start // MICROS_PER_HOUR)
    spread = (F.col("hours") * F.col("squares") - F.col("total") * F.col("total")).cast("double")
    scored = (
        hourly.withColumns({"total": total, "squares": squares})
        .withColumn("hours", hours)
        .where(F.col("hours") >= min_baseline_hours)
        .withColumn("baseline_mean", F.col("total").cast("double") / F.col("hours"))
        .withColumn("baseline_stddev", F.sqrt(spread) / F.col("hours"))
    )
    spikes = scored.where(F.col("event_count") > F.col("baseline_mean") + sigmas * F.col("baseline_stddev"))
    return spikes.select("platform", "hour_start", "event_count", "baseline_mean", "baseline_stddev")


def platform_silence_gaps(log: DataFrame, min_hours: float = 6.0) -> DataFrame:
    """Consecutive distinct event times of a platform more than ``min_hours`` apart.

    Two events inside the same hour are less than an hour apart, so only the step from one non-empty hour to the
    next can be a gap of six hours or more. The log is reduced to the first and last time of each (platform,
    hour) before the ordered scan, which then runs over platforms x hours instead of events.
    """
    assert min_hours >= 1.0, "hour buckets are exact only for gaps of an hour or more"
    hours = (
        log.select("platform", "timestamp", utc_hour("timestamp").alias("h"))
        .groupBy("platform", "h")
        .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    )
    w = Window.partitionBy("platform").orderBy("h")
    steps = hours.select(
        "platform", F.lag("last_ts").over(w).alias("gap_start"), F.col("first_ts").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    return steps.select(
        "platform", "gap_start", "gap_end", (seconds_between("gap_end", "gap_start") / 3600.0).alias("gap_hours")
    ).where(F.col("gap_hours") > min_hours)


def user_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each user's events into sessions broken by more than ``gap_minutes`` of silence.

    Events in the same ``gap_minutes``-wide bucket are never more than the gap apart, so sessions are runs of
    non-empty buckets. The log is pre-aggregated to (user, bucket) first, last and count; the ordered scan that
    links buckets into sessions runs on that summary, so the busiest account never sends its events to one task.
    """
    width = gap_minutes * MICROS_PER_MINUTE
    buckets = (
        log.where(F.col("user_id").isNotNull())
        .select("user_id", "timestamp", floor_micros("timestamp", width).alias("b"))
        .groupBy("user_id", "b")
        .agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"), F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("user_id").orderBy("b")
    gap = F.unix_micros("lo") - F.unix_micros(F.lag("hi").over(w))
    starts = buckets.withColumn("starts", F.coalesce((gap > width).cast("int"), F.lit(1)))
    labelled = starts.withColumn(
        "session", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return labelled.groupBy("user_id", "session").agg(
        F.min("lo").alias("session_start"), F.max("hi").alias("session_end"), F.sum("n").alias("event_count")
    ).drop("session")


def ingest_lag(log: DataFrame) -> DataFrame:
    """Store lag in seconds (``created_at - timestamp``, microseconds included) per event."""
    return log.withColumn("lag", seconds_between("created_at", "timestamp"))


def ingest_lag_by_day(log: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per UTC event day: events, events stored more than an hour late, future-dated events, largest lag."""
    return (
        ingest_lag(log.select("timestamp", "created_at"))
        .withColumn("event_date", utc_date("timestamp"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(F.col("lag") > late_seconds).alias("late_count"),
            F.count_if(F.col("lag") < 0).alias("future_count"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def ingest_lag_quantiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile store lag per platform, with the exact event count."""
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (
        ingest_lag(log.select("platform", "timestamp", "created_at"))
        .groupBy("platform")
        .agg(F.count(F.lit(1)).alias("event_count"), q.alias("q"))
        .select("platform", "event_count", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def route_types(log: DataFrame, types: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """Split events into those of the given types and the rest (NULL types go to the rest)."""
    cond = F.coalesce(F.col("event_type").isin(list(types)), F.lit(False))
    return log.filter(cond), log.filter(~cond)
