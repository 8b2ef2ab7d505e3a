"""Audit-log jobs over a folder of tables, with the parameters they run with.

Each job reads ``audit_log`` (and other tables where named) from ``<folder>/<table>.parquet`` and returns a
DataFrame. Where plain SQL can state the same result, the SQL is kept beside the job (``*_SQL``) so tests can run
it in DuckDB over the same files, registered as views under the table names, and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailbeam.operators import audit as ops
from trailbeam.operators.seals import seal_days
from trailbeam.session import ensure_settings, job_dir
from trailbeam.sources.tables import read_tables

AS_OF = "2024-03-15T00:00:00Z"
RANGE_START = "2024-02-12T00:00:00Z"
RANGE_END = "2024-02-13T00:00:00Z"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    ensure_settings(spark)
    return read_tables(spark, folder, "audit_log")[0]


def event_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily events and distinct workflows per platform and event type."""
    return ops.event_statistics(_log(spark, folder))


EVENT_STATISTICS_SQL = """
SELECT platform, event_type, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
       COUNT(*) AS event_count, COUNT(DISTINCT correlation_id) AS workflow_count
FROM audit_log GROUP BY ALL
"""


def recent_events(spark: SparkSession, folder: str) -> DataFrame:
    """The week before 2024-03-15 (and anything later), newest first, with payload fields."""
    return ops.recent_events(_log(spark, folder), AS_OF, days=7)


RECENT_EVENTS_SQL = """
SELECT event_id, event_type, platform, "timestamp", correlation_id,
       json_extract_string(try_cast(event_data AS JSON), '$.workspace_id') AS workspace_id,
       json_extract_string(try_cast(event_data AS JSON), '$.jurisdiction.framework') AS framework,
       json_extract_string(try_cast(event_data AS JSON), '$.risk_context.change_severity') AS severity
FROM audit_log WHERE "timestamp" >= TIMESTAMPTZ '2024-03-08 00:00:00+00'
"""


def latest_events(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest events of the log."""
    return ops.latest_events(_log(spark, folder), 10)


LATEST_EVENTS_SQL = """
SELECT event_id, event_type, platform, "timestamp" FROM audit_log
ORDER BY "timestamp" DESC, event_id DESC LIMIT 10
"""


def project_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Workspace, framework, region and severity of every stored payload."""
    return ops.project_payload(_log(spark, folder))


def lookup_events(spark: SparkSession, folder: str) -> DataFrame:
    """The stored events that recorded workflow runs name as their triggers."""
    ensure_settings(spark)
    log, history = read_tables(spark, folder, "audit_log", "workflow_history")
    return ops.lookup_events(log, history, "trigger_event_id")


LOOKUP_EVENTS_SQL = """
SELECT * FROM audit_log
WHERE lower(event_id) IN (SELECT lower(trigger_event_id) FROM workflow_history WHERE trigger_event_id IS NOT NULL)
"""


def filter_events(spark: SparkSession, folder: str) -> DataFrame:
    """Violations found by the scan platform."""
    return ops.filter_events(_log(spark, folder), platform="scan", event_type="ViolationFound").select(
        "id", "event_id", "event_type", "platform", "timestamp", "correlation_id", "user_id"
    )


FILTER_EVENTS_SQL = """
SELECT id, event_id, event_type, platform, "timestamp", correlation_id, user_id FROM audit_log
WHERE platform = 'scan' AND event_type = 'ViolationFound'
"""


def events_between(spark: SparkSession, folder: str) -> DataFrame:
    """Events of 2024-02-12 (UTC) by event time."""
    return ops.events_between(_log(spark, folder), RANGE_START, RANGE_END).select(
        "id", "event_id", "event_type", "platform", "timestamp"
    )


EVENTS_BETWEEN_SQL = """
SELECT id, event_id, event_type, platform, "timestamp" FROM audit_log
WHERE "timestamp" >= TIMESTAMPTZ '2024-02-12 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-02-13 00:00:00+00'
"""


def correlation_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Every workflow trail in time order."""
    return ops.correlation_trail(_log(spark, folder))


CORRELATION_TRAIL_SQL = """
SELECT correlation_id,
       CAST(row_number() OVER (PARTITION BY correlation_id ORDER BY "timestamp", event_id) AS INTEGER) AS seq,
       event_id, event_type, platform, "timestamp"
FROM audit_log WHERE correlation_id IS NOT NULL
"""


def user_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's events in time order."""
    return ops.user_trail(_log(spark, folder))


USER_TRAIL_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", event_id) AS seq,
       event_id, event_type, platform, "timestamp"
FROM audit_log WHERE user_id IS NOT NULL
"""


def filter_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Severe SOC2 events in the EU, by payload."""
    return ops.filter_payload(_log(spark, folder), framework="SOC2", region="EU", severities=["high", "critical"])


def event_type_platform_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events per type, one column per platform."""
    return ops.event_type_platform_pivot(_log(spark, folder))


EVENT_TYPE_PLATFORM_PIVOT_SQL = """
SELECT event_type,
       count(*) FILTER (WHERE platform = 'scraper') AS scraper,
       count(*) FILTER (WHERE platform = 'code') AS code,
       count(*) FILTER (WHERE platform = 'scan') AS scan,
       count(*) FILTER (WHERE platform = 'review') AS review,
       count(*) FILTER (WHERE platform IS NULL OR platform NOT IN ('scraper', 'code', 'scan', 'review')) AS other
FROM audit_log GROUP BY event_type
"""


def event_version_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Schema versions per event type, with counts and time span."""
    return ops.event_version_usage(_log(spark, folder))


EVENT_VERSION_USAGE_SQL = """
SELECT event_type, event_version, count(*) AS event_count, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen
FROM audit_log GROUP BY ALL
"""


def severity_trend_by_framework(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly event counts per payload framework and severity."""
    return ops.severity_trend_by_framework(_log(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per UTC day and platform."""
    return ops.daily_active_users(_log(spark, folder))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, platform,
       count(DISTINCT user_id) AS active_users, count(*) AS event_count
FROM audit_log GROUP BY ALL
"""


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per UTC day and platform."""
    return ops.approx_daily_active_users(_log(spark, folder))


def approx_workflows_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily event statistics with estimated distinct workflows."""
    return ops.approx_workflows_per_day(_log(spark, folder))


def payload_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Payload size profile per event type."""
    return ops.payload_size_quantiles(_log(spark, folder))


def top_correlation_trails(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred busiest workflow trails."""
    return ops.top_correlation_trails(_log(spark, folder), 100)


TOP_CORRELATION_TRAILS_SQL = """
SELECT correlation_id, count(*) AS event_count, count(DISTINCT event_type) AS distinct_types,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM audit_log WHERE correlation_id IS NOT NULL GROUP BY correlation_id
ORDER BY event_count DESC, correlation_id ASC LIMIT 100
"""


def hourly_volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a platform stored far more events than in its previous week."""
    return ops.hourly_volume_spikes(_log(spark, folder))


HOURLY_VOLUME_SPIKES_SQL = """
WITH hourly AS (
  SELECT platform, date_trunc('hour', timezone('UTC', "timestamp")) AS h, count(*) AS n FROM audit_log GROUP BY ALL
), bounds AS (SELECT min(h) AS lo, max(h) AS hi FROM hourly),
grid AS (
  SELECT p.platform, g.h FROM (SELECT DISTINCT platform FROM hourly) p,
       (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM bounds) g
), dense AS (
  SELECT grid.platform, grid.h, coalesce(hourly.n, 0) AS n FROM grid LEFT JOIN hourly USING (platform, h)
), scored AS (
  SELECT platform, h, n,
    count(*) OVER w AS nb, avg(n) OVER w AS m, stddev_pop(n) OVER w AS s
  FROM dense WINDOW w AS (PARTITION BY platform ORDER BY h ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
)
SELECT platform, timezone('UTC', h) AS hour_start, n AS event_count, m AS baseline_mean, s AS baseline_stddev
FROM scored WHERE nb >= 24 AND n > m + 3 * s
"""


def platform_silence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of more than six hours in which a platform stored no events."""
    return ops.platform_silence_gaps(_log(spark, folder), 6.0)


PLATFORM_SILENCE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT platform, "timestamp" AS ts FROM audit_log),
s AS (SELECT platform, lag(ts) OVER (PARTITION BY platform ORDER BY ts) AS gap_start, ts AS gap_end FROM t)
SELECT platform, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM s WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 6 * 3600000000
"""


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's sessions, split by more than thirty minutes of silence."""
    return ops.user_sessions(_log(spark, folder), 30)


USER_SESSIONS_SQL = """
WITH e AS (
  SELECT user_id, "timestamp" AS ts,
         CASE WHEN lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") IS NULL
                OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp"))
                   > 30 * 60000000 THEN 1 ELSE 0 END AS starts
  FROM audit_log WHERE user_id IS NOT NULL
), s AS (
  SELECT user_id, ts, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, starts DESC ROWS UNBOUNDED PRECEDING) AS k
  FROM e
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count FROM s GROUP BY user_id, k
"""


def ingest_lag_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Late and future-dated events per event day, with the largest store lag."""
    return ops.ingest_lag_by_day(_log(spark, folder))


INGEST_LAG_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, count(*) AS event_count,
       count(*) FILTER (WHERE (epoch_us(created_at) - epoch_us("timestamp")) / 1e6 > 3600) AS late_count,
       count(*) FILTER (WHERE epoch_us(created_at) - epoch_us("timestamp") < 0) AS future_count,
       max((epoch_us(created_at) - epoch_us("timestamp")) / 1e6) AS max_lag_seconds
FROM audit_log GROUP BY ALL
"""


def ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store-lag percentiles per platform."""
    return ops.ingest_lag_quantiles(_log(spark, folder))


PROJECT_PAYLOAD_SQL = """
SELECT event_id,
       json_extract_string(try_cast(event_data AS JSON), '$.workspace_id') AS workspace_id,
       json_extract_string(try_cast(event_data AS JSON), '$.jurisdiction.framework') AS framework,
       json_extract_string(try_cast(event_data AS JSON), '$.jurisdiction.region') AS region,
       json_extract_string(try_cast(event_data AS JSON), '$.risk_context.change_severity') AS severity
FROM audit_log
"""

FILTER_PAYLOAD_SQL = """
SELECT * FROM (
  SELECT event_id, "timestamp",
         json_extract_string(try_cast(event_data AS JSON), '$.jurisdiction.framework') AS framework,
         json_extract_string(try_cast(event_data AS JSON), '$.jurisdiction.region') AS region,
         json_extract_string(try_cast(event_data AS JSON), '$.risk_context.change_severity') AS severity
  FROM audit_log)
WHERE framework = 'SOC2' AND region = 'EU' AND severity IN ('high', 'critical')
"""

SEVERITY_TREND_BY_FRAMEWORK_SQL = """
SELECT CAST(date_trunc('week', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS week_start,
       json_extract_string(try_cast(event_data AS JSON), '$.jurisdiction.framework') AS framework,
       json_extract_string(try_cast(event_data AS JSON), '$.risk_context.change_severity') AS severity,
       count(*) AS event_count
FROM audit_log
WHERE json_extract_string(try_cast(event_data AS JSON), '$.jurisdiction.framework') IS NOT NULL
GROUP BY ALL
"""


def seal_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Seal the log day by day and store the seals in a table of their own."""
    seals = f"{job_dir(spark, 'seals')}/seals"
    seal_days(_log(spark, folder)).write.parquet(seals)
    return spark.read.parquet(seals)


SEAL_AUDIT_LOG_SQL = """
WITH RECURSIVE
rows_ AS (SELECT id, created_at, sha256(concat(
    length(id::text) || ':' || id, length(event_id) || ':' || event_id,
    length(event_version::text) || ':' || event_version, length(event_type) || ':' || event_type,
    length(platform) || ':' || platform, length(epoch_us("timestamp")::text) || ':' || epoch_us("timestamp"),
    coalesce(length(correlation_id) || ':' || correlation_id, '-'), coalesce(length(user_id) || ':' || user_id, '-'),
    coalesce(length(event_data) || ':' || event_data, '-'),
    length(epoch_us(created_at)::text) || ':' || epoch_us(created_at))) AS h FROM audit_log),
minutes AS (SELECT epoch_us(created_at) // 60000000 AS m, count(*) AS n, sha256(string_agg(h, '' ORDER BY id)) AS h
            FROM rows_ GROUP BY m),
days AS (SELECT m // 1440 AS d, sum(n) AS n, sha256(string_agg(h, '' ORDER BY m)) AS h, row_number() OVER (ORDER BY m // 1440) AS i
         FROM minutes GROUP BY m // 1440),
chain AS (SELECT d, n, h, i, sha256(h) AS seal FROM days WHERE i = 1
          UNION ALL SELECT days.d, days.n, days.h, days.i, sha256(chain.seal || days.h)
          FROM chain JOIN days ON days.i = chain.i + 1)
SELECT DATE '1970-01-01' + d::INT AS sealed_day, n::BIGINT AS event_count, h AS day_hash, seal FROM chain
"""
