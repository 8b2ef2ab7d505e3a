"""Ingest of raw topic messages into the audit log, as DataFrame operators.

Each message gets exactly one outcome, the first that applies:

``malformed``  the body is NULL or not exactly one JSON object (trailing text counts as malformed);
``unrouted``   its ``event_type`` is not one of the registered types, compared exactly;
``invalid``    it fails a column rule of the log (see :func:`validate_events`);
``duplicate``  its lower-cased event_id is already stored, or taken by a valid message at a lower
               ``(msg_partition, msg_offset)``, and its payload equals that first one's as a JSON value;
``conflict``   as duplicate, but the payload differs;
``stored``     appended to the log with a new id.

The operators are pure functions of the messages and the log, so a streaming job can run them on each
micro-batch against the log written so far. Event time is never used to drop anything: late and old events are
stored like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailbeam.functions import json as J
from trailbeam.functions.time import utc_date
from trailbeam.functions.uuid import UUID_PATTERN, is_uuid

# The event types the consumer registers a handler for, in registration order.
REGISTERED_TYPES = (
    "RegulatoryUpdate",
    "LawFetched",
    "SpecGenerated",
    "SpecUpdated",
    "SpecRequested",
    "AuditStarted",
    "AuditCompleted",
    "ViolationFound",
    "ScanRequested",
    "DocumentUploaded",
    "ComplianceCheck",
    "GapIdentified",
    "ReviewRequested",
    "WorkflowStarted",
    "WorkflowComplete",
    "ValidationStatus",
)

OUTCOMES = ("malformed", "unrouted", "invalid", "duplicate", "conflict", "stored")
STORAGE_ERRORS = ("invalid", "duplicate", "conflict")

# ISO-8601 date-time with a Z or +hh:mm offset, as published on the wire.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

PLATFORM_MAX = 50
ID_MAX = 255

POSITION = ("msg_partition", "msg_offset")
PARSED = "__v"


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per topic position: redelivered copies of a position are identical, so any one is kept."""
    return raw.dropDuplicates(list(POSITION))


def decode_events(messages: DataFrame) -> DataFrame:
    """Decode message bodies into envelope columns, keeping the body text as ``event_data``.

    Adds ``well_formed`` (exactly one JSON object) and the checks :func:`validate_events` needs. Envelope strings
    are taken as sent; a member of another JSON type gives NULL. ``event_version`` is set only for a JSON integer.
    ``timestamp`` is the parsed UTC instant, ``msg_timestamp`` when the member is absent, NULL when it is null or
    not ISO-8601 with an offset.
    """
    return _decode(messages).drop(PARSED)


def _decode(messages: DataFrame) -> DataFrame:
    """As :func:`decode_events`, with the parsed body in column ``PARSED``."""
    v = PARSED
    d = messages.withColumn(v, J.parse("value"))
    ts_text = J.member_string(v, "timestamp")
    ts_valid = F.coalesce(ts_text.rlike(ISO_TIMESTAMP) & F.try_to_timestamp(ts_text).isNotNull(), F.lit(False))
    d = d.withColumns(
        {
            "well_formed": J.is_single_object("value"),
            "event_id": J.member_string(v, "event_id"),
            "event_version": J.member_integer(v, "event_version"),
            "event_type": J.member_string(v, "event_type"),
            "platform": J.member_string(v, "platform"),
            "correlation_id": J.member_string(v, "correlation_id"),
            "user_id": J.member_string(v, "user_id"),
            "__ts_present": J.member_present(v, "timestamp"),
            "__ts_valid": ts_valid,
            "__corr_type": J.member_type(v, "correlation_id"),
            "__user_type": J.member_type(v, "user_id"),
        }
    )
    d = d.withColumn(
        "timestamp",
        F.when(~F.col("__ts_present"), F.col("msg_timestamp")).when(F.col("__ts_valid"), F.try_to_timestamp(ts_text)),
    )
    return d.withColumn("event_data", F.col("value"))


def routed(decoded: DataFrame) -> DataFrame:
    """Add ``routed``: the event type is a registered one, exactly (case, spaces and Unicode variants differ)."""
    return decoded.withColumn("routed", F.coalesce(F.col("event_type").isin(*REGISTERED_TYPES), F.lit(False)))


def _optional_string_fails(type_col: str, text: str) -> F.Column:
    present = F.col(type_col).isNotNull() & (F.col(type_col) != "VOID")
    too_long = F.coalesce(F.length(text) > ID_MAX, F.lit(False))
    return present & ((F.col(type_col) != "STRING") | too_long)


def validate_events(decoded: DataFrame) -> DataFrame:
    """Add ``reasons``, every failed column rule in order, and ``valid`` when there is none.

    ``event_id``: not a hyphenated 8-4-4-4-12 hex UUID; ``event_version``: absent or not a JSON integer;
    ``platform``: absent, not a string, empty or over 50 characters; ``correlation_id``, ``user_id``: present,
    not null, and not a string of at most 255 characters; ``timestamp``: present but null or unparsable.
    """
    checks = [
        ("event_id", ~is_uuid(F.col("event_id"))),
        ("event_version", F.col("event_version").isNull()),
        (
            "platform",
            F.col("platform").isNull() | (F.length("platform") == 0) | (F.length("platform") > PLATFORM_MAX),
        ),
        ("correlation_id", _optional_string_fails("__corr_type", "correlation_id")),
        ("user_id", _optional_string_fails("__user_type", "user_id")),
        ("timestamp", F.col("__ts_present") & ~F.col("__ts_valid")),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return decoded.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def classify(raw: DataFrame) -> DataFrame:
    """Decode, route and validate distinct messages; add ``stage`` (malformed, unrouted, invalid or NULL)."""
    checked = validate_events(routed(_decode(distinct_messages(raw))))
    stage = (
        F.when(~F.col("well_formed"), F.lit("malformed"))
        .when(~F.col("routed"), F.lit("unrouted"))
        .when(~F.col("valid"), F.lit("invalid"))
    )
    key = F.when(F.col("well_formed") & is_uuid(F.col("event_id")), F.lower("event_id"))
    out = checked.withColumn("stage", stage).withColumn("key", key)
    # Digest of an accepted message's payload, computed once here for every later comparison.
    return out.withColumn("digest", F.when(F.col("stage").isNull(), payload_digest(PARSED))).drop(PARSED)


def payload_digest(parsed: str) -> F.Column:
    """SHA-256 of ``event_data`` as a JSON value, whatever the case of its event_id (``key`` in lower case).

    ``parsed`` names the column that holds it as a variant.
    """
    return F.sha2(J.canonical_payload("event_data", F.col("key"), parsed), 256)


def event_digests(events: DataFrame) -> DataFrame:
    """``key, digest`` of stored events, given as ``key, event_data``."""
    return J.with_parsed(events, out=PARSED).select("key", payload_digest(PARSED).alias("digest"))


ID_PREFIX = 6
MAX_RANGES = 64


def id_ranges(keys: DataFrame) -> list[tuple[str, str]]:
    """At most 64 ranges that cover the lower-cased ids in ``keys``, cut at the widest gaps between them.

    Ids are ordered by time, so their first digits are few: about five for each day. Only those go to the driver.
    """
    rows = keys.select(F.left("key", F.lit(ID_PREFIX)).alias("p")).distinct().collect()
    prefixes = sorted(row["p"] for row in rows)
    gaps = sorted(range(1, len(prefixes)), key=lambda i: int(prefixes[i - 1], 16) - int(prefixes[i], 16))
    cuts = [0, *sorted(gaps[: MAX_RANGES - 1]), len(prefixes)]
    return [(prefixes[a], prefixes[b - 1]) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]


def within_id_ranges(events: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Keep rows whose id can equal (ignoring case) a key in ``keys``, by ranges Parquet can prune.

    Every casing of an id lies between its upper- and lower-case forms, so ``upper(first) <= id <= last`` keeps every
    candidate. With files ordered by time-ordered ids, other row groups are skipped, also when a single id is very old.
    """
    wanted = F.lit(False)
    for first, last in id_ranges(keys):
        wanted |= (F.col(column) >= first.upper()) & (F.col(column) <= last + "g")  # g follows every hex digit
    return events.where(wanted)


def stored_digests(log: DataFrame, accepted: DataFrame) -> DataFrame:
    """``key, digest`` of the log's events whose ids the accepted messages use, read from their payloads."""
    keys = accepted.select("key").distinct()
    return event_digests(
        within_id_ranges(log.select("event_id", "event_data"), "event_id", keys)
        .select(F.lower("event_id").alias("key"), "event_data")
        .join(keys, "key", "left_semi")
    )


def winners(accepted: DataFrame, known: DataFrame) -> DataFrame:
    """Per lower-cased event_id: the winning candidate ``w`` (its stored row first, else the lowest position).

    ``known`` holds ``key, digest`` of stored events. A partial aggregation picks the winner before the shuffle, so an
    id repeated many times is reduced map-side.
    """
    sent = accepted.select("key", F.lit(1).alias("src"), *POSITION, "digest")
    stored = known.select(
        "key",
        F.lit(0).alias("src"),
        F.lit(-1).cast("int").alias("msg_partition"),
        F.lit(-1).cast("long").alias("msg_offset"),
        "digest",
    )
    return stored.unionByName(sent).groupBy("key").agg(
        F.min(F.struct("src", "msg_partition", "msg_offset", "digest")).alias("w")
    )


def _decide(messages: DataFrame, first: DataFrame) -> DataFrame:
    """Join accepted messages to their id's winner and name the outcome (new, duplicate or conflict)."""
    joined = messages.join(first, "key", "inner")
    is_winner = (
        (F.col("w.src") == 1)
        & (F.col("w.msg_partition") == F.col("msg_partition"))
        & (F.col("w.msg_offset") == F.col("msg_offset"))
    )
    outcome = (
        F.when(is_winner, F.lit("new"))
        .when(F.col("digest") == F.col("w.digest"), F.lit("duplicate"))
        .otherwise(F.lit("conflict"))
    )
    return joined.withColumn("outcome", outcome)


def dedup_events(valid: DataFrame, log: DataFrame) -> DataFrame:
    """Decide new, duplicate or conflict for valid routed messages against the log and each other.

    The winner of an id is its stored row, else the valid message with the lowest ``(msg_partition,
    msg_offset)``. A repeat is a duplicate when its payload equals the winner's as a JSON value (member order,
    white space, number spelling and the case of event_id aside), else a conflict.
    """
    decided = _decide(valid.select(*POSITION, "key", "digest"), winners(valid, stored_digests(log, valid)))
    return decided.select(*POSITION, F.col("key").alias("event_id"), "outcome")


def assign_ids(new_events: DataFrame, floor: int, buckets: int | None = None, key: str = "event_id") -> DataFrame:
    """Give each new event a unique id above ``floor``; the same set of keys always gets the same ids.

    Keys are hashed into ``buckets`` (by default the session's shuffle parallelism, so bucket size follows the
    cluster's partition sizing); rows are numbered within their bucket and shifted by the sizes of earlier
    buckets. The offsets come from a window over the per-bucket counts, a table of at most ``buckets`` rows that
    is broadcast back; no window spans the events themselves.
    """
    if buckets is None:
        buckets = max(64, int(new_events.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    with_bucket = new_events.withColumn("__bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    counts = with_bucket.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__bucket", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    w = Window.partitionBy("__bucket").orderBy(key)
    return (
        with_bucket.join(F.broadcast(offsets), "__bucket", "inner")
        .withColumn("id", (F.lit(floor + 1) + F.col("__offset") + F.row_number().over(w) - 1).cast("long"))
        .drop("__bucket", "__offset")
    )


LOG_COLUMNS = (
    "id",
    "event_id",
    "event_version",
    "event_type",
    "platform",
    "timestamp",
    "correlation_id",
    "user_id",
    "event_data",
    "created_at",
)


def ingest_outcomes(
    raw: DataFrame,
    log: DataFrame | None,
    floor: int | None = None,
    store_time=None,
    classified: DataFrame | None = None,
    with_ids: bool = True,
    first: DataFrame | None = None,
) -> DataFrame:
    """One outcome per distinct message against ``log``, with the new log row for stored messages.

    Columns: position, ``outcome``, ``reason`` (free text for rejects), the log columns (set for stored rows,
    ``event_id`` lower-cased whenever it is a valid UUID) and ``event_date`` (UTC date of event time).
    ``floor`` is the largest id already used; it is read from the log when not given. ``with_ids=False`` skips
    id assignment when only outcomes are needed (counters). With ``first`` (:func:`winners` of the accepted messages)
    and ``floor`` the log itself isn't read. Several branches read the winners too, so a caller best persists them.

    Plan: messages are classified once; accepted ones feed the per-id winners table, which also carries the new
    id of every winning message; one left join brings winners back to all messages. Messages without an id to
    decide on join on a unique placeholder key, so they spread over tasks instead of meeting on a NULL key.

    The classified messages feed several branches; pass ``classified`` (``classify(raw)``, persisted or
    checkpointed by the caller) so they are computed once.
    """
    if classified is None:
        classified = classify(raw)
    if first is None:
        accepted = classified.where(F.col("stage").isNull())
        first = winners(accepted, stored_digests(log, accepted))
    if with_ids:
        new_keys = assign_ids(first.where(F.col("w.src") == 1).select("key"), floor_of(log, floor), key="key")
        first = first.join(new_keys, "key", "left")
    else:
        first = first.withColumn("id", F.lit(None).cast("long"))
    join_key = F.when(F.col("stage").isNull(), F.col("key")).otherwise(
        F.concat(F.lit("#"), F.col("msg_partition").cast("string"), F.lit(":"), F.col("msg_offset").cast("string"))
    )
    merged = classified.withColumn("__jk", join_key).join(
        first.withColumnRenamed("key", "__jk"), "__jk", "left"
    )
    is_winner = (
        (F.col("w.src") == 1)
        & (F.col("w.msg_partition") == F.col("msg_partition"))
        & (F.col("w.msg_offset") == F.col("msg_offset"))
    )
    same = F.col("digest") == F.col("w.digest")
    outcome = F.coalesce(
        F.col("stage"),
        F.when(is_winner, F.lit("stored")).when(same, F.lit("duplicate")).otherwise(F.lit("conflict")),
    )
    reason = (
        F.when(F.col("stage") == "invalid", F.array_join("reasons", ","))
        .when(F.col("stage") == "unrouted", F.lit("unregistered event_type"))
        .when(F.col("stage") == "malformed", F.lit("not exactly one JSON object"))
        .when(F.col("__outcome") == "duplicate", F.lit("event_id already stored"))
        .when(F.col("__outcome") == "conflict", F.lit("event_id already stored with another payload"))
    )
    now = store_time if store_time is not None else F.current_timestamp()
    shaped = merged.withColumn("__outcome", outcome).select(
        *POSITION,
        F.col("__outcome").alias("outcome"),
        reason.alias("reason"),
        F.col("key").alias("event_id"),
        "event_version",
        "event_type",
        "platform",
        "timestamp",
        "correlation_id",
        "user_id",
        "event_data",
        now.alias("created_at"),
        F.when(F.col("__outcome") == "stored", F.col("id")).alias("id"),
    )
    return shaped.withColumn("event_date", utc_date("timestamp"))


def floor_of(log: DataFrame, floor: int | None) -> int:
    """The largest id in use: ``floor`` when given, else read from the log."""
    if floor is not None:
        return floor
    return log.agg(F.max("id")).first()[0] or 0


def ingest_counts(outcomes: DataFrame) -> DataFrame:
    """Totals over outcomes: consumed (routed messages) = stored + storage errors; malformed and unrouted apart."""
    n = {o: F.count_if(F.col("outcome") == o) for o in OUTCOMES}
    storage = n["invalid"] + n["duplicate"] + n["conflict"]
    return outcomes.agg(
        (n["stored"] + storage).alias("consumed"),
        n["stored"].alias("stored"),
        storage.alias("storage_errors"),
        n["malformed"].alias("malformed"),
        n["unrouted"].alias("unrouted"),
    )


def ingest_errors(outcomes: DataFrame) -> DataFrame:
    """Error totals by type, all three rows present: storage (invalid, duplicate, conflict), malformed, unrouted."""
    label = F.when(F.col("outcome").isin(*STORAGE_ERRORS), F.lit("storage")).when(
        F.col("outcome").isin("malformed", "unrouted"), F.col("outcome")
    )
    counted = outcomes.select(label.alias("error_type")).where(F.col("error_type").isNotNull()).groupBy(
        "error_type"
    ).agg(F.count(F.lit(1)).alias("error_count"))
    spark = outcomes.sparkSession
    types = spark.createDataFrame([("storage",), ("malformed",), ("unrouted",)], "error_type string")
    return types.join(counted, "error_type", "left").select(
        "error_type", F.coalesce("error_count", F.lit(0)).cast("long").alias("error_count")
    )


__all__ = [
    "REGISTERED_TYPES",
    "UUID_PATTERN",
    "assign_ids",
    "classify",
    "decode_events",
    "dedup_events",
    "distinct_messages",
    "ingest_counts",
    "ingest_errors",
    "ingest_outcomes",
    "routed",
    "validate_events",
]


def redelivery_summary(raw: DataFrame) -> DataFrame:
    """Per topic partition: landed rows, distinct messages, redelivered rows and producer retries.

    A retry is a message whose non-null body is byte-equal to that of a message at a lower offset of the same
    partition. Bodies are grouped by their SHA-256 digest and length, so the shuffle carries fixed-size keys
    instead of whole payloads.
    """
    landed = raw.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.countDistinct("msg_offset").alias("messages")
    )
    bodies = (
        distinct_messages(raw.where(F.col("value").isNotNull()))
        .select("msg_partition", F.sha2("value", 256).alias("digest"), F.length("value").alias("n"))
        .groupBy("msg_partition", "digest", "n")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    retries = bodies.groupBy("msg_partition").agg(F.sum(F.col("copies") - 1).alias("retried_messages"))
    return landed.join(retries, "msg_partition", "left").select(
        "msg_partition",
        "landed_rows",
        "messages",
        (F.col("landed_rows") - F.col("messages")).alias("redelivered_rows"),
        F.coalesce("retried_messages", F.lit(0)).cast("long").alias("retried_messages"),
    )


def quarantine_report(outcomes: DataFrame) -> DataFrame:
    """Rejected messages per outcome, reason and UTC day of the message's event time (NULL when unknown)."""
    return (
        outcomes.where(F.col("outcome") != "stored")
        .groupBy("outcome", "reason", "event_date")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
