"""Ingest jobs over a folder of tables: each stage on its own, and the streaming job end to end.

``event_messages`` is the landed topic and ``audit_log`` the log so far. Streaming jobs work in a new folder under
the shared folder (``spark.checkpoint.dir``) and never write into the folder of tables: the stored log is the base
table plus the batches the job publishes.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailbeam.operators import ingest as ops
from trailbeam.session import ensure_settings, job_dir, shared_dir
from trailbeam.sources.tables import read_tables
from trailbeam.sources.topic import event_source, land_topic
from trailbeam.streaming.indexes import IDS, Index
from trailbeam.streaming.ingest import run_id_of, run_until_drained, start_ingest
from trailbeam.streaming.store import LogStore

OUTCOME_COLUMNS = ("msg_partition", "msg_offset", "outcome", "event_id", "id")


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    ensure_settings(spark)
    return read_tables(spark, folder, *names)


def read_event_source(spark: SparkSession, folder: str) -> DataFrame:
    """Read the topic as a stream from its earliest position; one row per message, nothing parsed."""
    from trailbeam.streaming.source import deliver_once

    ensure_settings(spark)
    work = job_dir(spark, "event-source")
    stream = event_source(spark, folder, file_name="event_messages.parquet")
    query = deliver_once(stream, f"{work}/messages", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/messages").select(
        "msg_partition", "msg_offset", "msg_key", "value", "msg_timestamp"
    )


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope columns of every message that is exactly one JSON object."""
    (raw,) = _read(spark, folder, "event_messages")
    return ops.decode_events(ops.distinct_messages(raw)).where(F.col("well_formed")).select(
        "msg_partition", "msg_offset", "event_id", "event_version", "event_type", "platform", "timestamp",
        "correlation_id", "user_id", "event_data",
    )


def route_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Registered or not, per well-formed message."""
    (raw,) = _read(spark, folder, "event_messages")
    decoded = ops.routed(ops.decode_events(ops.distinct_messages(raw))).where(F.col("well_formed"))
    return decoded.select("msg_partition", "msg_offset", "event_type", "routed")


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Column-rule checks of routed messages; failures are written to a quarantine folder with their reasons."""
    (raw,) = _read(spark, folder, "event_messages")
    checked = ops.classify(raw).where(F.col("well_formed") & F.col("routed"))
    result = checked.select("msg_partition", "msg_offset", "valid", "reasons")
    quarantine = job_dir(spark, "quarantine")
    checked.where(~F.col("valid")).select("msg_partition", "msg_offset", "reasons", "value").write.parquet(quarantine)
    return result


def _classified(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Classified messages, checkpointed once into the shared folder because several branches read them."""
    raw, log = _read(spark, folder, "event_messages", "audit_log")
    shared_dir(spark)
    return ops.classify(raw).checkpoint(eager=True), log


def batch_outcomes(spark: SparkSession, folder: str, floor: int | None = None, with_ids: bool = True) -> DataFrame:
    """Batch outcomes of ingesting the folder's topic into its log."""
    classified, log = _classified(spark, folder)
    return ops.ingest_outcomes(classified, log, floor=floor, classified=classified, with_ids=with_ids)


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """New, duplicate or conflict for every valid routed message against the log and earlier positions."""
    classified, log = _classified(spark, folder)
    return ops.dedup_events(classified.where(F.col("stage").isNull()), log)


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids for the events ingest stores, above every id in the log."""
    outcomes = batch_outcomes(spark, folder)
    return outcomes.where(F.col("outcome") == "stored").select("event_id", "id")


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Consumed, stored and error totals of ingesting the topic into the log."""
    return ops.ingest_counts(batch_outcomes(spark, folder, floor=0, with_ids=False))


def ingest_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Error totals by type of ingesting the topic into the log."""
    return ops.ingest_errors(batch_outcomes(spark, folder, floor=0, with_ids=False))


def stream_into(spark: SparkSession, folder: str, store: LogStore, checkpoint: str, **source_options) -> str:
    """Stream the topic into the store until no message is left; returns the run's name."""
    source = event_source(spark, **source_options) if source_options else event_source(
        spark, folder, file_name="event_messages.parquet"
    )
    run_until_drained(lambda: start_ingest(source, store, checkpoint))
    return run_id_of(checkpoint)


def open_store(spark: SparkSession, folder: str, work: str, indexes: tuple[Index, ...] = (IDS,)) -> LogStore:
    """A store under ``work`` that continues the folder's log."""
    (log,) = _read(spark, folder, "audit_log")
    return LogStore(spark, f"{work}/log", base=log, indexes=indexes)


def ingest_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the log: one outcome per message, stored events appended with new ids."""
    work = job_dir(spark, "ingest")
    store = open_store(spark, folder, work)
    run = stream_into(spark, folder, store, f"{work}/checkpoint-first")
    return store.outcomes(run).select(*OUTCOME_COLUMNS)


def append_events(spark: SparkSession, folder: str) -> DataFrame:
    """The log after streaming the topic into it: every stored row unchanged plus the new events."""
    work = job_dir(spark, "append")
    store = open_store(spark, folder, work)
    stream_into(spark, folder, store, f"{work}/checkpoint-first")
    return store.log()


def replay_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the log, then replay it from the start with a new checkpoint; returns the replay's
    outcomes (everything the first run stored is now a duplicate, and the log is unchanged)."""
    work = job_dir(spark, "replay")
    store = open_store(spark, folder, work)
    stream_into(spark, folder, store, f"{work}/checkpoint-first")
    run = stream_into(spark, folder, store, f"{work}/checkpoint-replay")
    return store.outcomes(run).select(*OUTCOME_COLUMNS)


class StopAfterWrite(Exception):
    """Raised to stop the stream after a batch is published and before it is checkpointed."""


def stopped(query: StreamingQuery) -> bool:
    """Wait for a stream's end; true if :class:`StopAfterWrite` ended it. Other failures are raised."""
    try:
        query.awaitTermination()
    except StreamingQueryException as failure:
        if StopAfterWrite.__name__ not in str(failure):
            raise
        return True
    return False


def resume_ingest_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lower half of the topic's partitions, stop between the batch's write and its checkpoint, then land the
    rest, restart from the same checkpoint and drain. The outcomes equal those of one uninterrupted run."""
    work = job_dir(spark, "resume")
    (raw,) = _read(spark, folder, "event_messages")
    half = (raw.agg(F.max("msg_partition")).first()[0] or 0) // 2
    land_topic(raw.where(F.col("msg_partition") <= half), f"{work}/topic")
    store = open_store(spark, folder, work)
    checkpoint = f"{work}/checkpoint"

    def stop(batch_id: int) -> None:
        raise StopAfterWrite(f"stopped after publishing batch {batch_id}")

    stopped(start_ingest(event_source(spark, f"{work}/topic"), store, checkpoint, on_batch_written=stop))
    land_topic(raw.where(F.col("msg_partition") > half), f"{work}/topic")
    for _ in range(2):  # the stopped batch first, then what landed since
        run_until_drained(lambda: start_ingest(event_source(spark, f"{work}/topic"), store, checkpoint))
    return store.outcomes(run_id_of(checkpoint)).select(*OUTCOME_COLUMNS)


def redelivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """At-least-once delivery per topic partition: redeliveries and producer retries."""
    (raw,) = _read(spark, folder, "event_messages")
    return ops.redelivery_summary(raw)


REDELIVERY_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, value FROM event_messages),
landed AS (SELECT msg_partition, count(*) AS landed_rows, count(DISTINCT msg_offset) AS messages
           FROM event_messages GROUP BY msg_partition),
retries AS (SELECT msg_partition, sum(n - 1) AS retried
            FROM (SELECT msg_partition, value, count(*) AS n FROM m WHERE value IS NOT NULL GROUP BY ALL)
            GROUP BY msg_partition)
SELECT msg_partition, landed_rows, messages, landed_rows - messages AS redelivered_rows,
       CAST(coalesce(retried, 0) AS BIGINT) AS retried_messages
FROM landed LEFT JOIN retries USING (msg_partition)
"""


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """What ingesting the topic would quarantine, by outcome, reason and event day."""
    return ops.quarantine_report(batch_outcomes(spark, folder, floor=0, with_ids=False))
