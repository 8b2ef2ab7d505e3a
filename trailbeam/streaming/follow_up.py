"""Work that follows every ingested micro-batch: publishing the actions it calls for, and counting what it rejected.

Both read the outcomes that the batch has stored and publish one folder named after it. A batch that runs again after a
stop finds its outcomes, its folder or neither, and does only what is missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailbeam.operators import matching as M
from trailbeam.operators.config_effects import plan_all
from trailbeam.operators.ingest import assign_ids
from trailbeam.streaming.ingest import run_id_of, start_ingest
from trailbeam.streaming.sinks import BatchSink
from trailbeam.streaming.store import LogStore

BATCH_BITS = 40  # offsets of published events leave room for this many bits of events per batch
PUBLISHED = (
    "msg_partition int, msg_offset long, trigger_event_id string, rule_id long, action_index int, event_id string, "
    "event_type string, platform string, workspace_id string"
)
REPORT = "outcome string, reason string, event_date date, message_count long"


def batch_outcomes(store: LogStore, run: str, batch_id: int) -> DataFrame:
    return store.outcomes(run).where(F.col("batch") == f"{batch_id:010d}")


def start_event_loop(
    source: DataFrame,
    store: LogStore,
    topic: BatchSink,
    partition: int,
    config: Callable[[], dict[str, DataFrame]],
    checkpoint: str,
    on_published: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Ingest the topic and publish the actions that each batch's stored events call for to the same topic.

    Actions become messages of topic partition ``partition``, which no one else writes to. Events that come from there
    are ingested like any other but never lead to actions. ``on_published`` runs before Spark commits the batch.
    """
    run = run_id_of(checkpoint)

    def act(batch_id: int) -> None:
        events = batch_outcomes(store, run, batch_id).where((F.col("outcome") == "stored") & (F.col("msg_partition") != partition))
        if not topic.is_published(batch_id) and not events.isEmpty():
            actions = M.action_events(M.stamp_event_ids(plan_all(events, config())))
            placed = assign_ids(actions, batch_id << BATCH_BITS, key="event_id").withColumnRenamed("id", "msg_offset")
            arrived = {"msg_partition": F.lit(partition), "msg_timestamp": F.current_timestamp()}
            topic.publish(batch_id, {"messages": placed.withColumns(arrived)})
        if on_published is not None:
            on_published(batch_id)

    return start_ingest(source, store, checkpoint, on_batch_written=act)


def run_until_quiet(start: Callable[[], StreamingQuery], position: Callable[[], object]) -> None:
    """Run a stream that feeds itself again and again, until a run leaves ``position()`` as it was."""
    before = None
    while (now := position()) != before:
        before = now
        start().awaitTermination()


def action_outcomes(store: LogStore, run: str, topic: BatchSink) -> DataFrame:
    """Every published action with the outcome that ingest gave its event."""
    outcomes = store.outcomes(run).select("msg_partition", "msg_offset", "outcome")
    return topic.read("messages", PUBLISHED).join(outcomes, ["msg_partition", "msg_offset"]).drop("msg_partition", "msg_offset")


def rejected_counts(outcomes: DataFrame) -> DataFrame:
    """Rejected messages by outcome, reason and event day. An invalid message counts under each check that it fails."""
    failed = F.when(F.col("outcome") == "invalid", F.split("reason", ",")).otherwise(F.array("outcome"))
    day = F.when(F.col("outcome") != "malformed", F.col("event_date"))
    reasons = outcomes.where("outcome != 'stored'").select("outcome", F.explode(failed).alias("reason"), day.alias("event_date"))
    return reasons.groupBy("outcome", "reason", "event_date").agg(F.count(F.lit(1)).alias("message_count"))


def keep_report(store: LogStore, report: BatchSink, run: str) -> Callable[[int], None]:
    """What :func:`start_ingest` calls after each batch to add the batch's rejected messages to ``report``."""
    return lambda batch_id: report.publish(batch_id, {"counts": rejected_counts(batch_outcomes(store, run, batch_id))}) and None


def current_report(report: BatchSink) -> DataFrame:
    """The sum over all batches so far."""
    return report.read("counts", REPORT).groupBy("outcome", "reason", "event_date").agg(F.sum("message_count").alias("message_count"))
