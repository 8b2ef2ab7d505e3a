"""Workflow runs derived from the log's trails, and their reconciliation with recorded history.

A trail is the events sharing a correlation id, ordered by (timestamp, event_id); a run is a trail holding a
``WorkflowStarted`` event. The trail's first event gives the trigger and the workspace; the first start gives the
workflow type and start time; the steps run from that start through the first later ``WorkflowComplete``, or to
the trail's end. Status is ``started`` when nothing follows the start, ``in_progress`` when no completion
follows, ``failed`` when the completion's payload has an ``error_message``, else ``completed``.

Every step is an aggregation with a map-side partial phase (first event, first start, first completion, step
count), joined back on the correlation id, so a long trail is never gathered into one list or one task. Payloads are
read and parsed once; the steps work on a checkpoint of the few fields that they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailbeam.functions import json as J
from trailbeam.functions.time import MICROS_PER_SECOND, utc_hour
from trailbeam.operators.audit import lookup_events
from trailbeam.session import shared_dir

STARTED = "WorkflowStarted"
COMPLETE = "WorkflowComplete"
FINISHED = ("completed", "failed")


def build_workflow_history(log: DataFrame) -> DataFrame:
    """One derived run per trail that holds a ``WorkflowStarted`` event."""
    v = "__v"
    shared_dir(log.sparkSession)
    trail = (
        log.where(F.col("correlation_id").isNotNull())
        .select("correlation_id", "timestamp", "event_id", "event_type", "event_data")
        .transform(lambda df: J.with_parsed(df, "event_data", v))
        .select(
            "correlation_id",
            "timestamp",
            "event_id",
            "event_type",
            J.path_text(v, "workspace_id").alias("workspace_id"),
            J.path_text(v, "workflow_type").alias("workflow_type"),
            J.path_text(v, "error_message").alias("error_message"),
        )
        .checkpoint(eager=True)
    )
    pos = F.struct("timestamp", "event_id")
    firsts = trail.groupBy("correlation_id").agg(
        F.min(F.struct("timestamp", "event_id", "workspace_id")).alias("first"),
        F.min(F.when(F.col("event_type") == STARTED, F.struct("timestamp", "event_id", "workflow_type"))).alias(
            "start"
        ),
    )
    runs = firsts.where(F.col("start").isNotNull())
    starts = runs.select("correlation_id", F.struct("start.timestamp", "start.event_id").alias("__start"))
    after = trail.join(starts, "correlation_id", "inner").where(pos > F.col("__start"))
    tails = after.groupBy("correlation_id").agg(
        F.count(F.lit(1)).alias("n_after"),
        F.min(F.when(F.col("event_type") == COMPLETE, F.struct("timestamp", "event_id", "error_message"))).alias(
            "completion"
        ),
    )
    ends = tails.where(F.col("completion").isNotNull()).select(
        "correlation_id", F.struct("completion.timestamp", "completion.event_id").alias("__end")
    )
    through_end = (
        after.join(ends, "correlation_id", "inner")
        .where(pos <= F.col("__end"))
        .groupBy("correlation_id")
        .agg(F.count(F.lit(1)).alias("n_to_end"))
    )
    joined = runs.join(tails, "correlation_id", "left").join(through_end, "correlation_id", "left")
    completion = F.col("completion")
    status = (
        F.when(F.coalesce(F.col("n_after"), F.lit(0)) == 0, F.lit("started"))
        .when(completion.isNull(), F.lit("in_progress"))
        .when(completion["error_message"].isNotNull(), F.lit("failed"))
        .otherwise(F.lit("completed"))
    )
    steps = F.lit(1) + F.when(completion.isNull(), F.coalesce("n_after", F.lit(0))).otherwise(F.col("n_to_end"))
    return joined.select(
        F.col("correlation_id").alias("workflow_id"),
        F.col("first.event_id").alias("trigger_event_id"),
        F.col("first.workspace_id").alias("workspace_id"),
        F.col("start.workflow_type").alias("workflow_type"),
        status.alias("status"),
        F.col("start.timestamp").alias("started_at"),
        completion["timestamp"].alias("completed_at"),
        completion["error_message"].alias("error_message"),
        steps.cast("int").alias("step_count"),
    )


RUN_COLUMNS = (
    "workflow_id",
    "trigger_event_id",
    "workspace_id",
    "workflow_type",
    "status",
    "started_at",
    "completed_at",
    "error_message",
)


def record_workflow_runs(derived: DataFrame, history: DataFrame) -> DataFrame:
    """Upsert derived runs into recorded history, matching on the trigger event id ignoring case.

    Matched rows keep every column, except that a run not yet ``completed`` or ``failed`` takes the derived
    status, completion time and error. Unmatched derived runs are inserted; unmatched recorded rows stay. The
    result is the whole table, and running it again on its own output changes nothing.
    """
    d = derived.select(
        F.lower("trigger_event_id").alias("__key"),
        *[F.col(c).alias(f"d_{c}") for c in RUN_COLUMNS],
    )
    recorded = history.withColumn("__key", F.lower("trigger_event_id"))
    open_run = ~F.col("status").isin(*FINISHED) & F.col("d_workflow_id").isNotNull()
    updated = recorded.join(d, "__key", "left").select(
        *[
            F.when(open_run, F.col(f"d_{c}")).otherwise(F.col(c)).alias(c)
            if c in ("status", "completed_at", "error_message")
            else F.col(c)
            for c in history.columns
        ]
    )
    inserted = d.join(recorded.select("__key").distinct(), "__key", "left_anti").select(
        *[F.col(f"d_{c}").alias(c) for c in RUN_COLUMNS],
        # Ids follow from the trigger, so a retry gives the same ones; they are negative, recorded ids are not.
        (-F.abs(F.shiftright(F.xxhash64("__key"), 1)) - 1).alias("id"),
        F.lit("[]").alias("steps"),
        F.coalesce("d_completed_at", "d_started_at").alias("created_at"),
    )
    return updated.unionByName(inserted, allowMissingColumns=True)


def _known_triggers(log: DataFrame, history: DataFrame) -> DataFrame:
    """Lower-case ids (``__key``) of the recorded runs' triggers that the log holds; the log is reduced before any join."""
    return lookup_events(log.select("event_id"), history, "trigger_event_id").select(F.lower("event_id").alias("__key"))


def reconcile_workflow_history(log: DataFrame, derived: DataFrame, history: DataFrame) -> DataFrame:
    """Classify every recorded run: missing_trigger, no_run, status_mismatch or ok."""
    ids = _known_triggers(log, history).distinct().withColumn("__found", F.lit(True))
    runs = derived.select(F.lower("trigger_event_id").alias("__key"), F.col("status").alias("derived_status"))
    rec = history.select(
        "workflow_id", F.col("status").alias("recorded_status"), F.lower("trigger_event_id").alias("__key")
    )
    joined = rec.join(ids, "__key", "left").join(runs, "__key", "left")
    finding = (
        F.when(F.col("__found").isNull(), F.lit("missing_trigger"))
        .when(F.col("derived_status").isNull(), F.lit("no_run"))
        .when(F.col("derived_status") != F.col("recorded_status"), F.lit("status_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "workflow_id",
        finding.alias("finding"),
        "recorded_status",
        F.when(F.col("__found").isNotNull(), F.col("derived_status")).alias("derived_status"),
    )


def workflow_process_map(log: DataFrame) -> DataFrame:
    """Which event type follows which in the trails, how often, in how many trails and after how long on average.

    Each trail also leads from NULL to its first type and from its last type to NULL. Successors are found within
    ``(trail, hour)``; the last event of an hour meets the first of the trail's next busy hour in a table with one row per
    busy hour, so a long trail is spread over tasks.
    """
    event = F.struct("timestamp", "event_id", "event_type")
    events = log.where("correlation_id IS NOT NULL").select(
        "correlation_id", utc_hour("timestamp").alias("hour"), event.alias("event")
    )
    next_event = F.lead("event").over(Window.partitionBy("correlation_id", "hour").orderBy("event"))
    within = events.select("correlation_id", F.col("event").alias("from"), next_event.alias("to")).where("to IS NOT NULL")
    hours = events.groupBy("correlation_id", "hour").agg(F.min("event").alias("first"), F.max("event").alias("last"))
    trail = Window.partitionBy("correlation_id").orderBy("hour")
    hours = hours.withColumn("next", F.lead("first").over(trail)).withColumn("earlier", F.lag("first").over(trail))
    across = hours.select("correlation_id", F.col("last").alias("from"), F.col("next").alias("to"))
    starts = hours.where("earlier IS NULL").select(
        "correlation_id", F.lit(None).cast(hours.schema["first"].dataType).alias("from"), F.col("first").alias("to")
    )
    micros = (F.unix_micros("to.timestamp") - F.unix_micros("from.timestamp")).cast("decimal(20,0)")
    per_trail = (
        within.unionByName(across)
        .unionByName(starts)
        .groupBy("correlation_id", F.col("from.event_type").alias("from_type"), F.col("to.event_type").alias("to_type"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(micros).alias("micros"))
    )
    return per_trail.groupBy("from_type", "to_type").agg(
        F.sum("n").alias("transitions"),
        F.count(F.lit(1)).alias("workflows"),
        (F.sum("micros").cast("double") / F.sum("n") / float(MICROS_PER_SECOND)).alias("mean_seconds"),
    )
