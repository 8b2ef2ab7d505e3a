"""Deliver each topic message once: redelivered positions are dropped against what was already delivered."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailbeam.sources.tables import EVENT_MESSAGES
from trailbeam.streaming.publish import publish_folder

POSITION = ["msg_partition", "msg_offset"]


def deliver_once(source: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Copy messages to ``target`` (Parquet, one folder per batch), each position once.

    A position already present in ``target`` is skipped: the anti join reads only the topic partitions and the
    offset range of the batch, so its cost follows the batch, not the whole history. Each batch is staged
    and then published under its batch id: a batch re-run after a failure is written in full if it was not published,
    and not at all if it was.
    """
    spark = source.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def exists(path: str) -> bool:
        p = jvm.org.apache.hadoop.fs.Path(path)
        return bool(p.getFileSystem(conf).exists(p))

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = f"{target}/batch={batch_id:010d}"
        if exists(folder):
            return
        cached = batch.dropDuplicates(POSITION).persist()
        batch = cached
        try:
            if exists(target):
                bounds = batch.groupBy("msg_partition").agg(
                    F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi")
                )
                seen = (
                    spark.read.schema(EVENT_MESSAGES.schema).parquet(target)
                    .join(F.broadcast(bounds), "msg_partition")
                    .where(F.col("msg_offset").between(F.col("lo"), F.col("hi")))
                    .select(*POSITION)
                )
                batch = batch.join(seen, POSITION, "left_anti")
            staging = f"{target}/_staging/{batch_id:010d}-{uuid.uuid4().hex}"
            batch.write.mode("errorifexists").parquet(staging)
            publish_folder(spark, staging, folder)
        finally:
            cached.unpersist()

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
