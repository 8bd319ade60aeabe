"""Encoding readings as messages, and publishing them to topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def reading_json(id_col: str = "sensor_id", ts_col: str = "ts", vc_col: str = "vc") -> Column:
    """Compact JSON ``{"id":...,"ts":...,"vc":...}`` in that key order; a null level is left out."""
    return F.to_json(F.struct(F.col(id_col).alias("id"), F.col(ts_col).alias("ts"),
                              F.col(vc_col).alias("vc")))


def write_topic(messages: DataFrame, bootstrap: str, topic: str, checkpoint: str | None = None,
                options: dict[str, str] | None = None) -> StreamingQuery | None:
    """Publish rows with a ``value`` (and optional ``key``/``partition``) column to a topic.

    Works for batch and streaming frames; a stream needs its checkpoint so a
    restart resumes without re-sending completed batches. Brokers, topic and
    security options are arguments.
    """
    cols = [c for c in ("key", "value", "partition") if c in messages.columns]
    out = messages.select(*cols)
    if messages.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
                .option("topic", topic).options(**(options or {}))
                .option("checkpointLocation", checkpoint).start())
    (out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
     .option("topic", topic).options(**(options or {})).save())
    return None


def round_robin_partition(seq: Column, partitions: int) -> Column:
    """A topic partition spreading unkeyed messages evenly: ``seq mod partitions``."""
    return F.pmod(seq, F.lit(partitions)).cast("int")
