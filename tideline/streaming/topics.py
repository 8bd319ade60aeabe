"""Topic-to-topic and topic-to-store streaming jobs on Spark's Kafka connector.

Brokers, topics, starting offsets and security options are arguments; the
query's checkpoint records processed offsets, so a restart continues where
it stopped. The decoding and encoding steps are the same functions the
batch jobs use on stored topic records.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sinks import messages, upserts
from ..sources import topics
from . import aggregates


def forward_csv_sensor(spark: SparkSession, bootstrap: str, source_topic: str, sink_topic: str,
                       checkpoint: str, sensor: str = "sensor_1", starting_offsets: str = "latest",
                       options: dict[str, str] | None = None) -> StreamingQuery:
    """Copy one sensor's valid CSV readings from a source topic to a sink topic as plain CSV."""
    records = topics.read_topic(spark, bootstrap, source_topic, starting_offsets, options)
    decoded = topics.decode_csv_readings(records)
    out = (decoded.where(F.col("valid") & (F.col("id") == sensor))
           .select(topics.encode_csv_reading().alias("value")))
    return messages.write_topic(out, bootstrap, sink_topic, checkpoint, options)


def count_json_sensors(spark: SparkSession, bootstrap: str, topic: str, checkpoint: str, out: str,
                       starting_offsets: str = "earliest",
                       options: dict[str, str] | None = None) -> StreamingQuery:
    """Messages per sensor id on a JSON topic, written as updated counts per micro-batch."""
    records = topics.read_topic(spark, bootstrap, topic, starting_offsets, options)
    counts = aggregates.counts_by_key(topics.decode_json_readings(records), "id")
    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(aggregates.upsert_batches(out)).start())


def publish_readings(spark: SparkSession, landing: str, bootstrap: str, topic: str, checkpoint: str,
                     partitions: int | None = None,
                     options: dict[str, str] | None = None) -> StreamingQuery:
    """Publish every landed reading as one unkeyed JSON message.

    With ``partitions`` the messages are spread round-robin over that many
    topic partitions by reading id.
    """
    from .jobs import landing_stream
    readings = landing_stream(spark, landing, "water_readings", 100)
    out = readings.select(messages.reading_json().alias("value"), "reading_id")
    if partitions:
        out = out.withColumn("partition", messages.round_robin_partition(F.col("reading_id"), partitions))
    return messages.write_topic(out.drop("reading_id"), bootstrap, topic, checkpoint, options)


def index_latest_readings(spark: SparkSession, landing: str, checkpoint: str, client_factory,
                          index: str = "sensor", bulk_size: int = 1000) -> StreamingQuery:
    """Keep the search index current: one document per sensor id, its latest reading as JSON."""
    from .jobs import landing_stream
    from .runner import run_available

    def send(batch, batch_id):
        upserts.bulk_index(batch, client_factory, index, bulk_size)

    docs = upserts.latest_per_key(landing_stream(spark, landing, "water_readings", 100), "sensor_id",
                                  "reading_id", messages.reading_json(), "doc_id", "source")
    return run_available(docs, checkpoint, output_mode="update", foreach_batch=send)
