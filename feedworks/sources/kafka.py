"""Message-topic connectors: a topic as a feed, and keyed outputs to a topic.

These use Spark's Kafka source and sink (the ``spark-sql-kafka`` package must
be on the classpath).  A topic read becomes the same envelope the Parquet
exports carry; the live jobs take such streams in place of a folder, as
``{"order_feed": to_envelope(read_topic_stream(...))}``.

Offsets repeat across partitions: a record is known by (``topic_partition``,
``seq``).  Jobs that order a whole feed by ``seq``, such as windows on a shared
clock, need a topic of one partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.sources.feeds import ENVELOPE_COLUMNS

# The columns of a topic's records that jobs use.
RECORD = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The records of a topic as Kafka delivers them; :func:`to_envelope` makes them a feed."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def to_envelope(records: DataFrame) -> DataFrame:
    """Topic records (:data:`RECORD`) in the feed envelope."""
    return records.select(
        F.col("offset").alias("seq"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    ).select(*ENVELOPE_COLUMNS)


def delivered_once(records: DataFrame) -> DataFrame:
    """A stream in the envelope without records delivered again.

    The identities of all records seen stay in the query's checkpointed state.
    """
    return records.dropDuplicates(["topic_partition", "seq"])


def to_records(rows: DataFrame, *passed: str, key: str = "out_key", value: str = "value") -> DataFrame:
    """Keyed output rows as records in bytes (``key`` may be null), after the ``passed`` columns."""
    return rows.select(*passed, F.col(key).cast("binary").alias("key"), F.col(value).cast("binary").alias("value"))


Publish = Callable[[DataFrame, int], None]  # takes records and their batch id


def update_records(rows: DataFrame, topic: str, batch_id: int, key: str = "out_key", value: str = "value") -> DataFrame:
    """Changed totals as records of ``topic`` whose header ``batch`` holds the batch id."""
    header = F.struct(F.lit("batch").alias("key"), F.lit(str(batch_id)).cast("binary").alias("value"))
    return to_records(rows.select(F.lit(topic).alias("topic"), key, value), "topic", key=key, value=value).withColumn(
        "headers", F.array(header)
    )


def publish_updates(publish: Publish, topic: str, key: str = "out_key", value: str = "value") -> Publish:
    """Hand the changed rows of a job to ``publish`` as records of ``topic``."""
    return lambda rows, batch_id: publish(update_records(rows, topic, batch_id, key, value), batch_id)


def without_repeated_updates(records: DataFrame) -> DataFrame:
    """Updates as published the first time: a repeated batch sends equal records with its old batch id."""
    return records.withColumn("batch", F.col("headers")[0]["value"]).dropDuplicates(["topic", "key", "value", "batch"]).drop("batch")


def topic_publisher(bootstrap_servers: str) -> Publish:
    """Publish micro-batches of records, each to the topic that its ``topic`` column names.

    For the ``publish`` argument of the live jobs.  A topic can't take records
    back, so a batch that is repeated after a failure publishes its records
    again; updates carry their batch id, by which readers know them
    (:func:`without_repeated_updates`).
    """

    def publish(records: DataFrame, batch_id: int) -> None:
        sent = records.select("topic", "key", "value", *[c for c in records.columns if c == "headers"]).write.format("kafka")
        sent.option("kafka.bootstrap.servers", bootstrap_servers).save()

    return publish
