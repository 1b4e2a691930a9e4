"""Jobs from topic to topic, and the running totals as compacted topics.

The jobs take any stream of topic records (:data:`feedworks.sources.kafka.RECORD`)
and hand each micro-batch of output records to a ``publish`` function of
``(records, batch_id)``.  By default records go to a folder per batch, where a
repeated batch replaces its own; :func:`feedworks.sources.kafka.topic_publisher`
sends them to a broker.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedworks.operators.decode import REASON, check_objects, check_transactions
from feedworks.operators.encode import CITY_STATS, decode_count_bytes
from feedworks.operators.rules import order_route
from feedworks.session import starts_streams
from feedworks.sources.feeds import ENVELOPE_COLUMNS
from feedworks.sources.kafka import Publish, delivered_once, publish_updates, to_envelope, to_records
from feedworks.streaming import jobs
from feedworks.streaming.sinks import AVAILABLE_NOW, BATCH, latest_by_key, read_log, write_batch

TOPIC_ORDERS_HIGH = "orders.high"
TOPIC_ORDERS_LOW = "orders.low"
TOPIC_TXN_STATS = "city.transaction.stats"
TOPIC_ORDER_STATS = "city.orders.stats"
TOPIC_EDIT_STATS = "wikimedia.statistics"
TOPIC_WORDS = "wordcount.output"

IDENTITY = ("topic_partition", "seq")
PUBLISHED = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def _transaction_outputs(valid: DataFrame) -> DataFrame:
    return jobs.keyed_records(valid, IDENTITY)


def _order_outputs(orders: DataFrame) -> DataFrame:
    topic = F.when(order_route(F.col("value")) == "high", TOPIC_ORDERS_HIGH).otherwise(TOPIC_ORDERS_LOW)
    return orders.select(topic.alias("topic"), *IDENTITY, F.col("key").alias("out_key"), "value")


def _start(
    checked: DataFrame,
    outputs: Callable[[DataFrame], DataFrame],
    out_root: str,
    name: str,
    publish: Publish | None,
    trigger: dict | None,
) -> StreamingQuery:
    """Publish the outputs of valid rows and quarantine the others, batch by batch."""
    published, rejects = os.path.join(out_root, "published", name), os.path.join(out_root, "rejects", name)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            records = to_records(outputs(batch.filter(F.col(REASON).isNull())), "topic", *IDENTITY)
            records = records.withColumnsRenamed({"topic_partition": "source_partition", "seq": "source_offset"})
            if publish is None:
                write_batch(records, published, batch_id)
            else:
                publish(records, batch_id)
            write_batch(batch.filter(F.col(REASON).isNotNull()).select(*ENVELOPE_COLUMNS, REASON), rejects, batch_id)
        finally:
            batch.unpersist()

    stream = checked.writeStream.option("checkpointLocation", os.path.join(out_root, "_checkpoints", name))
    return stream.foreachBatch(write).trigger(**(trigger or AVAILABLE_NOW)).start()


@starts_streams
def start_transaction_topics(
    spark: SparkSession, records: DataFrame, out_root: str, publish: Publish | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Transaction monitoring from topic to topic: tiers, scrutiny, risk bands and channels."""
    checked = check_transactions(delivered_once(to_envelope(records)), jobs.monitor_values)
    return _start(checked, _transaction_outputs, out_root, "transactions", publish, trigger)


@starts_streams
def start_order_topics(
    spark: SparkSession, records: DataFrame, out_root: str, publish: Publish | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Order routing from topic to topic: high and low orders, unchanged."""
    checked = check_objects(delivered_once(to_envelope(records)))
    return _start(checked, _order_outputs, out_root, "orders", publish, trigger)


def read_published(spark: SparkSession, out_root: str) -> DataFrame:
    """All records that both jobs published to folders."""
    logs = [read_log(spark, os.path.join(out_root, "published", name), PUBLISHED) for name in ("transactions", "orders")]
    return logs[0].unionByName(logs[1]).drop(BATCH)


def start_totals(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    out_root: str,
    trigger: dict | None = None,
    publish: Publish | None = None,
) -> list[StreamingQuery]:
    """Keep the totals of transactions, orders, edits and words; log each change as a keyed record.

    ``feeds`` maps feed names to streams in the envelope.  Records delivered
    again count once; only lines are compared with their payloads at hand, as words need them.  ``publish`` sends the
    changes to their topics.
    """
    lines = {"line_feed": delivered_once(feeds["line_feed"])}
    folder = lambda name: os.path.join(out_root, name)
    to = lambda *target: publish_updates(publish, *target) if publish else None
    return [
        *jobs.start_transaction_monitor(spark, feeds, folder("transactions"), trigger, parts=("city_stats",), publish=to(TOPIC_TXN_STATS), once=True),
        *jobs.start_order_city_totals(spark, feeds, folder("orders"), trigger, publish=to(TOPIC_ORDER_STATS), once=True),
        *jobs.start_edit_counts(spark, feeds, folder("edits"), trigger, publish=to(TOPIC_EDIT_STATS, "label")),
        *jobs.start_word_counts(spark, lines, folder("words"), trigger, publish=to(TOPIC_WORDS, "word", "count_bytes")),
    ]


def latest_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest record per key of every totals topic: ``topic, out_key, value`` (bytes)."""
    sources = [
        (TOPIC_TXN_STATS, ("transactions", "city_stats"), jobs.CITY_TOTALS, "city", "value"),
        (TOPIC_ORDER_STATS, ("orders", "city_stats"), jobs.CITY_TOTALS, "city", "value"),
        (TOPIC_EDIT_STATS, ("edits", "statistics"), jobs.LABEL_COUNTS, "label", "value"),
        (TOPIC_WORDS, ("words", "word_counts"), jobs.WORD_COUNTS, "word", "count_bytes"),
    ]
    logs = [
        read_log(spark, os.path.join(out_root, *folders), schema).select(
            F.lit(topic).alias("topic"), F.col(key).alias("out_key"), F.col(value).cast("binary").alias("value"), BATCH
        )
        for topic, folders, schema, key, value in sources
    ]
    changes = logs[0]
    for log in logs[1:]:
        changes = changes.unionByName(log)
    return latest_by_key(changes, ["topic", "out_key"])


def decode_totals(records: DataFrame) -> DataFrame:
    """Add ``count`` and ``total_amount`` (null for edits and words), read back from ``value``."""
    text = F.col("value").cast("string")
    stats = F.from_json(text, CITY_STATS)
    of_label = F.from_json(text, "map<string,bigint>")[F.col("out_key")]
    has_amount = F.col("topic").isin(TOPIC_TXN_STATS, TOPIC_ORDER_STATS)
    count = F.when(has_amount, stats["orderCount"]).when(F.col("topic") == TOPIC_EDIT_STATS, of_label)
    return records.withColumns(
        {"count": count.otherwise(decode_count_bytes("value")), "total_amount": F.when(has_amount, stats["totalAmount"])}
    )
