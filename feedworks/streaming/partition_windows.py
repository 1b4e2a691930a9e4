"""Live window counts with zero grace, each topic partition on its own clock.

A consumer of one partition knows only the times it has read itself.  So the clock
is state of the partition; counts of all partitions are added up afterwards.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from feedworks.functions.json import is_json_object
from feedworks.operators.decode import decode_transactions
from feedworks.operators.encode import windowed_count_text
from feedworks.operators.windows import with_window
from feedworks.plans import orders, transactions
from feedworks.session import starts_streams
from feedworks.sources.feeds import read_feed_stream
from feedworks.sources.kafka import Publish, publish_updates
from feedworks.streaming.jobs import window_payload
from feedworks.streaming.sinks import AVAILABLE_NOW, finish, read_latest, start_appends, start_upserts

TOPIC_TXN_WINDOWS = "city.transaction.windowed"
TOPIC_ORDER_WINDOWS = "city.windowed.count"

ADDED = "city string, window_start timestamp, window_end timestamp, added bigint"
UPDATES = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("count", T.LongType()),
        T.StructField("out_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


class _OnTimeRows(StatefulProcessor):
    """Counts a partition's rows per city and window, without those whose window had ended."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.clock = handle.getValueState("clock", "micros bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        start = self.clock.get()[0] if self.clock.exists() else np.iinfo(np.int64).min
        clock = np.maximum.accumulate(np.concatenate([[start], batch["micros"].to_numpy(np.int64)]))
        self.clock.update((int(clock[-1]),))
        kept = batch[batch["end_micros"].to_numpy(np.int64) > clock[:-1]]
        counts = kept.groupby(["city", "window_start", "window_end"]).size()
        if len(counts):
            yield counts.rename("added").reset_index()

    def close(self) -> None:
        pass


def on_time_rows(rows: DataFrame, size: str) -> DataFrame:
    """Counts to add per city and window (:data:`ADDED`) for a stream of ``topic_partition, seq, ts, city``.

    Rows of a partition must arrive in the order of ``seq``, as a topic delivers
    them.  A micro-batch's rows of one partition are held in memory, without payloads.
    """
    timed = with_window(rows, size).select(
        "topic_partition", "seq", "city", "window_start", "window_end",
        F.unix_micros("ts").alias("micros"), F.unix_micros("window_end").alias("end_micros"),
    )
    return timed.groupBy("topic_partition").transformWithStateInPandas(
        _OnTimeRows(), outputStructType=ADDED, outputMode="append", timeMode="none"
    )


def _count_text(changed: DataFrame) -> DataFrame:
    return changed.withColumns({"out_key": F.col("city"), "value": windowed_count_text("count")})


@starts_streams
def start_published_windows(
    spark: SparkSession,
    source: str | Mapping[str, DataFrame],
    out_root: str,
    publish: Publish | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Five-minute transaction and two-minute order counts per city, published as keyed updates.

    For each feed one query judges lateness and appends what each micro-batch
    counts to a table, exactly once; another adds it up in Spark's state, logs
    every changed count and hands it to ``publish`` (see :func:`feedworks.sources.kafka.publish_updates`).
    With an available-now trigger the function returns when all records are counted.
    """
    trigger = trigger or AVAILABLE_NOW
    txns = decode_transactions(read_feed_stream(spark, source, "txn_feed", max_files_per_trigger))
    sold = read_feed_stream(spark, source, "order_feed", max_files_per_trigger).filter(is_json_object("value"))
    sold = sold.withColumn("city", orders.window_city(F.col("value")))
    jobs = [
        (TOPIC_TXN_WINDOWS, txns, transactions.WINDOW, _count_text),
        (TOPIC_ORDER_WINDOWS, sold, orders.WINDOW, window_payload),
    ]
    folder = lambda *names: os.path.join(out_root, *names)
    judging = [
        start_appends(
            on_time_rows(rows.select("topic_partition", "seq", "ts", "city"), size),
            folder("on_time", topic), folder("_checkpoints", "on_time", topic), trigger,
        )
        for topic, rows, size, _ in jobs
    ]
    if "availableNow" in trigger:
        finish(*judging)
    counting = []
    for topic, _, _, encode in jobs:
        added = spark.readStream.schema(ADDED).parquet(folder("on_time", topic))
        counts = added.groupBy("city", "window_start", "window_end").agg(F.sum("added").alias("count"))
        updates = publish_updates(publish, topic) if publish else None
        counting.append(start_upserts(
            counts, folder("windows", topic), folder("_checkpoints", "windows", topic), ["city", "window_start"], encode, trigger, updates
        ))
    return judging + counting


def read_published_windows(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest update per topic, city and window."""
    latest = [
        read_latest(spark, os.path.join(out_root, "windows", topic), UPDATES, ["city", "window_start"])
        .select(F.lit(topic).alias("topic"), "out_key", "window_start", "count", "value")
        for topic in (TOPIC_TXN_WINDOWS, TOPIC_ORDER_WINDOWS)
    ]
    return latest[0].unionByName(latest[1])
