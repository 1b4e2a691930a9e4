"""Jobs over all raw feeds: clean records, lateness and the fields of payloads."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.json import as_map, is_json_object
from feedworks.operators.windows import with_clock
from feedworks.session import run_folder
from feedworks.sources.feeds import FEEDS, read_feed

OBJECT_FEEDS = ("txn_feed", "order_feed", "customer_log", "edit_feed")
MINUTE_MICROS = 60_000_000


def _union(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per record, however often its producer or an export repeated it.

    Rows equal in partition, time, key and value are one record; it keeps its
    smallest ``seq`` and gains ``copies``, the number of distinct ones.
    """
    record = ["topic_partition", "ts", "key", "value"]
    records = feed.groupBy(*record).agg(F.min("seq").alias("seq"), F.count_distinct("seq").alias("copies"))
    return records.select("seq", *record, "copies")


def feed_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of every feed without their copies, one table per feed."""
    root = run_folder(spark, "feed_deduplicated")
    tables = []
    for feed in FEEDS:
        path = os.path.join(root, feed)
        distinct_records(read_feed(spark, data_dir, feed)).write.parquet(path)
        tables.append(spark.read.parquet(path).select(F.lit(feed).alias("feed"), "*"))
    return _union(tables)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per feed and whole minutes that they arrive behind the feed's clock.

    The clock is the largest time among earlier records; the counts tell how
    many records a window would still catch that waits so many minutes.
    """
    arrivals = _union([read_feed(spark, data_dir, f).select(F.lit(f).alias("feed"), "seq", "ts") for f in FEEDS])
    records = arrivals.groupBy("feed", "seq").agg(F.min("ts").alias("ts"))
    delay = F.unix_micros("clock") - F.unix_micros("ts")
    minutes = F.floor(F.greatest(F.coalesce(delay, F.lit(0)), F.lit(0)) / MINUTE_MICROS).cast("bigint")
    late = with_clock(records, ["feed"]).select("feed", minutes.alias("minutes_late"))
    return late.groupBy("feed", "minutes_late").agg(F.count(F.lit(1)).alias("records"))


def payload_shape(payload: str) -> str:
    """The distinct ``[path, type]`` pairs of a JSON object, as JSON text."""
    found = set()
    pending = [(name, value) for name, value in json.loads(payload).items()]
    while pending:
        path, value = pending.pop()
        if isinstance(value, dict):
            kind = "object"
            pending += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            kind = "array"
            pending += [(f"{path}[]", inner) for inner in value]
        elif value is None:
            kind = "null"
        elif isinstance(value, bool):
            kind = "boolean"
        else:
            kind = "string" if isinstance(value, str) else "number"
        found.add((path, kind))
    return json.dumps(sorted(found))


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields the JSON payloads of each feed hold, of which types, in how many records.

    Records are reduced to the shape of their payload where they are read, so
    payloads are never shuffled; shapes are few and are counted before their
    fields are listed.
    """

    @F.pandas_udf("string")
    def shape(payloads: pd.Series) -> pd.Series:
        return payloads.map(payload_shape)

    rows = _union([read_feed(spark, data_dir, f).select(F.lit(f).alias("feed"), "seq", "value") for f in OBJECT_FEEDS])
    objects = rows.filter(is_json_object("value"))
    # Written out again by Spark, so every accepted spelling is standard JSON.
    shapes = objects.select("feed", "seq", shape(F.to_json(as_map("value"))).alias("shape")).distinct()
    counted = shapes.groupBy("feed", "shape").agg(F.count(F.lit(1)).alias("n"))
    fields = counted.select("feed", "n", F.explode(F.from_json("shape", "array<array<string>>")).alias("field"))
    named = fields.select("feed", F.col("field")[0].alias("path"), F.col("field")[1].alias("type"), "n")
    return named.groupBy("feed", "path", "type").agg(F.sum("n").alias("records"))
