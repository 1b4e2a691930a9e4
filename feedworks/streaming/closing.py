"""Daily closing of the live transaction totals, read from the stopped job's state."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.operators.aggregates import running
from feedworks.operators.decode import decode_transactions
from feedworks.operators.windows import utc_day
from feedworks.session import run_folder
from feedworks.sources.feeds import ENVELOPE_COLUMNS, read_feed
from feedworks.streaming import jobs
from feedworks.streaming.sinks import finish, read_table

CLOSED = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)


def state_city_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The city totals that a stopped job holds in its checkpoint: ``city, order_count, total_amount``.

    Works for every job that keeps ``city_stats``; nothing is read from its outputs.
    """
    state = spark.read.format("statestore").load(os.path.join(out_root, "_checkpoints", "city_stats"))
    return state.select("key.city", F.col("value.count").alias("order_count"), F.col("value.sum").alias("total_amount"))


def by_closing_day(feed: DataFrame) -> DataFrame:
    """Valid transactions with ``day``, the latest UTC day among them and all before them.

    A late record belongs to the day that is still open when it arrives.
    """
    valid = decode_transactions(feed).select(*ENVELOPE_COLUMNS)
    return running(valid, [], "seq", {"latest": ("max", "ts")}).select(*ENVELOPE_COLUMNS, utc_day("latest").alias("day"))


def daily_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction totals per city as they stood at the close of each day.

    The live totals get one day's arrivals, stop, and are read from their kept
    state; the next day resumes from the checkpoint.
    """
    root = run_folder(spark, "daily_closing")
    arrivals, landing, closed = (os.path.join(root, name) for name in ("arrivals", "landing", "closed"))
    by_closing_day(read_feed(spark, data_dir, "txn_feed")).write.partitionBy("day").parquet(arrivals)
    arrived = spark.read.parquet(arrivals)
    for (day,) in arrived.select("day").distinct().orderBy("day").collect():
        today = arrived.filter(F.col("day") == F.lit(day)).select(*ENVELOPE_COLUMNS)
        today.write.mode("append").parquet(os.path.join(landing, "txn_feed"))
        finish(*jobs.start_transaction_monitor(spark, os.path.join(landing, "{feed}"), root, parts=("city_stats",)))
        state_city_totals(spark, root).select(F.lit(day).alias("day"), "*").write.mode("append").parquet(closed)
    return read_table(spark, closed, CLOSED)
