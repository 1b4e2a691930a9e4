"""Run a live job over a data folder until it has consumed everything, then
return its result table.

Each function takes ``(spark, data_dir)``: the folder holding the feed
exports is the stream source, read from the earliest record with an
available-now trigger.  Outputs and checkpoints go to a new folder under the
session's shared checkpoint folder (``spark.checkpoint.dir``), so a run never
mixes with an earlier one.  Restarting, replaying and micro-batch sizes are
exercised by calling the ``start_*`` functions of
:mod:`feedworks.streaming.jobs` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedworks.operators.encode import encode_label_count
from feedworks.session import run_folder
from feedworks.streaming import jobs, partition_windows
from feedworks.streaming.sinks import finish


def feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all five feeds exactly once; the landed rows with their feed name."""
    out = run_folder(spark, "feed_landing")
    finish(*jobs.start_landing(spark, data_dir, out))
    return jobs.read_landed(spark, out)


def order_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city order totals job; the latest totals per city."""
    out = run_folder(spark, "order_city_totals")
    finish(*jobs.start_order_city_totals(spark, data_dir, out))
    return jobs.read_city_totals(spark, out)


def order_city_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city order totals maintained live; the latest emitted totals."""
    return order_city_totals(spark, data_dir)


def txn_city_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city transaction totals maintained live by the monitor."""
    out = run_folder(spark, "txn_city_totals_stream")
    finish(*jobs.start_transaction_monitor(spark, data_dir, out, parts=("city_stats",)))
    return jobs.read_city_totals(spark, out)


def transaction_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live transaction monitor; every keyed record it wrote."""
    out = run_folder(spark, "transaction_monitor")
    finish(*jobs.start_transaction_monitor(spark, data_dir, out))
    return jobs.read_monitor_outputs(spark, out)


def txn_rejects_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the live transaction monitor."""
    out = run_folder(spark, "txn_rejects_stream")
    finish(*jobs.start_transaction_monitor(spark, data_dir, out, parts=("outputs",)))
    return jobs.read_monitor_rejects(spark, out)


def txn_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute counts per city from the live monitor, late records dropped."""
    out = run_folder(spark, "txn_windows_stream")
    finish(*jobs.start_transaction_monitor(spark, data_dir, out, parts=("windowed",)))
    return jobs.read_windowed(spark, out)


def order_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-minute counts per city on the live order stream, late records dropped."""
    return order_windows_on_time(spark, data_dir).select("city", "window_start", "count")


def order_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live order routing job; both outputs as ``seq, route, key, value``."""
    out = run_folder(spark, "order_routes")
    finish(*jobs.start_order_routes(spark, data_dir, out))
    return jobs.read_routes(spark, out)


def edit_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label edit counts maintained live; the latest count per label."""
    out = run_folder(spark, "edit_counts_stream")
    finish(*jobs.start_edit_counts(spark, data_dir, out))
    return jobs.read_edit_counts(spark, out).select("label", "count")


def bot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bot statistics job; per label the count and its JSON payload."""
    out = run_folder(spark, "bot_statistics")
    finish(*jobs.start_edit_counts(spark, data_dir, out))
    return encode_label_count(jobs.read_edit_counts(spark, out).select("label", "count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word count job; per word the count and its eight-byte value."""
    out = run_folder(spark, "word_count")
    finish(*jobs.start_word_counts(spark, data_dir, out))
    return jobs.read_word_counts(spark, out).select("word", "count", "count_bytes")


def word_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts maintained live; the latest count per word."""
    return word_count(spark, data_dir).select("word", "count")


def customer_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table kept current by merging changelog batches."""
    out = run_folder(spark, "customer_table_merge")
    finish(*jobs.start_customer_table(spark, data_dir, out))
    return jobs.read_customer_table(spark, out)


def order_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live order enrichment job; every enriched order it wrote."""
    out = run_folder(spark, "order_enrichment")
    finish(*jobs.start_order_enrichment(spark, data_dir, out))
    return jobs.read_enriched(spark, out)


def order_windows_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The windowed order count job: zero grace on one shared clock, window
    counts and the clock kept as versioned state; the latest count per window."""
    out = run_folder(spark, "order_windows_on_time")
    finish(*jobs.start_order_windows_on_time(spark, data_dir, out))
    return jobs.read_on_time_windows(spark, out)


def published_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published window counts of both feeds, each partition on its own clock; the latest update per window."""
    out = run_folder(spark, "published_windows")
    finish(*partition_windows.start_published_windows(spark, data_dir, out))
    return partition_windows.read_published_windows(spark, out)
