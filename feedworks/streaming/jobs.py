"""The live jobs, as Structured Streaming queries over the raw feeds.

Each ``start_*`` function wires one job: it reads its feed(s) from a folder
of Parquet exports, or from given streams such as topics (see
:func:`feedworks.sources.feeds.read_feed_stream`), from the earliest record, runs the same
operators as the batch plans, writes replay-safe outputs under ``out_root``
and keeps one checkpoint per query under ``out_root/_checkpoints``.  It
returns the started queries; :func:`feedworks.streaming.sinks.finish` waits
for them.  Each ``read_*`` function turns a job's outputs back into a table.

Restarting a job with the same ``out_root`` resumes from its checkpoints:
files already consumed are not read again, aggregation state (RocksDB) is
restored, and a batch that was cut short is replayed into the same batch
folders, overwriting its partial output.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedworks.functions.json import is_json_object, set_fields, set_map_fields
from feedworks.functions.text import format_utc, long_to_bytes, mask_ascii_digits
from feedworks.operators import rules
from feedworks.operators.decode import REASON, check_orders, check_transactions, non_object_rows
from feedworks.operators.encode import city_stats_payload, encode_label_count, windowed_count_text
from feedworks.operators.lookups import customer_versions, keyed_orders
from feedworks.operators.windows import mark_late
from feedworks.plans.orders import window_city
from feedworks.plans.transactions import (
    TOPIC_BY_CHANNEL,
    TOPIC_ENRICHED,
    TOPIC_HIGH,
    TOPIC_MEDIUM,
    TOPIC_SCRUTINY,
)
from feedworks.session import starts_streams
from feedworks.sources.feeds import ENVELOPE, FEEDS, read_feed_stream
from feedworks.sources.kafka import Publish, delivered_once
from feedworks.streaming.lookup import with_customer_names
from feedworks.streaming.sinks import (
    AVAILABLE_NOW,
    BATCH,
    batch_folder,
    finish,
    read_latest,
    read_log,
    read_table,
    start_appends,
    start_upserts,
    write_batch,
    write_upserts,
)


def _ckpt(out_root: str, name: str) -> str:
    return os.path.join(out_root, "_checkpoints", name)


def _out(out_root: str, name: str) -> str:
    return os.path.join(out_root, name)


def _windows_root(out_root: str) -> str:
    """Folder of a job's window counts: the update log and, for the shared
    clock, its state."""
    return _out(out_root, "windowed")


# --------------------------------------------------------------------- landing

LANDED = T.StructType([T.StructField("feed", T.StringType())] + list(ENVELOPE.fields))


@starts_streams
def start_landing(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    feeds=FEEDS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Land each feed, values untouched, into its own envelope table exactly once."""
    queries = []
    for feed in feeds:
        # A pure copy: no payload is parsed, so the micro-batch is not spread.
        stream = read_feed_stream(spark, source_dir, feed, max_files_per_trigger)
        queries.append(start_appends(stream, _out(out_root, feed), _ckpt(out_root, feed), trigger))
    return queries


def read_landed(spark: SparkSession, out_root: str, feeds=FEEDS) -> DataFrame:
    """All landed rows of all feeds, with the feed name."""
    tables = [
        read_table(spark, _out(out_root, feed), ENVELOPE).select(F.lit(feed).alias("feed"), "*") for feed in feeds
    ]
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


# ------------------------------------------------------------------ city totals

CITY_TOTALS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("out_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def _city_stats(with_city: bool):
    def encode(batch: DataFrame) -> DataFrame:
        return batch.withColumns({"out_key": F.col("city"), "value": city_stats_payload(with_city)})

    return encode


def _city_changes(valid: DataFrame, amount: str, once: bool = False) -> DataFrame:
    """Totals per city; with ``once``, records delivered again are told by their identity, without their payloads."""
    if once:
        valid = delivered_once(valid.select("topic_partition", "seq", "city", amount))
    return valid.groupBy("city").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum(amount).alias("total_amount")
    )


ORDER_REJECTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


@starts_streams
def start_order_city_totals(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    publish: Publish | None = None,
    once: bool = False,
) -> list[StreamingQuery]:
    """City order totals: decode, quarantine bad orders, keep running totals per city.

    Two queries share the source: rejects are appended to a quarantine table,
    totals are aggregated in checkpointed state and each batch's changed
    cities are logged as upserts keyed by city with JSON
    ``{city, orderCount, totalAmount}``; ``publish`` gets the changed cities.
    With ``once``, records that a topic delivers again count once.
    """
    checked = check_orders(read_feed_stream(spark, source_dir, "order_feed", max_files_per_trigger))
    rejects = checked.filter(F.col("reason").isNotNull())
    rejects = (delivered_once(rejects) if once else rejects).select("seq", "ts", "key", "value", "reason")
    valid = checked.filter(F.col("reason").isNull())
    return [
        start_appends(rejects, _out(out_root, "rejects"), _ckpt(out_root, "rejects"), trigger),
        start_upserts(
            _city_changes(valid, "price", once),
            _out(out_root, "city_stats"),
            _ckpt(out_root, "city_stats"),
            ["city"],
            _city_stats(with_city=True),
            trigger,
            publish,
        ),
    ]


def read_city_totals(spark: SparkSession, out_root: str, name: str = "city_stats") -> DataFrame:
    """Latest totals per city from an upsert log."""
    latest = read_latest(spark, _out(out_root, name), CITY_TOTALS, ["city"])
    return latest.select("city", "order_count", "total_amount")


def read_order_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    return read_table(spark, _out(out_root, "rejects"), ORDER_REJECTS)


# ---------------------------------------------------------- transaction monitor

MONITOR_TOPICS = (TOPIC_HIGH, TOPIC_MEDIUM, TOPIC_SCRUTINY, TOPIC_ENRICHED, TOPIC_BY_CHANNEL)
KEYED = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("out_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
TXN_REJECTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
WINDOWED = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("count", T.LongType()),
        T.StructField("out_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def monitor_values(parsed: Column) -> dict[str, Column]:
    """Tier, flag and the three rewritten payloads of a transaction, for :func:`check_transactions`.

    ``parsed`` is the payload as the check reads it; the risk band, the scrutiny
    flag and the masked customer id are written into copies of it.
    """
    flagged = rules.is_high_risk(F.col("amount"), F.col("channel"))
    reason = {"HIGH_RISK": F.lit(True), "reason": F.lit(rules.SCRUTINY_REASON)}
    masked = set_map_fields(parsed, {"customerId": mask_ascii_digits("customer_id")})
    values = {
        "tier": rules.amount_tier(F.col("amount")),
        "flagged": flagged,
        "enriched": set_map_fields(parsed, {"riskLevel": rules.risk_level(F.col("amount"))}),
        "scrutiny": F.when(flagged, set_map_fields(parsed, reason)),
        "line": F.concat(F.lit(rules.LOG_PREFIX), masked),
    }
    return {name: F.when(F.col(REASON).isNull(), value) for name, value in values.items()}


def keyed_records(computed: DataFrame, identity: Sequence[str] = ("seq",)) -> DataFrame:
    """The five keyed outputs of :func:`monitor_values` as ``topic``, ``identity``, ``out_key, value``."""

    def target(topic: str, hit, out_key: str, value: str):
        return F.struct(
            F.lit(topic).alias("topic"), hit.alias("hit"), F.col(out_key).alias("out_key"), F.col(value).alias("value")
        )

    targets = F.array(
        target(TOPIC_HIGH, F.col("tier") == "high", "key", "value"),
        target(TOPIC_MEDIUM, F.col("tier") == "medium", "key", "value"),
        target(TOPIC_SCRUTINY, F.col("flagged"), "key", "scrutiny"),
        target(TOPIC_ENRICHED, F.lit(True), "key", "enriched"),
        target(TOPIC_BY_CHANNEL, F.lit(True), "channel", "value"),
    )
    return computed.select(*identity, F.explode(F.filter(targets, lambda t: t["hit"])).alias("t")).select(
        "t.topic", *identity, "t.out_key", "t.value"
    )


DECODED = T.StructType(
    [
        *ENVELOPE.fields,
        *[T.StructField(n, T.StringType()) for n in ("transaction_id", "customer_id")],
        T.StructField("amount", T.DoubleType()),
        *[T.StructField(n, T.StringType()) for n in ("channel", "city", REASON, "tier")],
        T.StructField("flagged", T.BooleanType()),
        *[T.StructField(n, T.StringType()) for n in ("enriched", "scrutiny", "line")],
    ]
)


def write_monitor_batch(decoded: DataFrame, out_root: str, batch_id: int) -> None:
    """Write the stateless outputs of one micro-batch of decoded transactions.

    The five keyed outputs go to one table partitioned by topic, the masked log
    to a text log and the quarantine to its own table -- three writes, each under
    the batch id with overwrite so a replayed batch replaces its own output.
    """
    valid = decoded.filter(F.col(REASON).isNull())
    write_batch(keyed_records(valid), _out(out_root, "keyed"), batch_id, partition_by=["topic"])
    write_batch(valid.select("line"), _out(out_root, "masked_log"), batch_id, fmt="text")
    rejects = decoded.filter(F.col(REASON).isNotNull()).select(*[f.name for f in TXN_REJECTS.fields])
    write_batch(rejects, _out(out_root, "rejects"), batch_id)


MONITOR_PARTS = ("outputs", "city_stats", "windowed")


@starts_streams
def start_transaction_monitor(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    parts=MONITOR_PARTS,
    exact_windows: bool = True,
    publish: Publish | None = None,
    once: bool = False,
) -> list[StreamingQuery]:
    """The transaction monitor: stateless outputs, city totals and five-minute counts.

    One query decodes every record and appends it, with its rewritten payloads,
    to a table that takes each micro-batch exactly once.  The parts are queries
    over that table; none parses a payload, and each reads only its columns:

    * ``outputs`` -- per micro-batch: high and medium tiers, scrutiny,
      risk-banded enrichment, channel re-keying, the masked log and the
      quarantine (:func:`write_monitor_batch`);
    * ``city_stats`` -- running count and amount per city in Spark's state,
      logged as upserts keyed by city with JSON ``{orderCount, totalAmount}``
      and handed to ``publish``;
    * ``windowed`` -- five-minute counts per city with zero grace, logged as
      upserts keyed by city with text ``WindowedCount: n``.  With
      ``exact_windows`` lateness is judged on the shared arrival-order clock
      (:func:`advance_on_time_windows`), otherwise by Spark's zero-second
      watermark, which advances once per micro-batch.

    With ``once``, records that a topic delivers again count once.
    A single part reads the feed itself.  Restart a folder with the parts it was
    started with.  With an available-now trigger the function returns when all
    available records are decoded.
    """
    trigger = trigger or AVAILABLE_NOW
    feed = read_feed_stream(spark, source_dir, "txn_feed", max_files_per_trigger)
    totals_only = tuple(parts) == ("city_stats",)
    if once and not totals_only:
        feed = delivered_once(feed)
    queries = []
    if len(parts) > 1:
        table = _out(out_root, "decoded")
        decode = start_appends(check_transactions(feed, monitor_values), table, _ckpt(out_root, "decoded"), trigger)
        if "availableNow" in trigger:
            finish(decode)
        queries.append(decode)
        decoded = spark.readStream.schema(DECODED).parquet(table)
    else:
        decoded = check_transactions(feed, monitor_values if "outputs" in parts else None)
    valid = decoded.filter(F.col(REASON).isNull())

    def start_batches(rows: DataFrame, name: str, write: Callable[[DataFrame, int], None]) -> None:
        stream = rows.writeStream.option("checkpointLocation", _ckpt(out_root, name))
        queries.append(stream.foreachBatch(write).trigger(**trigger).start())

    def write_outputs(batch: DataFrame, batch_id: int) -> None:
        if len(parts) == 1:  # decoded here, and written three times
            batch = batch.persist()
        write_monitor_batch(batch, out_root, batch_id)
        batch.unpersist()

    if "outputs" in parts:
        start_batches(decoded, "outputs", write_outputs)
    if "city_stats" in parts:
        totals = _city_changes(valid, "amount", once and totals_only)
        encode = _city_stats(with_city=False)
        queries.append(start_upserts(totals, _out(out_root, "city_stats"), _ckpt(out_root, "city_stats"), ["city"], encode, trigger, publish))
    if "windowed" in parts and exact_windows:
        start_batches(
            valid.select("seq", "ts", "city"),
            "windowed",
            lambda b, i: advance_on_time_windows(spark, b, _windows_root(out_root), i, "5 minutes", _windowed_count),
        )
    elif "windowed" in parts:
        windowed_changes = (
            valid.withWatermark("ts", "0 seconds")
            .groupBy(F.window("ts", "5 minutes").alias("w"), "city")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("city", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
        )
        windows = _out(_windows_root(out_root), "windows")
        queries.append(
            start_upserts(windowed_changes, windows, _ckpt(out_root, "windowed"), ["city", "window_start"], _windowed_count, trigger)
        )
    return queries


def _windowed_count(b: DataFrame) -> DataFrame:
    return b.withColumns({"out_key": F.col("city"), "value": windowed_count_text("count")})


def read_monitor_outputs(spark: SparkSession, out_root: str, with_values: bool = False) -> DataFrame:
    """Every keyed record the monitor wrote, as ``topic, seq, out_key`` (and ``value``)."""
    log = read_log(spark, _out(out_root, "keyed"), KEYED)
    return log.select("topic", "seq", "out_key", *(["value"] if with_values else []))


def read_monitor_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    return read_log(spark, _out(out_root, "rejects"), TXN_REJECTS).drop(BATCH)


def read_windowed(spark: SparkSession, out_root: str) -> DataFrame:
    """Latest count per city and window from a windowed upsert log."""
    latest = read_latest(spark, _out(_windows_root(out_root), "windows"), WINDOWED, ["city", "window_start"])
    return latest.select("city", "window_start", "window_end", "count")


# ------------------------------------------------------------------ order windows

@starts_streams
def start_order_windows(
    spark: SparkSession, source_dir: str, out_root: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Two-minute counts per city on the order stream under a zero-second watermark.

    Logged as upserts keyed by city with JSON {city, count, startTime, endTime}.
    """
    orders = read_feed_stream(spark, source_dir, "order_feed", max_files_per_trigger)
    rows = orders.filter(is_json_object("value")).select("ts", window_city(F.col("value")).alias("city"))
    changes = (
        rows.withWatermark("ts", "0 seconds")
        .groupBy(F.window("ts", "2 minutes").alias("w"), "city")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("city", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )
    return [start_upserts(changes, _out(_windows_root(out_root), "windows"), _ckpt(out_root, "windowed"), ["city", "window_start"], window_payload, trigger)]


# ------------------------------------------------------------ edits and words

LABEL_COUNTS = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)
WORD_COUNTS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("count_bytes", T.BinaryType()),
    ]
)


@starts_streams
def start_edit_counts(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    publish: Publish | None = None,
) -> list[StreamingQuery]:
    """Bot statistics: classify edits, count per label, log and publish each change.

    Export repeats share a ``seq``; a streaming de-duplication on ``seq``
    (state kept in the checkpoint, holding only seq and label) counts each
    record once even when its copies fall into different micro-batches or
    runs.  Each batch writes the changed labels as JSON ``{"<label>": n}``
    keyed by label, plus one log line per update; ``publish`` gets the changed labels.
    """
    edits = read_feed_stream(spark, source_dir, "edit_feed", max_files_per_trigger)
    labels = rules.classify_edits(edits).select("label")
    changes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    log_root = _out(out_root, "update_log")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = encode_label_count(batch).persist()
        try:
            write_upserts(batch, _out(out_root, "statistics"), batch_id, ["label"])
            lines = batch.select(F.concat(F.col("label"), F.lit(": "), F.col("count").cast("string")).alias("line"))
            write_batch(lines, log_root, batch_id, fmt="text")
            if publish:
                publish(batch, batch_id)
        finally:
            batch.unpersist()

    query = (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", _ckpt(out_root, "statistics"))
        .foreachBatch(sink)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    return [query]


def read_edit_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return read_latest(spark, _out(out_root, "statistics"), LABEL_COUNTS, ["label"]).drop(BATCH)


@starts_streams
def start_word_counts(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    publish: Publish | None = None,
) -> list[StreamingQuery]:
    """Word count: tokenise lines, keep counts per word without expiry, publish
    each changed count keyed by word as an eight-byte big-endian value."""
    lines = read_feed_stream(spark, source_dir, "line_feed", max_files_per_trigger)
    changes = rules.line_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return [
        start_upserts(
            changes,
            _out(out_root, "word_counts"),
            _ckpt(out_root, "word_counts"),
            ["word"],
            lambda b: b.withColumn("count_bytes", long_to_bytes("count")),
            trigger,
            publish,
        )
    ]


def read_word_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return read_latest(spark, _out(out_root, "word_counts"), WORD_COUNTS, ["word"]).drop(BATCH)


# ------------------------------------------------------ customer table and joins

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_key", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField(
            "state",
            T.StructType([T.StructField("live", T.BooleanType()), T.StructField("name", T.StringType())]),
        ),
    ]
)


@starts_streams
def start_customer_table(
    spark: SparkSession, source_dir: str, out_root: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Keep the customer table current from the changelog: per key the record with the largest seq.

    The newest record of every key is Spark's state; a micro-batch writes the
    customers it changed and no others.  Deletes stay, as rows that are not live, so that
    an older record arriving late is still recognised as older.
    """
    log = read_feed_stream(spark, source_dir, "customer_log", max_files_per_trigger)
    newest = customer_versions(log).groupBy("customer_key").agg(F.max_by(F.struct("seq", "ts", "state"), "seq").alias("r"))
    changes = newest.select("customer_key", "r.seq", "r.ts", "r.state")
    return [start_upserts(changes, _out(out_root, "customers"), _ckpt(out_root, "customers"), ["customer_key"], trigger=trigger)]


def read_customer_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The live customers."""
    current = read_latest(spark, _out(out_root, "customers"), CUSTOMERS, ["customer_key"])
    return current.filter(F.col("state.live")).select("customer_key", F.col("state.name").alias("name"), "seq", "ts")


ENRICHED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("customer_key", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


@starts_streams
def start_order_enrichment(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    publish: Publish | None = None,
) -> list[StreamingQuery]:
    """Join the live order stream to the live customer changelog.

    Both feeds are read as one stream, so every micro-batch sees the customers
    and orders that arrived together; inside it they apply in order of time.
    Each customer's newest record is keyed state (see :mod:`feedworks.streaming.lookup`), so
    a micro-batch touches only its own customers.  Unmatched orders are dropped for
    good.  Output records are keyed by customer id and appended exactly once;
    ``publish`` gets them from the table they are appended to.
    """
    orders = keyed_orders(read_feed_stream(spark, source_dir, "order_feed", max_files_per_trigger))
    customers = customer_versions(read_feed_stream(spark, source_dir, "customer_log", max_files_per_trigger))
    found = with_customer_names(orders, customers)
    enriched = found.withColumn("value", set_fields("value", {"name": F.col("name")})).select(*ENRICHED.fieldNames())
    table, trigger = _out(out_root, "enriched"), trigger or AVAILABLE_NOW
    queries = [start_appends(enriched, table, _ckpt(out_root, "enrichment"), trigger)]
    if publish:
        if "availableNow" in trigger:
            finish(*queries)
        appended = spark.readStream.schema(ENRICHED).parquet(table).writeStream
        appended = appended.option("checkpointLocation", _ckpt(out_root, "published"))
        queries.append(appended.foreachBatch(publish).trigger(**trigger).start())
    return queries


def read_enriched(spark: SparkSession, out_root: str) -> DataFrame:
    return read_table(spark, _out(out_root, "enriched"), ENRICHED)


# ----------------------------------------------------------------- order routes

ROUTED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
ROUTE_REJECTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def write_routes_batch(batch: DataFrame, out_root: str, batch_id: int) -> None:
    """Route one micro-batch of orders: high and low outputs, values unchanged,
    and a quarantine for values that are not JSON objects."""
    batch = batch.persist()
    try:
        routed = rules.order_routes(batch.filter(is_json_object("value"))).persist()
        for route in ("high", "low"):
            write_batch(routed.filter(F.col("route") == route).select("seq", "key", "value"), _out(out_root, route), batch_id)
        routed.unpersist()
        write_batch(non_object_rows(batch).select("seq", "key", "value", "reason"), _out(out_root, "rejects"), batch_id)
    finally:
        batch.unpersist()


@starts_streams
def start_order_routes(
    spark: SparkSession, source_dir: str, out_root: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Order routing: split the order stream into high and low outputs by whole price."""
    orders = read_feed_stream(spark, source_dir, "order_feed", max_files_per_trigger)
    query = (
        orders.writeStream.option("checkpointLocation", _ckpt(out_root, "routes"))
        .foreachBatch(lambda b, i: write_routes_batch(b, out_root, i))
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    return [query]


def read_routes(spark: SparkSession, out_root: str) -> DataFrame:
    """Both route outputs as ``seq, route, key, value``."""
    high = read_log(spark, _out(out_root, "high"), ROUTED).select("seq", F.lit("high").alias("route"), "key", "value")
    low = read_log(spark, _out(out_root, "low"), ROUTED).select("seq", F.lit("low").alias("route"), "key", "value")
    return high.unionByName(low)


# ------------------------------------------------- zero-grace windows, exact

OPEN_WINDOWS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("count", T.LongType()),
    ]
)
CLOCK = T.StructType([T.StructField("clock", T.TimestampType())])
LATE_ROWS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("clock", T.TimestampType()),
    ]
)
WINDOW_UPDATES = T.StructType(list(OPEN_WINDOWS.fields) + [T.StructField("out_key", T.StringType()), T.StructField("value", T.StringType())])


def _previous_state(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The state written by the previous batch (empty before the first)."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(root, batch_id - 1))


def advance_on_time_windows(
    spark: SparkSession, rows: DataFrame, state_root: str, batch_id: int, size: str, encode
) -> None:
    """Apply one micro-batch of ``seq, ts, city`` rows to zero-grace windows.

    The shared clock is the largest ``ts`` seen so far in ``seq`` order.  Its
    value after the previous batch is kept in the state folder together with
    the windows still open (end after the clock); windows that closed can
    never change again and leave the state.  Inside the batch the clock is
    replayed row by row with the blocked running maximum, seeded with the
    stored clock.  Late rows go to a side table; every window that changed is
    logged as an upsert, its payload made by ``encode``.

    Exact when micro-batches arrive in ``seq`` order, as arrivals do.
    """
    clock_root, open_root = _out(state_root, "clock"), _out(state_root, "open_windows")
    previous_open = _previous_state(spark, open_root, batch_id, OPEN_WINDOWS)
    # The clock is a single value; it travels through the driver as epoch
    # microseconds, which no time zone can shift.
    seed = _previous_state(spark, clock_root, batch_id, CLOCK).agg(F.unix_micros(F.max("clock"))).first()[0]
    seed_col = F.timestamp_micros(F.lit(seed).cast("bigint"))

    marked = (
        mark_late(rows.select("seq", "ts", "city"), size)
        .withColumn("clock", F.greatest("clock", seed_col))
        .withColumn("late", F.coalesce(F.col("window_end") <= F.col("clock"), F.lit(False)))
        .persist()
    )
    try:
        late = marked.filter("late").select("seq", "city", "ts", "window_start", "clock")
        write_batch(late, _out(state_root, "late_rows"), batch_id)

        kept = marked.filter(~F.col("late")).groupBy("city", "window_start", "window_end").agg(
            F.count(F.lit(1)).alias("added")
        )
        merged = previous_open.join(kept, ["city", "window_start", "window_end"], "full_outer").withColumn(
            "count", F.coalesce("count", F.lit(0)) + F.coalesce("added", F.lit(0))
        )
        changed = merged.filter(F.col("added").isNotNull()).select(*OPEN_WINDOWS.fieldNames())
        write_upserts(encode(changed), _out(state_root, "windows"), batch_id, ["city", "window_start"])

        latest = marked.agg(F.unix_micros(F.max("ts"))).first()[0]
        clock = max([t for t in (seed, latest) if t is not None], default=None)
        clock_col = F.timestamp_micros(F.lit(clock).cast("bigint"))
        write_batch(spark.range(1).select(clock_col.alias("clock")), clock_root, batch_id)
        still_open = merged.filter(clock_col.isNull() | (F.col("window_end") > clock_col))
        write_batch(still_open.select(*OPEN_WINDOWS.fieldNames()), open_root, batch_id)
    finally:
        marked.unpersist()


def window_payload(b: DataFrame) -> DataFrame:
    """Add key and JSON {city, count, startTime, endTime} of changed window counts."""
    payload = F.struct(
        F.col("city"),
        F.col("count"),
        format_utc("window_start").alias("startTime"),
        format_utc("window_end").alias("endTime"),
    )
    return b.withColumns({"out_key": F.col("city"), "value": F.to_json(payload)})


@starts_streams
def start_order_windows_on_time(
    spark: SparkSession, source_dir: str, out_root: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Two-minute per-city order counts with zero grace on one shared clock.

    Each window is written as JSON {city, count, startTime, endTime} keyed by
    city whenever its count changes; late rows go to a side table; the clock
    and the open windows are versioned per micro-batch in the shared folder.
    """
    orders = read_feed_stream(spark, source_dir, "order_feed", max_files_per_trigger)
    rows = orders.filter(is_json_object("value")).select("seq", "ts", window_city(F.col("value")).alias("city"))
    query = (
        rows.writeStream.option("checkpointLocation", _ckpt(out_root, "on_time"))
        .foreachBatch(
            lambda b, i: advance_on_time_windows(spark, b, _windows_root(out_root), i, "2 minutes", window_payload)
        )
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    return [query]


def read_on_time_windows(spark: SparkSession, out_root: str) -> DataFrame:
    """Latest count per city and window, with the bounds as UTC text."""
    latest = read_latest(spark, _out(_windows_root(out_root), "windows"), WINDOW_UPDATES, ["city", "window_start"])
    return latest.select(
        "city",
        "window_start",
        "count",
        format_utc("window_start").alias("start_time"),
        format_utc("window_end").alias("end_time"),
    )


def read_late_rows(spark: SparkSession, out_root: str) -> DataFrame:
    return read_log(spark, _out(_windows_root(out_root), "late_rows"), LATE_ROWS).drop(BATCH)
