"""Customer changelog reduction and order enrichment joins.

The customer log is a changelog keyed by customer id: the record with the
largest ``seq`` per key is current, and a null (or non-object) value deletes
the customer.  The lookups offered:

* :func:`latest_customers` -- the current table (a keyed reduction);
* :func:`customers_as_of` -- the table as it stood at a moment;
* :func:`enrich_snapshot` -- orders joined to the current table;
* :func:`enrich_as_of` -- each order joined to the customer state it met at
  its own time, replaying updates and deletes (a point-in-time join).

Every customer version is carried as a ``struct(live, name)``; a delete is a
non-null struct with ``live = false`` so that "last non-null" logic can never
skip over it to an older live version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions.json import as_map, has_repeated_field, optional_text, set_fields
from feedworks.operators.decode import evaluated_once

CUSTOMER_COLUMNS = ["customer_key", "name", "seq", "ts"]


def object_field(rows: DataFrame, name: str, alias: str) -> DataFrame:
    """Add ``live`` (the value is a JSON object) and its field ``name`` as text, from one parse."""
    parsed = F.col("_p")
    live = F.coalesce(~has_repeated_field(parsed), F.lit(False))
    staged = rows.withColumn("_p", as_map("value")).withColumn("live", live)
    staged = staged.withColumn(alias, F.when(F.col("live"), optional_text("value", parsed, name))).drop("_p")
    return evaluated_once(staged, ["live", alias])


def customer_versions(log: DataFrame) -> DataFrame:
    """Changelog records with a key, each as ``customer_key, seq, ts, state``.

    The name is a string as given (spaces kept), '' when absent or null, and any
    other JSON value as it is written.
    """
    rows = object_field(log.filter(F.col("key").isNotNull()).select("key", "seq", "ts", "value"), "name", "name")
    return rows.select(F.col("key").alias("customer_key"), "seq", "ts", F.struct("live", "name").alias("state"))


def _live_table(reduced: DataFrame) -> DataFrame:
    return reduced.filter(F.col("state.live")).select(
        "customer_key", F.col("state.name").alias("name"), "seq", "ts"
    )


def latest_customers(log: DataFrame) -> DataFrame:
    """Current customer table: per key the record with the largest seq, unless
    that record is a tombstone or not a JSON object.

    A hash aggregation with map-side partial reduction: a customer with many
    versions costs one partial row per input partition.  The payload is only
    parsed for the winning record of each key.
    """
    latest = (
        log.filter(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("customer_key"))
        .agg(F.max_by(F.struct("seq", "ts", "value"), "seq").alias("r"))
        .select("customer_key", "r.seq", "r.ts", "r.value")
    )
    return _live_table(customer_versions(latest.withColumnRenamed("customer_key", "key")))


def customers_as_of(log: DataFrame, as_of) -> DataFrame:
    """Customer table at ``as_of``: per key the record with the largest ts at or
    before it (ties to the largest seq), unless a tombstone or non-object."""
    cutoff = F.lit(as_of).cast("timestamp")
    latest = (
        log.filter(F.col("key").isNotNull() & (F.col("ts") <= cutoff))
        .groupBy("key")
        .agg(F.max_by(F.struct("seq", "ts", "value"), F.struct("ts", "seq")).alias("r"))
        .select("key", "r.seq", "r.ts", "r.value")
    )
    return _live_table(customer_versions(latest))


def keyed_orders(orders: DataFrame) -> DataFrame:
    """Order objects with their customer key (non-objects are dropped).

    The key is ``customerId`` as text: '' when absent or null, and a number as it
    is written, so that ``7.0`` is not taken for customer ``7``.
    """
    rows = object_field(orders.select("seq", "ts", "value"), "customerId", "customer_key")
    return rows.filter("live").select("seq", "ts", "customer_key", "value")


def _enriched(rows: DataFrame) -> DataFrame:
    return rows.select("seq", "customer_key", "name", set_fields("value", {"name": F.col("name")}).alias("value"))


def enrich_snapshot(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join of order objects to a customer table on the customer key.

    Spark chooses broadcast or sort-merge from the table's measured size, and
    adaptive execution splits a hot customer's partition on the order side.
    """
    joined = keyed_orders(orders).join(customers.select("customer_key", "name"), "customer_key", "inner")
    return _enriched(joined)


# Time block for the point-in-time join, and the order rows one task should
# handle for a single customer inside one block.
AS_OF_BLOCK_SECONDS = 3600
AS_OF_TASK_ROWS = 1 << 20


def enrich_as_of(
    orders: DataFrame,
    log: DataFrame,
    block_seconds: int = AS_OF_BLOCK_SECONDS,
    task_rows: int = AS_OF_TASK_ROWS,
) -> DataFrame:
    """Enrich each order with its customer's state as of the order's time.

    See :func:`enrich_as_of_versions`; this form takes the raw order feed
    and the raw customer changelog.
    """
    return enrich_as_of_versions(keyed_orders(orders), customer_versions(log), block_seconds, task_rows)


def enrich_as_of_versions(
    orders: DataFrame,
    versions: DataFrame,
    block_seconds: int = AS_OF_BLOCK_SECONDS,
    task_rows: int = AS_OF_TASK_ROWS,
    unmatched: bool = False,
) -> DataFrame:
    """Point-in-time join of keyed orders to customer versions.

    ``orders`` has ``seq, ts, customer_key, value``; ``versions`` has
    ``customer_key, seq, ts, state`` as made by :func:`customer_versions`.
    All records of both inputs are ordered by (ts, customers before orders,
    seq); an order meets the last customer record of its key before it.  No
    record, a tombstone or a non-object value gives no row.  Later customer
    changes revise nothing.

    Plan, exact and skew-safe:

    1. time is cut into blocks of ``block_seconds``;
    2. per (key, block) the last customer version and the order count are
       aggregated, and a window over those few rows per key carries the
       state in force at each block's start;
    3. inside a block the orders of one key are spread over
       ``ceil(orders / task_rows)`` salts, the carried state and the key's
       customer versions of that block are copied to each salt, and a window
       over (key, block, salt) finds the last version before each order.

    Order payloads are shuffled once, with their salt.  The list of blocks that
    need several salts is broadcast: it has at most one row for every
    ``task_rows`` orders.

    No task holds more than about ``task_rows`` orders of one key, and no
    order is compared with more than its own block's customer versions.

    With ``unmatched`` the result is instead the orders that found no live
    customer (``seq, customer_key, reason, value``), the complement of the
    enriched rows.
    """
    # 1. Time blocks.
    micros = F.lit(block_seconds * 1_000_000)
    blk = F.floor(F.unix_micros(F.col("ts")) / micros).cast("bigint")
    o = orders.select("seq", "ts", "customer_key", "value").withColumn("blk", blk)
    c = versions.select("customer_key", "seq", "ts", "state").withColumn("blk", blk)
    state_type = c.schema["state"].dataType
    no_state = F.lit(None).cast(state_type)

    # 2. State carried into each block that has orders: the last version of
    # any earlier block.  Customer blocks sort after order blocks of the same
    # block number, so a block's own versions are not carried into itself.
    c_blocks = c.groupBy("customer_key", "blk").agg(F.max_by("state", F.struct("ts", "seq")).alias("state"))
    o_blocks = o.groupBy("customer_key", "blk").agg(F.count(F.lit(1)).alias("n"))
    marks = c_blocks.select(
        "customer_key", "blk", F.lit(1).alias("side"), "state", F.lit(None).cast("bigint").alias("n")
    ).unionByName(o_blocks.select("customer_key", "blk", F.lit(0).alias("side"), no_state.alias("state"), "n"))
    before = Window.partitionBy("customer_key").orderBy("blk", "side").rowsBetween(Window.unboundedPreceding, 0)
    salts = F.ceil(F.col("n") / F.lit(task_rows)).cast("int").alias("salts")
    info = (
        marks.withColumn("carry", F.last("state", ignorenulls=True).over(before))
        .filter(F.col("side") == 0)
        .select("customer_key", "blk", "carry", salts)
    )

    # 3. Orders spread over salts; the block's customer versions copied to
    # every salt, after the carried state, whose null time sorts first.
    hot = o_blocks.filter(F.col("n") > task_rows).select("customer_key", "blk", salts)
    salt = F.pmod(F.xxhash64("seq"), F.coalesce(F.col("salts"), F.lit(1))).cast("int")
    order_events = o.join(F.broadcast(hot), ["customer_key", "blk"], "left").select(
        "customer_key", "blk", salt.alias("salt"), "ts", F.lit(1).alias("side"), "seq", "value", no_state.alias("state")
    )
    no_time, no_seq = F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("bigint").alias("seq")
    carried = info.filter(F.col("carry").isNotNull()).select(
        "customer_key", "blk", "salts", no_time, no_seq, F.col("carry").alias("state")
    )
    known = c.join(info.select("customer_key", "blk", "salts"), ["customer_key", "blk"]).unionByName(carried)
    customer_events = known.select(
        "customer_key",
        "blk",
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
        "ts",
        F.lit(0).alias("side"),
        "seq",
        F.lit(None).cast("string").alias("value"),
        "state",
    )
    upto = Window.partitionBy("customer_key", "blk", "salt").orderBy("ts", "side", "seq").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # The explicit exchange on (key, block, salt) is what spreads a hot
    # customer's block over tasks; a (key, block) partitioning would also
    # satisfy the window.
    events = order_events.unionByName(customer_events).repartition("customer_key", "blk", "salt")
    met = events.withColumn("met", F.last("state", ignorenulls=True).over(upto))
    if unmatched:
        missed = met.filter((F.col("side") == 1) & ~F.coalesce(F.col("met.live"), F.lit(False)))
        return missed.select(
            "seq",
            "customer_key",
            F.when(F.col("met").isNull(), "no customer record").otherwise("customer deleted").alias("reason"),
            "value",
        )
    hits = met.filter((F.col("side") == 1) & F.col("met.live")).select(
        "seq", "customer_key", F.col("met.name").alias("name"), "value"
    )
    return _enriched(hits)


def version_intervals(versions: DataFrame, block_seconds: int = AS_OF_BLOCK_SECONDS) -> DataFrame:
    """Each live customer version with the time it was current: ``[valid_from, valid_to)``.

    Records of a key are ordered by (ts, seq); a record is current from its
    ts until the ts of the next record of that key (open-ended for the last
    one).  Deletes and non-object values start no interval, they only end the
    previous one; a version replaced at its own ts was never current and is
    left out.  For any moment t, the interval holding t gives the same name
    as :func:`customers_as_of` at t.

    The next record is found per (key, time block), and the first record of
    the key's next non-empty block closes each block's last version, so a
    customer with many versions is spread over its blocks rather than sorted
    in one task.
    """
    micros = F.lit(block_seconds * 1_000_000)
    staged = versions.withColumn("blk", F.floor(F.unix_micros(F.col("ts")) / micros).cast("bigint"))
    in_block = Window.partitionBy("customer_key", "blk").orderBy("ts", "seq")
    staged = staged.withColumn("next_ts", F.lead("ts").over(in_block))
    firsts = staged.groupBy("customer_key", "blk").agg(F.min("ts").alias("first_ts"))
    following = Window.partitionBy("customer_key").orderBy("blk")
    boundaries = firsts.select("customer_key", "blk", F.lead("first_ts").over(following).alias("next_block_ts"))
    joined = staged.join(boundaries, ["customer_key", "blk"])
    valid_to = F.coalesce(F.col("next_ts"), F.col("next_block_ts"))
    return joined.filter(F.col("state.live") & (valid_to.isNull() | (valid_to > F.col("ts")))).select(
        "customer_key", F.col("state.name").alias("name"), F.col("ts").alias("valid_from"), valid_to.alias("valid_to"), "seq"
    )
