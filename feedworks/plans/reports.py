"""Reports for analysts over the transaction and order feeds, each record counted once.

A producer that retries sends a record again under a new ``seq``.  Rows equal in
partition, time, key and payload are retries of one record here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.operators import rules
from feedworks.operators.windows import utc_day
from feedworks.plans import orders, transactions

BURST_MINUTES = 5
BURST_BLOCK_MINUTES = 60
MINUTE = 60_000_000  # microseconds


def without_retries(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per record with its smallest ``seq``, its ``ts`` and the given payload ``columns``.

    Payloads are compared by their SHA-256 digest, so they are not shuffled.
    """
    record = rows.groupBy("topic_partition", "ts", "key", F.unhex(F.sha2("value", 256)).alias("_payload"))
    return record.agg(F.min("seq").alias("seq"), *[F.any_value(c).alias(c) for c in columns]).select("seq", "ts", *columns)


def report_city(city: Column) -> Column:
    """A city without spaces around it, in capitals, so that its spellings meet."""
    return F.upper(F.trim(city))


def city_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, high-risk flags and orders per city and UTC day of the record time.

    Both feeds are totalled on their own first; only a row per city and day of each meets the other.
    """
    txns = without_retries(transactions.decoded(spark, data_dir), "city", "amount", "channel")
    sold = without_retries(orders.decoded(spark, data_dir), "city", "price")
    flagged = rules.is_high_risk(F.col("amount"), F.col("channel"))
    day = [report_city(F.col("city")).alias("city"), utc_day("ts").alias("day")]
    count, nothing = F.count(F.lit(1)), F.lit(0).cast("bigint")
    txn_days = txns.groupBy(*day).agg(
        count.alias("txn_count"), F.sum("amount").alias("txn_amount"), F.count_if(flagged).alias("high_risk_count"),
        nothing.alias("order_count"), F.lit(0.0).alias("order_amount"),
    )
    order_days = sold.groupBy(*day).agg(
        nothing.alias("txn_count"), F.lit(0.0).alias("txn_amount"), nothing.alias("high_risk_count"),
        count.alias("order_count"), F.sum("price").alias("order_amount"),
    )
    measures = [c for c in txn_days.columns if c not in ("city", "day")]
    return txn_days.unionByName(order_days).groupBy("city", "day").agg(*[F.sum(m).alias(m) for m in measures])


def scrutiny_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flagged transaction with the same customer's others of the five minutes before it.

    Others at the same moment count, the transaction itself doesn't.
    """
    txns = without_retries(transactions.decoded(spark, data_dir), "customer_id", "amount", "channel")
    return recent_activity(txns).filter(rules.is_high_risk(F.col("amount"), F.col("channel"))).select(
        "seq", "customer_id", "ts", "amount", "recent_count", "recent_amount"
    )


def recent_activity(txns: DataFrame) -> DataFrame:
    """Add ``recent_count`` and ``recent_amount``: the customer's other transactions of the last minutes.

    A customer's time is cut into blocks of an hour; a transaction also goes to the
    next block if that begins within reach, so a busy customer is spread over
    many tasks.  Moments are summed first, and amounts are only added, never taken off
    a larger sum, so that a huge amount does not swallow the small ones.
    """
    reach, length = BURST_MINUTES * MINUTE, BURST_BLOCK_MINUTES * MINUTE
    own, last = F.expr(f"micros div {length}"), F.expr(f"(micros + {reach}) div {length}")
    blocks = txns.withColumn("micros", F.unix_micros("ts")).withColumn("own", own)
    blocks = blocks.withColumn("blk", F.explode(F.array_distinct(F.array(own, last)))).repartition("customer_id", "blk")

    moment = ["customer_id", "blk", "micros"]
    before = Window.partitionBy("customer_id", "blk").orderBy("micros").rangeBetween(-reach, -1)
    earlier = (
        blocks.groupBy(*moment).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
        .select(
            *[F.col(c).alias(f"_{c}") for c in moment], F.col("n"),
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
            F.coalesce(F.sum("total").over(before), F.lit(0.0)).alias("before"),
        )
    )
    peers = Window.partitionBy(*moment).orderBy("seq")
    others = [peers.rowsBetween(Window.unboundedPreceding, -1), peers.rowsBetween(1, Window.unboundedFollowing)]
    same = sum((F.coalesce(F.sum("amount").over(w), F.lit(0.0)) for w in others), F.lit(0.0))
    met = [F.col(c) == F.col(f"_{c}") for c in moment]
    return (
        blocks.withColumn("same", same).filter("blk = own").join(earlier, met)
        .withColumn("recent_count", F.col("n_before") + F.col("n") - 1)
        .withColumn("recent_amount", F.col("before") + F.col("same"))
        .select(*txns.columns, "recent_count", "recent_amount")
    )
