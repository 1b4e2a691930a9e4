"""Data-quality view over the quarantines of all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.decode import non_object_rows, reject_orders, reject_transactions
from feedworks.sources.feeds import read_feed


def feed_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per feed and first failing rule.

    Transactions and orders are counted by their decode rules; customer
    records count when a non-null value is not a JSON object (a null value is
    a delete, not a reject).  ``first_seq`` points at an example record.
    """
    txns = reject_transactions(read_feed(spark, data_dir, "txn_feed")).select(
        F.lit("txn_feed").alias("feed"), "reason", "seq"
    )
    orders = reject_orders(read_feed(spark, data_dir, "order_feed")).select(F.lit("order_feed").alias("feed"), "reason", "seq")
    log = read_feed(spark, data_dir, "customer_log").filter(F.col("value").isNotNull())
    customers = non_object_rows(log).select(F.lit("customer_log").alias("feed"), "reason", "seq")
    rejects = txns.unionByName(orders).unionByName(customers)
    return rejects.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq"))
