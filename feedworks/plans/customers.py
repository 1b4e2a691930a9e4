"""Customer table jobs, batch form."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.decode import decode_orders
from feedworks.operators.lookups import customer_versions as changelog_versions
from feedworks.operators.lookups import customers_as_of, latest_customers, object_field, version_intervals
from feedworks.plans.feeds import distinct_records
from feedworks.sources.feeds import read_feed

FEED = "customer_log"
ORDERS = "order_feed"

# Moment reported by the as-of table when none is given: the middle of the
# feeds' first week.
DEFAULT_AS_OF = dt.datetime(2025, 3, 6, 12, 0, 0)


def customer_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current customer table reduced from the changelog."""
    return latest_customers(read_feed(spark, data_dir, FEED))


def customer_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The customer table as it stood at ``as_of`` (a datetime or ISO text; UTC when no zone is given)."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return customers_as_of(read_feed(spark, data_dir, FEED), as_of)


def customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer name with the interval it was current, from the changelog."""
    return version_intervals(changelog_versions(read_feed(spark, data_dir, FEED)))


def customer_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, spending and last order of every current customer, retried orders counted once.

    Orders are summed per customer before the join, so a customer with very
    many orders costs one row per task.
    """
    orders = decode_orders(distinct_records(read_feed(spark, data_dir, ORDERS)))
    spent = object_field(orders.select("ts", "price", "value"), "customerId", "customer_key").groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("price").alias("total_amount"), F.max("ts").alias("last_order_ts")
    )
    customers = customer_latest(spark, data_dir).select("customer_key", "name")
    return customers.join(spent, "customer_key", "left").fillna({"order_count": 0, "total_amount": 0.0})
