"""Erase deleted customers from the stored enriched orders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.json import set_fields
from feedworks.functions.text import mask_ascii_digits
from feedworks.plans.orders import CUSTOMERS, order_lookup_asof
from feedworks.session import run_folder
from feedworks.sources.feeds import read_feed

PARTS = 64  # of the stored table; only those with deleted customers are rewritten


def deleted_customers(log: DataFrame) -> DataFrame:
    """Keys whose newest changelog record is a delete: ``deleted_key``."""
    newest = log.filter(F.col("key").isNotNull()).groupBy(F.col("key").alias("deleted_key"))
    return newest.agg(F.max_by(F.col("value").isNull(), "seq").alias("gone")).filter("gone").select("deleted_key")


def erased_orders(stored: DataFrame, deleted: DataFrame) -> DataFrame:
    """Stored orders, those of ``deleted`` customers without name and with a masked id, also in the payload."""
    gone = F.col("deleted_key").isNotNull()
    key = mask_ascii_digits("customer_key")
    value = set_fields("value", {"customerId": key, "name": F.lit("")})
    return stored.join(deleted, stored["customer_key"] == deleted["deleted_key"], "left").select(
        "seq",
        F.when(gone, key).otherwise(F.col("customer_key")).alias("customer_key"),
        F.when(gone, "").otherwise(F.col("name")).alias("name"),
        F.when(gone, value).otherwise(F.col("value")).alias("value"),
        (F.col("erased") | gone).alias("erased"),
        "part",
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the enriched orders, then replace those of deleted customers; returns the table.

    The table is cut into parts by customer.  Parts that hold a deleted customer
    are written anew beside the table and then take the place of the old files,
    so no file of it keeps the erased names and ids.  The other parts stay as they are.
    """
    root = run_folder(spark, "customer_erasure")
    table, cleaned = os.path.join(root, "orders"), os.path.join(root, "cleaned")
    part = F.pmod(F.xxhash64("customer_key"), F.lit(PARTS)).cast("int")
    enriched = order_lookup_asof(spark, data_dir).withColumns({"erased": F.lit(False), "part": part})
    enriched.write.partitionBy("part").parquet(table)
    stored = spark.read.schema(enriched.schema).parquet(table)

    deleted = deleted_customers(read_feed(spark, data_dir, CUSTOMERS))
    touched = deleted.select(F.pmod(F.xxhash64("deleted_key"), F.lit(PARTS)).cast("int").alias("part")).distinct()
    erased_orders(stored.join(F.broadcast(touched), "part", "left_semi"), deleted).write.parquet(cleaned)
    replaced = spark.read.schema(enriched.schema).parquet(cleaned).repartition("part")
    replaced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table)
    return spark.read.schema(enriched.schema).parquet(table).drop("part")
