"""Order jobs, batch form: decoding, city totals, routing, windows, enrichment.

Each function takes ``(spark, data_dir)`` and reads ``order_feed`` (and, for
the enrichment jobs, ``customer_log``) from that folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.json import parse_fields
from feedworks.functions.text import format_utc
from feedworks.operators import rules
from feedworks.operators.aggregates import running, totals
from feedworks.operators.decode import ORDER_COLUMNS, check_orders, object_rows, rejected_rows, valid_rows
from feedworks.operators.encode import decode_city_stats, encode_city_stats
from feedworks.operators.lookups import (
    customer_versions,
    enrich_as_of,
    enrich_as_of_versions,
    enrich_snapshot,
    keyed_orders,
    latest_customers,
)
from feedworks.operators.windows import late_rows, mark_late, on_time_counts, tumbling_counts
from feedworks.sources.feeds import read_feed

FEED = "order_feed"
CUSTOMERS = "customer_log"
WINDOW = "2 minutes"
UNKNOWN_CITY = "UNKNOWN"


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders with their typed fields."""
    return valid_rows(check_orders(read_feed(spark, data_dir, FEED)))


def order_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders as typed rows (city and price as totals need them)."""
    return decoded(spark, data_dir).select(*ORDER_COLUMNS)


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders failing decoding, unchanged, with a reason."""
    return rejected_rows(check_orders(read_feed(spark, data_dir, FEED)), ["seq", "ts", "key", "value"])


def city_totals(orders: DataFrame) -> DataFrame:
    """All-time order count and price sum per city of decoded orders."""
    return totals(orders, ["city"], {"order_count": F.count(F.lit(1)), "total_amount": F.sum("price")})


def order_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time order count and price sum per exact city string."""
    return city_totals(decoded(spark, data_dir))


def order_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-city totals after each valid order, in seq order."""
    orders = decoded(spark, data_dir).select("seq", "city", "price")
    hist = running(orders, ["city"], "seq", {"order_count": ("count", None), "total_amount": ("sum", "price")})
    return hist.select("seq", "city", "order_count", "total_amount")


def order_totals_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """City totals encoded as records keyed by city, JSON {city, orderCount, totalAmount}."""
    return encode_city_stats(order_city_totals(spark, data_dir))


def order_totals_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported city totals decoded back into typed rows."""
    return decode_city_stats(order_totals_export(spark, data_dir))


def order_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order objects routed high or low by whole price; key and value unchanged."""
    return rules.order_routes(object_rows(read_feed(spark, data_dir, FEED)))


def window_city(value: Column) -> Column:
    """The city for window counts: the field as text, 'UNKNOWN' when absent or null."""
    return F.coalesce(parse_fields(value, text_fields=["city"])["city"], F.lit(UNKNOWN_CITY))


def window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order objects with the city used by the window counts."""
    orders = object_rows(read_feed(spark, data_dir, FEED))
    return orders.select("seq", "ts", window_city(F.col("value")).alias("city"))


def order_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per city in two-minute windows, every record counted."""
    return tumbling_counts(window_rows(spark, data_dir), ["city"], WINDOW)


def order_windows_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-minute counts per city with zero grace on one shared clock, with
    the window bounds formatted as UTC text."""
    counts = on_time_counts(mark_late(window_rows(spark, data_dir), WINDOW), ["city"])
    return counts.select(
        "city",
        "window_start",
        "count",
        format_utc("window_start").alias("start_time"),
        format_utc("window_end").alias("end_time"),
    )


def order_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders the shared-clock zero-grace windows drop as late."""
    return late_rows(mark_late(window_rows(spark, data_dir), WINDOW), ["city"])


def order_windows_clock_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-minute counts per city with zero grace, each city on its own clock."""
    return on_time_counts(mark_late(window_rows(spark, data_dir), WINDOW, clock_by=["city"]), ["city"])


def order_lookup_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders enriched with the customer's current name."""
    customers = latest_customers(read_feed(spark, data_dir, CUSTOMERS))
    return enrich_snapshot(read_feed(spark, data_dir, FEED), customers)


def order_lookup_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders enriched with the customer's name as of each order's time."""
    return enrich_as_of(read_feed(spark, data_dir, FEED), read_feed(spark, data_dir, CUSTOMERS))


def order_enrichment_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders the point-in-time enrichment drops: no customer record before the
    order, or the customer deleted at its time.  Together with
    ``order_lookup_asof`` they cover every order object once."""
    return enrich_as_of_versions(
        keyed_orders(read_feed(spark, data_dir, FEED)),
        customer_versions(read_feed(spark, data_dir, CUSTOMERS)),
        unmatched=True,
    )
