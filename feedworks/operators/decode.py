"""Decode raw feed payloads into typed rows, with a quarantine for bad ones.

Decoding is one projection over the envelope: the payload is checked and its
fields are parsed once, and every row gets either typed columns or a
``reason`` naming the first rule it fails.  Splitting that one projection into
valid rows and rejects keeps the two outputs an exact partition of the feed
by ``seq`` and lets Spark evaluate the parse once when both are written from
a cached or streaming micro-batch.

The functions work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.json import (
    as_map,
    finite,
    has_repeated_field,
    is_json_object,
    numeric_value,
    variant_integer,
    variant_string,
    variant_type,
)

REASON = "reason"


def _object_reason(value: Column, parsed: Column) -> Column:
    """Reason why a payload is not a usable JSON object, else null."""
    return (
        F.when(value.isNull(), "null value")
        .when(F.trim(value) == "", "empty value")
        .when(parsed.isNull(), "not a JSON object")
        .when(has_repeated_field(parsed), "repeated field name")
    )


def _required_string(field: Column, t: Column, name: str) -> Column:
    return F.when(field.isNull() | (t == "VOID"), f"{name} missing or null").when(t != "STRING", f"{name} not a string")


def _required_number(field: Column, t: Column, number: Column, name: str) -> Column:
    return (
        F.when(field.isNull() | (t == "VOID"), f"{name} missing or null")
        .when(number.isNull(), f"{name} not numeric")
        .when(~finite(number), f"{name} not finite")
    )


def evaluated_once(df: DataFrame, computed: list[str]) -> DataFrame:
    """Pin the ``computed`` columns so later filters read them instead of re-deriving them.

    Catalyst pushes a filter such as ``reason IS NULL`` below the projection
    that defines ``reason`` by inlining its definition -- which would re-run
    the JSON parse and type checks inside the filter, once per reference.
    Passing the computed columns through a one-element ``inline`` (a
    generator) keeps the projection below it whole: the filter reads the
    generated columns, and every row is parsed exactly once.  The other
    columns pass the generator untouched, so unused envelope columns are
    still pruned from the scan.  The generator emits exactly one row per input
    row and stays inside whole-stage codegen.
    """
    passed = [c for c in df.columns if c not in computed]
    return df.select(*passed, F.inline(F.array(F.struct(*computed)))).select(*df.columns)


def _typed(feed: DataFrame, variant_fields: list[str]) -> DataFrame:
    """Stage the parsed fields and each field's runtime type.

    Each is its own projection so the parse and the type inspection run once
    per row, not once per rule that reads them.
    """
    staged = feed.withColumn("_p", as_map("value"))
    return staged.withColumns({f"_t_{n}": variant_type(F.col("_p")[n]) for n in variant_fields})


def check_transactions(feed: DataFrame, more: Callable[[Column], Mapping[str, Column]] | None = None) -> DataFrame:
    """Envelope plus typed transaction columns and ``reason`` (null when valid).

    ``more`` may add columns computed from the parsed payload (a map, see
    :func:`feedworks.functions.json.as_map`), which spares them a parse of their own.

    A row is valid when its value is a JSON object whose ``customerId``,
    ``channel`` and ``city`` are strings and whose ``amount`` is a finite
    number or a string holding a finite decimal number.  Strings are kept
    exactly as given (no trimming, case change or normalisation).
    """
    fields = ["transactionId", "customerId", "amount", "channel", "city"]
    staged = _typed(feed, fields)
    p = F.col("_p")
    t = {n: F.col(f"_t_{n}") for n in fields}
    staged = staged.withColumn("_amount", numeric_value(p["amount"], t["amount"]))
    reason = F.coalesce(
        _object_reason(F.col("value"), p),
        _required_string(p["customerId"], t["customerId"], "customerId"),
        _required_string(p["channel"], t["channel"], "channel"),
        _required_string(p["city"], t["city"], "city"),
        _required_number(p["amount"], t["amount"], F.col("_amount"), "amount"),
    )
    typed = staged.select(
        "seq",
        "topic_partition",
        "ts",
        "key",
        "value",
        variant_string(p["transactionId"], t["transactionId"]).alias("transaction_id"),
        variant_string(p["customerId"], t["customerId"]).alias("customer_id"),
        F.col("_amount").alias("amount"),
        variant_string(p["channel"], t["channel"]).alias("channel"),
        variant_string(p["city"], t["city"]).alias("city"),
        reason.alias(REASON),
        "_p",
    )
    added = more(F.col("_p")) if more else {}
    typed = typed.select(*[c for c in typed.columns if c != "_p"], *[c.alias(n) for n, c in added.items()])
    return evaluated_once(typed, ["transaction_id", "customer_id", "amount", "channel", "city", REASON, *added])


TXN_COLUMNS = [
    "seq",
    "topic_partition",
    "ts",
    "key",
    "transaction_id",
    "customer_id",
    "amount",
    "channel",
    "city",
]


def valid_rows(checked: DataFrame, on_error: str = "reject") -> DataFrame:
    """Rows that passed every rule (``reason`` is null).

    ``on_error="reject"`` leaves bad rows to :func:`rejected_rows` (the
    quarantine); ``"fail"`` stops the job at the first bad row instead,
    naming its seq and the failed rule.
    """
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("bad record seq="), F.col("seq").cast("string"), F.lit(": "), F.col(REASON)))
        checked = checked.withColumn(REASON, F.when(F.col(REASON).isNotNull(), failure.cast("string")))
    elif on_error != "reject":
        raise ValueError(f"on_error must be 'reject' or 'fail', not {on_error!r}")
    return checked.filter(F.col(REASON).isNull()).drop(REASON)


def rejected_rows(checked: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that failed a rule: the given envelope columns unchanged plus ``reason``."""
    return checked.filter(F.col(REASON).isNotNull()).select(*columns, REASON)


def decode_transactions(feed: DataFrame, on_error: str = "reject") -> DataFrame:
    """Valid transactions as typed rows (``value`` kept for pass-through outputs)."""
    return valid_rows(check_transactions(feed), on_error)


def reject_transactions(feed: DataFrame) -> DataFrame:
    """Transactions that fail decoding, envelope unchanged, with a reason."""
    return rejected_rows(check_transactions(feed), ["seq", "topic_partition", "ts", "key", "value"])


def check_orders(feed: DataFrame) -> DataFrame:
    """Envelope plus typed order columns and ``reason`` (null when valid).

    Valid when the value is a JSON object whose ``city`` is a string and whose
    ``price`` is a finite number or a string holding a finite decimal number.
    ``customer_id`` is the ``customerId`` when a JSON integer or a string of
    decimal digits, else null; ``order_id`` is ``orderId`` when a string.
    """
    fields = ["orderId", "customerId", "price", "city"]
    staged = _typed(feed, fields)
    p = F.col("_p")
    t = {n: F.col(f"_t_{n}") for n in fields}
    staged = staged.withColumn("_price", numeric_value(p["price"], t["price"]))
    reason = F.coalesce(
        _object_reason(F.col("value"), p),
        _required_string(p["city"], t["city"], "city"),
        _required_number(p["price"], t["price"], F.col("_price"), "price"),
    )
    cust_text = variant_string(p["customerId"], t["customerId"])
    customer_id = F.coalesce(
        variant_integer(p["customerId"], t["customerId"]),
        F.when(cust_text.rlike(r"^[0-9]+$"), cust_text.try_cast("bigint")),
    )
    return evaluated_once(staged.select(
        "seq",
        "topic_partition",
        "ts",
        "key",
        "value",
        variant_string(p["orderId"], t["orderId"]).alias("order_id"),
        customer_id.alias("customer_id"),
        variant_string(p["city"], t["city"]).alias("city"),
        F.col("_price").alias("price"),
        reason.alias(REASON),
    ), ["order_id", "customer_id", "city", "price", REASON])


ORDER_COLUMNS = ["seq", "ts", "order_id", "customer_id", "city", "price"]


def decode_orders(feed: DataFrame, on_error: str = "reject") -> DataFrame:
    """Valid orders as typed rows carrying the city and price totals need."""
    return valid_rows(check_orders(feed), on_error)


def reject_orders(feed: DataFrame) -> DataFrame:
    """Orders that fail decoding, envelope unchanged, with a reason."""
    return rejected_rows(check_orders(feed), ["seq", "ts", "key", "value"])


def object_rows(feed: DataFrame) -> DataFrame:
    """Feed rows whose value is a JSON object (the input of lenient jobs)."""
    return feed.filter(is_json_object("value"))


def check_objects(feed: DataFrame) -> DataFrame:
    """Feed rows with a ``reason`` where the value is not a JSON object, else null."""
    staged = feed.withColumn("_p", as_map("value"))
    checked = staged.select(*feed.columns, _object_reason(F.col("value"), F.col("_p")).alias(REASON))
    return evaluated_once(checked, [REASON])


def non_object_rows(feed: DataFrame) -> DataFrame:
    """Feed rows whose value is not a JSON object, with a reason."""
    return check_objects(feed).filter(F.col(REASON).isNotNull())
