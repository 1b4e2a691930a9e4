"""Row rules: routing, flagging, banding, masking, re-keying, classifying, tokenising.

Each rule is a narrow projection or filter over typed rows.  None of them
shuffles, so they fuse into the scan's whole-stage-codegen span and push no
work to Python.  Thresholds, labels and texts are parameters whose defaults
are the production values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.json import as_map, has_repeated_field, parse_fields, set_fields, whole_part
from feedworks.functions.text import mask_ascii_digits, space_tokens


def route(rules: Sequence[tuple[str, Column]], default: str) -> Column:
    """First matching rule's name, else ``default``; each row goes to one route only."""
    expr = None
    for name, predicate in rules:
        expr = F.when(predicate, name) if expr is None else expr.when(predicate, name)
    return F.lit(default) if expr is None else expr.otherwise(default)


# ---------------------------------------------------------------- transactions

HIGH_TIER = 5000.0
MEDIUM_TIER = 1000.0


def amount_tier(amount: Column, high: float = HIGH_TIER, medium: float = MEDIUM_TIER) -> Column:
    """'high' when amount >= high, 'medium' when >= medium, else 'low'."""
    return route([("high", amount >= high), ("medium", amount >= medium)], "low")


def transaction_tiers(txns: DataFrame, high: float = HIGH_TIER, medium: float = MEDIUM_TIER) -> DataFrame:
    """Every valid transaction with its tier; key and value pass through unchanged."""
    return txns.select("seq", amount_tier(F.col("amount"), high, medium).alias("route"), "key", "value")


SCRUTINY_AMOUNT = 8000.0
SCRUTINY_CHANNELS = ("ONLINE", "MOBILE")
SCRUTINY_REASON = "High-value transaction on ONLINE or MOBILE channel"


def is_high_risk(amount: Column, channel: Column, threshold: float = SCRUTINY_AMOUNT, channels: Sequence[str] = SCRUTINY_CHANNELS) -> Column:
    """Large amount on a listed channel; channel compared ignoring case, not trimmed."""
    return (amount >= threshold) & F.upper(channel).isin(*[c.upper() for c in channels])


def flag_high_risk(
    txns: DataFrame,
    threshold: float = SCRUTINY_AMOUNT,
    channels: Sequence[str] = SCRUTINY_CHANNELS,
    reason: str = SCRUTINY_REASON,
) -> DataFrame:
    """Transactions for scrutiny, payload extended with ``HIGH_RISK`` and ``reason``."""
    flagged = txns.filter(is_high_risk(F.col("amount"), F.col("channel"), threshold, channels))
    return flagged.select(
        "seq",
        "key",
        F.lit(True).alias("high_risk"),
        F.lit(reason).alias("reason"),
        set_fields("value", {"HIGH_RISK": F.lit(True), "reason": F.lit(reason)}).alias("value"),
    )


def risk_level(amount: Column, medium: float = MEDIUM_TIER, high: float = HIGH_TIER) -> Column:
    """'LOW' below ``medium``, 'MEDIUM' below ``high``, else 'HIGH'.

    Each band is an explicit test, so a null amount gets no band.
    """
    return F.when(amount < medium, "LOW").when(amount < high, "MEDIUM").when(amount >= high, "HIGH")


def band_risk(txns: DataFrame, medium: float = MEDIUM_TIER, high: float = HIGH_TIER) -> DataFrame:
    """Every valid transaction with ``riskLevel`` added to its payload."""
    banded = txns.withColumn("risk_level", risk_level(F.col("amount"), medium, high))
    return banded.select(
        "seq",
        "key",
        "risk_level",
        set_fields("value", {"riskLevel": F.col("risk_level")}).alias("value"),
    )


LOG_PREFIX = "Masked Transaction: "


def mask_log(txns: DataFrame, prefix: str = LOG_PREFIX) -> DataFrame:
    """Log lines with every ASCII digit of the customer id hidden.

    Only the log is masked; the record key and other outputs keep the id.
    """
    masked = txns.withColumn("masked_customer_id", mask_ascii_digits("customer_id"))
    return masked.select(
        "seq",
        "masked_customer_id",
        F.concat(F.lit(prefix), set_fields("value", {"customerId": F.col("masked_customer_id")})).alias("line"),
    )


def rekey(rows: DataFrame, key: Column, name: str = "out_key") -> DataFrame:
    """Give every row a new record key (channel, city, customer id, word ...).

    Only a column is added: the payload is untouched and nothing moves
    until a later aggregation or sink partitions by the new key.
    """
    return rows.withColumn(name, key)


def rekey_by_channel(txns: DataFrame) -> DataFrame:
    """Every valid transaction keyed by its channel exactly as given."""
    return txns.select("seq", F.col("channel").alias("channel_key"), "value")


# ---------------------------------------------------------------------- orders

ORDER_HIGH_PRICE = 1000


def order_route(value: Column, threshold: int = ORDER_HIGH_PRICE) -> Column:
    """The route of an order object, by its price truncated toward zero.

    The routing price is the ``price`` field when a number or a decimal
    string, truncated to a 64-bit whole number; absent, null, boolean and
    non-numeric prices count as 0.  'high' when it exceeds ``threshold``.
    """
    price = F.coalesce(whole_part(parse_fields(value, variant_fields=["price"])["price"]), F.lit(0).cast("bigint"))
    return F.when(price > threshold, "high").otherwise("low")


def order_routes(orders: DataFrame, threshold: int = ORDER_HIGH_PRICE) -> DataFrame:
    """Every order object with its :func:`order_route`; key and value pass through."""
    return orders.select("seq", order_route(F.col("value"), threshold).alias("route"), "key", "value")


# ----------------------------------------------------------------------- edits

def edit_label(value: Column) -> Column:
    """'error' for a null or non-object value; 'bot' when field ``bot`` is
    JSON true or a string equal to 'true' ignoring case; otherwise 'not bot'."""

    def label(parsed: Column) -> Column:
        bot = F.lower(F.try_variant_get(parsed["bot"], "$", "string"))
        return F.when(parsed.isNull() | has_repeated_field(parsed), "error").when(bot == "true", "bot").otherwise("not bot")

    return F.get(F.transform(F.array(as_map(value)), label), F.lit(0))


def classify_edits(edits: DataFrame) -> DataFrame:
    """One label per distinct record; rows repeated under one seq of a partition are copies.

    Copies are identical, so each row is labelled where it is read and only
    its identity and label -- not the payload -- is shuffled to drop the copies.
    """
    return edits.select("topic_partition", "seq", edit_label(F.col("value")).alias("label")).distinct()


# ----------------------------------------------------------------------- lines

def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Each non-null line as its list of lower-case space-separated tokens."""
    return lines.filter(F.col("value").isNotNull()).select("seq", space_tokens("value").alias("tokens"))


def line_words(lines: DataFrame) -> DataFrame:
    """One row per token: seq, 0-based position within the line, and the word."""
    tokens = tokenize_lines(lines)
    return tokens.select("seq", F.posexplode("tokens").alias("position", "word"))
