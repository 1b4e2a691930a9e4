"""Transaction monitoring jobs, batch form.

Each function takes ``(spark, data_dir)``, reads ``txn_feed`` from that
folder and returns one output of the monitor as a DataFrame.  The raw feed is
decoded once per plan (:func:`decoded`); every output is a narrow projection,
filter or aggregation of the decoded rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators import rules
from feedworks.operators.aggregates import running, totals
from feedworks.operators.decode import TXN_COLUMNS, check_transactions, rejected_rows, valid_rows
from feedworks.operators.windows import late_rows, mark_late, on_time_counts, tumbling_counts
from feedworks.sources.feeds import read_feed

FEED = "txn_feed"
WINDOW = "5 minutes"

# Output topics of the monitor, by what they carry.
TOPIC_HIGH = "transactions.high"
TOPIC_MEDIUM = "transactions.medium"
TOPIC_SCRUTINY = "transactions.scrutiny"
TOPIC_ENRICHED = "transactions.enriched"
TOPIC_BY_CHANNEL = "transactions.by.channel"


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions, typed, with the raw ``value`` kept for pass-through."""
    return valid_rows(check_transactions(read_feed(spark, data_dir, FEED)))


def txn_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions as typed rows."""
    return decoded(spark, data_dir).select(*TXN_COLUMNS)


def txn_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions failing decoding, envelope unchanged, with the first failed rule."""
    return rejected_rows(
        check_transactions(read_feed(spark, data_dir, FEED)), ["seq", "topic_partition", "ts", "key", "value"]
    )


def txn_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid transaction routed to high, medium or low by amount."""
    return rules.transaction_tiers(decoded(spark, data_dir))


def txn_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large online/mobile transactions, payload flagged for scrutiny."""
    return rules.flag_high_risk(decoded(spark, data_dir))


def txn_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid transaction with its risk band added to the payload."""
    return rules.band_risk(decoded(spark, data_dir))


def txn_masked_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction log with customer-id digits masked."""
    return rules.mask_log(decoded(spark, data_dir))


def txn_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid transaction re-keyed by its channel."""
    return rules.rekey_by_channel(decoded(spark, data_dir))


def city_totals(txns: DataFrame) -> DataFrame:
    """All-time count and amount sum per city of decoded transactions."""
    return totals(
        txns,
        ["city"],
        {"order_count": F.count(F.lit(1)), "total_amount": F.sum("amount")},
    )


def txn_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time transaction count and amount per city."""
    return city_totals(decoded(spark, data_dir))


def txn_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and amount per payload customer id (one customer holds a tenth of rows;
    the partial aggregation before the shuffle absorbs that skew)."""
    return totals(
        decoded(spark, data_dir),
        ["customer_id"],
        {"txn_count": F.count(F.lit(1)), "total_amount": F.sum("amount")},
    )


def txn_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and amount per channel key exactly as given."""
    txns = decoded(spark, data_dir).withColumnRenamed("channel", "channel_key")
    return totals(txns, ["channel_key"], {"txn_count": F.count(F.lit(1)), "total_amount": F.sum("amount")})


def txn_tier_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and amount per city and amount tier."""
    txns = decoded(spark, data_dir).withColumn("route", rules.amount_tier(F.col("amount")))
    return totals(txns, ["city", "route"], {"txn_count": F.count(F.lit(1)), "total_amount": F.sum("amount")})


def txn_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions per city in five-minute windows, none dropped."""
    return tumbling_counts(decoded(spark, data_dir), ["city"], WINDOW)


def txn_high_risk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged transactions per city in five-minute windows."""
    txns = decoded(spark, data_dir)
    flagged = txns.filter(rules.is_high_risk(F.col("amount"), F.col("channel")))
    return tumbling_counts(flagged, ["city"], WINDOW, count_name="flagged")


def marked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions with window, shared clock and late flag."""
    return mark_late(decoded(spark, data_dir).select("seq", "ts", "city"), WINDOW)


def txn_windows_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute counts per city with zero grace on one shared clock."""
    return on_time_counts(marked(spark, data_dir), ["city"])


def txn_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions dropped as late, with the clock that dropped them."""
    return late_rows(marked(spark, data_dir), ["city"])


def txn_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-city totals after each valid transaction, in seq order."""
    txns = decoded(spark, data_dir).select("seq", "city", "amount")
    hist = running(txns, ["city"], "seq", {"order_count": ("count", None), "total_amount": ("sum", "amount")})
    return hist.select("seq", "city", "order_count", "total_amount")


def keyed_outputs(txns: DataFrame) -> DataFrame:
    """The monitor's five keyed outputs as ``topic, seq, out_key`` rows.

    One pass over the decoded rows: each row carries an array of the outputs
    it belongs to, which is filtered and exploded, so the feed is scanned and
    parsed once however many outputs there are.
    """
    tier = rules.amount_tier(F.col("amount"))
    flagged = rules.is_high_risk(F.col("amount"), F.col("channel"))
    targets = F.array(
        F.struct(F.lit(TOPIC_HIGH).alias("topic"), (tier == "high").alias("hit"), F.col("key").alias("out_key")),
        F.struct(F.lit(TOPIC_MEDIUM).alias("topic"), (tier == "medium").alias("hit"), F.col("key").alias("out_key")),
        F.struct(F.lit(TOPIC_SCRUTINY).alias("topic"), flagged.alias("hit"), F.col("key").alias("out_key")),
        F.struct(F.lit(TOPIC_ENRICHED).alias("topic"), F.lit(True).alias("hit"), F.col("key").alias("out_key")),
        F.struct(F.lit(TOPIC_BY_CHANNEL).alias("topic"), F.lit(True).alias("hit"), F.col("channel").alias("out_key")),
    )
    hits = F.filter(targets, lambda t: t["hit"])
    return txns.select("seq", F.explode(hits).alias("t")).select("t.topic", "seq", "t.out_key")


def transaction_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record the monitor writes to a keyed output, as (topic, seq, out_key)."""
    return keyed_outputs(decoded(spark, data_dir))


def txn_channel_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions per channel key (exactly as given) in five-minute windows."""
    txns = decoded(spark, data_dir).withColumnRenamed("channel", "channel_key")
    return tumbling_counts(txns, ["channel_key"], WINDOW)
