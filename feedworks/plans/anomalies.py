"""Alerts on five-minute windows whose transaction activity is unusual for the city and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.operators.windows import utc_day
from feedworks.plans import transactions
from feedworks.plans.reports import report_city, without_retries
from feedworks.sources.feeds import read_feed

WINDOW_SECONDS = 300
MIN_DEVIATION = 4.0  # standard deviations from the usual count that raise an alert
MIN_WINDOWS = 24  # of the same hour on other days: two days' worth


def txn_anomalies(spark: SparkSession, data_dir: str, min_deviation: float = MIN_DEVIATION) -> DataFrame:
    """Five-minute windows with far more or fewer transactions than a city has at that hour on other days.

    Producer retries count once, and a city's spellings in other case are merged.
    """
    txns = without_retries(transactions.decoded(spark, data_dir), "city")
    txns = txns.select(report_city(F.col("city")).alias("city"), "ts")
    return unusual_windows(txns, read_feed(spark, data_dir, transactions.FEED), min_deviation)


def covered_windows(feed: DataFrame) -> DataFrame:
    """One row with the starts of the ``first`` and ``last`` window that the feed covers whole.

    The feed opens with the first record to arrive in a partition, at the median of
    the partitions; late records tell of a time that it does not cover.
    """
    opened = feed.groupBy("topic_partition").agg(F.min_by("ts", "seq").alias("opened"), F.max("ts").alias("latest"))
    return opened.select(F.unix_seconds("opened").alias("opened"), F.unix_seconds("latest").alias("latest")).agg(
        F.expr(f"(bigint(percentile_disc(0.5) WITHIN GROUP (ORDER BY opened)) div {WINDOW_SECONDS} + 1) * {WINDOW_SECONDS}").alias("first"),
        F.expr(f"(max(latest) div {WINDOW_SECONDS} - 1) * {WINDOW_SECONDS}").alias("last"),
    )


def unusual_windows(txns: DataFrame, feed: DataFrame, min_deviation: float = MIN_DEVIATION) -> DataFrame:
    """Windows of ``txns`` (``city``, ``ts``) that depart from the city's usual count.

    The usual count is the mean over the windows of the same UTC hour on all other
    days, so that an unusual day does not hide itself.  The deviation is measured
    in standard deviations of those windows, which are taken to be at least those
    of random arrivals and at least 1.  Windows without any transaction count,
    and can raise an alert.  Hours seen on fewer than two other days raise none.

    Transactions are counted per city and window first; what follows has one row
    per city and window, however many transactions there are.
    """
    start = F.expr(f"unix_seconds(ts) div {WINDOW_SECONDS} * {WINDOW_SECONDS}")
    counts = txns.groupBy("city", start.alias("start")).agg(F.count(F.lit(1)).alias("txn_count"))
    covered = covered_windows(feed)
    first, last = covered.select("first").scalar(), covered.select("last").scalar()
    cities = counts.select("city").distinct().withColumns({"first": first, "last": last}).filter("first <= last")
    every = cities.select("city", F.explode(F.sequence("first", "last", F.lit(WINDOW_SECONDS).cast("bigint"))).alias("start"))
    windows = every.join(counts, ["city", "start"], "left").select(
        "city", F.timestamp_seconds("start").alias("window_start"), F.coalesce("txn_count", F.lit(0)).alias("txn_count"),
        F.expr("start div 3600 % 24").alias("hour"),
    ).withColumn("day", utc_day("window_start"))

    def on_other_days(value: Column) -> Column:
        same_hour = Window.partitionBy("city", "hour")
        return F.sum(value).over(same_hour) - F.sum(value).over(Window.partitionBy("city", "hour", "day"))

    n, total, squares = F.col("n"), F.col("total"), F.col("squares")
    usual = total / n
    spread = F.sqrt(F.greatest((n * squares - total * total) / (n * (n - 1)), usual, F.lit(1.0)))
    return (
        windows.withColumns({
            "n": on_other_days(F.lit(1)), "total": on_other_days(F.col("txn_count")),
            "squares": on_other_days(F.col("txn_count") * F.col("txn_count")),
        })
        .filter(n >= MIN_WINDOWS)
        .withColumn("usual_count", usual)
        .withColumn("deviation", (F.col("txn_count") - F.col("usual_count")) / spread)
        .filter(F.abs("deviation") >= min_deviation)
        .select(
            "city", "window_start", (F.col("window_start") + F.expr(f"INTERVAL {WINDOW_SECONDS} SECOND")).alias("window_end"),
            "txn_count", "usual_count", "deviation", F.when(F.col("deviation") > 0, "HIGH").otherwise("LOW").alias("alert"),
        )
    )
