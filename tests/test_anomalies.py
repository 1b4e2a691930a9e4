"""Alerts on bursts and outages in a made-up feed."""

import datetime as dt

from feedworks.plans.anomalies import unusual_windows

START = dt.datetime(2025, 3, 3)
WINDOW = dt.timedelta(minutes=5)


def feed_of(spark, counts):
    """One row per transaction; ``counts`` gives each city's transactions by window number."""
    rows = [(START + WINDOW * w + dt.timedelta(seconds=n), city) for city, line in counts.items() for w, m in enumerate(line) for n in range(m)]
    rows.sort()
    rows = [(i, i % 3, ts, city) for i, (ts, city) in enumerate(rows)]
    return spark.createDataFrame(rows, "seq bigint, topic_partition int, ts timestamp, city string")


def test_bursts_and_outages_raise_alerts(spark):
    day = 288
    busy = [30 + w % 5 for w in range(4 * day)]
    quiet = [w % 2 for w in range(4 * day)]
    busy[day + 100], busy[2 * day + 50], quiet[3 * day + 7] = 90, 0, 12
    feed = feed_of(spark, {"busy": busy, "quiet": quiet})
    late = spark.createDataFrame([(10**6, 0, START - dt.timedelta(hours=5), "busy")], feed.schema)
    feed = feed.union(late)
    got = {(r.city, round((r.window_start - START) / WINDOW)): (r.txn_count, r.alert) for r in unusual_windows(feed, feed).collect()}
    assert got == {
        ("busy", day + 100): (90, "HIGH"), ("busy", 2 * day + 50): (0, "LOW"), ("quiet", 3 * day + 7): (12, "HIGH"),
    }


def test_short_and_empty_feeds_raise_none(spark):
    feed = feed_of(spark, {"a": [50] + [1] * 300})
    assert unusual_windows(feed, feed).isEmpty()
    assert unusual_windows(feed.limit(0), feed.limit(0)).isEmpty()
    assert unusual_windows(feed.limit(1), feed.limit(1)).isEmpty()
