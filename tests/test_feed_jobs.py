"""Jobs over all feeds, compared with plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from feedworks.plans import customers, feeds, orders, transactions
from feedworks.sources.feeds import FEEDS, read_feed
from feedworks.streaming import runs

DAY = dt.datetime(2025, 3, 3)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def write_feeds(spark, folder, rows):
    """Write made-up ``(seq, partition, seconds, key, value)`` rows; other feeds stay empty."""
    schema = "seq bigint, topic_partition int, ts timestamp, key string, value string"
    for feed in FEEDS:
        data = [(s, p, DAY + dt.timedelta(seconds=t), k, v) for s, p, t, k, v in rows.get(feed, [])]
        spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{feed}.parquet"))


def test_deduplicated_feeds(spark, tables):
    got = {(r.feed, r.seq): tuple(r)[2:] for r in feeds.feed_deduplicated(spark, tables).collect()}
    expect = {}
    for feed in FEEDS:
        seqs = defaultdict(set)
        for r in read_feed(spark, tables, feed).collect():
            seqs[tuple(r)[1:]].add(r.seq)
        expect |= {(feed, min(s)): (*record, len(s)) for record, s in seqs.items()}
    assert got == expect


def test_lateness(spark, tables):
    got = {(r.feed, r.minutes_late): r.records for r in feeds.feed_lateness(spark, tables).collect()}
    expect = Counter()
    for feed in FEEDS:
        clock = None
        for seq, ts in sorted({(r.seq, r.ts) for r in read_feed(spark, tables, feed).select("seq", "ts").collect()}):
            late = max(clock - ts, dt.timedelta()) if clock else dt.timedelta()
            expect[feed, late // dt.timedelta(minutes=1)] += 1
            clock = max(clock or ts, ts)
    assert got == dict(expect)


def test_lateness_rounds_down(spark, scratch):
    write_feeds(spark, scratch, {"line_feed": [(i, 0, t, None, None) for i, t in enumerate([10, 130, 70, 71, 200])]})
    assert {tuple(r) for r in feeds.feed_lateness(spark, scratch).collect()} == {("line_feed", 0, 4), ("line_feed", 1, 1)}


def test_payload_fields(spark, scratch):
    rows = [
        (1, 0, 0, None, '{"a": 1, "b": {"c": null, "d": [1, "x", 2, {"e": true}]}}'),
        (1, 0, 0, None, '{"a": 1, "b": {"c": null, "d": [1, "x", 2, {"e": true}]}}'),
        (2, 0, 0, None, "{'a': '1', 'b.c': null, 'A ': []}"),
        (3, 0, 0, None, "[1]"), (4, 0, 0, None, None), (5, 0, 0, None, "{}"),
    ]
    write_feeds(spark, scratch, {"edit_feed": rows})
    got = {tuple(r)[1:] for r in feeds.payload_fields(spark, scratch).collect()}
    assert got == {
        ("a", "number", 1), ("a", "string", 1), ("b", "object", 1), ("b.c", "null", 2), ("b.d", "array", 1),
        ("b.d[]", "number", 1), ("b.d[]", "string", 1), ("b.d[]", "object", 1), ("b.d[].e", "boolean", 1), ("A ", "array", 1),
    }


def test_customer_order_report(spark, tables):
    latest = {r.customer_key: r.name for r in customers.customer_latest(spark, tables).collect()}
    keys = {r.seq: r.customer_key for r in orders.order_lookup_snapshot(spark, tables).collect()}
    raw = {r.seq: tuple(r)[1:] for r in read_feed(spark, tables, "order_feed").collect()}
    placed = defaultdict(dict)
    for r in orders.order_decode(spark, tables).collect():
        if r.seq in keys:
            placed[keys[r.seq]][raw[r.seq]] = (r.price, r.ts)
    got = {r.customer_key: tuple(r)[1:] for r in customers.customer_order_report(spark, tables).collect()}
    assert got.keys() == latest.keys()
    for key, (name, count, amount, last) in got.items():
        mine = placed[key].values()
        assert (name, count, last) == (latest[key], len(mine), max((t for _, t in mine), default=None))
        assert amount == pytest.approx(sum(p for p, _ in mine))


def test_live_quarantine_equals_batch(spark, tables):
    got = sorted(map(repr, runs.txn_rejects_stream(spark, tables).collect()))
    assert got == sorted(map(repr, transactions.txn_rejects(spark, tables).collect()))
