"""Hand-written rows for the thresholds and odd payloads the tables rarely hit.

Every payload below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedworks.plans import customers, edits, orders, transactions, words
from feedworks.sources.feeds import ENVELOPE

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)

ARROW_ENVELOPE = pa.schema(
    [
        ("seq", pa.int64()),
        ("topic_partition", pa.int32()),
        ("ts", pa.timestamp("us", tz="UTC")),
        ("key", pa.string()),
        ("value", pa.string()),
    ]
)


def write_feed(folder: str, feed: str, rows: list[tuple]) -> None:
    """rows: (seq, ts, key, value); partition 0."""
    table = pa.table(
        {
            "seq": [r[0] for r in rows],
            "topic_partition": [0 for _ in rows],
            "ts": [r[1] for r in rows],
            "key": [r[2] for r in rows],
            "value": [r[3] for r in rows],
        },
        schema=ARROW_ENVELOPE,
    )
    pq.write_table(table, os.path.join(folder, f"{feed}.parquet"))


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def txn(customer, amount, channel, city, extra=""):
    return (
        '{"transactionId":"t","customerId":%s,"amount":%s,"channel":%s,"city":%s%s}'
        % (json.dumps(customer), amount, json.dumps(channel), json.dumps(city), extra)
    )


TXNS = [
    (1, at(0), "CUST1001", txn("CUST1001", "999.5", "ATM", "Pune")),
    (2, at(60), "CUST1002", txn("CUST1002", "1000", "ONLINE", "Pune")),
    (3, at(299.999), "A1B22", txn("A1B22", "4999.5", "MOBILE", "Pune")),
    (4, at(300), "GUEST", txn("GUEST", "5000", "BRANCH", "Pune")),
    (5, at(360), "CUST1003", txn("CUST1003", "7999.5", "ONLINE", "Delhi")),
    (6, at(420), "CUST1003", txn("CUST1003", "8000", "online", "Delhi", ',"extra":{"a":[1,null]}')),
    (7, at(480), "CUST1004", txn("CUST1004", "9999", "ATM", "Delhi")),
    (8, at(540), None, txn("CUST12٣4", "9000", "MOBILE", "delhi")),
    # Odd rows: each must be rejected.
    (9, at(600), "X", '{"customerId":"X","amount":"NaN","channel":"ATM","city":"Pune"}'),
    (10, at(600), "X", '{"customerId":"X","amount":true,"channel":"ATM","city":"Pune"}'),
    (11, at(600), "X", '{"customerId":7,"amount":1,"channel":"ATM","city":"Pune"}'),
    (12, at(600), "X", '{"customerId":"X","amount":1,"amount":2,"channel":"ATM","city":"Pune"}'),
    (13, at(600), "X", '[{"customerId":"X","amount":1,"channel":"ATM","city":"Pune"}]'),
    (14, at(600), "X", '{customerId:"X",amount:1,channel:"ATM",city:"Pune"}'),
    (15, at(600), "X", '{"customerId":"X","amount":1,"channel":"ATM"'),
    (16, at(600), "X", ""),
    (17, at(600), "X", None),
    (18, at(600), "X", '{"customerId":"X","channel":"ATM","city":"Pune"}'),
    (19, at(600), "X", '{"customerId":"X","amount":"n/a","channel":"ATM","city":"Pune"}'),
    # Odd but valid rows.
    (20, at(600), "Y", "  {'customerId':'Y','amount':' 250 ','channel':' ONLINE','city':''}\n"),
    (21, at(600), "Y", '{"customerId":"Y","amount":-12.5,"channel":"pos","city":"Pune "}'),
    (22, at(600), "Y", '{"customerId":"Y","amount":"1500.7","channel":"Mobile","city":"Pune","HIGH_RISK":false}'),
]


@pytest.fixture(scope="module")
def txn_dir(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("txn"))
    write_feed(d, "txn_feed", TXNS)
    return d


def by_seq(df, col):
    return {r["seq"]: r[col] for r in df.collect()}


def test_transaction_rules(spark, txn_dir):
    decoded = {r["seq"]: r for r in transactions.txn_decode(spark, txn_dir).collect()}
    assert set(decoded) == set(range(1, 9)) | {20, 21, 22}
    assert decoded[20]["amount"] == 250.0 and decoded[20]["channel"] == " ONLINE" and decoded[20]["city"] == ""
    assert decoded[22]["amount"] == 1500.7
    assert set(by_seq(transactions.txn_rejects(spark, txn_dir), "reason")) == set(range(9, 20))

    routes = by_seq(transactions.txn_tiers(spark, txn_dir), "route")
    assert [routes[s] for s in range(1, 9)] == ["low", "medium", "medium", "high", "high", "high", "high", "high"]
    assert routes[21] == "low"

    flagged = transactions.txn_high_risk(spark, txn_dir).collect()
    assert sorted(r["seq"] for r in flagged) == [6, 8]
    six = json.loads(next(r["value"] for r in flagged if r["seq"] == 6))
    assert six["extra"] == {"a": [1, None]} and six["HIGH_RISK"] is True
    assert six["reason"] == "High-value transaction on ONLINE or MOBILE channel"

    bands = by_seq(transactions.txn_risk_level(spark, txn_dir), "risk_level")
    assert [bands[s] for s in range(1, 9)] == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "HIGH", "HIGH", "HIGH"]
    kept = json.loads(by_seq(transactions.txn_risk_level(spark, txn_dir), "value")[22])
    assert kept["HIGH_RISK"] is False and kept["riskLevel"] == "MEDIUM"

    masked = by_seq(transactions.txn_masked_log(spark, txn_dir), "masked_customer_id")
    assert masked[1] == "CUST****" and masked[3] == "A*B**" and masked[4] == "GUEST"
    assert masked[8] == "CUST**٣*"

    totals = {r["city"]: (r["order_count"], r["total_amount"]) for r in transactions.txn_city_totals(spark, txn_dir).collect()}
    assert totals["Pune"] == (5, 999.5 + 1000 + 4999.5 + 5000 + 1500.7)
    assert totals["Delhi"] == (3, 25998.5) and totals["delhi"] == (1, 9000.0)
    assert totals["Pune "] == (1, -12.5) and totals[""] == (1, 250.0)

    windows = {(r["city"], r["window_start"].astimezone(UTC)): r["count"] for r in transactions.txn_windows(spark, txn_dir).collect()}
    assert windows[("Pune", at(0))] == 3 and windows[("Pune", at(300))] == 1 and windows[("Delhi", at(300))] == 3


def test_lateness_example(spark, tmp_path):
    """P@10, P@119, P@60, D@120, P@90, P@100, P@130 in arrival order."""
    arrivals = [("P", 10), ("P", 119), ("P", 60), ("D", 120), ("P", 90), ("P", 100), ("P", 130)]
    rows = [
        (i + 1, dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=s), None, '{"city":"%s","price":1}' % c)
        for i, (c, s) in enumerate(arrivals)
    ]
    write_feed(str(tmp_path), "order_feed", rows)
    d = str(tmp_path)
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)

    def counts(df):
        return {(r["city"], int((r["window_start"].astimezone(UTC) - epoch).total_seconds())): r["count"] for r in df.collect()}

    assert counts(orders.order_windows_on_time(spark, d)) == {("P", 0): 3, ("P", 120): 1, ("D", 120): 1}
    assert counts(orders.order_windows_clock_per_city(spark, d)) == {("P", 0): 5, ("P", 120): 1, ("D", 120): 1}
    assert counts(orders.order_windows(spark, d)) == {("P", 0): 5, ("P", 120): 1, ("D", 120): 1}
    late = orders.order_late_rows(spark, d).collect()
    assert sorted(r["seq"] for r in late) == [5, 6]
    assert all(r["clock"].astimezone(UTC) == epoch + dt.timedelta(seconds=120) for r in late)
    formatted = orders.order_windows_on_time(spark, d).collect()
    assert {r["start_time"] for r in formatted} == {"1970-01-01 00:00:00", "1970-01-01 00:02:00"}


def test_order_prices(spark, tmp_path):
    prices = ["1000", "1000.9", "1001", '"1500.7"', "-5", None, "null", '"x"', "true", "3000000000", '" 250 "', "1000.0"]
    rows = []
    for i, p in enumerate(prices):
        body = '{"orderId":"o%d","customerId":1,"city":"C"%s}' % (i, "" if p is None else ',"price":%s' % p)
        rows.append((i, at(i), None, body))
    write_feed(str(tmp_path), "order_feed", rows)
    d = str(tmp_path)
    routes = by_seq(orders.order_routes(spark, d), "route")
    assert [routes[i] for i in range(len(prices))] == [
        "low", "low", "high", "high", "low", "low", "low", "low", "low", "high", "low", "low",
    ]
    decoded = by_seq(orders.order_decode(spark, d), "price")
    assert decoded == {0: 1000.0, 1: 1000.9, 2: 1001.0, 3: 1500.7, 4: -5.0, 9: 3e9, 10: 250.0, 11: 1000.0}
    assert set(by_seq(orders.order_rejects(spark, d), "reason")) == {5, 6, 7, 8}


def test_customer_lookup_sequence(spark, tmp_path):
    """One key: order, {A}, order, {B}, order, tombstone, order, {}, order."""
    d = str(tmp_path)
    order = '{"orderId":"o","customerId":42,"name":"old"}'
    steps = ["o", '{"name":"A"}', "o", '{"name":"B"}', "o", None, "o", "{}", "o"]
    order_rows, customer_rows = [], []
    for i, s in enumerate(steps):
        if s == "o":
            order_rows.append((i, at(i), None, order))
        else:
            customer_rows.append((i, at(i), "42", s))
    write_feed(d, "order_feed", order_rows)
    write_feed(d, "customer_log", customer_rows)
    asof = {r["seq"]: r["name"] for r in orders.order_lookup_asof(spark, d).collect()}
    assert asof == {2: "A", 4: "B", 8: ""}
    snap = orders.order_lookup_snapshot(spark, d).collect()
    assert sorted(r["seq"] for r in snap) == [0, 2, 4, 6, 8] and {r["name"] for r in snap} == {""}
    assert json.loads(snap[0]["value"])["name"] == ""
    latest = customers.customer_latest(spark, d).collect()
    assert [(r["customer_key"], r["name"], r["seq"]) for r in latest] == [("42", "", 7)]
    as_of = customers.customer_as_of(spark, d, at(5)).collect()
    assert as_of == []
    as_of = customers.customer_as_of(spark, d, at(4)).collect()
    assert [(r["name"], r["seq"]) for r in as_of] == [("B", 3)]


def test_edit_labels(spark, tmp_path):
    values = {
        '{"bot":true}': "bot", '{"bot":"TRUE"}': "bot", "{'bot':true}": "bot",
        '{"bot":false}': "not bot", "{}": "not bot", '{"bot":null}': "not bot", '{"bot":1}': "not bot",
        '{"bot":"yes"}': "not bot", '{"bot":{"x":true}}': "not bot",
        "nope": "error", "[1]": "error", '{"bot":': "error", '{"bot":true,"bot":true}': "error", "": "error",
        None: "error", "{bot:true}": "error",
    }
    rows = [(i, at(i), None, v) for i, v in enumerate(values)]
    rows.append((0, at(0), None, '{"bot":true}'))  # an export repeat of seq 0
    write_feed(str(tmp_path), "edit_feed", rows)
    got = by_seq(edits.edit_classes(spark, str(tmp_path)), "label")
    assert got == {i: label for i, label in enumerate(values.values())}
    counts = {r["label"]: r["count"] for r in edits.edit_counts(spark, str(tmp_path)).collect()}
    assert counts == {"bot": 3, "not bot": 6, "error": 7}


def test_line_tokens(spark, tmp_path):
    lines = {
        "Red red fox": ["red", "red", "fox"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        "   ": [],
        "a\tb c,": ["a\tb", "c,"],
        "ΟΔΟΣ İ": ["οδος", "i\u0307"],
        "a\u00a0b x\n": ["a\u00a0b", "x\n"],  # a no-break space stays inside a token
    }
    rows = [(i, at(i), None, v) for i, v in enumerate(lines)] + [(99, at(99), None, None)]
    write_feed(str(tmp_path), "line_feed", rows)
    got = {r["seq"]: r["tokens"] for r in words.line_tokens(spark, str(tmp_path)).collect()}
    assert got == {i: t for i, t in enumerate(lines.values())}
    counts = {r["word"]: r["count"] for r in words.word_counts(spark, str(tmp_path)).collect()}
    assert counts["red"] == 2 and counts[""] == 3


def test_envelope_schema_is_enforced(spark, tmp_path):
    write_feed(str(tmp_path), "txn_feed", TXNS[:1])
    df = transactions.txn_decode(spark, str(tmp_path))
    assert [f.name for f in df.schema.fields][:4] == [f.name for f in ENVELOPE.fields][:4]


def test_decode_can_fail_on_bad_rows(spark, txn_dir):
    from pyspark.errors import PySparkException

    from feedworks.operators.decode import decode_transactions
    from feedworks.sources.feeds import read_feed

    feed = read_feed(spark, txn_dir, "txn_feed")
    assert decode_transactions(feed).count() == 11
    with pytest.raises(PySparkException) as err:
        decode_transactions(feed, on_error="fail").count()
    assert "bad record seq=" in str(err.value)
    good = feed.filter("seq <= 8")
    assert decode_transactions(good, on_error="fail").count() == 8


def test_lateness_example_live_one_record_per_batch(spark, tmp_path):
    """The shared-clock example fed one record per micro-batch to the live job."""
    import time

    from feedworks.streaming import jobs
    from feedworks.streaming.sinks import AVAILABLE_NOW, finish

    arrivals = [("P", 10), ("P", 119), ("P", 60), ("D", 120), ("P", 90), ("P", 100), ("P", 130)]
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    source = tmp_path / "source"
    source.mkdir()
    for i, (c, s) in enumerate(arrivals):
        folder = tmp_path / f"one-{i}"
        folder.mkdir()
        write_feed(str(folder), "order_feed", [(i + 1, epoch + dt.timedelta(seconds=s), None, '{"city":"%s"}' % c)])
        target = source / f"order_feed-{i:03d}.parquet"
        os.replace(folder / "order_feed.parquet", target)
        os.utime(target, (time.time() + i, time.time() + i))
    out = str(tmp_path / "out")
    finish(*jobs.start_order_windows_on_time(spark, str(source), out, AVAILABLE_NOW, max_files_per_trigger=1))
    got = {
        (r["city"], int((r["window_start"].astimezone(UTC) - epoch).total_seconds())): r["count"]
        for r in jobs.read_on_time_windows(spark, out).collect()
    }
    assert got == {("P", 0): 3, ("P", 120): 1, ("D", 120): 1}
    assert sorted(r["seq"] for r in jobs.read_late_rows(spark, out).collect()) == [5, 6]
