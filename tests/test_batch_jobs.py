"""Batch jobs over the feed tables, checked against plain-Python replays."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
from feedworks.plans import customers, edits, orders, transactions, words


@pytest.fixture(scope="module", params=["sf", "odd"])
def data_dir(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def _utc(v):
    # Spark hands back naive datetimes in the local zone; the replays use aware UTC ones.
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.astimezone(dt.timezone.utc)
    return v


def rows(df):
    return [{k: _utc(v) for k, v in r.asDict(recursive=True).items()} for r in df.collect()]


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


# ---------------------------------------------------------------- transactions

def test_decode_and_rejects_partition_the_feed(spark, data_dir):
    valid, rejected = bf.decode_txns(data_dir)
    got = {r["seq"]: r for r in rows(transactions.txn_decode(spark, data_dir))}
    rej = rows(transactions.txn_rejects(spark, data_dir))
    assert set(got) == {t["seq"] for t in valid}
    assert {r["seq"] for r in rej} == {r["seq"] for r in rejected}
    assert all(r["reason"] for r in rej)
    for t in valid:
        g = got[t["seq"]]
        assert (g["customer_id"], g["channel"], g["city"]) == (t["customer_id"], t["channel"], t["city"])
        assert close(g["amount"], t["amount"])
        assert g["transaction_id"] == t["transaction_id"]
        assert g["key"] == t["key"]
    feed = {r["seq"]: r for r in bf.load(data_dir, "txn_feed")}
    for r in rej:
        assert r["value"] == feed[r["seq"]]["value"] and r["key"] == feed[r["seq"]]["key"]


def test_tiers_flags_bands_mask_and_channel(spark, data_dir):
    valid, _ = bf.decode_txns(data_dir)
    by_seq = {t["seq"]: t for t in valid}
    tiers = {r["seq"]: r for r in rows(transactions.txn_tiers(spark, data_dir))}
    assert set(tiers) == set(by_seq)
    for s, r in tiers.items():
        assert r["route"] == bf.tier(by_seq[s]["amount"])
        assert r["value"] == by_seq[s]["value"] and r["key"] == by_seq[s]["key"]

    flagged = {r["seq"]: r for r in rows(transactions.txn_high_risk(spark, data_dir))}
    assert set(flagged) == {t["seq"] for t in valid if bf.high_risk(t)}
    for s, r in flagged.items():
        expect = dict(by_seq[s]["obj"], HIGH_RISK=True, reason="High-value transaction on ONLINE or MOBILE channel")
        assert json.loads(r["value"]) == expect
        assert r["high_risk"] is True

    banded = {r["seq"]: r for r in rows(transactions.txn_risk_level(spark, data_dir))}
    assert set(banded) == set(by_seq)
    for s, r in banded.items():
        assert r["risk_level"] == bf.risk_level(by_seq[s]["amount"])
        assert json.loads(r["value"]) == dict(by_seq[s]["obj"], riskLevel=r["risk_level"])

    log = {r["seq"]: r for r in rows(transactions.txn_masked_log(spark, data_dir))}
    assert set(log) == set(by_seq)
    for s, r in log.items():
        masked = "".join("*" if c in "0123456789" else c for c in by_seq[s]["customer_id"])
        assert r["masked_customer_id"] == masked
        assert r["line"].startswith("Masked Transaction: ")
        assert json.loads(r["line"][len("Masked Transaction: "):]) == dict(by_seq[s]["obj"], customerId=masked)

    chan = {r["seq"]: r for r in rows(transactions.txn_by_channel(spark, data_dir))}
    assert {s: (r["channel_key"], r["value"]) for s, r in chan.items()} == {
        s: (t["channel"], t["value"]) for s, t in by_seq.items()
    }


def _totals(valid, key):
    acc = defaultdict(lambda: [0, 0.0])
    for t in valid:
        acc[key(t)][0] += 1
        acc[key(t)][1] += t["amount"]
    return acc


def test_keyed_totals(spark, data_dir):
    valid, _ = bf.decode_txns(data_dir)
    cases = [
        (transactions.txn_city_totals, "city", "order_count", lambda t: t["city"]),
        (transactions.txn_customer_totals, "customer_id", "txn_count", lambda t: t["customer_id"]),
        (transactions.txn_channel_totals, "channel_key", "txn_count", lambda t: t["channel"]),
    ]
    for fn, key, count, keyf in cases:
        expect = _totals(valid, keyf)
        got = {r[key]: r for r in rows(fn(spark, data_dir))}
        assert set(got) == set(expect)
        for k, (n, s) in expect.items():
            assert got[k][count] == n and close(got[k]["total_amount"], s)
    tier_city = {(r["city"], r["route"]): r for r in rows(transactions.txn_tier_city_counts(spark, data_dir))}
    expect = _totals(valid, lambda t: (t["city"], bf.tier(t["amount"])))
    assert set(tier_city) == set(expect)
    for k, (n, s) in expect.items():
        assert tier_city[k]["txn_count"] == n and close(tier_city[k]["total_amount"], s)


def test_windows_and_lateness(spark, data_dir):
    valid, _ = bf.decode_txns(data_dir)
    got = {(r["city"], r["window_start"]): r for r in rows(transactions.txn_windows(spark, data_dir))}
    expect = bf.windows(valid, 300)
    assert {k: r["count"] for k, r in got.items()} == expect
    for (city, ws), r in got.items():
        assert r["window_end"] - ws == dt.timedelta(minutes=5)

    kept, late = bf.on_time(valid, 300)
    on_time = {(r["city"], r["window_start"]): r["count"] for r in rows(transactions.txn_windows_on_time(spark, data_dir))}
    assert on_time == kept
    got_late = {r["seq"]: r for r in rows(transactions.txn_late_rows(spark, data_dir))}
    assert got_late == {r["seq"]: r for r in late}
    assert len(got_late) + sum(on_time.values()) == len(valid)

    flagged = bf.windows([t for t in valid if bf.high_risk(t)], 300)
    got_flagged = {(r["city"], r["window_start"]): r["flagged"] for r in rows(transactions.txn_high_risk_windows(spark, data_dir))}
    assert got_flagged == flagged


def test_city_history(spark, data_dir):
    valid, _ = bf.decode_txns(data_dir)
    expect = bf.running_totals(valid, "city", "amount")
    got = {r["seq"]: r for r in rows(transactions.txn_city_history(spark, data_dir))}
    assert set(got) == set(expect)
    for s, (city, n, total) in expect.items():
        assert (got[s]["city"], got[s]["order_count"]) == (city, n)
        assert close(got[s]["total_amount"], total)


def test_monitor_outputs(spark, data_dir):
    valid, _ = bf.decode_txns(data_dir)
    expect = set()
    for t in valid:
        route = bf.tier(t["amount"])
        if route != "low":
            expect.add((f"transactions.{route}", t["seq"], t["key"]))
        if bf.high_risk(t):
            expect.add(("transactions.scrutiny", t["seq"], t["key"]))
        expect.add(("transactions.enriched", t["seq"], t["key"]))
        expect.add(("transactions.by.channel", t["seq"], t["channel"]))
    got = [(r["topic"], r["seq"], r["out_key"]) for r in rows(transactions.transaction_monitor(spark, data_dir))]
    assert len(got) == len(set(got))
    assert set(got) == expect


# ---------------------------------------------------------------------- orders

def test_order_decode_totals_and_codec(spark, data_dir):
    valid, rejected = bf.decode_orders(data_dir)
    got = {r["seq"]: r for r in rows(orders.order_decode(spark, data_dir))}
    assert set(got) == {o["seq"] for o in valid}
    for o in valid:
        g = got[o["seq"]]
        assert (g["city"], g["customer_id"], g["order_id"]) == (o["city"], o["customer_id"], o["order_id"])
        assert close(g["price"], o["price"])
    assert {r["seq"] for r in rows(orders.order_rejects(spark, data_dir))} == {r["seq"] for r in rejected}

    acc = defaultdict(lambda: [0, 0.0])
    for o in valid:
        acc[o["city"]][0] += 1
        acc[o["city"]][1] += o["price"]
    for fn in (orders.order_city_totals, orders.order_totals_roundtrip):
        totals = {r["city"]: r for r in rows(fn(spark, data_dir))}
        assert set(totals) == set(acc)
        for c, (n, s) in acc.items():
            assert totals[c]["order_count"] == n and close(totals[c]["total_amount"], s)
    for r in rows(orders.order_totals_export(spark, data_dir)):
        payload = json.loads(r["value"])
        assert set(payload) == {"city", "orderCount", "totalAmount"}
        assert payload["city"] == r["out_key"] and payload["orderCount"] == acc[r["out_key"]][0]

    hist = {r["seq"]: r for r in rows(orders.order_city_history(spark, data_dir))}
    expect = bf.running_totals(valid, "city", "price")
    assert set(hist) == set(expect)
    for s, (city, n, total) in expect.items():
        assert (hist[s]["city"], hist[s]["order_count"]) == (city, n) and close(hist[s]["total_amount"], total)


def test_order_routes(spark, data_dir):
    objs = bf.order_objects(data_dir)
    got = {r["seq"]: r for r in rows(orders.order_routes(spark, data_dir))}
    assert set(got) == {o["seq"] for o in objs}
    for o in objs:
        assert got[o["seq"]]["route"] == bf.order_route(o["obj"]), o["value"]
        assert got[o["seq"]]["value"] == o["value"]


def test_order_windows(spark, data_dir):
    objs = bf.order_objects(data_dir)
    for o in objs:
        city = o["obj"].get("city")
        o["city"] = "UNKNOWN" if city is None else bf.json_text(city)
    got = {(r["city"], r["window_start"]): r["count"] for r in rows(orders.order_windows(spark, data_dir))}
    assert got == bf.windows(objs, 120)
    kept, late = bf.on_time(objs, 120)
    on_time = rows(orders.order_windows_on_time(spark, data_dir))
    assert {(r["city"], r["window_start"]): r["count"] for r in on_time} == kept
    for r in on_time:
        assert r["start_time"] == r["window_start"].astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        end = r["window_start"] + dt.timedelta(minutes=2)
        assert r["end_time"] == end.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    assert {r["seq"]: r for r in rows(orders.order_late_rows(spark, data_dir))} == {r["seq"]: r for r in late}
    kept_city, _ = bf.on_time(objs, 120, per_key=True)
    got_city = {(r["city"], r["window_start"]): r["count"] for r in rows(orders.order_windows_clock_per_city(spark, data_dir))}
    assert got_city == kept_city


# ------------------------------------------------------------------- customers

def test_customer_tables(spark, data_dir):
    latest = {r["customer_key"]: (r["name"], r["seq"], r["ts"]) for r in rows(customers.customer_latest(spark, data_dir))}
    assert latest == bf.customer_latest(data_dir)
    as_of = dt.datetime(2025, 3, 6, 12, tzinfo=dt.timezone.utc)
    got = {r["customer_key"]: (r["name"], r["seq"], r["ts"]) for r in rows(customers.customer_as_of(spark, data_dir, as_of))}
    assert got == bf.customer_as_of(data_dir, as_of)


def test_order_lookups(spark, data_dir):
    objs = {o["seq"]: o for o in bf.order_objects(data_dir)}
    latest = bf.customer_latest(data_dir)
    snap = {r["seq"]: r for r in rows(orders.order_lookup_snapshot(spark, data_dir))}
    expect = {s: bf.order_key(o["obj"]) for s, o in objs.items() if bf.order_key(o["obj"]) in latest}
    assert {s: r["customer_key"] for s, r in snap.items()} == expect
    for s, r in snap.items():
        assert r["name"] == latest[r["customer_key"]][0]
        assert json.loads(r["value"]) == dict(objs[s]["obj"], name=r["name"])

    asof = {r["seq"]: r for r in rows(orders.order_lookup_asof(spark, data_dir))}
    expect = bf.lookup_as_of(data_dir)
    assert {s: (r["customer_key"], r["name"]) for s, r in asof.items()} == expect
    for s, r in asof.items():
        assert json.loads(r["value"]) == dict(objs[s]["obj"], name=r["name"])


# ----------------------------------------------------------------- edits, words

def test_edit_jobs(spark, data_dir):
    expect = bf.edit_classes(data_dir)
    got = {r["seq"]: r["label"] for r in rows(edits.edit_classes(spark, data_dir))}
    assert got == expect
    counts = {r["label"]: r["count"] for r in rows(edits.edit_counts(spark, data_dir))}
    assert counts == dict(Counter(expect.values()))
    hist = {r["seq"]: (r["label"], r["count"]) for r in rows(edits.edit_count_history(spark, data_dir))}
    running = Counter()
    for s in sorted(expect):
        running[expect[s]] += 1
        assert hist[s] == (expect[s], running[expect[s]])


def test_word_jobs(spark, data_dir):
    expect = bf.line_tokens(data_dir)
    got = {r["seq"]: r["tokens"] for r in rows(words.line_tokens(spark, data_dir))}
    assert got == expect
    counts = Counter(w for s in expect for w in expect[s])
    assert {r["word"]: r["count"] for r in rows(words.word_counts(spark, data_dir))} == dict(counts)
    hist = {(r["seq"], r["position"]): (r["word"], r["count"]) for r in rows(words.word_count_history(spark, data_dir))}
    running = Counter()
    n = 0
    for s in sorted(expect):
        for i, w in enumerate(expect[s]):
            running[w] += 1
            n += 1
            assert hist[(s, i)] == (w, running[w])
    assert len(hist) == n


def test_customer_versions_cover_every_moment(spark, data_dir):
    got = rows(customers.customer_versions(spark, data_dir))
    by_key = defaultdict(list)
    for r in got:
        assert r["valid_to"] is None or r["valid_to"] > r["valid_from"]
        by_key[r["customer_key"]].append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r["valid_from"])
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] is not None and a["valid_to"] <= b["valid_from"]
    # At any moment the interval holding it names the customer as the as-of table does.
    moments = sorted({r["valid_from"] for r in got})[:: max(1, len(got) // 25)]
    for t in moments + [dt.datetime(2025, 3, 6, 12, tzinfo=dt.timezone.utc)]:
        expect = {k: v[0] for k, v in bf.customer_as_of(data_dir, t).items()}
        current = {
            k: r["name"]
            for k, vs in by_key.items()
            for r in vs
            if r["valid_from"] <= t and (r["valid_to"] is None or t < r["valid_to"])
        }
        assert current == expect, t


def test_unmatched_orders_complete_the_point_in_time_join(spark, data_dir):
    objs = bf.order_objects(data_dir)
    matched = bf.lookup_as_of(data_dir)
    got = {r["seq"]: r for r in rows(orders.order_enrichment_unmatched(spark, data_dir))}
    assert set(got) == {o["seq"] for o in objs} - set(matched)
    assert all(r["reason"] in ("no customer record", "customer deleted") for r in got.values())


def test_channel_windows(spark, data_dir):
    valid, _ = bf.decode_txns(data_dir)
    got = {(r["channel_key"], r["window_start"]): r["count"] for r in rows(transactions.txn_channel_windows(spark, data_dir))}
    assert got == bf.windows(valid, 300, key="channel")
