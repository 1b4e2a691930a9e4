"""Plain-Python restatements of the job rules, used to check the Spark plans.

Everything here walks rows one by one in ``seq`` order with dictionaries --
slow, obvious and independent of Spark.  JSON objects are read with the
standard library; single-quoted objects (which the feeds also carry) are
accepted by swapping the quotes when the text holds no double quote.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
DECIMAL = re.compile(r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$")


def load(data_dir: str, table: str) -> list[dict]:
    rows = pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()
    return sorted(rows, key=lambda r: r["seq"])


class _Dup(Exception):
    pass


def _pairs(pairs):
    seen = set()
    for k, _ in pairs:
        if k in seen:
            raise _Dup(k)
        seen.add(k)
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def parse_object(text):
    """The JSON object in ``text`` as a dict, or None when it is not one."""
    if text is None or text.strip() == "":
        return None
    candidates = [text]
    if '"' not in text and "'" in text:
        candidates.append(text.replace("'", '"'))
    for cand in candidates:
        try:
            obj = json.loads(cand, object_pairs_hook=_pairs, parse_constant=_no_constants)
        except (ValueError, _Dup):
            continue
        return obj if isinstance(obj, dict) else None
    return None


def number_or_decimal_text(v):
    """JSON number or decimal string as float, else None."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        m = DECIMAL.match(v)
        return float(m.group(1)) if m else None
    return None


def json_text(v):
    """A field read as text: strings as they are, other values as JSON text."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


# ---------------------------------------------------------------- transactions

def decode_txns(data_dir):
    valid, rejected = [], []
    for r in load(data_dir, "txn_feed"):
        obj = parse_object(r["value"])
        ok = obj is not None and all(isinstance(obj.get(f), str) for f in ("customerId", "channel", "city"))
        amount = number_or_decimal_text(obj.get("amount")) if obj is not None else None
        ok = ok and amount is not None and math.isfinite(amount)
        if ok:
            valid.append(
                dict(
                    seq=r["seq"], ts=r["ts"], key=r["key"], value=r["value"], obj=obj,
                    customer_id=obj["customerId"], channel=obj["channel"], city=obj["city"], amount=amount,
                    transaction_id=obj.get("transactionId") if isinstance(obj.get("transactionId"), str) else None,
                )
            )
        else:
            rejected.append(r)
    return valid, rejected


def tier(amount):
    return "high" if amount >= 5000 else "medium" if amount >= 1000 else "low"


def high_risk(t):
    return t["amount"] >= 8000 and t["channel"].upper() in ("ONLINE", "MOBILE")


def risk_level(amount):
    return "LOW" if amount < 1000 else "MEDIUM" if amount < 5000 else "HIGH"


def window_start(ts, seconds):
    micros = (ts - EPOCH) // dt.timedelta(microseconds=1)
    size = seconds * 1_000_000
    return EPOCH + dt.timedelta(microseconds=(micros // size) * size)


def windows(rows, seconds, key="city"):
    out = defaultdict(int)
    for r in rows:
        out[(r[key], window_start(r["ts"], seconds))] += 1
    return dict(out)


def on_time(rows, seconds, per_key=False, key="city"):
    """(kept counts per (key, window_start), late rows) replaying in seq order."""
    kept = defaultdict(int)
    late = []
    clock_all = None
    clocks = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        clock = clocks.get(r[key]) if per_key else clock_all
        ws = window_start(r["ts"], seconds)
        we = ws + dt.timedelta(seconds=seconds)
        if clock is not None and we <= clock:
            late.append(dict(seq=r["seq"], city=r[key], ts=r["ts"], window_start=ws, clock=clock))
        else:
            kept[(r[key], ws)] += 1
        if per_key:
            clocks[r[key]] = r["ts"] if clock is None else max(clock, r["ts"])
        else:
            clock_all = r["ts"] if clock_all is None else max(clock_all, r["ts"])
    return dict(kept), late


def running_totals(rows, key, amount):
    out = {}
    acc = defaultdict(lambda: [0, 0.0])
    for r in sorted(rows, key=lambda r: r["seq"]):
        a = acc[r[key]]
        a[0] += 1
        a[1] += r[amount]
        out[r["seq"]] = (r[key], a[0], a[1])
    return out


# ---------------------------------------------------------------------- orders

def decode_orders(data_dir):
    valid, rejected = [], []
    for r in load(data_dir, "order_feed"):
        obj = parse_object(r["value"])
        price = number_or_decimal_text(obj.get("price")) if obj is not None else None
        if obj is not None and isinstance(obj.get("city"), str) and price is not None and math.isfinite(price):
            cid = obj.get("customerId")
            if isinstance(cid, bool):
                cust = None
            elif isinstance(cid, int):
                cust = cid
            elif isinstance(cid, str) and re.fullmatch(r"[0-9]+", cid) and int(cid) < 2**63:
                cust = int(cid)
            else:
                cust = None
            valid.append(dict(seq=r["seq"], ts=r["ts"], city=obj["city"], price=price, customer_id=cust,
                              order_id=obj.get("orderId") if isinstance(obj.get("orderId"), str) else None))
        else:
            rejected.append(r)
    return valid, rejected


def order_route(obj):
    p = obj.get("price")
    whole = 0
    if isinstance(p, bool) or p is None:
        whole = 0
    elif isinstance(p, int):
        whole = p
    elif isinstance(p, float):
        whole = int(p)
    elif isinstance(p, str):
        m = DECIMAL.match(p)
        if m:
            digits = m.group(1).split(".")[0]
            whole = int(digits) if digits not in ("", "+", "-") else 0
    return "high" if whole > 1000 else "low"


def order_objects(data_dir):
    out = []
    for r in load(data_dir, "order_feed"):
        obj = parse_object(r["value"])
        if obj is not None:
            out.append(dict(r, obj=obj))
    return out


# ------------------------------------------------------------------- customers

def customer_state(r):
    """(live, name) of one changelog record."""
    obj = parse_object(r["value"])
    if obj is None:
        return (False, None)
    name = obj.get("name")
    return (True, "" if name is None else json_text(name))


def customer_latest(data_dir):
    latest = {}
    for r in load(data_dir, "customer_log"):
        if r["key"] is None:
            continue
        latest[r["key"]] = r
    out = {}
    for k, r in latest.items():
        live, name = customer_state(r)
        if live:
            out[k] = (name, r["seq"], r["ts"])
    return out


def customer_as_of(data_dir, as_of):
    best = {}
    for r in load(data_dir, "customer_log"):
        if r["key"] is None or r["ts"] > as_of:
            continue
        cur = best.get(r["key"])
        if cur is None or (r["ts"], r["seq"]) > (cur["ts"], cur["seq"]):
            best[r["key"]] = r
    out = {}
    for k, r in best.items():
        live, name = customer_state(r)
        if live:
            out[k] = (name, r["seq"], r["ts"])
    return out


def order_key(obj):
    cid = obj.get("customerId")
    return "" if cid is None else json_text(cid)


def lookup_as_of(data_dir):
    events = []
    for r in load(data_dir, "customer_log"):
        if r["key"] is not None:
            events.append((r["ts"], 0, r["seq"], r["key"], customer_state(r)))
    for o in order_objects(data_dir):
        events.append((o["ts"], 1, o["seq"], order_key(o["obj"]), None))
    events.sort(key=lambda e: (e[0], e[1], e[2]))
    state = {}
    out = {}
    for ts, side, seq, key, st in events:
        if side == 0:
            state[key] = st
        else:
            cur = state.get(key)
            if cur is not None and cur[0]:
                out[seq] = (key, cur[1])
    return out


# ----------------------------------------------------------------- edits, words

def edit_label(value):
    obj = parse_object(value)
    if obj is None:
        return "error"
    bot = obj.get("bot")
    if bot is True or (isinstance(bot, str) and bot.lower() == "true"):
        return "bot"
    return "not bot"


def edit_classes(data_dir):
    return {r["seq"]: edit_label(r["value"]) for r in load(data_dir, "edit_feed")}


def tokens(line):
    low = line.lower()
    if low == "":
        return [""]
    parts = low.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def line_tokens(data_dir):
    return {r["seq"]: tokens(r["value"]) for r in load(data_dir, "line_feed") if r["value"] is not None}
