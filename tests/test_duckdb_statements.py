"""Spark plans against their DuckDB statements over the same feed tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from feedworks.plans import anomalies, customers, duckdb_sql, edits, orders, replay, reports, transactions
from feedworks.streaming import closing, runs

FEEDS = ("txn_feed", "order_feed", "customer_log", "edit_feed", "line_feed")

CASES = {
    "txn_decode": (transactions.txn_decode, duckdb_sql.TXN_DECODE),
    "txn_tiers": (transactions.txn_tiers, duckdb_sql.TXN_TIERS),
    "txn_by_channel": (transactions.txn_by_channel, duckdb_sql.TXN_BY_CHANNEL),
    "txn_city_totals": (transactions.txn_city_totals, duckdb_sql.TXN_CITY_TOTALS),
    "txn_customer_totals": (transactions.txn_customer_totals, duckdb_sql.TXN_CUSTOMER_TOTALS),
    "txn_channel_totals": (transactions.txn_channel_totals, duckdb_sql.TXN_CHANNEL_TOTALS),
    "txn_tier_city_counts": (transactions.txn_tier_city_counts, duckdb_sql.TXN_TIER_CITY_COUNTS),
    "txn_windows": (transactions.txn_windows, duckdb_sql.TXN_WINDOWS),
    "txn_high_risk_windows": (transactions.txn_high_risk_windows, duckdb_sql.TXN_HIGH_RISK_WINDOWS),
    "txn_channel_windows": (transactions.txn_channel_windows, duckdb_sql.TXN_CHANNEL_WINDOWS),
    "txn_windows_on_time": (transactions.txn_windows_on_time, duckdb_sql.TXN_WINDOWS_ON_TIME),
    "txn_late_rows": (transactions.txn_late_rows, duckdb_sql.TXN_LATE_ROWS),
    "txn_city_history": (transactions.txn_city_history, duckdb_sql.TXN_CITY_HISTORY),
    "transaction_monitor": (transactions.transaction_monitor, duckdb_sql.TRANSACTION_MONITOR),
    "order_decode": (orders.order_decode, duckdb_sql.ORDER_DECODE),
    "order_city_totals": (orders.order_city_totals, duckdb_sql.ORDER_CITY_TOTALS),
    "order_totals_roundtrip": (orders.order_totals_roundtrip, duckdb_sql.ORDER_CITY_TOTALS),
    "order_city_history": (orders.order_city_history, duckdb_sql.ORDER_CITY_HISTORY),
    "order_routes": (orders.order_routes, duckdb_sql.ORDER_ROUTES),
    "order_windows": (orders.order_windows, duckdb_sql.ORDER_WINDOWS),
    "order_windows_on_time": (orders.order_windows_on_time, duckdb_sql.ORDER_WINDOWS_ON_TIME),
    "order_late_rows": (orders.order_late_rows, duckdb_sql.ORDER_LATE_ROWS),
    "order_windows_clock_per_city": (orders.order_windows_clock_per_city, duckdb_sql.ORDER_WINDOWS_CLOCK_PER_CITY),
    "customer_latest": (customers.customer_latest, duckdb_sql.CUSTOMER_LATEST),
    "customer_as_of": (customers.customer_as_of, duckdb_sql.CUSTOMER_AS_OF),
    "edit_classes": (edits.edit_classes, duckdb_sql.EDIT_CLASSES),
    "edit_counts": (edits.edit_counts, duckdb_sql.EDIT_COUNTS),
    "edit_count_history": (edits.edit_count_history, duckdb_sql.EDIT_COUNT_HISTORY),
    "bot_statistics": (runs.bot_statistics, duckdb_sql.BOT_STATISTICS),
    "txn_rejects": (transactions.txn_rejects, duckdb_sql.TXN_REJECTS),
    "order_rejects": (orders.order_rejects, duckdb_sql.ORDER_REJECTS),
    "customer_versions": (customers.customer_versions, duckdb_sql.CUSTOMER_VERSIONS),
    "city_daily_report": (reports.city_daily_report, duckdb_sql.CITY_DAILY_REPORT),
    "scrutiny_report": (reports.scrutiny_report, duckdb_sql.SCRUTINY_REPORT),
    "txn_anomalies": (anomalies.txn_anomalies, duckdb_sql.TXN_ANOMALIES),
    "txn_activity": (lambda spark, folder: anomalies.txn_anomalies(spark, folder, min_deviation=0), duckdb_sql.TXN_ACTIVITY),
    "topic_replay_ranges": (replay.topic_replay_ranges, duckdb_sql.TOPIC_REPLAY_RANGES),
    "daily_closing": (closing.daily_closing, duckdb_sql.DAILY_CLOSING),
    "published_windows": (runs.published_windows, duckdb_sql.PUBLISHED_WINDOWS),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).astimezone(dt.timezone.utc)
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _rows(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf", "odd"])
def data_dir(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{os.path.join(data_dir, feed + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_matches_sql(spark, data_dir, duck, name):
    plan, sql = CASES[name]
    got = plan(spark, data_dir)
    columns = got.columns
    cur = duck.execute(sql)
    names = [d[0] for d in cur.description]
    expect = [dict(zip(names, r)) for r in cur.fetchall()]
    assert set(columns) <= set(names), (columns, names)
    assert _rows([r.asDict() for r in got.collect()], columns) == _rows(expect, columns)
