"""Physical plan checks: JVM-only evaluation, pruned scans, pushed filters."""

from __future__ import annotations

import re

import pytest

from feedworks.operators.decode import check_orders
from feedworks.plans import customers, edits, orders, quality, transactions, words
from feedworks.streaming.jobs import _city_changes

BATCH_PLANS = [
    transactions.txn_decode,
    transactions.txn_high_risk,
    transactions.txn_risk_level,
    transactions.txn_masked_log,
    transactions.txn_city_totals,
    transactions.txn_windows_on_time,
    transactions.txn_city_history,
    transactions.transaction_monitor,
    orders.order_routes,
    orders.order_windows_clock_per_city,
    orders.order_lookup_snapshot,
    orders.order_lookup_asof,
    customers.customer_latest,
    edits.edit_count_history,
    words.word_count_history,
    quality.feed_reject_summary,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plan", BATCH_PLANS, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf_dir, plan):
    text = plan_text(plan(spark, sf_dir))
    assert not re.search(r"EvalPython|InPandas|PythonUDF|MapInPandas", text)


def test_scan_reads_only_needed_columns(spark, sf_dir):
    text = plan_text(transactions.txn_city_totals(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all("topic_partition" not in s and "key:" not in s for s in schemas)
    text = plan_text(edits.edit_counts(spark, sf_dir))
    assert all("ts:" not in s for s in re.findall(r"ReadSchema: (struct<[^>]*>)", text))


def test_time_filter_reaches_the_scan(spark, sf_dir):
    text = plan_text(customers.customer_as_of(spark, sf_dir))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(ts", text)


def test_keyed_windows_never_group_a_whole_key(spark, sf_dir):
    """Windows over fact rows are partitioned by a block or salt column, never by a key alone."""
    for plan in (transactions.txn_city_history, orders.order_lookup_asof, words.word_count_history):
        text = plan_text(plan(spark, sf_dir))
        specs = re.findall(r"windowspecdefinition\(([^)]*)\)", text)
        assert specs
        fact_windows = [s for s in specs if "seq#" in s]
        assert fact_windows and all(("_blk" in s or "blk#" in s) for s in fact_windows), fact_windows


def test_payload_is_parsed_once(spark, sf_dir):
    for plan in (transactions.txn_decode, orders.order_decode, transactions.txn_city_totals, edits.edit_classes):
        text = plan_text(plan(spark, sf_dir))
        assert text.count("from_json(") == 1, plan.__name__


def test_point_in_time_join_shuffles_by_salt(spark, sf_dir):
    text = plan_text(orders.order_lookup_asof(spark, sf_dir))
    assert re.search(r"hashpartitioning\(customer_key#\d+, blk#\d+L?, salt#\d+", text)


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return plan_text(df)


@pytest.mark.parametrize(
    "plan",
    [transactions.txn_city_history, transactions.txn_windows_on_time, transactions.txn_late_rows, orders.order_city_history],
    ids=lambda f: f.__name__,
)
def test_running_aggregates_read_the_feed_once(spark, sf_dir, plan):
    final = final_plan(plan(spark, sf_dir)).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet", final)) == 1


def test_readers_do_not_shuffle_before_parsing(spark, sf_dir):
    assert "Exchange" not in plan_text(transactions.txn_decode(spark, sf_dir))


def test_repeated_orders_are_told_apart_without_their_payloads(spark):
    orders = spark.readStream.format("rate").load().selectExpr(
        "value as seq", "0 as topic_partition", "timestamp as ts", "'k' as key", "concat('{\"city\":\"A\",\"price\":', value, '}') as value"
    )
    valid = check_orders(orders).filter("reason is null")
    plan = _city_changes(valid, "price", once=True)._jdf.queryExecution().analyzed().toString().splitlines()
    below = next(i for i, line in enumerate(plan) if "Deduplicate" in line) + 1
    assert re.findall(r"(\w+)#", plan[below]) == ["topic_partition", "seq", "city", "price"]
