"""Feed sources: the topic envelope."""

from __future__ import annotations

import datetime as dt

from feedworks.sources.feeds import ENVELOPE_COLUMNS
from feedworks.sources.kafka import to_envelope, to_records


def test_topic_records_map_to_envelope(spark):
    ts = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [(b"k", b'{"a":1}', "t", 3, 41, ts), (None, None, "t", 0, 7, ts)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    env = to_envelope(records)
    assert env.columns == ENVELOPE_COLUMNS
    rows = sorted(env.collect(), key=lambda r: r["seq"])
    assert (rows[0]["seq"], rows[0]["topic_partition"], rows[0]["key"], rows[0]["value"]) == (7, 0, None, None)
    assert (rows[1]["key"], rows[1]["value"]) == ("k", '{"a":1}')
    out = to_records(spark.createDataFrame([("Pune", "x")], "out_key string, value string"))
    assert out.columns == ["key", "value"]


def test_reject_summary_counts_every_quarantined_record(spark, sf_dir):
    from feedworks.plans import orders, quality, transactions

    summary = {(r["feed"], r["reason"]): r["records"] for r in quality.feed_reject_summary(spark, sf_dir).collect()}
    assert sum(n for (f, _), n in summary.items() if f == "txn_feed") == transactions.txn_rejects(spark, sf_dir).count()
    assert sum(n for (f, _), n in summary.items() if f == "order_feed") == orders.order_rejects(spark, sf_dir).count()
    assert all(n > 0 for n in summary.values())


def test_command_line_runs_a_batch_job(spark, tmp_path):
    import os

    from feedworks.__main__ import BATCH_JOBS, LIVE_JOBS, main

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert "txn_city_totals" in BATCH_JOBS and "transaction_monitor" in LIVE_JOBS
    assert main(["batch", "edit_counts", "--data", data, "--out", str(tmp_path / "t")]) == 0
    assert spark.read.parquet(str(tmp_path / "t")).count() > 0
