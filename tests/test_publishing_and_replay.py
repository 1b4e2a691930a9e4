"""Published updates, replayed days, closing totals and erased customers."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from feedworks.operators.aggregates import running
from feedworks.plans import erasure, orders, replay, words
from feedworks.sources.feeds import ENVELOPE, read_feed
from feedworks.sources.kafka import publish_updates, update_records, without_repeated_updates
from feedworks.streaming import closing, jobs, partition_windows, runs
from feedworks.streaming.sinks import finish
from tests.test_streaming import publish, split_by_seq


def moment(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def feed(spark, days):
    rows = [(n, 0, moment(d), None, f"line {n}") for n, d in enumerate(days, start=5)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_ranges_of_a_late_record_and_a_day_without_records(spark):
    lines = feed(spark, [3, 4, 3, 6])
    ranges = replay.day_ranges(lines).orderBy("day").collect()
    assert [tuple(r) for r in ranges] == [
        (0, dt.date(2025, 3, 3), 0, 1, 0), (0, dt.date(2025, 3, 4), 1, 3, 1), (0, dt.date(2025, 3, 6), 3, 4, 0),
    ]
    again = replay.replay_day(lines, replay.day_ranges(lines), dt.date(2025, 3, 4)).collect()
    assert [(r["offset"], r["value"]) for r in again] == [(1, "line 6"), (2, "line 7")]
    for day, start, end in ((4, 1, 3), (5, 3, 3), (7, 4, 4)):
        options = replay.topic_offsets(replay.day_ranges(lines), "lines", dt.date(2025, 3, day))
        assert json.loads(options["startingOffsets"]) == {"lines": {"0": start}}
        assert json.loads(options["endingOffsets"]) == {"lines": {"0": end}}


def test_replayed_days_hold_every_record_once(spark, sf_dir):
    sold = read_feed(spark, sf_dir, "order_feed")
    ranges = replay.day_ranges(sold).persist()
    days = [r["day"] for r in ranges.select("day").distinct().collect()]
    seqs = [r["seq"] for day in days for r in replay.replay_day(sold, ranges, day).select("seq").collect()]
    assert sorted(seqs) == sorted(r["seq"] for r in sold.select("seq").collect())


def test_published_windows_survive_stops_and_small_batches(spark, sf_dir, scratch):
    """Half of the files, a stop, then the rest: the counts are those of one run over everything."""
    staged, source, out = (os.path.join(scratch, n) for n in ("staged", "source", "out"))
    os.makedirs(staged)
    parts = [split_by_seq(sf_dir, name, 4, staged) for name in ("txn_feed", "order_feed")]
    sent = os.path.join(scratch, "sent")
    # Both feeds' queries send at once, and jobs that write to one folder remove each other's unfinished files.
    send = lambda records, batch_id: records.write.parquet(os.path.join(sent, uuid.uuid4().hex))
    for half in (slice(0, 2), slice(2, 4)):
        for paths in parts:
            publish(paths[half], source)
        finish(*partition_windows.start_published_windows(spark, source, out, send, max_files_per_trigger=1))
    got = {tuple(r) for r in partition_windows.read_published_windows(spark, out).collect()}
    assert got == {tuple(r) for r in runs.published_windows(spark, sf_dir).collect()}
    keys = spark.read.parquet(os.path.join(sent, "*")).select("topic", F.col("key").cast("string"), F.col("value").cast("string")).collect()
    assert {(r[0], r[1], r[4]) for r in got} <= {tuple(r) for r in keys}


def test_readers_recognise_a_repeated_update(spark):
    rows = spark.createDataFrame([("a", "1"), ("b", "1")], "out_key string, value string")
    first, again, later = (update_records(rows, "totals", batch) for batch in (3, 3, 4))
    records = first.unionByName(again).unionByName(later)
    assert records.count() == 6
    assert without_repeated_updates(records).count() == 4


@pytest.mark.parametrize(
    "start, key, value, expected",
    [
        (jobs.start_order_city_totals, "out_key", "value", lambda s, o: jobs.read_city_totals(s, o).select("city")),
        (jobs.start_edit_counts, "label", "value", lambda s, o: jobs.read_edit_counts(s, o).select("label")),
        (jobs.start_word_counts, "word", "count_bytes", lambda s, o: jobs.read_word_counts(s, o).select("word")),
        (jobs.start_order_enrichment, "customer_key", "value", lambda s, o: jobs.read_enriched(s, o).select("customer_key")),
    ],
)
def test_jobs_publish_what_they_change(spark, odd_dir, scratch, start, key, value, expected):
    sent = os.path.join(scratch, "sent")
    send = publish_updates(lambda records, batch_id: records.write.mode("append").parquet(sent), "updates", key, value)
    finish(*start(spark, odd_dir, os.path.join(scratch, "out"), publish=send))
    keys = {r[0] for r in spark.read.parquet(sent).select(F.col("key").cast("string")).collect()}
    assert keys and keys == {r[0] for r in expected(spark, os.path.join(scratch, "out")).collect()}


def test_totals_in_state_equal_the_update_log(spark, sf_dir, scratch):
    finish(*jobs.start_order_city_totals(spark, sf_dir, scratch))
    state = {tuple(r) for r in closing.state_city_totals(spark, scratch).collect()}
    assert state and state == {tuple(r) for r in jobs.read_city_totals(spark, scratch).collect()}


def test_erased_customers_leave_no_trace(spark, sf_dir):
    stored = {r["seq"]: r for r in orders.order_lookup_asof(spark, sf_dir).collect()}
    deleted = {r[0] for r in erasure.deleted_customers(read_feed(spark, sf_dir, "customer_log")).collect()}
    table = erasure.customer_erasure(spark, sf_dir)
    rows = table.collect()
    assert sorted(r["seq"] for r in rows) == sorted(stored)
    for r in rows:
        before = stored[r["seq"]]
        assert r["erased"] == (before["customer_key"] in deleted)
        if not r["erased"]:
            assert (r["customer_key"], r["name"], r["value"]) == (before["customer_key"], before["name"], before["value"])
            continue
        masked = "".join("*" if c in "0123456789" else c for c in before["customer_key"])
        assert (r["customer_key"], r["name"]) == (masked, "")
        assert json.loads(r["value"]) == json.loads(before["value"]) | {"customerId": masked, "name": ""}
    assert any(r["erased"] for r in rows)
    root = os.path.dirname(os.path.dirname(table.inputFiles()[0].removeprefix("file:")))
    files = glob.glob(os.path.join(os.path.dirname(root), "**", "*.parquet"), recursive=True)
    held = spark.read.schema("customer_key string").parquet(*files).distinct().collect()
    assert not {r[0] for r in held} & {k for k in deleted if any(c.isdigit() for c in k)}


def test_word_blocks_are_bounded_on_long_lines(spark):
    """Three lines of one frequent word: blocks hold equally many words, not lines."""
    lines = [(n, 0, moment(3), None, "the " * 500 + f"end{n}") for n in (1, 2, 7)]
    numbered = words.numbered_words(spark.createDataFrame(lines, ENVELOPE))
    assert sorted(r["number"] for r in numbered.collect()) == list(range(3 * 501))
    largest = numbered.groupBy("word", F.expr("number div 64")).count().agg(F.max("count")).first()[0]
    assert largest <= 64
    counts = running(numbered, ["word"], "number", {"count": ("count", None)}, tiebreak=["seq", "position"], block_rows=64)
    the = counts.filter("word = 'the'").orderBy("seq", "position").select("count").collect()
    assert [r[0] for r in the] == list(range(1, 1501))
