"""Live jobs: micro-batch parity with the batch plans, restarts and replays.

Each test splits a feed export into several files (as an exporter dropping
files over time would), feeds them to the job a few files per run, stops it,
restarts it from the same checkpoints, and compares the final outputs with
the batch plan over the whole table.
"""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import types as T

from feedworks.plans import customers, edits, orders, transactions, words
from feedworks.streaming import jobs, sinks
from feedworks.streaming.sinks import finish

AVAILABLE_NOW = {"availableNow": True}


def split_by_seq(data_dir: str, feed: str, parts: int, staging: str) -> list[str]:
    """Cut one feed export into ``parts`` files by seq range; return their paths."""
    table = pq.read_table(os.path.join(data_dir, f"{feed}.parquet"))
    table = table.sort_by("seq")
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(staging, f"{feed}-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def split_by_ts(data_dir: str, feed: str, bounds: list, staging: str) -> list[str]:
    """Cut one feed export into files by ts slices ``[bounds[i], bounds[i+1])``."""
    table = pq.read_table(os.path.join(data_dir, f"{feed}.parquet"))
    paths = []
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        mask = pc.and_(pc.greater_equal(table["ts"], lo), pc.less(table["ts"], hi))
        path = os.path.join(staging, f"{feed}-{i:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths


_clock = [1_700_000_000]


def publish(paths: list[str], source: str) -> None:
    """Move staged files into the source folder with increasing modification times."""
    os.makedirs(source, exist_ok=True)
    for p in paths:
        target = os.path.join(source, os.path.basename(p))
        shutil.copyfile(p, target)
        _clock[0] += 10
        os.utime(target, (_clock[0], _clock[0]))


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


def approx_totals(df, key, count, amount):
    return {r[key]: (r[count], round(r[amount], 4)) for r in df.collect()}


def test_monitor_restart_and_replay(spark, sf_dir, scratch):
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    paths = split_by_seq(sf_dir, "txn_feed", 6, staged)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    for run in (paths[:2], paths[2:3], paths[3:]):
        publish(run, source)
        finish(*jobs.start_transaction_monitor(spark, source, out, AVAILABLE_NOW, max_files_per_trigger=1))
    got = jobs.read_monitor_outputs(spark, out)
    expect = transactions.transaction_monitor(spark, sf_dir)
    assert got.count() == expect.count()
    assert as_set(got, ["topic", "seq", "out_key"]) == as_set(expect, ["topic", "seq", "out_key"])
    assert approx_totals(jobs.read_city_totals(spark, out), "city", "order_count", "total_amount") == approx_totals(
        transactions.txn_city_totals(spark, sf_dir), "city", "order_count", "total_amount"
    )
    assert as_set(jobs.read_monitor_rejects(spark, out), ["seq", "reason"]) == as_set(
        transactions.txn_rejects(spark, sf_dir), ["seq", "reason"]
    )
    windows = {(r["city"], r["window_start"]): r["count"] for r in jobs.read_windowed(spark, out).collect()}
    on_time = {(r["city"], r["window_start"]): r["count"] for r in transactions.txn_windows_on_time(spark, sf_dir).collect()}
    assert windows == on_time
    late = {r["seq"] for r in jobs.read_late_rows(spark, out).collect()}
    assert late == {r["seq"] for r in transactions.txn_late_rows(spark, sf_dir).collect()}

    values = {(r["topic"], r["seq"]): r["value"] for r in jobs.read_monitor_outputs(spark, out, with_values=True).collect()}
    batch_values = {
        "transactions.scrutiny": transactions.txn_high_risk(spark, sf_dir),
        "transactions.enriched": transactions.txn_risk_level(spark, sf_dir),
        "transactions.by.channel": transactions.txn_by_channel(spark, sf_dir),
    }
    for topic, df in batch_values.items():
        expect_values = {(topic, r["seq"]): r["value"] for r in df.select("seq", "value").collect()}
        assert {k: v for k, v in values.items() if k[0] == topic} == expect_values
    lines = spark.read.text(os.path.join(out, "masked_log")).select("value").collect()
    assert sorted(r["value"] for r in lines) == sorted(r["line"] for r in transactions.txn_masked_log(spark, sf_dir).collect())

    # A batch replayed after a failure overwrites its own output.
    before = jobs.read_monitor_outputs(spark, out).count()
    replay = spark.read.schema(jobs.DECODED).parquet(os.path.join(out, "decoded"))
    replay = replay.filter(replay.seq < pq.read_table(paths[2])["seq"][0].as_py())  # what the first run decoded
    for _ in range(2):
        jobs.write_monitor_batch(replay, out, 0)
    assert jobs.read_monitor_outputs(spark, out).count() == before


def test_monitor_resumes_after_broken_writes(spark, sf_dir, scratch, monkeypatch):
    """Writes that break off part-way leave neither gaps nor repeats after a restart."""
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    write, broken = sinks.write_batch, {("keyed", 0), ("city_stats", 1), ("open_windows", 1), ("clock", 2), ("windows", 2)}

    def write_or_break(df, root, batch_id, *args, **kwargs):
        place = (os.path.basename(root), batch_id)
        if place in broken:
            broken.remove(place)
            write(df.limit(df.count() // 2), root, batch_id, *args, **kwargs)
            raise OSError("disk lost")
        write(df, root, batch_id, *args, **kwargs)

    monkeypatch.setattr(jobs, "write_batch", write_or_break)
    monkeypatch.setattr(sinks, "write_batch", write_or_break)
    run = lambda: finish(*jobs.start_transaction_monitor(spark, source, out, AVAILABLE_NOW))
    for batch, path in enumerate(split_by_seq(sf_dir, "txn_feed", 3, staged)):
        publish([path], source)
        while any(n == batch for _, n in broken):
            with pytest.raises(StreamingQueryException):
                run()
        run()
    assert not broken
    got, expect = jobs.read_monitor_outputs(spark, out), transactions.transaction_monitor(spark, sf_dir)
    assert got.count() == expect.count()
    assert as_set(got, ["topic", "seq", "out_key"]) == as_set(expect, ["topic", "seq", "out_key"])
    assert approx_totals(jobs.read_city_totals(spark, out), "city", "order_count", "total_amount") == approx_totals(
        transactions.txn_city_totals(spark, sf_dir), "city", "order_count", "total_amount"
    )
    rejects = jobs.read_monitor_rejects(spark, out)
    assert sorted(r["seq"] for r in rejects.collect()) == sorted(r["seq"] for r in transactions.txn_rejects(spark, sf_dir).collect())
    cols = ["city", "window_start", "count"]
    assert as_set(jobs.read_windowed(spark, out), cols) == as_set(transactions.txn_windows_on_time(spark, sf_dir), cols)


def test_order_totals_restart(spark, sf_dir, scratch):
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    paths = split_by_seq(sf_dir, "order_feed", 4, staged)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    for run in (paths[:1], paths[1:]):
        publish(run, source)
        finish(*jobs.start_order_city_totals(spark, source, out, AVAILABLE_NOW, max_files_per_trigger=1))
    assert approx_totals(jobs.read_city_totals(spark, out), "city", "order_count", "total_amount") == approx_totals(
        orders.order_city_totals(spark, sf_dir), "city", "order_count", "total_amount"
    )
    rejects = jobs.read_order_rejects(spark, out)
    assert rejects.count() == rejects.select("seq").distinct().count()
    assert as_set(rejects, ["seq"]) == as_set(orders.order_rejects(spark, sf_dir), ["seq"])


def test_edit_counts_count_copies_once(spark, sf_dir, scratch):
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    # Splitting by position puts some copies of one seq into different files.
    table = pq.read_table(os.path.join(sf_dir, "edit_feed.parquet"))
    n = table.num_rows
    paths = []
    for i in range(5):
        p = os.path.join(staged, f"edit_feed-{i:03d}.parquet")
        pq.write_table(table.slice(i * n // 5, (i + 1) * n // 5 - i * n // 5), p)
        paths.append(p)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    for run in (paths[:2], paths[2:]):
        publish(run, source)
        finish(*jobs.start_edit_counts(spark, source, out, AVAILABLE_NOW, max_files_per_trigger=1))
    got = {r["label"]: r["count"] for r in jobs.read_edit_counts(spark, out).collect()}
    assert got == {r["label"]: r["count"] for r in edits.edit_counts(spark, sf_dir).collect()}


def test_word_counts_stream(spark, sf_dir, scratch):
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    paths = split_by_seq(sf_dir, "line_feed", 3, staged)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    publish(paths, source)
    finish(*jobs.start_word_counts(spark, source, out, AVAILABLE_NOW, max_files_per_trigger=1))
    got = jobs.read_word_counts(spark, out)
    expect = words.word_counts(spark, sf_dir)
    assert as_set(got, ["word", "count"]) == as_set(expect, ["word", "count"])
    for r in got.limit(50).collect():
        assert int.from_bytes(r["count_bytes"], "big", signed=True) == r["count"]


def test_customer_table_merge_restart(spark, sf_dir, scratch):
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    paths = split_by_seq(sf_dir, "customer_log", 4, staged)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    for run in (paths[:2], paths[2:]):
        publish(run, source)
        finish(*jobs.start_customer_table(spark, source, out, AVAILABLE_NOW, max_files_per_trigger=1))
    cols = ["customer_key", "name", "seq", "ts"]
    expect = as_set(customers.customer_latest(spark, sf_dir), cols)
    assert as_set(jobs.read_customer_table(spark, out), cols) == expect

    # A batch writes the customers it changed and no others.
    changed = spark.read.parquet(os.path.join(out, "customers", "batch_id=3"))
    assert as_set(changed, ["customer_key"]) <= {(k,) for k in pq.read_table(paths[3])["key"].to_pylist()}


def test_long_update_logs_are_read_from_snapshots(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 4)
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.IntegerType())])
    for n in range(15):
        sinks.write_upserts(spark.createDataFrame([(n % 3, n), (n, n)], schema).dropDuplicates(["k"]).coalesce(1), scratch, n, ["k"])
    newest = {k: max(n for n in range(15) if n == k or n % 3 == k) for k in range(15)}
    latest = lambda: sinks.read_latest(spark, scratch, schema, ["k"])
    assert {r.k: r.v for r in latest().collect()} == newest
    folders = {os.path.dirname(f).partition(scratch)[2] for f in latest().inputFiles()}
    assert folders == {"/_snapshots/upto=11", "/batch_id=12", "/batch_id=13", "/batch_id=14"}
    # A snapshot that broke off is passed over; the repeated batch completes it.
    shutil.copytree(f"{scratch}/_snapshots/upto=3", f"{scratch}/_snapshots/upto=14", ignore=shutil.ignore_patterns("_SUCCESS"))
    assert {r.k: r.v for r in latest().collect()} == newest
    sinks.write_upserts(spark.createDataFrame([(2, 11), (11, 11)], schema), scratch, 11, ["k"])
    assert {r.k: r.v for r in latest().collect()} == newest


def test_order_enrichment_matches_point_in_time_join(spark, sf_dir, scratch):
    import datetime as dt

    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    utc = dt.timezone.utc
    bounds = [dt.datetime(2000, 1, 1, tzinfo=utc)] + [
        dt.datetime(2025, 3, 3, tzinfo=utc) + dt.timedelta(days=d) for d in range(0, 8, 2)
    ] + [dt.datetime(2100, 1, 1, tzinfo=utc)]
    o = split_by_ts(sf_dir, "order_feed", bounds, staged)
    c = split_by_ts(sf_dir, "customer_log", bounds, staged)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    half = len(o) // 2
    for run in ((o[:half], c[:half]), (o[half:], c[half:])):
        for op, cp in zip(*run):
            publish([op, cp], source)
        finish(*jobs.start_order_enrichment(spark, source, out, AVAILABLE_NOW, max_files_per_trigger=1))
    got = jobs.read_enriched(spark, out)
    expect = orders.order_lookup_asof(spark, sf_dir)
    assert got.count() == expect.count()
    assert as_set(got, ["seq", "customer_key", "name", "value"]) == as_set(expect, ["seq", "customer_key", "name", "value"])


def test_landing_is_exactly_once(spark, sf_dir, scratch):
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    feeds = ["edit_feed", "line_feed"]
    parts = {f: split_by_seq(sf_dir, f, 3, staged) for f in feeds}
    for i in range(3):
        publish([parts[f][i] for f in feeds], source)
        finish(*jobs.start_landing(spark, source, out, feeds, AVAILABLE_NOW))
    landed = jobs.read_landed(spark, out, feeds)
    for f in feeds:
        expect = pq.read_table(os.path.join(sf_dir, f"{f}.parquet"))
        got = landed.filter(landed.feed == f)
        assert got.count() == expect.num_rows
        exp_rows = sorted((r["seq"], r["value"] or "") for r in expect.to_pylist())
        got_rows = sorted((r["seq"], r["value"] or "") for r in got.collect())
        assert got_rows == exp_rows


WHOLE_JOBS = [
    "order_routes",
    "bot_statistics",
    "word_count",
    "customer_table_merge",
    "order_enrichment",
    "transaction_monitor",
    "order_city_totals",
    "feed_landing",
]


@pytest.mark.parametrize("name", WHOLE_JOBS)
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_whole_jobs_match_batch(spark, sf_dir, odd_dir, which, name):
    import json

    from feedworks.streaming import runs

    data = sf_dir if which == "sf" else odd_dir
    got = getattr(runs, name)(spark, data)
    if name == "order_routes":
        cols = ["seq", "route", "key", "value"]
        assert as_set(got, cols) == as_set(orders.order_routes(spark, data), cols)
    elif name == "bot_statistics":
        rows = got.collect()
        assert {r["label"]: r["count"] for r in rows} == {r["label"]: r["count"] for r in edits.edit_counts(spark, data).collect()}
        for r in rows:
            assert json.loads(r["value"]) == {r["label"]: r["count"]}
    elif name == "word_count":
        assert as_set(got, ["word", "count"]) == as_set(words.word_counts(spark, data), ["word", "count"])
    elif name == "customer_table_merge":
        cols = ["customer_key", "name", "seq", "ts"]
        assert as_set(got, cols) == as_set(customers.customer_latest(spark, data), cols)
    elif name == "order_enrichment":
        cols = ["seq", "customer_key", "name", "value"]
        assert got.count() == orders.order_lookup_asof(spark, data).count()
        assert as_set(got, cols) == as_set(orders.order_lookup_asof(spark, data), cols)
    elif name == "transaction_monitor":
        cols = ["topic", "seq", "out_key"]
        assert got.count() == transactions.transaction_monitor(spark, data).count()
        assert as_set(got, cols) == as_set(transactions.transaction_monitor(spark, data), cols)
    elif name == "order_city_totals":
        assert approx_totals(got, "city", "order_count", "total_amount") == approx_totals(
            orders.order_city_totals(spark, data), "city", "order_count", "total_amount"
        )
    else:
        feeds = ["txn_feed", "order_feed", "customer_log", "edit_feed", "line_feed"]
        expect = sum(pq.read_metadata(os.path.join(data, f"{f}.parquet")).num_rows for f in feeds)
        assert got.count() == expect


def test_on_time_windows_live_equal_replay(spark, sf_dir, scratch):
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    paths = split_by_seq(sf_dir, "order_feed", 5, staged)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    for run in (paths[:2], paths[2:]):
        publish(run, source)
        finish(*jobs.start_order_windows_on_time(spark, source, out, AVAILABLE_NOW, max_files_per_trigger=1))
    cols = ["city", "window_start", "count", "start_time", "end_time"]
    assert as_set(jobs.read_on_time_windows(spark, out), cols) == as_set(orders.order_windows_on_time(spark, sf_dir), cols)
    late_cols = ["seq", "city", "ts", "window_start", "clock"]
    assert as_set(jobs.read_late_rows(spark, out), late_cols) == as_set(orders.order_late_rows(spark, sf_dir), late_cols)
    # Only windows still open after the last batch remain in the state.
    last_open = spark.read.parquet(os.path.join(out, "windowed", "open_windows"))
    last = last_open.agg({"batch_id": "max"}).first()[0]
    assert last_open.filter(f"batch_id = {last}").count() < orders.order_windows(spark, sf_dir).count()


def test_watermark_windows_never_exceed_full_counts(spark, sf_dir, scratch):
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    paths = split_by_seq(sf_dir, "order_feed", 4, staged)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    publish(paths, source)
    finish(*jobs.start_order_windows(spark, source, out, AVAILABLE_NOW, max_files_per_trigger=1))
    got = {(r["city"], r["window_start"]): r["count"] for r in jobs.read_windowed(spark, out).collect()}
    full = {(r["city"], r["window_start"]): r["count"] for r in orders.order_windows(spark, sf_dir).collect()}
    assert got and set(got) <= set(full) and all(got[k] <= full[k] for k in got)


def test_live_windows_drop_late_records(spark, sf_dir):
    from feedworks.streaming import runs

    counts = lambda df: {(r["city"], r["window_start"]): r["count"] for r in df.collect()}
    assert counts(runs.order_windows_stream(spark, sf_dir)) == counts(orders.order_windows_on_time(spark, sf_dir))
    live = counts(runs.txn_windows_stream(spark, sf_dir))
    assert live == counts(transactions.txn_windows_on_time(spark, sf_dir))
    assert sum(live.values()) < sum(counts(transactions.txn_windows(spark, sf_dir)).values())


def test_late_customer_record_never_wins(spark, scratch):
    """A record older than the stored one changes neither this batch's orders nor the next one's."""
    from datetime import datetime

    from feedworks.sources.feeds import ENVELOPE

    at = lambda minute: datetime(2025, 3, 4, 12, minute)
    order = lambda seq, minute: ("order_feed", (seq, 0, at(minute), None, '{"orderId": "o", "customerId": 7}'))
    batches = [
        [("customer_log", (1, 0, at(10), "7", '{"name": "B"}')), order(9, 10), order(10, 9)],
        [("customer_log", (2, 0, at(5), "7", '{"name": "A"}')), order(3, 20)],
        [order(4, 30)],
        [("customer_log", (5, 0, at(40), "7", None)), order(6, 39), order(7, 40)],
        [order(8, 50)],
    ]
    source, out = os.path.join(scratch, "{feed}"), os.path.join(scratch, "out")
    for feed in ("order_feed", "customer_log"):
        spark.createDataFrame([], ENVELOPE).write.parquet(source.format(feed=feed))
    for records in batches:
        for feed, row in records:
            spark.createDataFrame([row], ENVELOPE).write.mode("append").parquet(source.format(feed=feed))
        finish(*jobs.start_order_enrichment(spark, source, out, AVAILABLE_NOW))
    assert {(r.seq, r.name) for r in jobs.read_enriched(spark, out).collect()} == {(9, "B"), (3, "B"), (4, "B"), (6, "B")}


@pytest.mark.parametrize("exact", [True, False])
def test_monitor_windows_alone(spark, sf_dir, scratch, exact):
    out = os.path.join(scratch, "out")
    queries = jobs.start_transaction_monitor(spark, sf_dir, out, AVAILABLE_NOW, parts=("windowed",), exact_windows=exact)
    assert len(queries) == 1
    finish(*queries)
    got = {(r["city"], r["window_start"]): r["count"] for r in jobs.read_windowed(spark, out).collect()}
    # One micro-batch: the watermark drops nothing, the shared clock drops the late rows.
    expect = transactions.txn_windows_on_time(spark, sf_dir) if exact else transactions.txn_windows(spark, sf_dir)
    assert got == {(r["city"], r["window_start"]): r["count"] for r in expect.collect()}


def test_folder_per_feed_layout(spark, sf_dir, scratch):
    """An exporter appending part files of any name to ``<landing>/<feed>/``."""
    from feedworks.sources.feeds import read_feed

    landing = os.path.join(scratch, "landing", "{feed}")
    lines = read_feed(spark, sf_dir, "line_feed")
    out = os.path.join(scratch, "out")
    for lo, hi in ((0, 400), (400, 10**12)):
        lines.filter((lines.seq >= lo) & (lines.seq < hi)).write.mode("append").parquet(landing.format(feed="line_feed"))
        finish(*jobs.start_word_counts(spark, landing, out, AVAILABLE_NOW))
    assert as_set(jobs.read_word_counts(spark, out), ["word", "count"]) == as_set(
        words.word_counts(spark, sf_dir), ["word", "count"]
    )
