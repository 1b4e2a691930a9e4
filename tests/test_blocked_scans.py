"""The block-and-carry plans with tiny blocks, so every carry path is exercised.

Running totals, lateness clocks and the point-in-time join are exact for any
block size; here blocks hold a few dozen rows (and a hot customer's orders are
salted over many tasks) and the results must still equal the plain replays.
"""

from __future__ import annotations

import math
from collections import Counter

import pytest

import bruteforce as bf
from feedworks.operators.aggregates import running
from feedworks.operators.decode import decode_transactions
from feedworks.operators.lookups import enrich_as_of
from feedworks.operators.windows import late_rows, mark_late, on_time_counts
from feedworks.plans import transactions, words
from feedworks.sources.feeds import read_feed


@pytest.mark.parametrize("levels", [0, 1, 2])
def test_running_totals_small_blocks(spark, sf_dir, levels):
    txns = transactions.decoded(spark, sf_dir).select("seq", "city", "amount")
    got = running(txns, ["city"], "seq", {"n": ("count", None), "s": ("sum", "amount")}, block_rows=23, levels=levels)
    valid, _ = bf.decode_txns(sf_dir)
    expect = bf.running_totals(valid, "city", "amount")
    rows = {r["seq"]: r for r in got.collect()}
    assert set(rows) == set(expect)
    for s, (city, n, total) in expect.items():
        assert rows[s]["n"] == n and math.isclose(rows[s]["s"], total, rel_tol=1e-9, abs_tol=1e-6)


def test_word_history_small_blocks(spark, sf_dir):
    from feedworks.operators.rules import line_words

    words_df = line_words(read_feed(spark, sf_dir, "line_feed"))
    got = running(words_df, ["word"], "seq", {"count": ("count", None)}, tiebreak=["position"], block_rows=31)
    rows = {(r["seq"], r["position"]): r["count"] for r in got.collect()}
    expect = bf.line_tokens(sf_dir)
    seen = Counter()
    for s in sorted(expect):
        for i, w in enumerate(expect[s]):
            seen[w] += 1
            assert rows[(s, i)] == seen[w]
    assert words.word_count_history(spark, sf_dir).count() == len(rows)


def test_clocks_small_blocks(spark, sf_dir):
    rows = decode_transactions(read_feed(spark, sf_dir, "txn_feed")).select("seq", "ts", "city")
    valid, _ = bf.decode_txns(sf_dir)
    for clock_by, per_key in (([], False), (["city"], True)):
        marked = mark_late(rows, "5 minutes", clock_by=clock_by, block_rows=50)
        kept, late = bf.on_time(valid, 300, per_key=per_key)
        got = {(r["city"], r["window_start"].timestamp()): r["count"] for r in on_time_counts(marked, ["city"]).collect()}
        assert got == {(c, ws.timestamp()): n for (c, ws), n in kept.items()}
        assert {r["seq"] for r in late_rows(marked, ["city"]).collect()} == {r["seq"] for r in late}


def test_point_in_time_join_salted(spark, sf_dir):
    got = enrich_as_of(
        read_feed(spark, sf_dir, "order_feed"),
        read_feed(spark, sf_dir, "customer_log"),
        block_seconds=600,
        task_rows=3,
    )
    expect = bf.lookup_as_of(sf_dir)
    assert {r["seq"]: (r["customer_key"], r["name"]) for r in got.collect()} == expect


def test_version_intervals_small_blocks(spark, sf_dir):
    from feedworks.operators.lookups import customer_versions, version_intervals

    versions = customer_versions(read_feed(spark, sf_dir, "customer_log"))
    cols = ["customer_key", "name", "valid_from", "valid_to", "seq"]
    small = {tuple(r) for r in version_intervals(versions, block_seconds=60).select(*cols).collect()}
    large = {tuple(r) for r in version_intervals(versions, block_seconds=10**7).select(*cols).collect()}
    assert small == large and small
