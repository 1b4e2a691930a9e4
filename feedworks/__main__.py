"""Command line: run a batch job into a table, or start a live job.

    python -m feedworks list
    python -m feedworks batch txn_city_totals --data /exports --out /tables/txn_city_totals
    python -m feedworks live transaction_monitor --source '/landing/{feed}' --out /shared/monitor --every 1

Batch jobs read the feed exports in ``--data`` and write their result as
Parquet.  Live jobs read ``--source`` from the earliest record and keep
checkpoints and outputs under ``--out``; with ``--every`` they trigger on that
many seconds and run until stopped, without it they process what is there
and stop.
"""

from __future__ import annotations

import argparse
import sys

from feedworks.plans import customers, edits, feeds, orders, quality, transactions, words
from feedworks.session import build_session
from feedworks.streaming import jobs
from feedworks.streaming.sinks import finish

BATCH_JOBS = {
    f.__name__: f
    for f in (
        transactions.txn_decode,
        transactions.txn_rejects,
        transactions.txn_tiers,
        transactions.txn_high_risk,
        transactions.txn_risk_level,
        transactions.txn_masked_log,
        transactions.txn_by_channel,
        transactions.txn_city_totals,
        transactions.txn_customer_totals,
        transactions.txn_channel_totals,
        transactions.txn_tier_city_counts,
        transactions.txn_windows,
        transactions.txn_high_risk_windows,
        transactions.txn_channel_windows,
        transactions.txn_windows_on_time,
        transactions.txn_late_rows,
        transactions.txn_city_history,
        transactions.transaction_monitor,
        orders.order_decode,
        orders.order_rejects,
        orders.order_city_totals,
        orders.order_city_history,
        orders.order_totals_export,
        orders.order_totals_roundtrip,
        orders.order_routes,
        orders.order_windows,
        orders.order_windows_on_time,
        orders.order_windows_clock_per_city,
        orders.order_late_rows,
        orders.order_lookup_snapshot,
        orders.order_lookup_asof,
        orders.order_enrichment_unmatched,
        customers.customer_latest,
        customers.customer_as_of,
        customers.customer_versions,
        customers.customer_order_report,
        edits.edit_classes,
        edits.edit_counts,
        edits.edit_count_history,
        words.line_tokens,
        words.word_counts,
        words.word_count_history,
        quality.feed_reject_summary,
        feeds.feed_deduplicated,
        feeds.feed_lateness,
        feeds.payload_fields,
    )
}

LIVE_JOBS = {
    "landing": jobs.start_landing,
    "order_city_totals": jobs.start_order_city_totals,
    "transaction_monitor": jobs.start_transaction_monitor,
    "order_windows": jobs.start_order_windows,
    "order_windows_on_time": jobs.start_order_windows_on_time,
    "order_routes": jobs.start_order_routes,
    "bot_statistics": jobs.start_edit_counts,
    "word_count": jobs.start_word_counts,
    "customer_table": jobs.start_customer_table,
    "order_enrichment": jobs.start_order_enrichment,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedworks", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    batch = sub.add_parser("batch", help="run a batch job into a Parquet table")
    batch.add_argument("job", choices=sorted(BATCH_JOBS))
    batch.add_argument("--data", required=True, help="folder holding the feed exports")
    batch.add_argument("--out", required=True, help="table to write")
    live = sub.add_parser("live", help="start a live job")
    live.add_argument("job", choices=sorted(LIVE_JOBS))
    live.add_argument("--source", required=True, help="feed folder, or a pattern with {feed}")
    live.add_argument("--out", required=True, help="shared folder for outputs and checkpoints")
    live.add_argument("--every", type=float, help="trigger interval in seconds; omit to process what is there and stop")
    live.add_argument("--max-files", type=int, help="files per micro-batch")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("batch:", " ".join(sorted(BATCH_JOBS)))
        print("live:", " ".join(sorted(LIVE_JOBS)))
        return 0

    spark = build_session(args.master) if args.master else build_session()
    if args.command == "batch":
        BATCH_JOBS[args.job](spark, args.data).write.mode("overwrite").parquet(args.out)
        return 0
    trigger = {"processingTime": f"{args.every} seconds"} if args.every else {"availableNow": True}
    queries = LIVE_JOBS[args.job](spark, args.source, args.out, trigger=trigger, max_files_per_trigger=args.max_files)
    finish(*queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
