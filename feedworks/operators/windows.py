"""Tumbling event-time windows and zero-grace lateness.

Windows are epoch-aligned in UTC and half-open: ``[start, start + size)``.

Lateness follows a zero-grace rule replayed in arrival order: the *clock* at a
record is the largest event time among records that arrived before it
(smaller ``seq``), over all keys ("shared clock") or within the record's own
key ("clock per key").  A record is late, and dropped, when its window's end
is at or before that clock; disorder inside a still-open window is kept.

The clock is a running maximum, computed with the blocked prefix scan of
:mod:`feedworks.operators.aggregates` so that neither the whole table (shared
clock) nor a hot key (clock per key) ever lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.operators.aggregates import BLOCK_ROWS, running


def window_bounds(ts: Column, size: str) -> tuple[Column, Column]:
    """(start, end) of the tumbling window of length ``size`` holding ``ts``."""
    w = F.window(ts, size)
    return w["start"], w["end"]


def utc_day(ts: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def with_window(rows: DataFrame, size: str, time_col: str = "ts") -> DataFrame:
    """Add ``window_start`` and ``window_end`` columns."""
    start, end = window_bounds(F.col(time_col), size)
    return rows.withColumns({"window_start": start, "window_end": end})


def tumbling_counts(rows: DataFrame, keys: Sequence[str], size: str, time_col: str = "ts", count_name: str = "count") -> DataFrame:
    """Rows per key and tumbling window; every row counted, none dropped.

    Works on streams too, where it must follow a watermark for append mode
    or run in update mode.
    """
    w = F.window(F.col(time_col), size)
    grouped = rows.groupBy(*keys, w.alias("_w")).agg(F.count(F.lit(1)).alias(count_name))
    return grouped.select(
        *keys,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        count_name,
    )


def with_clock(
    rows: DataFrame,
    clock_by: Sequence[str] = (),
    order: str = "seq",
    time_col: str = "ts",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``clock``: the largest ``time_col`` among rows earlier in ``order``.

    ``clock_by`` empty gives one shared clock; key columns give a clock per
    key.  The first row (of each key) meets a null clock.
    """
    return running(
        rows,
        list(clock_by),
        order,
        {"clock": ("max", time_col)},
        inclusive=False,
        block_rows=block_rows,
    )


def mark_late(
    rows: DataFrame,
    size: str,
    clock_by: Sequence[str] = (),
    order: str = "seq",
    time_col: str = "ts",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Rows with their window, clock and ``late`` flag (window end <= clock)."""
    windowed = with_window(rows, size, time_col)
    clocked = with_clock(windowed, clock_by, order, time_col, block_rows)
    late = F.coalesce(F.col("window_end") <= F.col("clock"), F.lit(False))
    return clocked.withColumn("late", late)


def on_time_counts(marked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts of kept (not late) rows per key and window."""
    kept = marked.filter(~F.col("late"))
    return kept.groupBy(*keys, "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))


def late_rows(marked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The dropped rows with the window they belonged to and the clock that dropped them."""
    return marked.filter(F.col("late")).select("seq", *keys, "ts", "window_start", "clock")
