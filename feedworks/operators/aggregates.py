"""Keyed totals and skew-safe running (prefix) aggregates.

All-time totals are plain ``groupBy().agg()``: Spark aggregates partially on
the map side before the shuffle, so a key holding a third of the rows costs
one partial row per input partition, not a third of the data in one task.

Running totals replay what a live job emits after each record.  A window
``partitionBy(key).orderBy(seq)`` would put every row of a hot key (or, with
no key, the whole table) into one task.  :func:`running` instead cuts the
order column into fixed-size blocks:

1. per (key, block): the block's own totals -- a partial aggregation;
2. per key, across blocks: the totals of all earlier blocks -- a window over
   the small block table (rows = keys x blocks, not input rows);
3. per (key, block): a window over at most ``block_rows`` input rows, plus
   the carried-in totals from step 2, joined back on (key, block).

Step 2 is the same problem on a table ``block_rows`` times smaller, so it is
solved the same way, one more level deep.

Every task then holds at most one block of one key, however skewed the keys
are, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators.decode import evaluated_once

# Rows of the order column per block: small enough that one block of one key
# sorts quickly in a task, large enough that the block table (keys x blocks)
# stays a small fraction of the input.
BLOCK_ROWS = 1 << 16


def totals(rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]) -> DataFrame:
    """All-time aggregates per key; rows with a null key are skipped."""
    kept = rows
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(*[c.alias(n) for n, c in aggregates.items()])


# How block totals combine across blocks: counts and sums add up, maxima
# keep the largest.
_COMBINE = {"sum": F.sum, "max": F.max}


def _block_agg(kind: str, col: str) -> Column:
    if kind == "count":
        return F.count(F.lit(1))
    if kind == "sum":
        return F.sum(col)
    if kind == "max":
        return F.max(col)
    raise ValueError(f"unsupported running aggregate {kind!r}")


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    aggregates: Mapping[str, tuple[str, str | None]],
    *,
    tiebreak: Sequence[str] = (),
    inclusive: bool = True,
    block_rows: int = BLOCK_ROWS,
    levels: int = 1,
) -> DataFrame:
    """Add running aggregates per key in ascending ``order`` (then ``tiebreak``).

    ``aggregates`` maps an output name to ``(kind, column)`` with kind
    ``sum``, ``count`` or ``max``.  With ``inclusive`` the current row counts
    (the value after this record); without it, only earlier rows count (the
    value this record meets: sums and counts start at 0, a maximum is null
    before the first row).

    Rows with a null key are skipped, as in :func:`totals`.
    ``order`` must be an integral column (``seq``); blocks are ranges of
    ``block_rows`` consecutive values of it.  Rows with equal ``order`` fall in
    the same block and are ordered by ``tiebreak``.

    The totals carried across blocks are themselves a running aggregate over
    the block table; ``levels`` more rounds of blocking are applied to it, so
    the only window that sees a whole key (or, with no key, the whole table)
    holds about ``rows / block_rows ** (levels + 1)`` rows.
    """
    blk = f"_blk{levels}"
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    part = [*keys, blk]
    # One shuffle by (key, block) feeds both the block totals and the
    # in-block window.  Pinning its columns keeps Spark from pruning each
    # branch in its own way, so both reuse the same exchange and the input
    # (often a JSON decode) is read and computed once.
    staged = rows.withColumn(blk, F.expr(f"{order} div {int(block_rows)}")).repartition(*part)
    staged = evaluated_once(staged, staged.columns)

    # Totals of each block, then the totals of all earlier blocks of the key.
    per_block = staged.groupBy(*part).agg(
        *[_block_agg(kind, col).alias(f"_b_{name}") for name, (kind, col) in aggregates.items()]
    )
    combine = {name: ("max" if kind == "max" else "sum", f"_b_{name}") for name, (kind, _c) in aggregates.items()}
    if levels > 0:
        carried = running(
            per_block,
            keys,
            blk,
            {f"_c_{name}": spec for name, spec in combine.items()},
            inclusive=False,
            block_rows=block_rows,
            levels=levels - 1,
        )
    else:
        earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
        carried = per_block.select(
            *part,
            *[_COMBINE[kind](col).over(earlier).alias(f"_c_{name}") for name, (kind, col) in combine.items()],
        )
    join_cols = [f"_j{i}" for i in range(len(part))]
    carried = carried.select(
        *[F.col(c).alias(j) for c, j in zip(part, join_cols)], *[f"_c_{name}" for name in aggregates]
    )

    # Within each (key, block): running values plus the carry.
    upto = 0 if inclusive else -1
    within = Window.partitionBy(*part).orderBy(order, *tiebreak).rowsBetween(Window.unboundedPreceding, upto)
    cond = [F.col(c) == F.col(j) for c, j in zip(part, join_cols)]
    out = staged.join(carried, on=cond, how="inner").drop(*join_cols)
    for name, (kind, col) in aggregates.items():
        if kind == "count":
            inner = F.count(F.lit(1)).over(within)
        elif kind == "sum":
            inner = F.sum(col).over(within)
        else:
            inner = F.max(col).over(within)
        carry = F.col(f"_c_{name}")
        if kind == "max":
            value = F.greatest(carry, inner)
        else:
            value = F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))
            if kind == "count":
                value = value.cast("bigint")
        out = out.withColumn(name, value)
    return out.drop(blk, *[f"_c_{n}" for n in aggregates])
