"""Mix sources to target weights by pivotal rounding of the documents' copies."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.common import stored

GROUP_ROWS = 128  # documents that one step of the tree settles among themselves
COPY_ROWS = 65_536  # equal rows that are numbered at a time

# One duel: the carried document (c) and the next (x) each want a part of their
# size.  Mass moves to c with probability down / (up + down), else to x, so every
# document's expected mass and the pair's total stay the same.  One of the two
# then wants all of its size or none and is settled; the other is carried on.
_DUEL = """
aggregate(
  slice(docs, 2, size(docs)),
  named_struct('c', docs[0], 'done', slice(docs, 1, 0)),
  (s, x) -> transform(array(named_struct(
      'up', least(s.c.size - s.c.mass, x.mass),
      'down', least(s.c.mass, x.size - x.mass),
      'both', s.c.mass + x.mass)), m -> CASE
    WHEN x.chance * (m.up + m.down) < m.down AND s.c.size <= m.both THEN named_struct(
      'c', named_struct({x}, 'mass', m.both - s.c.size), 'done', concat(s.done, array(named_struct({c}, 'mass', s.c.size))))
    WHEN x.chance * (m.up + m.down) < m.down THEN named_struct(
      'c', named_struct({c}, 'mass', m.both), 'done', concat(s.done, array(named_struct({x}, 'mass', double(0)))))
    WHEN x.size <= m.both THEN named_struct(
      'c', named_struct({c}, 'mass', m.both - x.size), 'done', concat(s.done, array(named_struct({x}, 'mass', x.size))))
    ELSE named_struct(
      'c', named_struct({x}, 'mass', m.both), 'done', concat(s.done, array(named_struct({c}, 'mass', double(0)))))
  END)[0])
"""


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target of each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``.  Sources in the order of their code
    points, null last, take the ``weights`` in turn and share ``share`` times all
    sizes; no target exceeds ``most`` times its source's size, and what is left
    over goes to the others by weight.  The table has one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = totals.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn % len(weights)])
    ranked = ranked.withColumn("cap", F.col("source_size") * float(most)).withColumn("fill", F.col("cap") / F.col("weight"))
    # Sources reach their cap in the order of cap / weight, as the level rises.
    line = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before, rest = line.rowsBetween(Window.unboundedPreceding, -1), line.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (
        F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / F.sum("weight").over(rest)
    levels = ranked.withColumn("level", level).withColumn("nth", F.row_number().over(line))
    final = F.min(F.when(F.col("level") < F.col("fill"), F.struct("nth", "level"))).over(everything)["level"]
    target = F.least("cap", F.coalesce(F.col("weight") * final, F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def numbered(rows: DataFrame) -> DataFrame:
    """Number equal rows from 0 (``copy``), so that each can be drawn on its own.

    Equal rows are counted and written out again by number, which needs no task
    to hold or sort them.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_rows"))
    parts = counted.withColumn("_from", F.explode(F.expr(f"sequence(0L, _rows - 1, {COPY_ROWS}L)")))
    return parts.select(*rows.columns, F.explode(F.expr(f"sequence(_from, least(_from + {COPY_ROWS}, _rows) - 1)")).alias("copy"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """Decide how often a mix takes each document, so that sources meet their targets.

    Returns one row per row of ``docs``: ``id_col``, ``size`` (words between
    ASCII white space, 0 for null), ``source_size``, ``target`` (of its source),
    ``copies`` and ``taken`` (``copies * size``).  A document is taken
    ``target / source_size`` times, rounded up or down at random such that the
    source's taken words miss its target by less than one document.  Null is a
    source of its own; documents without words are never taken.  The draws
    depend on the seed, id and size, and on the number of a row among its equals,
    so reruns agree.  Repeated rows are decided each; an empty table gives an empty result.

    Within each source, groups of documents settle their fractions pairwise and
    pass on one residual document each, whose groups do the same, until one
    document per source is left and drawn by its own fraction.
    """
    sizes = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"),
    )
    sizes = stored(numbered(sizes), "document-sizes")
    targets = stored(source_targets(sizes, weights, share, most), "source-targets")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = sizes.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source")))
    rows = rows.withColumn("whole", F.when(F.col("size") > 0, F.floor(rate)).otherwise(0).cast("bigint"))
    fields = ["id", "words", "copy", "whole", "source", "source_size", "target", "size", "chance"]
    rows = rows.select(
        "id", F.col("size").alias("words"), "copy", "whole", "source", "source_size", "target",
        F.col("size").cast("double").alias("size"), F.lit(0.0).alias("chance"),
        (F.col("size") * (rate - F.col("whole"))).alias("mass"),
    )

    def drawn(rows: DataFrame, level: int) -> DataFrame:
        """A new random number in [0, 1) for every row."""
        draw = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "id", "words", "copy"), F.lit(2**53)) / 2**53
        return rows.withColumn("chance", draw)

    settled = [rows.filter("size = 0")]
    waiting = rows.filter("size > 0")
    names = lambda of: ", ".join(f"'{f}', {of}.{f}" for f in fields)
    duels = F.expr(_DUEL.format(c=names("s.c"), x=names("x")))
    for level in itertools.count():
        waiting = stored(drawn(waiting, level), "mixing-residuals")
        count = waiting.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).alias("groups"))
        most_groups = count.agg(F.max("groups")).first()[0] or 0
        count = count.withColumnRenamed("source", "of")
        groups = (
            waiting.join(count, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of", F.pmod(F.xxhash64("id", "words", "copy", F.lit(most_groups)), F.col("groups")).alias("group"))
            .agg(F.sort_array(F.collect_list(F.struct(*fields, "mass"))).alias("docs"))
        )
        done = stored(groups.select(duels.alias("r")).select("r.*"), "mixing-settled")
        settled.append(done.select(F.explode("done").alias("d")).select("d.*"))
        waiting = done.select("c.*")
        if most_groups <= 1:
            break
    last = F.when(F.col("chance") * F.col("size") < F.col("mass"), F.col("size")).otherwise(0.0)
    settled.append(drawn(waiting, -1).withColumn("mass", last))
    copies = F.col("whole") + F.when((F.col("size") > 0) & (F.col("mass") >= F.col("size")), 1).otherwise(0)
    return reduce(DataFrame.union, settled).select(
        F.col("id").alias(id_col), F.col("words").alias("size"), "source_size", "target",
        copies.alias("copies"), (copies * F.col("words")).alias("taken"),
    )
