"""Lines that repeat across documents, kept in levelled sorted runs of line hashes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.common import ascii_lower, stored

BLANKS = " \t\n\x0b\f\r"


def _keys(text: Column) -> Column:
    """The 64-bit key of each line; null for a line of only white space."""

    def key(line: Column) -> Column:
        bare = F.trim(line, F.lit(BLANKS))
        return F.when(bare != "", F.xxhash64(bare))

    return F.transform(F.split(ascii_lower(F.coalesce(text, F.lit(""))), "\n", -1), key)


def line_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Write the key of every line of each document: ``id``, ``digest`` of the text, ``keys``.

    A key hashes the line without white space at its ends, A-Z lower-cased.
    """
    keys = _keys(F.col(text_col)).alias("keys")
    return stored(docs.select(F.col(id_col).alias("id"), _digest(F.col(text_col)).alias("digest"), keys), "line-keys")


def _digest(text: Column) -> Column:
    """Tells apart the texts of rows with the same id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


class LineRuns:
    """How many documents hold each line, for batches that arrive one by one.

    A run is a written table of (key, docs), sorted by key in each of its files.
    Every batch adds one run of level 0; ``fan_in`` runs of a level are merged
    into one of the next, so ``n`` batches leave about ``fan_in * log(n)`` runs.
    Keys known to be in ``min_docs`` documents are settled: later batches leave
    them out by a merge anti-join with the runs.
    """

    def __init__(self, min_docs: int, fan_in: int = 3) -> None:
        self.min_docs = min_docs
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []

    def add(self, keys: DataFrame) -> None:
        """Count one batch of documents, given by their lines' keys."""
        own = keys.select(F.explode(F.array_compact(F.array_distinct("keys"))).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("docs"))
        for run in [r for level in self.levels for r in level]:
            own = own.join(run.filter(F.col("docs") >= self.min_docs).hint("merge"), "key", "left_anti")
        self._put(own, 0)

    def _put(self, rows: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(stored(rows.sortWithinPartitions("key"), "line-runs"))
        if len(self.levels[level]) == self.fan_in:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._put(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy("key").agg(F.sum("docs").alias("docs"))

    def repeated(self) -> DataFrame:
        """The keys of lines found in at least ``min_docs`` documents."""
        runs = [r for level in self.levels for r in level]
        return self._merged(runs).filter(F.col("docs") >= self.min_docs).select("key")


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, batches: int = 4
) -> DataFrame:
    """Remove every line found in at least ``min_docs`` documents.

    Returns one row per row of ``docs``: ``id_col``, ``n_lines``, ``n_dropped``
    and ``text``, the other lines joined by newlines.  Lines are compared without white space at their ends
    and with A-Z lower-cased; blank lines always stay.  A null or empty text is
    one empty line.  Each row counts as a document, repeated rows too.

    The documents enter the runs in ``batches`` parts, dealt by id, as they
    would on successive days.  Texts meet their repeated lines in a merge join
    at every size: those lines grow with the corpus, too large to broadcast.
    """
    keys = line_keys(docs, id_col, text_col)
    runs = LineRuns(min_docs)
    for n in range(batches):
        runs.add(keys.filter(F.pmod(F.xxhash64("id"), F.lit(batches)) == n))
    repeated = stored(runs.repeated(), "repeated-lines")
    found = (
        keys.select("id", "digest", F.posexplode("keys").alias("at", "key"))
        .join(repeated, "key")
        .groupBy(F.col("id").alias("_id"), F.col("digest").alias("_digest"))
        .agg(F.collect_set("at").alias("dropped"))
    )
    found = stored(found, "repeated-lines")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("digest", _digest(F.col("text")))
    lines = F.split("text", "\n", -1)

    def others(lines: Column) -> Column:
        """The lines whose places are not in ``dropped``, found by hashing the places."""
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(places, lambda at: F.get(lines, at)), "\n")

    # As an element of a list, the split text is computed once and not for every line.
    kept = F.transform(F.array(lines), others)[0]
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    return rows.join(found.hint("merge"), same, "left").select(
        F.col("id").alias(id_col),
        F.size(lines).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
    )
