"""Word count jobs, batch form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators import rules
from feedworks.operators.aggregates import running, totals
from feedworks.sources.feeds import read_feed

FEED = "line_feed"


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-null line as its token list."""
    return rules.tokenize_lines(read_feed(spark, data_dir, FEED))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word, the empty word included.

    Counting is partial per input partition before the shuffle, so frequent
    words (and the empty word) do not concentrate in one task.
    """
    return totals(rules.line_words(read_feed(spark, data_dir, FEED)), ["word"], {"count": F.count(F.lit(1))})


def numbered_words(lines: DataFrame) -> DataFrame:
    """The words of all lines with ``number``, their place among all words in (seq, position) order.

    Words of lines that share a ``seq`` may share a number.
    """
    tokens = rules.tokenize_lines(lines)
    sizes = tokens.groupBy("seq").agg(F.sum(F.size("tokens")).alias("n"))
    starts = running(sizes, [], "seq", {"start": ("sum", "n")}, inclusive=False).select("seq", "start")
    placed = tokens.join(starts, "seq").select("seq", "start", F.posexplode("tokens").alias("position", "word"))
    return placed.withColumn("number", (F.col("start") + F.col("position")).cast("bigint")).drop("start")


def word_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of each word after each token, in (seq, position) order.

    Counting goes by blocks of equally many words, not lines, so that long lines
    of one frequent word don't meet in one task.
    """
    words = numbered_words(read_feed(spark, data_dir, FEED))
    hist = running(words, ["word"], "number", {"count": ("count", None)}, tiebreak=["seq", "position"])
    return hist.select("seq", "position", "word", "count")
