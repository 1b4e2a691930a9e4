"""Wiki edit jobs, batch form: bot classification and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators import rules
from feedworks.operators.aggregates import running, totals
from feedworks.sources.feeds import read_feed

FEED = "edit_feed"


def edit_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label (bot, not bot, error) per distinct seq."""
    return rules.classify_edits(read_feed(spark, data_dir, FEED)).select("seq", "label")


def edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per label; export repeats (same seq) count once."""
    return totals(edit_classes(spark, data_dir), ["label"], {"count": F.count(F.lit(1))})


def edit_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-label counts after each record, in seq order."""
    hist = running(edit_classes(spark, data_dir), ["label"], "seq", {"count": ("count", None)})
    return hist.select("seq", "label", "count")
