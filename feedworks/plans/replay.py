"""Which records of a topic belong to which day, and reading a past day again.

After a fault a day is read again in batch.  A broker finds the first offset at or
after a time; a day's range runs from that offset to where the next day's begins.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.aggregates import running
from feedworks.operators.windows import utc_day
from feedworks.sources.feeds import ENVELOPE_COLUMNS, FEEDS, read_feed


def with_offsets(feed: DataFrame) -> DataFrame:
    """``topic_partition``, ``seq``, ``offset`` and ``day`` of each record of an exported topic.

    An offset counts the earlier records of its partition; copies of one ``seq`` are one
    record.  ``day`` is the latest UTC day among the record and those before it.
    """
    records = feed.groupBy("topic_partition", "seq").agg(F.max("ts").alias("ts"))
    days = {"place": ("count", None), "latest": ("max", "ts")}
    return running(records, ["topic_partition"], "seq", days).select(
        "topic_partition", "seq", "ts", (F.col("place") - 1).alias("offset"), utc_day("latest").alias("day")
    )


def day_ranges(feed: DataFrame) -> DataFrame:
    """Per partition and day the offsets to read: from ``start_offset`` up to, without, ``end_offset``.

    ``late_records`` counts the records in the range that are older than the day.
    """
    late = utc_day("ts") < F.col("day")
    return with_offsets(feed).groupBy("topic_partition", "day").agg(
        F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset"), F.count_if(late).alias("late_records")
    )


def topic_replay_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offsets to read again for each feed, partition and day; they cover every record once."""
    ranges = [day_ranges(read_feed(spark, data_dir, f)).select(F.lit(f).alias("feed"), "*") for f in FEEDS]
    return reduce(DataFrame.unionByName, ranges).select(
        "feed", "topic_partition", "day", "start_offset", "end_offset", "late_records"
    )


def replay_day(feed: DataFrame, ranges: DataFrame, day: dt.date) -> DataFrame:
    """The exported records of one day's ranges, each partition in offset order.

    Partitions are cut into pieces by offset, so that a large one is not read by a single task.
    """
    wanted = ranges.filter(F.col("day") == F.lit(day)).select("topic_partition", "start_offset", "end_offset")
    places = with_offsets(feed).select("topic_partition", "seq", "offset").join(F.broadcast(wanted), "topic_partition")
    places = places.filter("offset >= start_offset AND offset < end_offset").select("topic_partition", "seq", "offset")
    return feed.join(places, ["topic_partition", "seq"]).select(*ENVELOPE_COLUMNS, "offset").orderBy("topic_partition", "offset")


def topic_offsets(ranges: DataFrame, topic: str, day: dt.date) -> dict[str, str]:
    """The options ``startingOffsets`` and ``endingOffsets`` with which Spark's Kafka reader reads a day in batch.

    ``ranges`` has a row per partition and day of the topic; a partition without
    records on that day is read from and to its own next range, or its end: nothing.
    """
    cut = F.when(F.col("day") == F.lit(day), F.struct("start_offset", "end_offset"))
    later = F.min(F.when(F.col("day") > F.lit(day), F.col("start_offset")))
    rows = ranges.groupBy("topic_partition").agg(
        F.max(cut).alias("cut"), F.coalesce(later, F.max("end_offset")).alias("next")
    ).collect()  # one row per partition of the topic
    starts = {str(r["topic_partition"]): r["cut"]["start_offset"] if r["cut"] else r["next"] for r in rows}
    ends = {str(r["topic_partition"]): r["cut"]["end_offset"] if r["cut"] else r["next"] for r in rows}
    return {"startingOffsets": json.dumps({topic: starts}), "endingOffsets": json.dumps({topic: ends})}
