"""Raw feed readers.

Every feed is an export of one message topic and shares one envelope:
``seq`` (arrival number), ``topic_partition``, ``ts`` (producer timestamp,
the event time for windows), ``key`` and ``value`` (the payload text).

The schema is enforced on read rather than inferred, so a batch replay and a
streaming read of the same files produce identical columns, and a file with a
drifting schema fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENVELOPE = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("topic_partition", T.IntegerType(), False),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Files that one micro-batch takes at most (a single larger file is taken whole).
BATCH_BYTES = 4 * 2**30

# The five raw feeds a deployment lands.
FEEDS = ("txn_feed", "order_feed", "customer_log", "edit_feed", "line_feed")


def feed_path(data_dir: str, feed: str) -> str:
    """Location of one feed's Parquet export inside ``data_dir``."""
    return os.path.join(data_dir, f"{feed}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: str, partitions: int | None = None) -> DataFrame:
    """Batch read of one feed with the envelope schema enforced.

    Only the envelope columns are selected, so Catalyst prunes anything else
    in the files and pushes filters on ``seq``/``ts`` into the Parquet scan.
    The scan's splits set the parallelism; ``partitions`` redistributes the
    records first, for an export of few row groups with costly payloads.
    """
    df = spark.read.schema(ENVELOPE).parquet(feed_path(data_dir, feed)).select(*ENVELOPE_COLUMNS)
    return df if partitions is None else df.repartition(partitions)


def read_feed_stream(
    spark: SparkSession,
    source_dir: str | Mapping[str, DataFrame],
    feed: str | None = None,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Streaming read of a feed from its earliest record.

    ``source_dir`` may be a mapping of feed names to streams with the envelope
    columns, such as topics (:mod:`feedworks.sources.kafka`); their own settings
    then bound the micro-batches.  Two layouts of folders are understood:

    * ``source_dir`` containing ``{feed}`` (e.g. ``/landing/{feed}``): one
      folder per feed, into which an exporter appends Parquet files of any
      name;
    * otherwise a shared folder in which a feed's files are named
      ``<feed>.parquet`` or ``<feed>-*.parquet``.

    The file source remembers which files each micro-batch consumed in the
    query's checkpoint; a restart resumes after the last committed file and
    never re-reads it.  A micro-batch takes files up to :data:`BATCH_BYTES`, or
    ``max_files_per_trigger`` files where that is given; the rest follows in
    the next ones.  ``partitions`` redistributes each micro-batch's records.
    """
    if isinstance(source_dir, Mapping):
        stream = source_dir[feed].select(*ENVELOPE_COLUMNS)
        return stream if partitions is None else stream.repartition(partitions)
    reader = spark.readStream.schema(ENVELOPE).format("parquet")
    if feed is not None and "{feed}" in source_dir:
        source_dir = source_dir.format(feed=feed)
    elif feed is not None:
        reader = reader.option("pathGlobFilter", f"{feed}{{.parquet,-*.parquet}}")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    stream = reader.load(source_dir).select(*ENVELOPE_COLUMNS)
    return stream if partitions is None else stream.repartition(partitions)
