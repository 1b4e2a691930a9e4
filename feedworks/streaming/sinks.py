"""Replay-safe outputs for streaming jobs.

Structured Streaming re-runs a micro-batch after a failure with the same
batch id and the same input.  Every output here is written under its batch
id with overwrite, so a replay replaces what the failed attempt left instead
of adding to it.  Upserts (update-mode aggregations) become an *update log*:
one folder per batch holding the rows whose value changed in that batch; the
current table is the newest row per key across the log.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"

# Batches of an update log between two snapshots of it.
SNAPSHOT_EVERY = 50
SNAPSHOTS = "_snapshots"  # beside the batches; Spark's readers of the log pass over it

# Run every available record, then stop: backfills, tests and scheduled runs.
AVAILABLE_NOW = {"availableNow": True}


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH}={batch_id}")


def write_batch(
    df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> None:
    """Write one micro-batch's rows for one output, replacing any earlier attempt.

    Parquet is compressed with Zstandard, as payloads are most of a log's bytes.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(batch_folder(root, batch_id))


def _read(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The files of a folder; empty before the first one is written."""
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batches of one output, with their ``batch_id``; empty before the first batch."""
    return _read(spark, root, T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())]))


def read_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """A Parquet table written by a streaming file sink; empty before its first batch."""
    return _read(spark, root, schema)


def latest_by_key(log: DataFrame, keys: Sequence[str], keep_batch: bool = False) -> DataFrame:
    """The newest row per key of an update log (largest batch id wins)."""
    values = [c for c in log.columns if c not in keys and (keep_batch or c != BATCH)]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_r"))
    return newest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def _numbers(spark: SparkSession, root: str, name: str, finished: bool = False) -> list[int]:
    """The numbers n of all folders ``name=n`` in ``root``, ascending; only completely written ones if ``finished``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = [f.getPath() for f in files.listStatus(path)] if files.exists(path) else []
    found = {int(f.getName().removeprefix(f"{name}=")): f for f in folders if f.getName().startswith(f"{name}=")}
    done = lambda f: files.exists(spark._jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS"))
    return sorted(n for n, f in found.items() if not finished or done(f))


def read_latest(
    spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], before: int | None = None
) -> DataFrame:
    """The newest row per key of an update log kept with :func:`write_upserts`.

    Opens the newest finished snapshot and the batches after it, at most
    :data:`SNAPSHOT_EVERY` folders, however long the log is.  ``before``
    leaves out the snapshot of that batch and later ones.
    """
    logged = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    snapshots = os.path.join(root, SNAPSHOTS)
    start = [n for n in _numbers(spark, snapshots, "upto", finished=True) if before is None or n < before][-1:]
    batches = [batch_folder(root, n) for n in _numbers(spark, root, BATCH) if n > max(start, default=-1)]
    parts = [spark.read.schema(logged).parquet(os.path.join(snapshots, f"upto={n}")) for n in start]
    if batches:
        parts.append(spark.read.schema(logged).option("basePath", root).parquet(*batches))
    log = parts[0] if parts else spark.createDataFrame([], logged)
    for part in parts[1:]:
        log = log.unionByName(part)
    return latest_by_key(log, keys, keep_batch=True)


def write_upserts(changes: DataFrame, root: str, batch_id: int, keys: Sequence[str]) -> None:
    """Log the changed rows of one micro-batch; now and then add a snapshot of all rows.

    Batches and snapshots are only added, so a reader never loses the files it
    is reading.  A repeated batch writes the same again.
    """
    write_batch(changes, root, batch_id)
    if (batch_id + 1) % SNAPSHOT_EVERY == 0:
        latest = read_latest(changes.sparkSession, root, changes.schema, keys, before=batch_id)
        latest.write.mode("overwrite").parquet(os.path.join(root, SNAPSHOTS, f"upto={batch_id}"))


def start_upserts(
    changes: DataFrame,
    root: str,
    checkpoint: str,
    keys: Sequence[str],
    encode: Callable[[DataFrame], DataFrame] | None = None,
    trigger: dict | None = None,
    publish: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Run an update-mode aggregation by ``keys``, logging each batch's changed rows.

    ``encode`` may add the wire form (key and payload) of each changed row;
    ``publish`` then gets the logged rows and the batch id.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = encode(batch) if encode else batch
        if publish is None:
            write_upserts(changed, root, batch_id, keys)
            return
        changed = changed.persist()
        try:
            write_upserts(changed, root, batch_id, keys)
            publish(changed, batch_id)
        finally:
            changed.unpersist()

    return (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def start_appends(rows: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append rows to a Parquet table; the file sink commits each batch exactly once."""
    return (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", root)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries started with an available-now trigger; then re-raise the first failure."""
    failures = []
    for q in queries:
        try:
            q.awaitTermination()
        except StreamingQueryException as failure:
            failures.append(failure)
    if failures:
        raise failures[0]
