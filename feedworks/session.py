"""Session helpers: the shared work folder and session settings the jobs rely on."""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job expects.  UTC keeps window bounds and formatted times
# independent of the machine; AQE coalesces small shuffles and splits skewed
# join partitions at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Keyed streaming state (running totals, word counts, de-duplication) never
# expires, so it lives in RocksDB on local disk instead of executor heap.
STATE_PARTITIONS = 16
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", app_name: str = "feedworks", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings above, for local runs and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    )
    for k, v in SESSION_DEFAULTS.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, landed tables and versioned state all go under it.
    When the setting is absent on a local master, a fresh folder is made and
    registered as the session's checkpoint folder; on a cluster the setting is
    required, because a machine-local folder would not survive losing the
    driver or an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running streaming jobs")
    folder = tempfile.mkdtemp(prefix="feedworks-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_folder(spark), "feedworks", job, uuid.uuid4().hex)


@contextmanager
def streaming_conf(spark: SparkSession, state_partitions: int | None = None) -> Iterator[None]:
    """Settings for starting a streaming query, restored afterwards.

    A query clones the session when it starts and records its number of
    state partitions in the checkpoint, so these settings shape the query for
    its whole life without changing the caller's session:

    * state partitions are :data:`STATE_PARTITIONS` unless given: every
      micro-batch opens one state store per partition, and the checkpoint keeps
      the number for good, so a large deployment sets its own;
    * keyed state (running totals, counts, de-duplication) never expires, so
      it lives in RocksDB on local disk rather than on the executor heap,
      unless the session already chose a provider.
    """
    wanted = {"spark.sql.shuffle.partitions": str(state_partitions or STATE_PARTITIONS)}
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        wanted["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    previous = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def starts_streams(fn: Callable) -> Callable:
    """Run a function that starts streaming queries under :func:`streaming_conf`.

    The wrapped function gains a ``state_partitions`` keyword.
    """

    @functools.wraps(fn)
    def wrapper(spark: SparkSession, *args, state_partitions: int | None = None, **kwargs):
        with streaming_conf(spark, state_partitions):
            return fn(spark, *args, **kwargs)

    return wrapper
