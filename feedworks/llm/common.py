"""Helpers shared by the corpus operators: what workers keep, ASCII case, written tables, tiles."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.session import run_folder

Made = TypeVar("Made")


@lru_cache(maxsize=1)
def kept(make: Callable[..., Made], *args: str) -> Made:
    """The result of ``make(*args)``, such as a tokenizer, kept by a Python worker until it needs another.

    Workers outlive their tasks and serve later jobs, too.  A step that needs much
    memory itself calls ``kept.cache_clear()`` before.
    """
    return make(*args)


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; other letters stay as they are.

    ``lower`` also changes letters outside ASCII, so it serves only texts that
    have none (as many bytes as characters).
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Cuts the lineage: a lost executor costs only a re-read of the files.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tiled(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], tile_rows: int) -> DataFrame:
    """Pack rows of equal ``keys`` into tiles of about ``tile_rows`` rows.

    Returns ``keys``, ``tile`` (numbered from 0 within the keys) and one array
    per column.  A key with many rows is cut into many tiles, dealt by the hash
    of the first column, so no task gathers a whole hot key.
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / tile_rows).alias("_tiles"))
    return (
        rows.join(sizes, list(keys))
        .withColumn("tile", F.pmod(F.xxhash64(columns[0]), F.col("_tiles")).cast("int"))
        .groupBy(*keys, "tile")
        .agg(F.collect_list(F.struct(*columns)).alias("_rows"))
        .select(*keys, "tile", *[F.col("_rows")[c].alias(c) for c in columns])
    )
