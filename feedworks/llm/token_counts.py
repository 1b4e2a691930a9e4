"""Token counts of documents, kept in a cache keyed by content and tokenizer digests."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.pieces import encoder

CACHE_SCHEMA = "digest binary, n_tokens bigint, tokenizer string"
BATCH_TEXTS = 500


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file: another vocabulary never meets old counts."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count the tokens of every text, encoding only contents not counted before.

    Returns one row per row of ``docs``: ``id_col``, ``n_bytes`` (UTF-8) and
    ``n_tokens``.  ``cache_path`` is a folder all executors share; it may be new.
    It is partitioned by tokenizer version, and each call appends the counts of
    its distinct new contents.  A null text counts as empty.  Special tokens are
    not added; their strings inside texts are read as the tokenizer does by
    default.  Repeated rows and copies give repeated results.

    ``tokenizer_path`` must be readable on the driver and all executors.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_path)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(cache_path)
    known = lambda: (
        spark.read.schema(CACHE_SCHEMA).parquet(cache_path).filter(F.col("tokenizer") == version)
        .groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))
    )

    @F.arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        blocks = [texts.slice(at, BATCH_TEXTS) for at in range(0, len(texts), BATCH_TEXTS)]
        return pa.concat_arrays([pa.array(encoder(tokenizer_path).counts(b)) for b in blocks] or [pa.array([], pa.int64())])

    misses = keyed.join(known(), "digest", "left_anti").groupBy("digest").agg(F.first("text").alias("text"))
    counted = misses.select("digest", n_tokens("text").alias("n_tokens"), F.lit(version).alias("tokenizer"))
    counted.write.mode("append").partitionBy("tokenizer").parquet(cache_path)

    sizes = keyed.select("id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes"))
    return sizes.join(known(), "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
