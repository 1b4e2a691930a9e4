"""Prepare a training corpus: from raw documents to compressed token files.

``STAGES`` lists (name, function) in order.  A function takes ``(spark, docs,
data_dir)`` and returns the documents it keeps, with the columns of the
``documents`` table; the last one returns one row per written document.  Each
stage's result is written as Parquet and read again as the next one's ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.decontaminate import benchmark_matches
from feedworks.llm.mixing import mix_sources
from feedworks.llm.simhash import simhash_groups
from feedworks.llm.token_counts import default_tokenizer
from feedworks.llm.token_files import read_token_files, write_token_files
from feedworks.llm.toxicity import toxicity_scores
from feedworks.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that their nearest labelled examples mark as toxic.

    Null and empty texts stay; of repeated rows all stay or none.
    """
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    # Whole rows travel in one column, so that no column of the documents can clash with a score.
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return toxicity_scores(rows, docs, labels).filter("predicted = 0").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Texts without words are copies of each other, so one of them stays.
    Repeated rows of one id, and rows without an id, stay.
    """
    groups = simhash_groups(docs, shingle_words=3, distance=2)
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item; texts without words stay."""
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    found = benchmark_matches(docs, benchmark).filter("n_hit > 0").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that their sources meet the target weights.

    A null source is a source of its own.  Documents without words have no
    weight and go.  Repeated rows of one id are taken equally often.
    """
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").cast("int").alias("times"))
    rows = docs.select(F.struct("*").alias("document"))
    taken = rows.join(copies.filter("times > 0"), F.col("document.doc_id").eqNullSafe(F.col("mixed_id")))
    return taken.select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token files; returns each document's place in them."""
    path = run_folder(spark, "corpus-tokens")
    write_token_files(docs, default_tokenizer("word_bpe_49k.json"), path)
    return read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the last one's result."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
