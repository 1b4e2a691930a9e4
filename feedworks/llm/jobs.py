"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns the operator's result for
the whole table, with digests in place of long lists and texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm import token_files
from feedworks.llm.credentials import STRONG, credential_spans
from feedworks.llm.decontaminate import benchmark_matches
from feedworks.llm.html_text import page_texts
from feedworks.llm.lexical_search import rank_documents
from feedworks.llm.line_dedup import drop_repeated_lines
from feedworks.llm.mixing import mix_sources
from feedworks.llm.product_search import top_products
from feedworks.llm.simhash import simhash_groups
from feedworks.llm.token_alignment import align_tokens
from feedworks.llm.token_counts import count_tokens, default_tokenizer
from feedworks.llm.toxicity import held_out, toxicity_scores
from feedworks.llm.vector_dedup import similar_vectors
from feedworks.session import run_folder

MAX_TOKENS = 1024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by SimHash of 3-word shingles, 2 bits apart."""
    groups = simhash_groups(_table(spark, data_dir, "documents"), shingle_words=3, distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids in compressed shards and read the files back."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), default_tokenizer("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 1,024."""
    cache = run_folder(spark, "token-count-cache")
    counts = count_tokens(_table(spark, data_dir, "documents"), default_tokenizer("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page."""
    return page_texts(_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words that occur in training documents."""
    found = benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").alias("n_near_items"),
    )


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in documents, with the linked parts of credentials."""
    found = credential_spans(_table(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, STRONG), _sha256(written(strong)).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    kept = drop_repeated_lines(_table(spark, data_dir, "documents"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources to target weights takes of each document."""
    return mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document by its nearest labelled examples."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity_scores(docs, docs, _table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "nearest")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of equal label, by cosines of 0.93 or more."""
    return similar_vectors(_table(spark, data_dir, "embeddings"), cosine=0.93)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up on each document."""
    docs = _table(spark, data_dir, "documents")
    return align_tokens(docs, default_tokenizer("byte_bpe_50k.json"), default_tokenizer("piece_bpe_32k.model"))


def embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner products."""
    return top_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, top=10)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share the most words with each benchmark item."""
    return rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), top=20)
