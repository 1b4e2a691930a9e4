"""Rank documents for texts by the words they share, scoring equal bags of words once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.common import stored
from feedworks.llm.decontaminate import words

PART_WORDS = 1 << 20  # distinct words of documents that one task holds
CHUNK = 1024  # documents, and a quarter as many items, multiplied at once


def bags_of_words(docs: DataFrame, terms: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """How often each document holds each of ``terms`` (term, text).

    Columns: ``id``, ``n`` (all its words) and ``bag`` (term and times, by term).
    Documents without any word are left out.
    """
    numbered = docs.select(
        F.monotonically_increasing_id().alias("doc"), F.col(id_col).alias("id"), words(F.col(text_col)).alias("words")
    ).filter(F.size("words") > 0)
    # The empty text ends each document and carries what is known of it.
    spread = numbered.select("doc", "id", F.size("words").alias("n"), F.explode(F.array_append("words", "")).alias("text"))
    end = F.col("text") == ""
    found = spread.join(terms, "text").select("doc", "term", F.when(end, F.struct("id", "n")).alias("about"))
    # One shuffle by document serves both steps; a document is one row of the table.
    counted = found.repartition("doc").groupBy("doc", "term").agg(
        F.count(F.lit(1)).cast("int").alias("times"), F.first("about", ignorenulls=True).alias("about")
    )
    entry = F.when(F.col("about").isNull(), F.struct("term", "times"))
    bags = counted.groupBy("doc").agg(
        F.first("about", ignorenulls=True).alias("about"), F.sort_array(F.collect_list(entry)).alias("bag")
    )
    return stored(bags.select("about.id", "about.n", "bag"), "bags-of-words")


def _scores(bags: pa.Table, items: pa.Table, top: int) -> pa.Table:
    """The ``top`` classes of one part for each item; equal scores by smallest document."""
    bags = bags.take(pc.sort_indices(bags["first"]))  # null comes last
    flat = bags["bag"].combine_chunks()
    sizes = pc.list_value_length(flat).to_numpy()
    flat = flat.flatten()
    term, times = flat.field("term").to_numpy(), flat.field("times").to_numpy().astype(np.int64)
    m = np.repeat(bags["m"].to_numpy(), sizes)
    strength = 1_000_000_000 * times // (1000 * times + 12 * m)
    row = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.append(0, np.cumsum(sizes))

    best = [(np.zeros(0, np.int64),) * 3]
    for from_item in range(0, len(items), CHUNK // 4):
        some = items.slice(from_item, CHUNK // 4)
        wanted = some["weights"].combine_chunks()
        of_item = np.repeat(np.arange(len(some)), pc.list_value_length(wanted).to_numpy())
        wanted = wanted.flatten()
        terms, column = np.unique(wanted.field("term").to_numpy(), return_inverse=True)
        weights = np.zeros((len(terms), len(some)))
        weights[column, of_item] = wanted.field("weight").to_numpy()
        # Doubles hold whole numbers, and their sums, exactly up to 2^53.
        kind = np.float64 if weights.sum(axis=0).max(initial=0) * 1_000_000 < 2**53 else np.int64
        weights = weights.astype(kind)
        for at in range(0, len(sizes), CHUNK):
            part = slice(starts[at], starts[min(at + CHUNK, len(sizes))])
            place = np.minimum(np.searchsorted(terms, term[part]), len(terms) - 1)
            known = terms[place] == term[part]
            dense = np.zeros((min(CHUNK, len(sizes) - at), len(terms)), kind)
            dense[row[part][known] - at, place[known]] = strength[part][known]
            scores = dense @ weights
            least = np.partition(scores, -top, axis=0)[-top] if len(scores) > top else np.zeros(len(some))
            bag, item = np.nonzero((scores > 0) & (scores >= least))
            best.append((from_item + item, at + bag, scores[bag, item].astype(np.int64)))
    item, bag, score = map(np.concatenate, zip(*best))
    order = np.lexsort((bag, -score, item))
    item, bag, score = item[order], bag[order], score[order]
    kept = np.flatnonzero(np.arange(len(item)) - np.searchsorted(item, item) < top)
    item, bag = pa.array(item[kept]), pa.array(bag[kept])
    return pa.table(
        {"item": items["item"].take(item), "class": bags["class"].take(bag), "first": bags["first"].take(bag), "score": score[kept]}
    )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``top`` documents for each row of ``items``, by weighted shared words.

    Rare words weigh more, repeats in a document count ever less, and long
    documents count less, all in whole numbers: a word held by ``df`` of ``N``
    documents weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``; ``tf``
    occurrences in a document add ``w * (10^9 tf div (1000 tf + 12 m))`` for each
    occurrence in the item, where ``m`` is 75 plus 25 times the document's
    length over the mean length.  ``N`` and the mean leave out documents without words.

    Returns ``item_col``, ``rank`` (from 1), ``id_col`` and ``score``, for scores
    above 0; equal scores by ascending id, null last.  Null and empty texts have no
    words and neither find nor are found.  Repeated rows, of either table, are rows
    of their own.  Empty tables give an empty result.

    Documents are reduced to the words of the items.  Those with equal bags and equal
    ``m`` form a class, found by hash and checked by content, which is scored
    once.  Only the best classes are expanded, each to its ``top`` smallest ids.
    """
    spark = docs.sparkSession
    asked = items.select(F.monotonically_increasing_id().alias("item"), F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    asked = stored(asked.select("item", "item_id", words(F.col("text")).alias("words")), "ranked-items")
    terms = asked.select(F.explode("words").alias("text")).distinct().union(spark.range(1).select(F.lit("").alias("text")))
    terms = stored(terms.withColumn("term", F.monotonically_increasing_id()), "ranked-terms")
    bags = bags_of_words(docs, terms, id_col, text_col)

    n_docs, n_words, n_entries = bags.agg(F.count(F.lit(1)), F.sum("n"), F.sum(F.size("bag"))).first()
    df = bags.select(F.explode("bag.term").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    weights = (
        asked.select("item", F.explode("words").alias("text")).groupBy("item", "text").count()
        .join(terms, "text").join(df, "term")
        .groupBy("item").agg(F.collect_list(F.struct("term", (F.col("count") * weight).alias("weight"))).alias("weights"))
    )
    weights = stored(weights, "ranked-weights")

    m = F.expr(f"75 + 25 * {n_docs}L * n div {n_words or 1}L")
    members = bags.filter(F.size("bag") > 0).select("id", "bag", m.alias("m")).withColumn("hash", F.xxhash64("bag", "m"))
    classes = members.groupBy("hash", "m", "bag").agg(F.min("id").alias("first"))
    classes = stored(classes.withColumn("class", F.monotonically_increasing_id()), "bag-classes")

    parts = max(1, -(-(n_entries or 0) // PART_WORDS))
    part = F.pmod("hash", F.lit(parts)).alias("part")
    every_part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part")
    id_type = bags.schema["id"].dataType.simpleString()
    scored = (
        classes.select(part, "class", "first", "m", "bag").groupBy("part")
        .cogroup(weights.select("item", "weights", every_part).groupBy("part"))
        .applyInArrow(lambda b, i: _scores(b, i, top), f"item bigint, class bigint, first {id_type}, score bigint")
    )
    by_score = lambda id_: Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last(id_))
    best = scored.withColumn("place", F.row_number().over(by_score("first"))).filter(F.col("place") <= top)
    best = stored(best.select("item", "class", "score"), "best-classes")

    # Members of the best classes: found by hash, then by content.
    wanted = classes.join(best.select("class").distinct(), "class", "left_semi")
    found = members.join(wanted.select("class", "hash", "m", "bag"), ["hash", "m", "bag"]).select("class", "id")
    in_class = Window.partitionBy("class").orderBy(F.asc_nulls_last("id"))
    found = found.withColumn("place", F.row_number().over(in_class)).filter(F.col("place") <= top).drop("place")
    ranked = best.join(found, "class").withColumn("rank", F.row_number().over(by_score("id"))).filter(F.col("rank") <= top)
    return ranked.join(asked.select("item", "item_id"), "item").select(
        F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score"
    )
