"""Exact top-k search by inner product, with vectors grouped by length."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.common import stored

BUCKET_ROWS = 16_384  # vectors, or queries, that one task holds at once
FIRST_LOOK = 4096  # longest vectors that give every query its first threshold
CLASSES = 8  # length classes for each doubling
BY_COORDINATE = 0.8  # local cosine threshold from which coordinates exclude more than they cost
FOCUS = 3  # coordinates looked at
CHUNK = 256  # queries multiplied at once


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _near_in_coordinates(unit: np.ndarray, query: np.ndarray, cosine: float) -> np.ndarray:
    """Rows of ``unit`` that can reach ``cosine`` with a unit ``query``, by its largest coordinates.

    A vector at an angle of at most ``acos(cosine)`` to the query differs from
    ``cosine * query`` in a coordinate by at most the rest of both lengths.
    """
    rows = None
    for at in np.argsort(-np.abs(query))[:FOCUS]:
        reach = np.sqrt(max(0.0, (1 - cosine**2) * (1 - query[at] ** 2))) + 1e-9
        low = cosine * query[at] - reach if query[at] > -cosine else -1.0
        high = cosine * query[at] + reach if query[at] < cosine else 1.0
        column = unit[:, at] if rows is None else unit[rows, at]
        near = np.flatnonzero((column >= low - 1e-9) & (column <= high + 1e-9))
        rows = near if rows is None else rows[near]
    return rows


def products_from(
    rows: np.ndarray, queries: np.ndarray, least: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All (query, row, product) with a product of at least ``least[query]``, exactly.

    ``rows`` is one bucket of integer vectors.  The threshold of a query over its
    length and that of the longest row is its local cosine threshold.  Above 1
    the bucket holds nothing; a high one prunes by coordinates, any other by the
    lengths of the rows.  What is left is multiplied.
    """
    lengths = np.sqrt(np.einsum("ij,ij->i", rows.astype(float), rows.astype(float)))
    order = np.argsort(-lengths, kind="stable")
    lengths, rows = lengths[order], rows[order]
    query_lengths = np.sqrt(np.einsum("ij,ij->i", queries.astype(float), queries.astype(float)))
    if lengths[0] * query_lengths.max(initial=0) < 2**53:  # doubles hold every sum exactly
        rows, queries = rows.astype(float), queries.astype(float)
    unit = rows / np.maximum(lengths, 1e-300)[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        local = np.where(least > 0, least / (query_lengths * lengths[0]), -1.0)
        shortest = np.where(least > 0, least / query_lengths, -1.0)

    by_coordinate = np.flatnonzero((local >= BY_COORDINATE) & (local <= 1 + 1e-9))
    for q in by_coordinate:
        near = _near_in_coordinates(unit, queries[q] / query_lengths[q], min(float(local[q]), 1.0))
        found = rows[near] @ queries[q]
        good = found >= least[q]
        yield np.full(int(good.sum()), q), order[near[good]], found[good].astype(np.int64)

    by_length = np.flatnonzero(local < BY_COORDINATE)
    by_length = by_length[np.argsort(shortest[by_length], kind="stable")]
    for start in range(0, len(by_length), CHUNK):
        some = by_length[start : start + CHUNK]
        long_enough = int(np.searchsorted(-lengths, -shortest[some[0]] * (1 - 1e-9), side="right"))
        found = queries[some] @ rows[:long_enough].T
        q, row = np.nonzero(found >= least[some][:, None])
        yield some[q], order[row], found[q, row].astype(np.int64)


def _best(queries: DataFrame, buckets: DataFrame, keys: Sequence[str], top: int) -> DataFrame:
    """The ``top`` rows of each bucket, named by ``keys``, for each query that visits it."""
    # Both sides may come from one table; new names tell their keys apart.
    visits = queries.select("query", "least", F.col("vector").alias("asked"), *[F.col(k).alias(f"to_{k}") for k in keys])
    id_type = buckets.schema["id"].dataType.simpleString()

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        at = [(np.zeros(0, np.int64),) * 3]
        if len(left) and len(right):
            least = right["least"].to_numpy()
            query_rows, rows = right["query"].to_numpy(), left["row"].to_numpy()
            for q, row, score in products_from(_matrix(left["vector"]), _matrix(right["asked"]), least):
                other = query_rows[q] != rows[row]
                at.append((q[other], row[other], score[other]))
        q, row, score = map(np.concatenate, zip(*at))
        ids = left["id"].take(pa.array(row))
        rank = np.empty(len(ids), np.int64)  # of the id; null comes last
        rank[pa.compute.sort_indices(ids).to_numpy()] = np.arange(len(ids))
        order = np.lexsort((rank, -score, q))
        q, row, score = q[order], row[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        kept = np.flatnonzero(place < top)
        return pa.table(
            {"query": right["query"].take(pa.array(q[kept])), "id": left["id"].take(pa.array(row[kept])), "score": score[kept]}
        )

    return (
        buckets.groupBy(*keys).cogroup(visits.groupBy(*[f"to_{k}" for k in keys]))
        .applyInArrow(search, f"query bigint, id {id_type}, score bigint")
    )


def top_products(
    vectors: DataFrame, is_query: Column, top: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each row that ``is_query``, the other rows with the highest inner products.

    Components ``x`` count as ``floor(scale * x)``, so scores are whole numbers;
    they must fit into 64 bits.  Returns ``query_id``, ``rank`` (from 1),
    ``id_col`` and ``score``: ``top`` rows per query, or all if there are fewer;
    equal scores by ascending id, null last.

    Vectors that are null or empty, or hold null or non-finite components, take no part;
    vectors of different lengths are not compared.  Of repeated rows each
    is a row of its own, as query and as result.  A table without queries gives an
    empty result.

    Vectors are put into buckets of similar length and bounded size.  The longest
    vectors give each query a first threshold, and with it the buckets it has to visit.
    """
    whole = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter(whole & (F.size("vector") > 0)).select(
        F.monotonically_increasing_id().alias("row"), "id", "asks", F.size("vector").alias("dims"),
        F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = stored(rows.withColumn("length", F.sqrt(square)), "product-vectors")

    queries = rows.filter("asks").select(F.col("row").alias("query"), F.col("id").alias("query_id"), "dims", "vector", "length")
    queries = stored(queries, "product-queries")
    blocks = F.greatest(F.ceil(F.lit(queries.count() / BUCKET_ROWS)), F.lit(1))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query"), blocks).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))).alias("block")

    longest = rows.orderBy(F.desc("length"), "row").limit(FIRST_LOOK).select("row", "id", "dims", "vector", every_block)
    first = _best(queries.withColumn("least", F.lit(-(2**63))), longest, ["dims", "block"], top)
    least = first.groupBy("query").agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("least"))
    least = least.filter(F.col("found") >= top).select("query", "least")
    queries = queries.join(least, "query", "left").fillna(-(2**63), ["least"])
    queries = stored(queries, "product-queries")

    # A class has a bounded range of lengths, so there are few; each has as many buckets as its size asks for.
    level = F.floor(F.log2(F.greatest("length", F.lit(1.0))) * CLASSES).cast("int").alias("level")
    rows = rows.select("row", "id", "dims", "vector", "length", level)
    classes = rows.groupBy("dims", "level").agg(
        F.max("length").alias("longest"), F.ceil(F.count(F.lit(1)) / BUCKET_ROWS).cast("int").alias("buckets")
    )
    reached = F.col("least") <= F.col("length") * F.col("longest") * (1 + 1e-9)
    visits = queries.join(classes, "dims").filter(reached).select(
        "query", "vector", "least", "dims", "level", "block", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket")
    )
    bucket = F.pmod(F.xxhash64("row"), F.col("buckets")).cast("int").alias("bucket")
    buckets = rows.join(classes.select("dims", "level", "buckets"), ["dims", "level"]).select(
        "row", "id", "dims", "vector", "level", bucket, every_block
    )
    found = _best(visits, buckets, ["dims", "level", "bucket", "block"], top)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    ranked = found.withColumn("rank", place).filter(F.col("rank") <= top)
    return ranked.join(queries.select("query", "query_id"), "query").select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )
