"""Near-duplicate vectors by an exact range join over pivot cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.common import stored, tiled
from feedworks.llm.components import connected_components, stars

TILE_ROWS = 1024


def _unit_rows(vectors: pa.ListArray) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of very small values
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _into_cells(radius: float):
    """Give each vector its nearest pivot's cell, and copies to later cells that can hold a neighbour.

    A neighbour ``y`` of ``x`` in the cell of ``q`` is no farther from ``q``
    than from the pivot ``p`` of ``x``, so by the triangle inequality
    ``d(x, q) <= d(x, p) + 2 * radius``.
    """

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                label, dims, node, copies, vectors, pivots = (c[i] for c in batch.columns)
                rows = _unit_rows(vectors.values)
                at, home = np.arange(len(rows)), np.ones(len(rows), bool)
                cell = np.zeros(len(rows), np.int64)
                if pivots.is_valid:
                    away = np.sqrt(np.maximum(2 - 2 * rows @ _unit_rows(pivots.values).T, 0))
                    nearest = away.argmin(axis=1)
                    reach = away[at, nearest] + 2 * radius + 1e-9
                    later = np.arange(away.shape[1])[None, :] > nearest[:, None]
                    extra, other = np.nonzero(later & (away <= reach[:, None]))
                    at = np.concatenate([at, extra])
                    cell = np.concatenate([nearest, other])
                    home = np.concatenate([home, np.zeros(len(extra), bool)])
                take = pa.array(at)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(label, len(at)), pa.repeat(dims, len(at)), pa.array(cell, pa.int32()), pa.array(home),
                        node.values.take(take), copies.values.take(take), vectors.values.take(take),
                    ],
                    ["label", "dims", "cell", "home", "node", "copies", "vector"],
                )

    return assign


def _compare(cosine: float):
    """Link counts per vector and star edges of each pair of tiles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                same, a_node, a_copies, a_rows, b_node, b_copies, b_rows = (c[i] for c in batch.columns)
                a, b = a_node.values.to_numpy(), b_node.values.to_numpy()
                near = _unit_rows(a_rows.values) @ _unit_rows(b_rows.values).T >= cosine
                near &= a[:, None] != b[None, :]
                if not near.any():
                    continue
                row, col = np.nonzero(near)
                node, hub = stars(a[row], b[col])
                linked = [(a, near @ b_copies.values.to_numpy())]
                if not same.as_py():
                    linked.append((b, a_copies.values.to_numpy() @ near))
                nodes, links = map(np.concatenate, zip(*linked))
                some = links > 0
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([node, nodes[some]])),
                        pa.array(np.concatenate([hub, nodes[some]])),
                        pa.array(np.concatenate([np.zeros(len(node), np.int64), links[some]])),
                    ],
                    ["node", "hub", "links"],
                )

    return compare


def similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.93,
    cell_rows: int = 2048,
) -> DataFrame:
    """Link vectors of one label with a cosine of at least ``cosine``, exactly.

    Returns one row per row of ``vectors``: ``id_col``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable, its own included)
    and ``kept`` (the row is its component's smallest).  A null label, and a
    vector that is null, empty, all zero or holds null or non-finite components,
    link with nothing; nor do vectors of different lengths.  Equal vectors are
    compared once and counted as often as they occur; an empty table gives an
    empty result.

    About one vector in ``cell_rows`` is a pivot.  Every vector belongs to the
    cell of its label's nearest pivot and is copied to the cells whose border is
    in reach; cells are joined independently, cut into tiles of bounded size.
    """
    good = (
        F.col("label").isNotNull()
        & (F.size("vector") > 0)
        & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    )
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    ).withColumn("node", F.when(good, F.xxhash64("label", "vector")))
    distinct = (
        rows.filter("node is not null")
        .groupBy("node")
        .agg(
            F.first("label").alias("label"), F.first("vector").alias("vector"),
            F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"),
        )
        .withColumn("dims", F.size("vector"))
    )
    distinct = stored(distinct, "vectors")
    group = ["label", "dims"]
    pivots = distinct.filter(F.pmod("node", F.lit(cell_rows)) == 0).groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct("node", "vector"))).alias("p")
    ).select(*group, F.col("p.vector").alias("pivots"))
    packs = tiled(distinct, group, ["node", "copies", "vector"], TILE_ROWS).join(pivots, group, "left")

    label_type = distinct.schema["label"].dataType.simpleString()
    vector_type = distinct.schema["vector"].dataType.simpleString()
    cells = packs.select(*group, "node", "copies", "vector", "pivots").mapInArrow(
        _into_cells(float(np.sqrt(max(0.0, 2 - 2 * cosine)))),
        f"label {label_type}, dims int, cell int, home boolean, node bigint, copies bigint, vector {vector_type}",
    )
    place = ["label", "dims", "cell"]
    tiles = stored(
        tiled(stored(cells, "vector-cells"), [*place, "home"], ["node", "copies", "vector"], TILE_ROWS), "vector-tiles"
    )
    members = ["node", "copies", "vector"]
    owners = tiles.filter("home").select(
        *place, F.col("tile").alias("own_tile"), *[F.col(c).alias(f"own_{c}") for c in members]
    )
    pairs = owners.join(tiles, place).filter("not home or own_tile <= tile")
    found = pairs.select(
        F.expr("home and own_tile = tile").alias("same"), *[f"own_{c}" for c in members], *members
    ).mapInArrow(_compare(cosine), "node bigint, hub bigint, links bigint")
    found = stored(found, "vector-links")

    roots = connected_components(found.select("node", "hub"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        distinct.select("node", "first", "copies")
        .join(links, "node", "left")
        .join(roots, "node", "left")
        .select(
            "node", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(smallest, "component").select("node", "n_links", "component_id")
    return (
        rows.select("id", "node")
        .join(classes, "node", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col("component_id") == F.col(id_col))
    )
