"""Inner-product search against all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedworks.llm import product_search
from feedworks.llm.product_search import products_from, top_products


def brute_force(rows, top, asks):
    good = [(i, np.floor(np.array(v, float) * 1024).astype(object)) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for at, (i, q) in enumerate(good):
        if i is not None and asks(i):
            others = [(-int(q @ v), j is None, j) for k, (j, v) in enumerate(good) if k != at and len(v) == len(q)]
            out += [(i, rank, j, -score) for rank, (score, _, j) in enumerate(sorted(others)[:top], 1)]
    return out


@pytest.mark.parametrize("bucket_rows,first_look", [(16384, 4096), (37, 20)])
def test_same_as_all_products(spark, monkeypatch, bucket_rows, first_look):
    monkeypatch.setattr(product_search, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(product_search, "FIRST_LOOK", first_look)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 6))
    points = centres[draw.integers(0, 12, 400)] + draw.normal(size=(400, 6)) * 0.05
    points *= draw.choice([0.01, 1, 1, 30], 400)[:, None]  # lengths of several classes
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(i, points[10].tolist()) for i in range(400, 420)]  # ties
    rows += [(500, None), (510, []), (520, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (530, [float("nan")] * 6), (540, [float("inf")] * 6)]
    rows += [(550, [0.0] * 6), (560, [1.0, 2.0]), (570, [3.0, 4.0]), (None, points[10].tolist())]
    table = spark.createDataFrame([(i, v, 1.0, "x") for i, v in rows], "vec_id bigint, embedding array<double>, score double, query string")
    got = top_products(table.repartition(4), F.col("vec_id") % 10 == 0, top=5)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows, 5, lambda i: i % 10 == 0))


def test_few_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, -0.5]), (1, [0.5, -0.5])], "vec_id bigint, embedding array<float>")
    got = sorted(map(tuple, top_products(table, F.col("vec_id") == 0).collect()))
    assert got == [(0, 1, 1, 512 * 1024), (0, 2, 1, 512 * 1024)]
    assert top_products(table.filter("false"), F.col("vec_id") == 0).isEmpty()
    assert top_products(table, F.col("vec_id") == 7).isEmpty()


def test_pruning_drops_no_product():
    draw = np.random.default_rng(4)
    rows = draw.integers(-300, 300, (500, 4))
    rows = np.vstack([rows, rows * 3, rows[:50] * 40])
    queries = np.vstack([rows[:40], draw.integers(-5, 5, (20, 4)), np.zeros((1, 4), int)])
    products = queries @ rows.T
    for least in (np.sort(products)[:, -3], products.max(axis=1), products.min(axis=1), np.zeros(len(queries), int)):
        found = [(q, r, s) for some in products_from(rows, queries, least) for q, r, s in zip(*some)]
        assert sorted(found) == [(q, r, products[q, r]) for q, r in zip(*np.nonzero(products >= least[:, None]))]
