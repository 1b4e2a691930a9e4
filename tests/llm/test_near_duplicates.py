"""SimHash groups, similar vectors and components against all-pairs versions."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from feedworks.llm.components import connected_components, stars
from feedworks.llm.simhash import near_fingerprints, simhash_groups
from feedworks.llm.vector_dedup import similar_vectors


def components_of(nodes, links):
    """Smallest reachable node of each, by repeated merging."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def fingerprint_of(text, n):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (7, 3), (3, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "node bigint, hub bigint")).collect())
    links.remove((200, 200))
    expect = components_of({x for link in links for x in link}, links)
    assert got == expect
    assert connected_components(spark.createDataFrame([], "node bigint, hub bigint")).isEmpty()


def test_stars_connect_the_same_nodes():
    draw = np.random.default_rng(1)
    left, right = draw.integers(0, 60, 50), draw.integers(0, 60, 50)
    node, hub = stars(left, right)
    root = components_of(set(left) | set(right), list(zip(left, right)))
    assert dict(zip(node, hub)) == {n: r for n, r in root.items() if n != r}


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_near_fingerprints_miss_no_link(spark, distance):
    draw = random.Random(distance)
    prints = {0, 2**64 - 1, 2**63, 1}
    for _ in range(150):
        x = draw.getrandbits(64)
        prints |= {x, x ^ (1 << draw.randrange(64)), x ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ 1}
    prints = sorted(x - 2**64 if x >= 2**63 else x for x in prints)
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= distance]
    found = near_fingerprints(spark.createDataFrame([(x,) for x in prints], "fingerprint bigint"), distance)
    got = [tuple(r) for r in found.collect()]
    assert components_of(prints, got) == components_of(prints, links)


def test_simhash_groups_of_odd_rows(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [draw.choice(words) for _ in range(400)]
    texts = [" ".join(base), " ".join(base).upper(), " ".join([*base[:-1], "other"]), None, "", " \t\n", "one two", "ÉTÉ é", "one  two"]
    texts += [" ".join(draw.choices(words, k=n)) for n in (1, 2, 3, 4, 50, 5000)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(2, texts[2], None, None), (None, "a b c d", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string, component_id string")
    got = simhash_groups(docs, shingle_words=3, distance=2).collect()
    prints = [(i, fingerprint_of(t, 3)) for i, t, *_ in rows]
    links = [(a, b) for (_, a), (_, b) in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 2]
    root = components_of({p for _, p in prints}, links)
    first = {}
    for i, p in prints:
        if i is not None:
            first[root[p]] = min(i, first.get(root[p], i))
    expect = [(i, p, first.get(root[p])) for i, p in prints]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((i, p % 2**64, c) for i, p, c in got), key=key) == sorted(expect, key=key)
    assert simhash_groups(docs.limit(0)).isEmpty()


def test_similar_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(5)
    points = draw.normal(size=(300, 8)).astype("f4")
    points[100:160] = points[0] + draw.normal(scale=0.12, size=(60, 8))
    points[200:230] = points[7]
    points[231] = 3 * points[7]
    rows = [(i, [float(x) for x in v], i % 2 if i < 150 else 0) for i, v in enumerate(points)]
    rows += [(300, None, 0), (301, [0.0] * 8, 0), (302, [float("nan")] * 8, 0), (303, [None] * 8, 0), (304, rows[7][1], None)]
    rows += [(305, [], 0), (306, [1.0, 2.0], 0), (307, [float("inf")] + [1.0] * 7, 0)]
    vectors = spark.createDataFrame(
        [(*r, "clash") for r in rows], "vec_id bigint, embedding array<float>, label int, node string"
    )
    unit = points.astype("f8") / np.linalg.norm(points.astype("f8"), axis=1)[:, None]
    near = unit @ unit.T >= 0.93
    links = [(a, b) for a, b in itertools.combinations(range(300), 2) if near[a, b] and rows[a][2] == rows[b][2]]
    root = components_of(range(308), links)
    count = {i: sum(i in pair for pair in links) for i in range(308)}
    for cell_rows in (20, 2048):  # many cells, and one
        got = similar_vectors(vectors, cell_rows=cell_rows).collect()
        assert sorted(map(tuple, got)) == [(i, count[i], root[i], root[i] == i) for i in range(308)]
    assert similar_vectors(vectors.limit(0)).isEmpty()
