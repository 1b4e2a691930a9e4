"""Ranked documents against a version that scores every document for every item."""

import math
import random
import re
import string
from collections import Counter

import pytest

from feedworks.llm import lexical_search
from feedworks.llm.lexical_search import rank_documents

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force(docs, items, top):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    lengths = [sum(b.values()) for _, b in bags]
    n_docs, n_words = sum(n > 0 for n in lengths), sum(lengths)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for (doc, bag), n in zip(bags, lengths):
            if n:
                m = 75 + 25 * n * n_docs // n_words
                w = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score = sum(w(t) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text) if t in bag)
                if score > 0:
                    scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.mark.parametrize("part_words", [1 << 20, 300])
def test_same_as_scoring_every_document(spark, monkeypatch, part_words):
    monkeypatch.setattr(lexical_search, "PART_WORDS", part_words)
    draw = random.Random(part_words)
    vocabulary = [f"word{i}" for i in range(60)] + ["Ünder", "İx", "9", "the", "The"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda n: draw.choice([" ", "-", "\n"]).join(draw.choices(vocabulary, weights, k=n))
    docs = [(i, text(draw.randint(1, 60))) for i in range(250)]
    docs += [(i, docs[7][1]) for i in range(300, 340)]  # copies: one class
    docs += [(400, None), (401, ""), (402, " .,"), (None, docs[7][1]), (7, docs[7][1]), (500, "word3 " * 30000)]
    items = [(i, text(draw.randint(1, 12))) for i in range(30)]
    items += [(40, docs[7][1]), (41, None), (42, ""), (43, "unheard"), (44, "word3 word3 unheard"), (None, "word5"), (3, "word6")]
    doc_table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id bigint, text string, term int, item_id int")
    item_table = spark.createDataFrame([(i, t, 1, 2) for i, t in items], "item_id bigint, text string, doc_id int, score int")
    got = rank_documents(doc_table.repartition(5), item_table, top=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(brute_force(docs, items, 5), key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id bigint, text string")
    assert rank_documents(docs.filter("false"), items).isEmpty()
    assert rank_documents(docs, items.filter("false")).isEmpty()
    assert [tuple(r)[:3] for r in rank_documents(docs, items).collect()] == [(1, 1, 1)]
