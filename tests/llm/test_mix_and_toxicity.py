"""Source targets and copies of a mix; toxicity on held-out documents."""

import os
import pickle
import random
import subprocess
import sys
import weakref
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedworks.llm import mixing, toxicity
from feedworks.llm.mixing import mix_sources, source_targets
from feedworks.llm.pieces import encoder
from feedworks.llm.token_counts import default_tokenizer
from feedworks.llm.toxicity import WORD, BlockMaxIndex, Vocabulary, held_out, toxicity_scores, train, weighted, words_of


def targets_of(sizes, weights, share, most):
    """Give every open source its part; close those above their cap and share again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, target, open_ = share * sum(sizes.values()), {}, set(order)
    while open_:
        left = total - sum(target.values())
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: most * sizes[s] for s in full}
        open_ -= full
    return target


@pytest.mark.parametrize("seed", range(3))
def test_targets_share_what_capped_sources_leave(spark, seed):
    draw = random.Random(seed)
    sizes = {s: draw.choice([0, 5, 50, 50, 3000]) for s in [None, "", "B", "a", "é", "\U0001f600", "￮", *map(str, range(9))]}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    got = {r.source: r.target for r in source_targets(rows, (3, 1, 2), 1.5, 2.0).collect()}
    assert got == pytest.approx(targets_of(sizes, (3, 1, 2), 1.5, 2.0))


def test_mix_meets_targets(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.choice([1, 3, 10, 40]), draw.choice(["hot", "hot", "a", "b", None]), 7) for i in range(3000)]
    rows += [(3000, None, "a", 7), (3001, "", "empty", 7), (None, "x y", None, 7), (5, rows[5][1], rows[5][2], 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, size int")
    got = mix_sources(docs).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    source = {r[0]: r[2] for r in rows}
    taken = {}
    for r in got:
        assert r.taken == r.copies * r.size and r.taken <= 2 * r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
    for r in got:
        assert abs(taken[source[r.doc_id]] - r.target) <= 40
    assert mix_sources(docs.limit(0)).isEmpty()


def test_equal_rows_are_drawn_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(mixing, "COPY_ROWS", 1000)
    rows = [(7, "w w w", "a")] * 4500 + [(None, "w", None)] * 1000 + [(i, "w w", "b") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    copies = mixing.numbered(docs).groupBy("doc_id", "source").agg(F.countDistinct("copy").alias("n"), F.max("copy").alias("last"))
    assert {(r.n, r["last"]) for r in copies.filter("source is null or source = 'a'").collect()} == {(4500, 4499), (1000, 999)}
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    for doc_id, size in ((7, 3), (None, 1)):
        own = [r for r in got if r.doc_id == doc_id and r.size == size]
        assert abs(sum(r.taken for r in own) - own[0].target) <= size
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))


def test_rounding_favours_no_document(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 4), "s" if i % 2 else "t") for i in range(40)], "doc_id int, text string, source string")
    runs = [{r.doc_id: (r.copies, r.target / r.source_size) for r in mix_sources(docs, seed=s).collect()} for s in range(30)]
    mean = {i: np.mean([r[i][0] for r in runs]) for i in range(40)}
    assert all(abs(mean[i] - runs[0][i][1]) < 0.4 for i in mean)
    assert abs(np.mean([mean[i] - runs[0][i][1] for i in mean])) < 0.05


def test_nearest_examples_are_exact():
    draw = np.random.default_rng(3)
    idf = {f"term{chr(97 + i)}": (i, 2.0 + i / 9) for i in range(1, 9)}
    texts = [" ".join(draw.choice([*idf, "other", "more"], size=n)) for n in draw.integers(1, 30, 700)]
    vectors = np.zeros((len(texts), 9), np.float32)
    for row, text in zip(vectors, texts):
        at, weight = weighted(text, idf)
        row[at] = weight
    index = BlockMaxIndex.build(idf, vectors, draw.integers(0, 2, len(texts)).astype(float))
    for text in [*texts[:50], None, "", "other"]:
        at, weight = weighted(text, idf)
        _, cosines = index.nearest(at, weight, 15)
        assert cosines == pytest.approx(np.sort(weight @ index.lists[at])[::-1][:15])


def test_words_are_runs_of_letters():
    draw = random.Random(5)
    texts = ["".join(draw.choices("aZé_1²-' \n\x85\xa0İ漢字ǅ\x1f", k=40)) for _ in range(300)] + ["plain Text, 2 words_x", "", None]
    assert all(words_of(text) == WORD.findall((text or "").lower()) for text in texts)


def test_common_words_are_looked_up_once(monkeypatch):
    looked_up, hashes_of = [], toxicity.hashes_of
    monkeypatch.setattr(toxicity, "REMEMBERED", 50)
    monkeypatch.setattr(toxicity, "hashes_of", lambda terms: hashes_of([looked_up.append(t) or t for t in terms]))
    vocabulary = Vocabulary.of({"day": (1, 2.0), "fine": (2, 3.0)})
    looked_up.clear()
    for i in range(20):
        vocabulary.learn(["fine", "day", *(f"w{i}x{j}" for j in range(20))])
    assert looked_up.count("fine") == looked_up.count("day") == 1
    assert len(vocabulary.known) <= 50


def test_vectors_of_many_texts_are_those_of_each():
    draw = random.Random(2)
    terms = {f"term{c}": (i, 1.0 + i) for i, c in enumerate("abcdef", 1)} | {"terma*": (7, 0.5), "termb*": (8, 4.0)}
    texts = [" ".join(draw.choices([*terms, "terms", "other", "a", "É"], k=draw.randrange(12))) for _ in range(50)] + [None, "", "1 2", "other"]
    for text, (at, weight) in zip(texts, Vocabulary.of(terms).vectors(texts), strict=True):
        counts = dict.fromkeys([0], 0.0)
        for word in WORD.findall((text or "").lower()):
            for term in (word, word[:5] + "*")[: 1 + (len(word) >= 5)]:
                counts[terms.get(term, (0,))[0]] = counts.get(terms.get(term, (0,))[0], 0) + 1
        weights = {0: 1.0, **dict(terms.values())}
        expect = {i: weights[i] * n**0.5 for i, n in counts.items()}
        length = sum(w * w for w in expect.values()) ** 0.5 or 1.0
        assert dict(zip(at.tolist(), weight)) == pytest.approx({i: w / length for i, w in expect.items()})


def test_an_index_travels_without_its_matrix():
    size = 3000
    vectors = np.eye(size, 40, dtype=np.float32) + np.float32(0.1) * (np.arange(size)[:, None] % 40 == np.arange(40))
    index = BlockMaxIndex.build({f"t{i}": (i, 1.0) for i in range(1, 40)}, vectors + np.arange(size)[:, None] * vectors, np.zeros(size))
    assert len(pickle.dumps(index)) < 40 * size * 4 / 2


def test_scoring_starts_without_the_tokenizer_of_earlier_jobs():
    path = default_tokenizer("word_bpe_49k.json")
    tokenizer = weakref.ref(encoder(path))
    assert encoder(path) is tokenizer()
    assert toxicity.received(SimpleNamespace(value="index")) == "index"
    assert tokenizer() is None


def test_a_tokenizer_starts_no_threads():
    program = """if True:
        import os, sys
        from feedworks.llm.pieces import encoder
        threads = lambda: len(os.listdir("/proc/self/task"))
        before = threads()
        encoder(sys.argv[1]).encode([f"text number {i}" for i in range(5000)])
        print(threads() - before)
    """
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    run = subprocess.run([sys.executable, "-c", program, default_tokenizer("word_bpe_49k.json")], env=env, capture_output=True, text=True, check=True)
    assert run.stdout == "0\n"


def test_toxicity_of_held_out_documents(spark, sf_dir):
    folder = sf_dir.replace("sf0.01", "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scored = toxicity_scores(docs, docs, labels).join(labels, "doc_id").filter(held_out("doc_id")).select("predicted", "toxic").collect()
    caught = [r.predicted for r in scored if r.toxic == 1]
    blamed = [r.predicted for r in scored if r.toxic == 0]
    assert np.mean(caught) > 0.85 and np.mean(blamed) < 0.01


def test_toxicity_of_odd_rows(spark):
    rows = [(i, f"you idiot number {i}" if i % 3 == 0 else f"a fine day number {i}", "x") for i in range(120)]
    docs = spark.createDataFrame(rows + [(200, None, None), (201, "", None), (0, rows[0][1], None), (None, "idiot", None)], "doc_id int, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)] + [(0, 1), (1, None), (None, 1)], "doc_id int, toxic int")
    got = toxicity_scores(docs, docs, labels).collect()
    assert len(got) == 124 and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == int("idiot" in (r.text or "")) for r in got)
    assert not any(r.predicted for r in toxicity_scores(docs, docs, labels.limit(0)).collect())
    assert toxicity_scores(docs.limit(0), docs, labels).isEmpty()


def test_scores_come_from_the_cosines_of_all_terms(spark):
    # Made up for the test: each insult occurs in one example only.
    rows = [(i, f"common words here and word{chr(97 + i % 26)}{chr(97 + i // 26)}", int(i % 10 == 0)) for i in range(300)]
    examples = spark.createDataFrame(rows, "id int, text string, toxic int")
    index = train(examples)
    assert len(index.labels) == 300
    for i in (0, 7, 130):
        at, weight = weighted(rows[i][1] + " unheard", index.terms)
        share, cosines, ids = next(index.votes([rows[i][1] + " unheard"]))
        assert ids[0] == i and cosines[0] > cosines[1]
        assert cosines == pytest.approx(np.sort(weight @ index.lists[at])[::-1][:15], abs=1e-6)
        assert share == pytest.approx(cosines @ [rows[j][2] for j in ids] / cosines.sum())


def test_nearest_examples_are_returned(spark):
    docs = spark.createDataFrame([(f"d{i}", f"text number {chr(97 + i % 26) * 3}") for i in range(60)], "doc_id string, text string")
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    got = toxicity_scores(docs, docs, labels).collect()
    texts = {r.doc_id: r.text for r in got}
    assert all(r.nearest[0].cosine >= r.nearest[-1].cosine > 0 for r in got)
    assert any(texts[r.nearest[0].id] == r.text and r.nearest[0].cosine == pytest.approx(1) for r in got)
