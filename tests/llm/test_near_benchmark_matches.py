"""Near matches of benchmark items on random texts, between a narrow and a wide plain search."""

import random

from feedworks.llm.decontaminate import SHIFT, benchmark_matches

WINDOW, NEAR = 10, 8


def plain_search(doc, item, shifts):
    """Whether some window of ``item`` has NEAR words at most ``shifts`` away from their places in ``doc``."""
    length = min(WINDOW, len(item))
    for offset in range(-len(item), len(doc) + len(item)):
        found = [
            {offset + at + s for s in shifts if 0 <= offset + at + s < len(doc) and doc[offset + at + s] == word}
            for at, word in enumerate(item)
        ]
        for start in range(max(len(item) - WINDOW, 0) + 1):
            some = found[start : start + length]
            if min(sum(map(bool, some)), len(set().union(*some))) >= min(NEAR, length):
                return True
    return False


def test_near_matches_of_random_texts(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 3) for i in range(400)]
    items = {i: draw.choices(words, weights, k=draw.choice([3, 9, 10, 14, 30])) for i in range(12)}
    items[12] = ["w1"] * 12
    docs = {}
    for i in range(120):
        item = items[i % 13]
        start = draw.randint(0, max(len(item) - 10, 0))
        part = item[start : start + draw.choice([8, 10, 12])]
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(part))
            part = draw.choice([part[:at] + ["new"] + part[at:], part[:at] + ["other"] + part[at + 1 :], part[:at] + part[at + 1 :] or ["x"]])
        docs[i] = draw.choices(words, weights, k=draw.randint(0, 30)) + part + draw.choices(words, weights, k=draw.randint(0, 30))
    rows = [(i, " ".join(d)) for i, d in docs.items()]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id bigint, text string")
    got = {r.doc_id: set(map(int, r.near_items)) for r in benchmark_matches(spark.createDataFrame(rows, "doc_id bigint, text string"), bench).collect()}
    for i, doc in docs.items():
        for j, item in items.items():
            if plain_search(doc, item, range(SHIFT // 2 + 1)):  # found from whichever word the search starts
                assert j in got[i], (doc, item)
            elif j in got[i]:
                assert plain_search(doc, item, range(-SHIFT, SHIFT + 1)), (doc, item)
    assert sum(map(len, got.values())) > 60
