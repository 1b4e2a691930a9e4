"""Aligned tokens against a plain version that walks over every text."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedworks.llm.token_alignment import align_tokens, common_ends


def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1000])
def test_common_ends_do_not_depend_on_pieces(piece):
    draw = np.random.default_rng(piece)
    for n, m in [(0, 5), (1, 1), (40, 3), (60, 60), (200, 90)]:
        a = np.sort(draw.choice(250, n, replace=False))
        b = np.sort(draw.choice(250, m, replace=False))
        i, j = common_ends(a, b, piece)
        both, want_i, want_j = np.intersect1d(a, b, return_indices=True)
        assert i.tolist() == want_i.tolist() and j.tolist() == want_j.tolist()


class Plain:
    """Tokens with their bytes, text by text."""

    def __init__(self):
        a, b = paths()
        self.a, self.b = Tokenizer.from_file(a), sentencepiece.SentencePieceProcessor(model_file=b)
        self.a.encode_special_tokens = True

    def tokens(self, text):
        spaced = " " + text
        found = self.a.encode(spaced, add_special_tokens=False)
        # A character of several tokens is given to each of them, so bytes come from the vocabulary.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        names = {chr(c): c for c in shown} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in shown)}
        a = [(i, bytes(names[c] for c in self.a.id_to_token(i))) for i in found.ids]
        b = []
        for i in self.b.encode(text):
            name = self.b.id_to_piece(i)
            b.append((i, bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()))
        want = spaced.encode()
        return (a, b) if b"".join(t for _, t in a) == want == b"".join(t for _, t in b) else ([], [])

    def groups(self, text):
        a, b = self.tokens(text) if text else ([], [])
        ends = lambda tokens: np.cumsum([len(t) for _, t in tokens]).tolist()
        ends_a, ends_b = ends(a), ends(b)
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            i1, j1 = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(([t for t, _ in a[i:i1]], [t for t, _ in b[j:j1]]))
            i, j = i1, j1
        return len(a), len(b), groups


def expected(texts):
    plain = Plain()
    found = [plain.groups(t) for t in texts]
    counts = Counter((a[-1], b[-1]) for _, _, groups in found for a, b in groups)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = []
    for n_a, n_b, groups in found:
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        rows.append((n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest, text))
    return rows


def test_alignment_of_odd_texts(spark):
    draw = random.Random(5)
    parts = list("ab cé  \n\t'sdx1 9.,<|ÀİΣ漢字🙂　  \r\x00\x01\x1f\x85") + ["<|endoftext|>", "<s>", "<0x41>", "  ", "'s", " the", " and", "hello"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(400)]
    texts += [None, "", " ", "  ", "a", " a", "a ", "with ▁ mark", "the same text", "the same text", "漢字" * 3000, "word " * 20000]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, row int, pair string")
    got = align_tokens(docs.repartition(5), *paths(), with_groups=True)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups"]
    got = [tuple(r)[1:] for r in sorted(got.collect())]
    for text, row, want in zip(texts, got, expected(texts), strict=True):
        assert row == want, text


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one two")], "doc_id bigint, text string")
    rows = align_tokens(docs, *paths()).collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 1, 1]
    assert {(r.n_links, r.n_best, r.count_sum) for r in rows} == {(2, 2, 6)}
    assert align_tokens(docs.filter("false"), *paths()).isEmpty()
