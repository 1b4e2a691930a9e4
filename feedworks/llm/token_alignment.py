"""Align the tokens of two tokenizers over the same texts, and count which ids go together."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedworks.llm.common import kept, stored
from feedworks.llm.pieces import runs

# Sentencepiece writes spaces as this mark.  Texts that hold it can't be restored
# from their pieces, so it is free to part texts here.
MARK = "▁"
# No token of either kind reaches across a single space before a letter, digit or mark.
WORD_START = r"([^ \x{2581}]) ([\pL\pN!-/:-@\[-`{-~])"
REGULAR = r"(?s)\A [\pL\pN!-/:-@\[-`{-~](.*[^ ])?\z"
JOINED = 1000  # words encoded as one text
ENCODED = 16  # such texts handed to a tokenizer at once
SLICE_BYTES = 6 << 20  # of texts handled at once
PIECE_ENDS = 1 << 16  # token ends in one piece of a merge
ID_BITS = 20
COMMON_SHARE = 1 << 16  # a pair with this share of all links, or more, counts as common


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) with ``a[i] == b[j]`` in two strictly ascending arrays.

    The path on which the arrays merge is cut where it crosses every
    ``piece``-th diagonal, found by binary search, so all pieces have equal work
    and none depends on another.  Equal values on both sides of a cut are
    stitched afterwards: the one of ``a`` always comes first.
    """
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, piece), total)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)]
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    i, j = low, diagonal - low

    found_a, found_b = [], []
    for i0, i1, j0, j1 in zip(i, i[1:], j, j[1:]):
        if i0 < i1 and j0 < j1:
            at = np.minimum(np.searchsorted(b[j0:j1], a[i0:i1]), j1 - j0 - 1)
            same = np.flatnonzero(b[j0:j1][at] == a[i0:i1])
            found_a.append(i0 + same)
            found_b.append(j0 + at[same])
    inner = np.flatnonzero((i > 0) & (j < len(b)))
    cut = inner[a[i[inner] - 1] == b[j[inner]]]
    found_a, found_b = np.concatenate([*found_a, i[cut] - 1]), np.concatenate([*found_b, j[cut]])
    order = np.argsort(found_a)
    return found_a[order], found_b[order]


class _Side:
    """One tokenizer: ids of words, and the bytes that each id stands for."""

    def __init__(self, names: list[bytes]) -> None:
        self.sizes = np.fromiter(map(len, names), np.int64, len(names))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(names), np.uint8)
        # "7,", "7|" and "7;": how an id is written inside, at the end of the first and of the second list
        self.written = pa.array([f"{i}{end}" for end in ",|;" for i in range(len(names))])

    def encode(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in one array, how many each has, and whether they spell it."""
        regular = pc.match_substring_regex(words, REGULAR).to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(regular), np.flatnonzero(~regular)])
        names = words.take(pa.array(order)).to_pylist()
        n = int(regular.sum())
        texts = ["".join(names[at : min(at + JOINED, n)]) for at in range(0, n, JOINED)] + names[n:]
        # Tokenizers return far more than ids; only a few texts' worth is held at a time.
        parts = (self.encode(texts[at : at + ENCODED]) for at in range(0, len(texts), ENCODED))
        ids = np.concatenate([np.zeros(0, np.int64), *(np.fromiter(chain.from_iterable(p), np.int64) for p in parts)])

        want = words.take(pa.array(order))
        want = np.frombuffer(want.buffers()[2], np.uint8)[: pc.sum(pc.binary_length(want)).as_py() or 0]
        word_ends = np.cumsum(pc.binary_length(words).to_numpy()[order])
        ends = np.cumsum(self.sizes[ids])
        if len(want) == (ends[-1] if len(ends) else 0):
            spelled = runs(self.bytes, self.starts[ids], self.sizes[ids]) == want
            wrong = np.searchsorted(word_ends, np.flatnonzero(~spelled), side="right")
        else:  # some id stands for other bytes: look at each word on its own
            found = self.encode(names)
            ids = np.fromiter(chain.from_iterable(found), np.int64)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            spell = lambda word: b"".join(self.bytes[self.starts[i] : self.starts[i] + self.sizes[i]].tobytes() for i in word)
            wrong = np.array([k for k, word in enumerate(found) if spell(word) != names[k].encode()], np.int64)
            ends = None
        if ends is not None:
            upto = np.searchsorted(ends, word_ends, side="right")
            lengths = np.diff(upto, prepend=0)
        right = np.ones(len(names), bool)
        right[wrong] = False
        back = np.argsort(order)
        starts = np.cumsum(lengths) - lengths
        return runs(ids, starts[back], lengths[back]), lengths[back], right[back]


class _ByteLevel(_Side):
    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        # Byte-level vocabularies write printable bytes as themselves, the others as the characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocabulary = self.tokenizer.get_vocab()
        names = [b""] * (max(vocabulary.values()) + 1)
        for name, i in vocabulary.items():
            names[i] = bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode()
        super().__init__(names)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class _Sentencepiece(_Side):
    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [
            bytes([int(self.model.id_to_piece(i)[3:5], 16)])
            if self.model.is_byte(i)
            else self.model.id_to_piece(i).replace(MARK, " ").encode()
            for i in range(self.model.get_piece_size())
        ]
        self.space = [self.model.piece_to_id(MARK)]
        super().__init__(names)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that all begin with a space, which the model adds itself."""
        found = self.model.encode([t[1:] for t in texts], num_threads=1)
        return [ids if len(t) > 1 else self.space for t, ids in zip(texts, found)]


def _sides(byte_level_path: str, sentencepiece_path: str) -> tuple[_Side, _Side]:
    return _ByteLevel(byte_level_path), _Sentencepiece(sentencepiece_path)


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, kind))


def _align(texts: pa.Array, a: _Side, b: _Side, with_groups: bool) -> list[pa.Array]:
    """The aligned columns of a slice of texts."""
    n = len(texts)
    texts = pc.fill_null(texts, "")
    usable = pc.and_(pc.greater(pc.binary_length(texts), 0), pc.invert(pc.match_substring(texts, MARK)))
    usable = np.flatnonzero(usable.to_numpy(zero_copy_only=False))
    marked = pc.binary_join_element_wise("", texts.take(pa.array(usable)), " ")
    for _ in range(2):  # a word of one letter is both the end and the start of a match
        marked = pc.replace_substring_regex(marked, WORD_START, rf"\1{MARK} \2")
    cut = pc.split_pattern(marked, MARK)
    n_words = np.diff(cut.offsets.to_numpy())
    coded = cut.flatten().dictionary_encode()
    which, words = coded.indices.to_numpy(), coded.dictionary

    ids_a, len_a, right_a = a.words(words)
    ids_b, len_b, right_b = b.words(words)
    wrong = ~(right_a & right_b)
    # A text with a word that its tokens don't spell has no tokens.
    doc = np.repeat(np.arange(len(usable)), n_words)
    spelled = np.ones(len(usable), bool)
    spelled[doc[wrong[which]]] = False
    which, doc = which[spelled[doc]], doc[spelled[doc]]
    # Leave out such words, so that both sides have the same bytes in all.
    ids_a, ids_b = ids_a[np.repeat(~wrong, len_a)], ids_b[np.repeat(~wrong, len_b)]
    len_a, len_b = np.where(wrong, 0, len_a), np.where(wrong, 0, len_b)

    # Both sides end together at the end of every word, so words are aligned once each.
    end_a, end_b = common_ends(np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b]))
    pairs = ids_a[end_a] << ID_BITS | ids_b[end_b]
    groups = np.diff(np.searchsorted(end_a, np.cumsum(len_a)), prepend=0)

    # Each group is written as its ids of the first side, then those of the second.
    written_a = np.where(np.isin(np.arange(len(ids_a)), end_a), ids_a + len(a.sizes), ids_a)
    written_b = np.where(np.isin(np.arange(len(ids_b)), end_b), ids_b + 2 * len(b.sizes), ids_b)
    group_a, group_b = np.searchsorted(end_a, np.arange(len(ids_a))), np.searchsorted(end_b, np.arange(len(ids_b)))
    place = np.empty(len(ids_a) + len(ids_b), np.int64)
    place[np.arange(len(ids_a)) + np.append(0, end_b + 1)[group_a]] = np.arange(len(ids_a))
    place[np.arange(len(ids_b)) + (end_a + 1)[group_b]] = len(ids_a) + np.arange(len(ids_b))
    tokens = pa.concat_arrays([a.written.take(pa.array(written_a)), b.written.take(pa.array(written_b))]).take(pa.array(place))
    token_ends = np.frombuffer(tokens.buffers()[1], np.int32)[: len(tokens) + 1]
    word_ends = token_ends[np.append(0, np.cumsum(len_a + len_b))]
    text_of_words = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(word_ends), tokens.buffers()[2]])
    taken = text_of_words.take(pa.array(which))
    text, ends = memoryview(taken.buffers()[2] or b""), np.frombuffer(taken.buffers()[1], np.int32)[: len(which) + 1]

    per_doc = np.bincount(doc, minlength=len(usable))
    doc_ends = ends[np.append(0, np.cumsum(per_doc))]
    written = [bytes(text[s : e - 1]) for s, e in zip(doc_ends[:-1], doc_ends[1:])]  # without the last ";"

    links, times = np.unique(
        np.repeat(doc, groups[which]) << 2 * ID_BITS | runs(pairs, (np.cumsum(groups) - groups)[which], groups[which]),
        return_counts=True,
    )

    def full(values: np.ndarray) -> np.ndarray:
        out = np.zeros(n, np.int64)
        out[usable] = values
        return out

    total = lambda sizes: full(np.bincount(doc, sizes[which], len(usable)))
    n_links = full(np.bincount(links >> 2 * ID_BITS, minlength=len(usable)))
    digests, texts_out = [""] * n, [""] * n
    for at, value in zip(usable.tolist(), written):
        if value:
            digests[at] = hashlib.sha256(value).hexdigest()
            if with_groups:
                texts_out[at] = value.decode()
    n_groups = total(groups)
    out = [
        pa.array(total(len_a)), pa.array(total(len_b)), pa.array(n_groups), pa.array(digests),
        _lists(links & (1 << 2 * ID_BITS) - 1, n_links, pa.int64()), _lists(times, n_links, pa.int32()),
    ]
    return [*out, pa.array(texts_out)] if with_groups else out


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Parts of a batch with a bounded number of bytes, one text at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, done + SLICE_BYTES, side="right")), start + 1)
        yield start, stop - start
        start = stop


def align_tokens(
    docs: DataFrame,
    byte_level_path: str,
    sentencepiece_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_groups: bool = False,
) -> DataFrame:
    """Align the tokens of a byte-level and a sentencepiece tokenizer on every text.

    Both read the text after one space, without special tokens; the strings of
    special tokens inside texts are ordinary text.  Where tokens of both sides end
    at the same byte, a group ends, and those two tokens are linked.  A pair of
    ids counts as often as it is linked in all ``docs``.

    Returns one row per row of ``docs``: ``id_col``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair has the highest count
    of its second id, ties included), ``count_sum`` (over all links) and
    ``groups_sha256``, the digest of the groups written as ``a1,a2|b1;a3|b2,b3``;
    ``with_groups`` adds that text as ``groups``.

    Null and empty texts, and texts that the tokens of a side don't spell exactly,
    have no tokens: zeros and empty texts.  Repeated rows are aligned and counted
    each; an empty table gives an empty result.

    Words are aligned once per slice of texts.  The counts of common pairs are
    broadcast: at most :data:`COMMON_SHARE` pairs can be that common.  The others
    have no frequent key, and are joined by shuffle.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = kept(_sides, byte_level_path, sentencepiece_path)
        for batch in batches:
            for start, length in _slices(batch.column("text")):
                part = batch.slice(start, length)
                columns = _align(part.column("text"), a, b, with_groups)
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("id"), *columns], names)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = {"row": "bigint", "id": rows.schema["id"].dataType.simpleString(), "n_a": "bigint", "n_b": "bigint",
             "n_groups": "bigint", "groups_sha256": "string", "pairs": "array<bigint>", "times": "array<int>"}
    kinds |= {"groups": "string"} if with_groups else {}
    names = list(kinds)
    aligned = stored(rows.mapInArrow(align, ", ".join(f"{k} {v}" for k, v in kinds.items())), "token-alignment")

    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    counts = stored(links.groupBy("pair").agg(F.sum("times").alias("count")), "token-pairs")
    second = F.col("pair").bitwiseAND((1 << ID_BITS) - 1)
    highest = counts.groupBy(second.alias("second")).agg(F.max("count").alias("highest"))
    counts = counts.join(highest, second == F.col("second")).select(
        F.col("pair").alias("id_pair"), "count", (F.col("count") == F.col("highest")).alias("best")
    )
    counts = stored(counts, "token-pairs")
    everything = counts.agg(F.sum("count")).first()[0] or 0
    is_common = F.col("count") * COMMON_SHARE >= everything
    same = F.col("pair") == F.col("id_pair")
    known = links.join(F.broadcast(counts.filter(is_common)), same, "left")
    others = known.filter("id_pair is null").select("row", "pair", "times").join(counts.filter(~is_common), same)
    sums = (
        known.filter("id_pair is not null").unionByName(others)
        .groupBy("row")
        .agg(
            F.sum("times").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("count")).alias("count_sum"),
        )
    )
    found = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return aligned.join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", *map(found, ("n_links", "n_best", "count_sum")),
        "groups_sha256", *(["groups"] if with_groups else []),
    )
