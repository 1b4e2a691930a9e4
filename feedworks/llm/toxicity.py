"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Every term of the examples has a posting list.  A term's weight is its TF-IDF,
raised for terms that toxic examples hold more often than others.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.llm.common import kept, stored

MAX_EXAMPLES = 16_000  # labelled rows that the index is built from
STEM = 5  # letters of the word beginnings that count as terms of their own
NEIGHBOURS = 15
BLOCK = 2048  # entries that share the maxima of a posting list
GROUP = 64  # entries whose highest cosine is taken together to find a threshold
ALIKE = 64  # entries that a term must have to bring them together
FREQUENT = 1536  # most frequent terms, whose lists are matrix rows
TEXTS = 256  # multiplied with that matrix at once
REMEMBERED = 100_000  # words whose terms a worker keeps at hand
WORD = re.compile(r"[^\W\d_]+")
ASCII = bytes(range(128))
ASCII_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))  # other ASCII becomes a space


def words_of(text: str | None) -> list[str]:
    """The lower-case words of a text, as :data:`WORD` finds them."""
    encoded = (text or "").lower().encode("utf-8", "surrogatepass")
    letters = encoded.translate(ASCII_LETTERS).decode("utf-8", "surrogatepass")
    if not encoded.isascii():
        for other in set(encoded.translate(None, ASCII).decode("utf-8", "surrogatepass")):
            if not WORD.match(other):
                letters = letters.replace(other, " ")
    return letters.split()


def stem_of(word: str) -> str | None:
    """The term that stands for the beginning of a word; short words have none."""
    return word[:STEM] + "*" if len(word) >= STEM else None


def terms_of(text: str | None) -> set[str]:
    """The distinct words and word beginnings of a text."""
    words = set(words_of(text))
    return words | {stem for stem in map(stem_of, words) if stem}


def hashes_of(terms: Iterable[str]) -> np.ndarray:
    """64-bit hashes that stand for the terms, so that workers hold no strings."""
    return pd.util.hash_array(np.array(list(terms), dtype=object), categorize=False).view(np.int64)


@dataclass
class Vocabulary:
    """Numbers (from 1 on) and weights of all terms, found by their ascending hashes."""

    hashes: np.ndarray
    numbers: np.ndarray
    weights: np.ndarray
    unseen: float = 1.0  # weight of terms that no example holds
    known: dict[str, int] = field(default_factory=dict, repr=False)  # places of words met before, see learn

    @classmethod
    def of(cls, terms: Mapping[str, tuple[int, float]]) -> Vocabulary:
        hashes = hashes_of(terms)
        order = np.argsort(hashes)
        numbers, weights = (np.array([pair[i] for pair in terms.values()])[order] for i in (0, 1))
        return cls(hashes[order], numbers, weights)

    def places(self, terms: list[str]) -> np.ndarray:
        """Places of the terms among the hashes, from 1 on; 0 for terms that the vocabulary lacks."""
        hashes = hashes_of(terms)
        order = np.argsort(hashes)  # ascending ones are found much faster
        hashes = hashes[order]
        at = np.searchsorted(self.hashes, hashes)
        found = at < len(self.hashes)
        found[found] = self.hashes[at[found]] == hashes[found]
        places = np.empty(len(hashes), np.int64)
        places[order] = np.where(found, at + 1, 0)
        return places

    def learn(self, words: Iterable[str]) -> None:
        """Remember the places of the words (lower 32 bits) and of their stems (upper bits, -1 without).

        Of too many words, those stay that are met again.
        """
        words = set(words)
        new = list(words.difference(self.known))
        if new and len(self.known) + len(new) > REMEMBERED:
            self.known = {word: self.known[word] for word in words.intersection(self.known)}
        if not new:
            return
        stems = [stem_of(word) for word in new]
        long = [i for i, stem in enumerate(stems) if stem]
        places = self.places(new + [stems[i] for i in long])
        stem = np.full(len(new), -1)
        stem[long] = places[len(new) :]
        self.known.update(zip(new, (places[: len(new)] + (stem << 32)).tolist()))

    def vectors(self, texts: Sequence[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """:func:`weighted` for many texts at once."""
        if not len(texts):
            return []
        words = [words_of(text) for text in texts]
        self.learn(chain.from_iterable(words))
        sizes = np.array([len(w) for w in words], np.int64)
        both = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        text = np.arange(len(texts)) << 32
        of_word, stem = np.repeat(text, sizes), both >> 32
        # Every text gets a place 0 of its own, which is not counted.
        at = np.sort(np.concatenate([text, of_word + (both & 0xFFFFFFFF), (of_word + stem)[stem >= 0]]))
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        n, places = np.diff(first, append=len(at)), at[first] & 0xFFFFFFFF
        unseen = places == 0
        n[unseen] -= 1
        numbers, weights, known = np.zeros(len(places), np.int64), np.sqrt(n), places[~unseen] - 1
        numbers[~unseen] = self.numbers[known]
        weights[~unseen] *= self.weights[known]
        weights[unseen] *= self.unseen
        starts = np.flatnonzero(unseen)
        lengths = np.sqrt(np.add.reduceat(weights * weights, starts))
        weights /= np.repeat(np.where(lengths > 0, lengths, 1.0), np.diff(starts, append=len(places)))
        return list(zip(np.split(numbers, starts[1:]), np.split(weights, starts[1:])))


def weighted(text: str | None, terms: Vocabulary | Mapping[str, tuple[int, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Term numbers and weights of a text, as a unit vector (zero without terms).

    Term 0 stands for all terms that the vocabulary lacks.
    """
    vocabulary = terms if isinstance(terms, Vocabulary) else Vocabulary.of(terms)
    return vocabulary.vectors([text])[0]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of all pairs, one after another."""
    starts, sizes = starts[sizes > 0].astype(np.int64), sizes[sizes > 0]
    steps = np.ones(sizes.sum(), np.int64)
    steps[:1] = starts[:1]
    steps[np.cumsum(sizes)[:-1]] = starts[1:] - starts[:-1] - sizes[:-1] + 1
    return np.cumsum(steps, out=steps)


def small(numbers: np.ndarray) -> np.ndarray:
    """Non-negative whole numbers in as few bytes as they need."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


@dataclass
class PostingLists:
    """The entries that hold each term, with their weights, cut at blocks of :data:`BLOCK` entries.

    A term's pieces are ``pieces[term] .. pieces[term + 1]``; each lies in one
    block, has the largest weight ``peak`` and the postings from ``start`` on.
    The most frequent terms also have a ``row`` (else -1) of the matrix
    :attr:`frequent`.
    """

    size: int  # entries
    pieces: np.ndarray
    block: np.ndarray
    peak: np.ndarray
    start: np.ndarray
    entry: np.ndarray
    weight: np.ndarray
    row: np.ndarray

    @classmethod
    def build(cls, n_terms: int, vectors: Sequence[tuple[np.ndarray, np.ndarray]]) -> PostingLists:
        """Lists of the entries' vectors, each given by its term numbers and the weights there.

        The vectors are dealt to the lists one by one, so that no more than the
        lists themselves is held beside them.
        """
        size = len(vectors)
        counts = np.zeros(n_terms, np.int64)
        for at, _ in vectors:
            counts[at] += 1
        top = np.argsort(-counts, kind="stable")[:FREQUENT]
        row = np.full(n_terms, -1, np.int16)
        row[top] = np.arange(len(top))
        begin = np.concatenate([[0], np.cumsum(counts)])
        entry, weight = np.empty(begin[-1], np.min_scalar_type(max(size, BLOCK))), np.empty(begin[-1], np.float32)
        free = begin[:-1].copy()
        for i, (at, weights) in enumerate(vectors):
            entry[free[at]], weight[free[at]] = i, weights
            free[at] += 1

        block = small(entry // BLOCK)
        new = np.ones(len(entry), bool)
        new[1:] = block[1:] != block[:-1]
        new[begin[:-1][counts > 0]] = True
        first = np.flatnonzero(new)
        peak = np.maximum.reduceat(weight, first) if len(first) else weight
        pieces = np.searchsorted(first, begin).astype(np.int32)
        start = np.append(first, len(entry)).astype(np.int32)
        return cls(size, pieces, block[first], peak, start, entry, weight, row)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """Weights of the terms ``at`` (rows) in all entries (columns)."""
        rows = np.zeros((len(at), self.size), np.float32)
        for row, term in zip(rows, at):
            found = slice(self.start[self.pieces[term]], self.start[self.pieces[term + 1]])
            row[self.entry[found]] = self.weight[found]
        return rows

    @cached_property
    def frequent(self) -> np.ndarray:
        """The most frequent terms' weights in all entries; made by each worker, as it is larger than their lists."""
        terms = np.flatnonzero(self.row >= 0)
        return self[terms[np.argsort(self.row[terms])]]


@dataclass
class BlockMaxIndex:
    """Posting lists of the examples' unit vectors, with each block's largest weights.

    Examples with equal vectors are one entry, whose label is their mean and
    whose id is the first one's.
    """

    terms: Vocabulary | Mapping[str, tuple[int, float]]
    lists: PostingLists
    labels: np.ndarray
    ids: np.ndarray

    @classmethod
    def build(cls, terms: Vocabulary | Mapping[str, tuple[int, float]], vectors: np.ndarray, labels: np.ndarray) -> BlockMaxIndex:
        """Index the rows of a matrix with one column per term."""
        at = [np.flatnonzero(row) for row in vectors]
        return cls.of(terms, vectors.shape[1], at, [row[a] for row, a in zip(vectors, at)], labels, np.arange(len(vectors)))

    @classmethod
    def of(
        cls,
        terms: Vocabulary | Mapping[str, tuple[int, float]],
        n_terms: int,
        at: list[np.ndarray],
        weights: list[np.ndarray],
        labels: np.ndarray,
        ids: np.ndarray,
    ) -> BlockMaxIndex:
        """Index vectors given by their ascending term numbers and the weights there."""
        firsts: dict[bytes, int] = {}
        vectors = list(zip(at, weights))
        digests = (hashlib.sha256(a.tobytes() + w.tobytes()).digest() for a, w in vectors)
        which = np.array([firsts.setdefault(digest, len(firsts)) for digest in digests], np.int64)
        size = len(firsts)
        first = np.unique(which, return_index=True)[1]
        means = np.bincount(which, labels, size) / np.maximum(np.bincount(which, minlength=size), 1)
        # Like with like, so that the maxima of a block stay close to its entries:
        # by the heaviest term that several entries hold.
        held = np.zeros(n_terms, np.int64)
        for i in first:
            held[at[i]] += 1
        heaviest = np.zeros(size, np.int64)
        for place, i in enumerate(first):
            common = held[at[i]] >= ALIKE
            if common.any():
                heaviest[place] = at[i][common][np.argmax(weights[i][common])]
        order = np.argsort(heaviest, kind="stable")
        return cls(terms, PostingLists.build(n_terms, [vectors[i] for i in first[order]]), means[order], ids[first][order])

    def frequent_part(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What the frequent terms add to the cosines of each vector (rows) with all entries."""
        weights = np.zeros((len(vectors), len(self.lists.frequent)), np.float32)
        for line, (at, weight) in zip(weights, vectors):
            row = self.lists.row[at]
            line[row[row >= 0]] = weight[row >= 0]
        return weights @ self.lists.frequent

    def nearest(
        self, at: np.ndarray, weight: np.ndarray, k: int = NEIGHBOURS, part: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` entries with the highest cosine, exactly, and their cosines.

        ``part`` is the vector's :meth:`frequent_part`.  The other terms are read
        only in blocks whose bound reaches a cosine that ``k`` entries are known to have.
        """
        lists = self.lists
        cosines = self.frequent_part([(at, weight)])[0] if part is None else part
        starts = np.arange(0, lists.size, BLOCK)

        def reached(cosines: np.ndarray) -> float:
            """A cosine that at least ``k`` entries reach, as ``k`` groups of them do."""
            groups = lists.size // GROUP
            peaks = cosines[: groups * GROUP].reshape(GROUP, groups).max(axis=0)
            return np.partition(peaks, -k)[-k] - 1e-6 if groups >= k else -1.0

        rare = lists.row[at] < 0
        at, weight = at[rare], weight[rare]
        first, last = lists.pieces[at], lists.pieces[at + 1]
        pieces, weights = ranges(first, last - first), np.repeat(weight, last - first)
        block = lists.block[pieces]
        bounds = np.maximum.reduceat(cosines, starts) + np.bincount(block, weights * lists.peak[pieces], len(starts))
        needed = bounds >= reached(cosines)
        if not needed.all():
            inside = needed[block]
            first, weight = pieces[inside], weights[inside]
            last = first + 1
        start = lists.start[first]
        sizes = lists.start[last] - start
        postings = ranges(start, sizes)
        products = np.repeat(weight, sizes)
        products *= lists.weight.take(postings)
        cosines = cosines + np.bincount(lists.entry.take(postings), products, lists.size)
        found = np.flatnonzero(cosines >= reached(cosines))
        found = found[np.lexsort((found, -cosines[found]))[:k]]
        return found, cosines[found]

    def votes(self, texts: Sequence[str | None]) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Per text the toxic share of its nearest examples, weighted by cosine, with their cosines and ids.

        A text that shares no term with any example gets the share of all examples.
        """
        if not len(self.labels):
            yield from [(0.0, self.labels, self.ids)] * len(texts)
            return
        vocabulary = self.terms if isinstance(self.terms, Vocabulary) else Vocabulary.of(self.terms)
        for i in range(0, len(texts), TEXTS):
            vectors = vocabulary.vectors(texts[i : i + TEXTS])
            for vector, part in zip(vectors, self.frequent_part(vectors)):
                found, cosines = self.nearest(*vector, part=part)
                found, cosines = found[cosines > 0], cosines[cosines > 0]
                share = cosines @ self.labels[found] / cosines.sum() if len(found) else self.labels.mean()
                yield float(share), cosines, self.ids[found]


def calibrated(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve from votes to labels, by Newton's method."""
    x = np.column_stack([votes, np.ones(len(votes))])
    w = np.array([8.0, -4.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = np.array([0.02, 0.02]) * (w - [8.0, -4.0])  # towards the curve without data
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.02 * np.eye(2), x.T @ (p - labels) + pull)
        w = w - np.clip(step, -2, 2)
    slope = float(max(w[0], 1.0))
    return slope, float(-w[1] / slope)


def vocabulary_of(examples: DataFrame) -> Vocabulary:
    """All terms of labelled texts (``text``, ``toxic``).

    A term's weight is its inverse document frequency times the square of its
    relevance, log2(2 + toxic / other examples that hold it).
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashes_of(terms_of(text)) for text in batch.column(0).to_pylist()]
            toxic = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), [len(f) for f in found])
            terms, which = np.unique(np.concatenate([np.empty(0, np.int64), *found]), return_inverse=True)
            counts = [np.bincount(which, w, len(terms)).astype(np.int64) for w in (None, toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (terms, *counts)], ["term", "docs", "toxic"])

    n = examples.count()
    counts = examples.select("text", "toxic").mapInArrow(spread, "term bigint, docs bigint, toxic bigint")
    terms = counts.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")).toArrow()
    term, docs, toxic = (terms.column(c).to_numpy() for c in ("term", "docs", "toxic"))
    order = np.argsort(term)
    weights = (np.log((1 + n) / (1 + docs)) + 1) * np.log2(2 + toxic / np.maximum(docs - toxic, 1)) ** 2
    return Vocabulary(term[order], np.arange(1, len(term) + 1, dtype=np.int32), weights[order].astype(np.float32), float(np.log(1 + n) + 1))


def train(examples: DataFrame) -> BlockMaxIndex:
    """Build the index from labelled texts (``id``, ``text``, ``toxic``: 0 or 1).

    The caller bounds the number of rows: vectors and term counts are collected.
    """
    vocabulary = vocabulary_of(examples)
    shared = examples.sparkSession.sparkContext.broadcast(vocabulary)

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, weights = [], []
            for text in batch.column(1).to_pylist():
                a, w = weighted(text, shared.value)
                order = np.argsort(a)[1:]  # without term 0, which no example holds
                at.append(a[order].astype(np.int32))
                weights.append(w[order].astype(np.float32))
            columns = [batch.column(0), pa.array(at, pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float32())), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "at", "weight", "toxic"])

    schema = T.StructType([examples.schema["id"], *T.StructType.fromDDL("at array<int>, weight array<float>, toxic int")])
    rows = examples.select("id", "text", "toxic").orderBy("id", "text").mapInArrow(sparse, schema).toArrow()
    shared.destroy()
    at, weights = ([a.values.to_numpy() for a in rows.column(c)] for c in ("at", "weight"))
    labels, ids = (rows.column(c).to_numpy() for c in ("toxic", "id"))
    return BlockMaxIndex.of(vocabulary, len(vocabulary.hashes) + 1, at, weights, labels.astype(float), ids)


def received(shared: Broadcast) -> BlockMaxIndex:
    """The index in a Python worker, which first lets go of what earlier jobs left there."""
    kept.cache_clear()
    return shared.value


def held_out(doc_id: str) -> Column:
    """Rows that never serve as examples: a fifth, by the crc32 of the id's text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(
    docs: DataFrame,
    texts: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``nearest`` to ``docs``.

    ``nearest`` has the examples that decided the score, as ``id`` and
    ``cosine``, closest first.

    Examples are the rows of ``texts`` (``id_col``, ``text_col``) with a label in
    ``labels``, without those :func:`held_out`; of more than ``max_examples``,
    those with the smallest hash of their id are taken.  Each text is scored as
    a whole by its nearest examples; ids and other columns never count.

    A fifth of the examples stays out of the index and fits the curve from votes
    to scores.  Null and empty texts are scored like a text without known terms.
    Repeated labels of one id count as toxic if any is; null labels are left out.
    Without labels every score is low.  Rows of ``docs`` are kept as they are;
    existing columns ``score``, ``predicted`` and ``nearest`` are replaced.
    """
    chosen = (
        labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(max_examples)
        .withColumn("calibrate", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) == 0)
    )
    examples = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    examples = stored(examples.select("id", "text", "toxic", "calibrate"), "toxicity-examples")
    shared = docs.sparkSession.sparkContext.broadcast(train(examples.filter("not calibrate")))
    found = T.StructType.fromDDL("vote double, cosine array<double>").add("id", T.ArrayType(examples.schema["id"].dataType))

    @F.arrow_udf(found)
    def vote(texts: pa.Array) -> pa.Array:
        index = received(shared)
        votes, cosines, ids = [], [index.labels[:0]], [index.ids[:0]]
        for i in range(0, len(texts), TEXTS):  # a batch is large, so that only some of its texts become strings at once
            for share, cosine, nearest in index.votes(texts.slice(i, TEXTS).to_pylist()):
                votes.append(share)
                cosines.append(cosine)
                ids.append(nearest)
        ends = pa.array(np.cumsum([len(i) for i in ids]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values))) for values in (cosines, ids)]
        return pa.StructArray.from_arrays([pa.array(votes, pa.float64()), *lists], found.names)

    held = examples.filter("calibrate").select(vote("text")["vote"].alias("vote"), "toxic").collect()
    slope, middle = calibrated(np.array([r.vote for r in held]), np.array([r.toxic for r in held], dtype=float))
    score = 1 / (1 + F.exp(-slope * (F.col("_found.vote") - middle)))
    return (
        docs.withColumn("_found", vote(F.col(text_col)))
        .withColumns({"score": score, "nearest": F.arrays_zip("_found.id", "_found.cosine")})
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        .drop("_found")
    )
