"""Token ids in grammar-compressed shards, readable document by document."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.llm.pieces import encoder, runs

END_ID = 1
SHARD_TOKENS = 1_000_000
ROUNDS = 6  # of pair replacement; a round's rules may use those of earlier rounds
MIN_PAIRS = 24  # occurrences that make a rule worth its place
SLOT_BITS = 18  # of the table that counts pairs: small enough for a processor's cache
ENCODE_TEXTS = 2000
BATCH_BYTES = 4 * 2**20  # of texts sent to a Python worker at once

# One row per shard.  Byte columns hold little-endian unsigned 32-bit numbers,
# ``symbols`` as four planes (all lowest bytes first), which compress better.
SHARD_SCHEMA = (
    "part int, shard int, n_tokens bigint, first_rule bigint, left binary, right binary, expansion binary, "
    "symbols binary, doc_ids array<bigint>, doc_symbols array<int>, doc_tokens array<int>"
)


@dataclass
class Grammar:
    """Rules of one shard: symbol ``first + i`` stands for ``left[i] right[i]``."""

    first: int
    left: np.ndarray
    right: np.ndarray
    expansion: np.ndarray  # tokens that each rule stands for

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The token ids that ``symbols`` stand for."""
        spelled = self._expand_by_level(np.arange(self.first, self.first + len(self.left)))
        rule, lengths = symbols >= self.first, self.lengths(symbols)
        starts = np.arange(len(spelled), len(spelled) + len(symbols))
        starts[rule] = (np.cumsum(self.expansion) - self.expansion)[symbols[rule] - self.first]
        return runs(np.concatenate([spelled, symbols]), starts, lengths)

    def _expand_by_level(self, symbols: np.ndarray) -> np.ndarray:
        """Put the two sides of its rule for each symbol, until only tokens are left."""
        while len(symbols) and symbols.max() >= self.first:
            rule = symbols >= self.first
            at = np.cumsum(1 + rule) - 1 - rule
            out = np.empty(len(symbols) + int(rule.sum()), np.int64)
            out[at] = symbols
            out[at[rule]] = self.left[symbols[rule] - self.first]
            out[at[rule] + 1] = self.right[symbols[rule] - self.first]
            symbols = out
        return symbols

    def lengths(self, symbols: np.ndarray) -> np.ndarray:
        """How many tokens each symbol stands for."""
        if not len(self.left):
            return np.ones(len(symbols), np.int64)
        rule = symbols >= self.first
        return np.where(rule, self.expansion[np.where(rule, symbols - self.first, 0)], 1)


def compress(tokens: np.ndarray, docs: np.ndarray) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """Replace frequent pairs of ids by rules, over and over (Re-Pair).

    ``docs`` gives the document number of each token; no pair crosses a border,
    so each document keeps symbols of its own.  Every round replaces all pairs
    that are frequent enough, the most frequent of overlapping ones being the
    leftmost.  Returns the grammar, the symbols and their documents.
    """
    symbols = tokens.astype(np.int64)
    first = int(symbols.max(initial=0)) + 1
    next_rule, lefts, rights, expansions = first, [], [], []
    grammar = Grammar(first, np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
    for _ in range(ROUNDS):
        if len(symbols) < MIN_PAIRS:
            break
        pairs = symbols[:-1] * next_rule + symbols[1:]
        pairs[docs[:-1] != docs[1:]] = -1
        # Count in hashed slots: a slot serves the last pair put there; another
        # pair that falls into it waits for the next round, when hashes differ.
        slot = ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        served = np.full(1 << SLOT_BITS, -1)
        served[slot] = pairs
        own = np.flatnonzero((served[slot] == pairs) & (pairs >= 0))
        slot = slot[own]
        frequent = np.bincount(slot, minlength=len(served)) >= MIN_PAIRS
        at, slot = own[frequent[slot]], slot[frequent[slot]]
        if not len(at):
            break
        # In a run of overlapping pairs, take every other one.
        opens = np.concatenate([[True], np.diff(at) > 1])
        order = np.arange(len(at))
        taken = (order - np.maximum.accumulate(np.where(opens, order, 0))) % 2 == 0
        at = at[taken]
        number = np.cumsum(frequent) - 1
        left, right = np.divmod(served[frequent], next_rule)
        expansions.append(grammar.lengths(left) + grammar.lengths(right))
        lefts.append(left)
        rights.append(right)
        symbols[at] = next_rule + number[slot[taken]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, docs = symbols[keep], docs[keep]
        next_rule += len(left)
        grammar = Grammar(first, *map(np.concatenate, (lefts, rights, expansions)))
    return grammar, symbols, docs


def _bytes(values: np.ndarray) -> bytes:
    return values.astype("<u4").tobytes()


def _numbers(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, "<u4").astype(np.int64)


def _planes(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def write_token_files(
    docs: DataFrame, tokenizer_path: str, path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> None:
    """Encode all texts and write their ids to ``path``, in ascending order of id.

    Every document ends with ``end_id``; a null text has only that.  The files
    are Parquet with one row per shard (:data:`SHARD_SCHEMA`): the shard's rules
    with their expansion lengths, its symbols, and the id and number of symbols
    and tokens of each document.  Documents with equal ids follow one another,
    a null id comes first; an empty table gives files without shards.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, count = TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []  # ids, tokens and lengths of blocks of documents
        size = 0

        def shard() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays([block[0] for block in held])
            tokens, lengths = (np.concatenate([block[i] for block in held]) for i in (1, 2))
            grammar, symbols, of = compress(tokens, np.repeat(np.arange(len(lengths)), lengths))
            row = {
                "part": part, "shard": count, "n_tokens": size, "first_rule": grammar.first,
                "left": _bytes(grammar.left), "right": _bytes(grammar.right), "expansion": _bytes(grammar.expansion),
                "symbols": _planes(symbols), "doc_ids": doc_ids.to_pylist(),
                "doc_symbols": np.bincount(of, minlength=len(lengths)).astype(np.int32), "doc_tokens": lengths.astype(np.int32),
            }
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
            types += [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for batch in batches:
            for at in range(0, batch.num_rows, ENCODE_TEXTS):
                block = batch.slice(at, ENCODE_TEXTS)
                tokens, lengths = encoder(tokenizer_path).token_ids(block.column(1).fill_null(""))
                tokens = np.insert(tokens, np.cumsum(lengths), end_id)
                held.append((block.column(0), tokens, lengths + 1))
                size += len(tokens)
                if size >= SHARD_TOKENS:
                    yield shard()
                    held, size, count = [], 0, count + 1
        if held:
            yield shard()

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    conf, limit = docs.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    usual = conf.get(limit)
    conf.set(limit, BATCH_BYTES)  # a worker holds a batch beside its shard and cache
    try:
        ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(limit, usual)


def document_tokens(shard: dict, nth: int) -> np.ndarray:
    """The ids of one document of a shard row, decoded without the others."""
    start = sum(shard["doc_symbols"][:nth])
    symbols = _from_planes(shard["symbols"])[start : start + shard["doc_symbols"][nth]]
    return _grammar(shard).expand(symbols)


def token_range(shard: dict, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` to ``stop`` of a shard row, by its expansion lengths."""
    grammar, symbols = _grammar(shard), _from_planes(shard["symbols"])
    ends = np.cumsum(grammar.lengths(symbols))
    a, b = np.searchsorted(ends, [start, max(start, stop - 1)], side="right")
    before = int(ends[a - 1]) if a else 0
    return grammar.expand(symbols[a : b + 1])[start - before : max(start, stop) - before]


def _grammar(shard: dict) -> Grammar:
    return Grammar(shard["first_rule"], *(_numbers(shard[c]) for c in ("left", "right", "expansion")))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: one row per document, in no particular order.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (unsigned crc32 of the ids as little-endian unsigned
    32-bit numbers).
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # Offsets of the parts, then of the shards within each part.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))
    starts = starts.join(parts, "part").select(
        "part", "shard", (F.col("part_start") + F.col("shard_start")).alias("shard_start")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = {name: batch.column(name)[i] for name in batch.schema.names}
                doc_ids = shard["doc_ids"].values
                lengths = shard["doc_tokens"].values.to_numpy().astype(np.int64)
                raw = {k: shard[k].as_py() for k in ("first_rule", "left", "right", "expansion", "symbols")}
                tokens = _grammar(raw).expand(_from_planes(raw["symbols"])).astype("<u4")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(shard["part"], len(ends)), pa.repeat(shard["shard"], len(ends)), doc_ids,
                        pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64()),
                    ],
                    ["part", "shard", "doc_id", "offset", "n_tokens", "ids_crc32"],
                )

    decoded = shards.mapInArrow(
        decode, "part int, shard int, doc_id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return decoded.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
