"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.common import stored, tiled
from feedworks.llm.components import connected_components, stars

SEED = 42
SEGMENTS = 4  # 16 bits each; a tile holds fingerprints with equal bit counts per segment
TILE_ROWS = 2048
_HASH_BLOCK = 65536


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one text, as a signed integer.

    A bit is set when more than half of the shingle hashes have it.  Words are
    split at ASCII white space after lower-casing A-Z; a text with fewer words
    than a shingle is one shingle; null and wordless texts give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :])]
    hashes = np.array(hashes or [digest(joined, SEED)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _HASH_BLOCK):
        bits = np.unpackbits(hashes[at : at + _HASH_BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def near_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (node, hub) that connect all fingerprints within ``distance`` bits.

    ``fingerprints`` has one distinct bigint column ``fingerprint``.  Tiles hold
    fingerprints with the same number of set bits in each segment.  These counts
    of two fingerprints differ by at most their distance in all, so only tile
    pairs within it are compared; the others are skipped, and nothing is missed.
    """
    if distance > 20:
        raise ValueError("distance must be 20 bits or fewer")
    width = 64 // SEGMENTS
    counts = [
        F.bit_count(F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(F.lit(2**width - 1))) + distance
        for i in range(SEGMENTS)
    ]
    bits = sum((n.cast("bigint") * 64**i for i, n in enumerate(counts)), F.lit(0))
    tiles = tiled(fingerprints.withColumn("bits", bits), ["bits"], ["fingerprint"], TILE_ROWS)
    tiles = stored(tiles, "simhash-tiles")

    steps = itertools.product(range(-distance, distance + 1), repeat=SEGMENTS)
    steps = [sum(d * 64**i for i, d in enumerate(s)) for s in steps if sum(map(abs, s)) <= distance]
    left = tiles.select(
        F.col("bits").alias("own"), F.col("tile").alias("own_tile"), F.col("fingerprint").alias("a"),
        F.explode(F.array(*[F.lit(s).cast("bigint") for s in steps if s >= 0])).alias("step"),
    ).withColumn("bits", F.col("own") + F.col("step"))
    pairs = left.join(tiles, "bits").filter("step > 0 or own_tile <= tile")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
            a, b = batch.column(0), batch.column(1)
            x, y = a.values.to_numpy(), b.values.to_numpy()
            ax, by = a.offsets.to_numpy(), b.offsets.to_numpy()
            for i in range(batch.num_rows):
                u, v = x[ax[i] : ax[i + 1]], y[by[i] : by[i + 1]]
                row, col = np.nonzero(np.bitwise_count((u[:, None] ^ v[None, :]).view(np.uint64)) <= distance)
                different = u[row] != v[col]
                if different.any():
                    found.append(stars(u[row[different]], v[col[different]]))
            node, hub = stars(*map(np.concatenate, zip(*found)))
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(hub)], ["node", "hub"])

    return pairs.select("a", F.col("fingerprint").alias("b")).mapInArrow(compare, "node bigint, hub bigint")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, distance: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked by ``distance`` or fewer bits.

    Returns one row per row of ``docs``: ``id_col``, ``fingerprint`` (bigint)
    and ``component_id``, the smallest id among the documents reachable through
    links.  Exact copies share a fingerprint and are compared once.  Null and
    wordless texts have fingerprint zero, which links like any other.  Repeated
    rows give repeated results; a null id is never a component's id unless the
    component has no other.  An empty table gives an empty result.
    """

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    prints = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("fingerprint"))
    prints = stored(prints, "simhash-fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    links = near_fingerprints(classes.select("fingerprint"), distance)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    classes = classes.join(roots, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
