"""Tokenise texts piece by piece, so that frequent words are encoded once per task."""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedworks.llm.common import kept

CUT, MARK = "\0", "\1"
# Texts with these are encoded whole: the marks above, the beginning of a special
# token, and a dotted capital I, the one letter whose lower case ends in a mark.
SPECIAL = r"[\x00\x01\x{130}]|<\|"
# Where spaces count, one starts a piece only if the next character is surely no
# white space; texts in which another kind follows are encoded whole, too.
UNSURE = r" (?:[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200f}\x{2028}-\x{202f}\x{205f}-\x{206f}\x{3000}\x{feff}]|\z)"
WORD_END = r"(\pL)([!-&(-@\[-`{-~\n])"  # a letter before a digit, a line end or a mark that is no apostrophe
MAX_PIECES = 500_000  # kept per Python worker: the first ones met, which are the frequent ones
MAX_PIECE_BYTES = 200  # longer pieces hardly repeat and are not kept
JOINED = 1000  # pieces encoded as one text where that is possible


class PieceEncoder:
    """Encodes texts with a tokenizer whose words never reach across a space.

    Its pre-tokenizer must split before every single space or drop white space,
    and between a letter and the digit, line end or ASCII mark other than an
    apostrophe that follows.  If it ignores case and white space, so do the pieces.
    Results equal ``encode(text, add_special_tokens=False)`` of the whole text.
    """

    def __init__(self, path: str) -> None:
        # Tasks already share the cores, and every thread would hold memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        plain, spaced, mark = (self.encode([t])[0].tolist() for t in ("a", " A\n", MARK))
        self.mark = mark[0] if plain == spaced and len(mark) == 1 else None  # None: case or white space counts
        self.places: dict[str, int] = {}
        self.starts = np.zeros(MAX_PIECES, np.int64)
        self.lengths = np.zeros(MAX_PIECES, np.int64)
        self.ids = np.zeros(0, np.uint32)  # of all kept pieces, one after the other

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode`; pieces that white space can part are joined, which is faster."""
        if self.mark is None or not pieces:
            return self.encode(pieces)
        parts = [pieces[i : i + JOINED] for i in range(0, len(pieces), JOINED)]
        ids, _ = self.encode(f" {MARK} ".join([*part, ""]) for part in parts)
        ends = np.flatnonzero(ids == self.mark)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _spelled(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where in it the ids of each distinct piece start and how many they are."""
        names = pieces.to_pylist()
        at = np.fromiter(map(self.places.get, names, repeat(-1)), np.int64, len(names))
        starts, lengths = self.starts[at], self.lengths[at]
        new = np.flatnonzero(at < 0)
        # Short ones first: they are kept while there is room, the others serve these texts only.
        long = pc.binary_length(pieces).to_numpy(zero_copy_only=False)[new] > MAX_PIECE_BYTES
        new = new[np.argsort(long, kind="stable")]
        ids, lengths[new] = self._encode_pieces([names[i] for i in new])
        ends = np.cumsum(lengths[new])
        starts[new] = len(self.ids) + ends - lengths[new]
        spelled = np.concatenate([self.ids, ids])

        n = len(self.places)
        kept = new[: min(len(new) - int(long.sum()), MAX_PIECES - n)]
        if len(kept):
            self.places.update(zip((names[i] for i in kept), range(n, n + len(kept))))
            self.starts[n : n + len(kept)], self.lengths[n : n + len(kept)] = starts[kept], lengths[kept]
            self.ids = spelled[: len(self.ids) + ends[len(kept) - 1]]
        return spelled, starts, lengths

    def _encoded(self, texts: pa.Array, with_ids: bool) -> tuple[np.ndarray | None, np.ndarray]:
        """The ids of all texts in one array (if asked for), and how many each text has."""
        if self.mark is None:
            marked = pc.replace_substring(texts, " ", CUT + " ")
        else:
            marked = pc.replace_substring(pc.replace_substring(pc.ascii_lower(texts), " ", CUT), "\n", CUT)
        cut = pc.split_pattern(pc.replace_substring_regex(marked, WORD_END, rf"\1{CUT}\2"), CUT)
        words = cut.flatten().dictionary_encode()
        spelled, starts, lengths = self._spelled(words.dictionary)
        which = words.indices.to_numpy()
        sizes = np.add.reduceat(lengths[which], cut.offsets.to_numpy()[:-1])
        return runs(spelled, starts[which], lengths[which]) if with_ids else None, sizes

    def _blocks(self, texts: pa.Array, with_ids: bool) -> tuple[np.ndarray | None, np.ndarray]:
        whole = pc.match_substring_regex(texts, SPECIAL if self.mark is not None else f"{SPECIAL}|{UNSURE}").to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encoded(texts, with_ids)
        sizes = np.zeros(len(texts), np.int64)
        ids, sizes[whole] = self.encode(texts.filter(pa.array(whole)).to_pylist())
        if not whole.all():
            others, sizes[~whole] = self._encoded(texts.filter(pa.array(~whole)), with_ids)
            if with_ids:
                ids = np.concatenate([ids, others])
        if not with_ids:
            return None, sizes
        order = np.concatenate([np.flatnonzero(whole), np.flatnonzero(~whole)])
        starts = np.empty(len(texts), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return runs(ids, starts, sizes), sizes

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text (no nulls)."""
        return self._blocks(texts, with_ids=False)[1] if len(texts) else np.zeros(0, np.int64)

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts (uint32, no nulls) in one array, and how many each text has."""
        return self._blocks(texts, with_ids=True) if len(texts) else (np.zeros(0, np.uint32), np.zeros(0, np.int64))


def encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, one per Python worker."""
    return kept(PieceEncoder, path)


def runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``values[start : start + length]`` for each pair."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - ends + lengths, lengths)]
