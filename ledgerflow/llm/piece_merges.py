"""Encoding texts with a SentencePiece BPE model by merge rounds on flat arrays, and decoding them.

The characters of many words lie in one array.  In each round every word merges
its best pair wherever it occurs; then the array closes up.  The rounds end
when no word has a pair left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import slices

SPACE = "▁"
NONE = np.iinfo(np.int32).max
LONGEST_PART = 1 << 20


class PieceModel:
    """The tables of a BPE model with byte fallback whose normaliser changes spaces only."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i).replace(SPACE, " ") for i in range(size)]
        by_byte = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        usable = {names[i]: i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        letters = sorted({c for n in usable for c in n})
        if len(by_byte) < 256 or not usable.keys() >= set(letters) or any(model.is_unused(i) for i in range(size)):
            raise ValueError("the model must have a piece for every byte and every character in a piece, and no unused ones")
        self.size, self.bytes = size, np.array([by_byte[b] for b in range(256)])
        self.reach = max(map(len, usable))
        plain = [bytes([b]) for b in range(256)]
        text = {i: plain[b] for b, i in by_byte.items()} | {i: n.encode() for n, i in usable.items()}
        self.text = pa.array([text.get(i, b"") for i in range(size)], pa.large_binary())

        # Characters by number; 0 is any character without a piece of its own.
        self.letter = np.zeros(0x110000, dtype=np.int32)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.piece = np.array([-1, *(usable[c] for c in letters)])
        self.together = np.zeros((len(letters) + 1,) * 2, dtype=bool)
        for n in usable:
            at = self.letter[[ord(c) for c in n]]
            self.together[at[:-1], at[1:]] = True

        # Pairs of pieces that make up a piece, and its rank: the highest score comes first.
        score = {i: model.get_score(i) for i in usable.values()}
        rank = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        pairs = sorted((usable[n[:k]] * size + usable[n[k:]], i) for n, i in usable.items() for k in range(1, len(n))
                       if n[:k] in usable and n[k:] in usable)
        self.pairs, self.made = (np.array(c, dtype=np.int64) for c in zip(*pairs))
        self.rank = np.full(size, NONE, dtype=np.int32)
        for i, s in score.items():
            self.rank[i] = rank[s]
        # Pieces that can at once become part of a piece that doesn't rank behind them.
        self.leads = np.zeros(size, dtype=bool)
        for left_right, i in pairs:
            for part in divmod(left_right, size):
                self.leads[part] |= self.rank[i] <= self.rank[part]

    def merged(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that two pieces make up, and its rank; ``NONE`` if there is no such piece."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        made = np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.made[at], -1)
        return made, np.where(made >= 0, self.rank[made], NONE)

    def cuts(self, letters: np.ndarray) -> np.ndarray:
        """Where a new word begins: between characters that stand side by side in no piece."""
        return np.flatnonzero(~self.together[letters[:-1], letters[1:]]) + 1

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Merge the words that begin at ``starts`` until no pair is left; -1 marks the places that closed up."""
        done = np.full(len(symbols), -1)
        place, word = np.arange(len(symbols)), np.repeat(np.arange(len(starts)), np.diff(starts, append=len(symbols)))
        made, rank = np.full(len(symbols), -1), np.full(len(symbols), NONE, dtype=np.int32)
        inner = np.flatnonzero(word[:-1] == word[1:])
        made[inner], rank[inner] = self.merged(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            length = np.diff(first, append=len(word))
            best = np.repeat(np.minimum.reduceat(rank, first), length)
            open_ = best < NONE
            if not open_.all():
                done[place[~open_]] = symbols[~open_]
                symbols, place, word, made, rank, best = (a[open_] for a in (symbols, place, word, made, rank, best))
                continue
            at = self._to_merge(rank, word, made, best, length.max())
            symbols[at] = made[at]
            stay = np.ones(len(symbols), dtype=bool)
            stay[at + 1] = False
            new = np.zeros(len(symbols), dtype=bool)
            new[at] = True
            new, symbols, place, word, made, rank = (a[stay] for a in (new, symbols, place, word, made, rank))
            new[:-1] |= new[1:]
            made[new], rank[new] = -1, NONE
            changed = np.flatnonzero(new[:-1] & (word[:-1] == word[1:]))
            made[changed], rank[changed] = self.merged(symbols[changed], symbols[changed + 1])
        return done

    def _to_merge(self, rank: np.ndarray, word: np.ndarray, made: np.ndarray, best: np.ndarray, longest: int) -> np.ndarray:
        """Places of the pairs to merge in this round, such that the result is that of merging one pair at a time.

        These are the best pairs of each word.  In long words they are also those
        than which no pair within ``reach`` is better: as no piece is longer,
        merges farther off can't touch them.
        """
        chosen = rank == best
        if longest > 4 * self.reach:
            near, width = rank.copy(), 1
            while width <= self.reach:
                near[:-width] = np.minimum(near[:-width], near[width:])
                width *= 2
            both = near.copy()
            both[width - 1:] = np.minimum(both[width - 1:], near[:len(near) - width + 1])
            chosen |= (rank == both) & (rank < NONE)
        at = np.flatnonzero(chosen)
        # Of overlapping pairs, every other one from the left. If a run continues to the left of the chosen
        # ones, it isn't known yet where it begins.
        begins = np.diff(at, prepend=-2) != 1
        run = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
        start = at[run]
        known = (start == 0) | (rank[start - 1] != rank[start])
        keep = known & ((at - start) % 2 == 0)
        # A merge that may lead to a better pair at once comes alone in its neighbourhood.
        alone = (np.diff(at, prepend=-1 - self.reach) > self.reach) | (np.diff(word[at], prepend=-1) != 0)
        return at[keep & (alone | ~self.leads[made[at]])]

    def parts(self, text: str) -> Iterator[str]:
        """A text in parts that don't depend on each other, each about LONGEST_PART characters long."""
        start, size = 0, LONGEST_PART
        while len(text) - start > size:
            cuts = self.cuts(self.letter[_points(text[start:start + size])])
            if len(cuts):
                yield text[start:start + cuts[-1]]
                start, size = start + int(cuts[-1]), LONGEST_PART
            else:
                size *= 2
        yield text[start:]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has."""
        points = _points("".join(texts))
        if not len(points):
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
        letters = self.letter[points]
        ends = np.cumsum([len(t) for t in texts])
        begins = np.zeros(len(points) + 1, dtype=bool)
        begins[0] = True
        begins[self.cuts(letters)] = begins[ends] = True
        starts = np.flatnonzero(begins[:-1])
        offsets = np.append(starts, len(points)) * 4
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(points)])
        words = words.dictionary_encode()
        kinds = words.dictionary
        edges = np.frombuffer(kinds.buffers()[1], dtype=np.int64)[:len(kinds) + 1] // 4
        points = np.frombuffer(kinds.buffers()[2], dtype=np.uint32)[:edges[-1]]
        ids = self.merge(self.piece[self.letter[points]], edges[:-1])
        # A character without a piece is a word of its own: its bytes take its place.
        unknown = np.flatnonzero(self.piece[self.letter[points]] < 0)
        raw = [self.bytes[list(chr(p).encode())] for p in points[unknown]]
        many = (ids >= 0).astype(np.int64)
        many[unknown] = [len(r) for r in raw]
        flat = np.repeat(ids, many)
        if raw:
            flat[np.repeat(np.isin(np.arange(len(ids)), unknown), many)] = np.concatenate(raw)
        sizes = np.concatenate([[0], np.cumsum(many)])[edges]
        lists = pa.LargeListArray.from_arrays(pa.array(sizes), pa.array(flat.astype(np.int32)))
        used = words.indices.to_numpy()
        total = np.concatenate([[0], np.cumsum(np.diff(sizes)[used])])
        return lists.take(words.indices).flatten().to_numpy(), np.diff(total[np.searchsorted(starts, ends)], prepend=0)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts that ``encode`` made these ids of, without the space that it puts first."""
        pieces = self.text.take(pa.array(ids))
        edges = np.frombuffer(pieces.buffers()[1], dtype=np.int64)[np.concatenate([[0], np.cumsum(counts)])] if len(ids) else \
            np.zeros(len(counts) + 1, dtype=np.int64)
        data = memoryview(pieces.buffers()[2] or b"")
        return pa.array([str(data[a + 1:b], "utf-8") for a, b in zip(edges, edges[1:])], pa.large_string())


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


@cache
def model_at(path: str) -> PieceModel:
    """The model in a file, read once per worker."""
    return PieceModel(path)


def _coded(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        model = model_at(path)
        for batch in batches:
            for rows in slices(batch, "text"):
                parts, of = [], []
                for i, text in enumerate(rows.column("text").to_pylist()):
                    for part in model.parts(" " + text.replace(SPACE, " ")) if text else [""]:
                        parts.append(part)
                        of.append(i)
                step = 1 if len(parts) > rows.num_rows else len(parts)
                found = [model.encode(parts[i:i + step]) for i in range(0, len(parts), step)]
                ids, counts = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
                counts = np.bincount(of, weights=counts, minlength=rows.num_rows).astype(np.int64)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                                                  model.decode(ids, counts).cast(pa.string())], ["id", "ids", "decoded"])
    return run


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text and what they decode to: ``id``, ``ids``, ``decoded``.

    The ids are those of the sentencepiece library, without begin and end ids.
    ``model_file`` must be readable on every executor.  A null text counts as
    empty and has no ids.  Repeated rows and rows with a null key are kept; an
    empty table gives an empty result.  Long texts are encoded in parts, between
    which no piece can reach.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(_coded(model_file), "id long, ids array<int>, decoded string")
