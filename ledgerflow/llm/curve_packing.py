"""Packing documents into training sequences in the order of a space-filling curve.

A document's token counts, hashed to a short vector, are projected to three
dimensions.  The Hilbert curve visits near points one after the other, so
sorting by its key puts documents with similar words next to each other.  The
sorted token stream is cut every ``length`` tokens.  What remains at the end is
cut at powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.words import Words, slices

# How byte-level vocabularies write a byte: as its own character if that is printable, else as one from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512)))
PUNCTUATION = b".,;:!?"
HASHED, AXES, BITS = 1_024, 3, 12
CACHED_WORDS = 400_000


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that never joins characters across white space.

    Each distinct word is encoded once and looked up by its hash afterwards.
    Words of western letters skip the tokenizer's patterns and go to its merge
    rules at once, if trials show that this gives the same ids.  Texts that may
    hold a special token are encoded directly.
    """

    TRIALS = ("word", "Straße", "ÉTÉ", "àÿŠx", "end.", "Why?!", "oh,", "a", "internationalization;")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.encoder = Tokenizer.from_file(path)
        self._clear()
        self.plain = True
        self.plain = all(self._merged(t.encode()) in (None, self.encoder.encode(t, add_special_tokens=False).ids)
                         for t in self.TRIALS)

    def _merged(self, word: bytes) -> list[int] | None:
        """Ids of western letters with or without punctuation after them; None for any other word."""
        stem = word.rstrip(PUNCTUATION)
        if not self.plain or not stem:
            return None
        if stem.isalpha():
            text = stem.lower().decode()
        else:
            text = stem.decode()
            if not text.isalpha() or max(text) > "\u00ff":
                return None
            text = text.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS)
        ids = [t.id for t in self.encoder.model.tokenize(text)]
        if len(stem) < len(word):
            ids += [t.id for t in self.encoder.model.tokenize(word[len(stem):].decode())]
        return ids

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted
        self.entries = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        new = [self._merged(word) for word in words]
        other = [i for i, ids in enumerate(new) if ids is None]
        for i, e in zip(other, self.encoder.encode_batch([words[i].decode() for i in other], add_special_tokens=False)):
            new[i] = e.ids
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, at, hashes[order])
        self.entries = np.insert(self.entries, at, order + len(self.ends) - 1)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(new), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in new], dtype=np.int64)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and where each text's ids end."""
        words = Words(texts)
        if b"<|" in words.data.tobytes():
            each = [self.encoder.encode(t or "", add_special_tokens=False).ids for t in texts.to_pylist()]
            return (np.fromiter((i for ids in each for i in ids), np.uint32),
                    np.cumsum([len(ids) for ids in each], dtype=np.int64))
        codes, distinct = pd.factorize(words.hashes)
        if len(self.known) > CACHED_WORDS:
            self._clear()
        first = np.zeros(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        new = np.flatnonzero(np.searchsorted(self.known, distinct) == np.searchsorted(self.known, distinct, "right"))
        if len(new):
            data = words.data.tobytes()
            at = first[new]
            self._learn(distinct[new], [data[a:b] for a, b in zip(
                words.starts[at].tolist(), words.ends[at].tolist())])
        entry = self.entries[np.searchsorted(self.known, distinct)][codes]
        sizes = self.ends[entry + 1] - self.ends[entry]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.ends[entry] - total[:-1], sizes)]
        return ids, total[np.cumsum(words.counts)]


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of grid points, one row each with coordinates below ``2 ** bits``."""
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the turns and reflections of each finer cube
        bit, low = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            swap = np.where(x[axis] & bit, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(x[axis] & bit, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | x[axis] >> level & 1
    return key


def _curve_keys(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents from their hashed, projected token counts."""
    axes = np.random.default_rng(7).normal(size=(HASHED, AXES))
    keys = []
    for at in range(0, len(ends), 2_048):
        part = ends[at: at + 2_048]
        begin = ends[at - 1] if at else 0
        row = np.repeat(np.arange(len(part)), np.diff(part, prepend=begin))
        spot = ids[begin: part[-1]].astype(np.int64) * 2_654_435_761 % (1 << 32) >> 22
        counts = np.bincount(row * HASHED + spot, minlength=len(part) * HASHED).reshape(len(part), HASHED)
        size = np.sqrt(np.maximum((counts.astype(float) ** 2).sum(axis=1, keepdims=True), 1))
        spread = 1 / (1 + np.exp(-1.7 * (counts @ axes) / size))  # about evenly from 0 to 1
        keys.append(hilbert_key(np.minimum(spread * (1 << BITS), (1 << BITS) - 1), BITS))
    return np.concatenate(keys) if keys else np.zeros(0, np.int64)


def _tokenized(path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        tokenizer = WordTokenizer(path)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = tokenizer.encode(part.column("text"))
                curve = _curve_keys(ids, ends)
                ids = np.insert(ids, ends, end_id).astype("<u2" if max(end_id, tokenizer.encoder.get_vocab_size()) < 1 << 16 else "<u4")
                edges = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
                where = pa.array((edges * ids.itemsize).astype(np.int64)).buffers()[1]
                packed = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, where, pa.py_buffer(ids)])
                tie = np.asarray(part.column("tie")).astype(np.int64) & 0x3FFFFFF
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(curve << 26 | tie), pa.array(np.diff(edges)), packed.cast(pa.binary())],
                    ["id", "curve", "n", "ids"])
    return run


def sequence_starts(total: int, length: int) -> tuple[int, list[int]]:
    """Tokens in full sequences, and where the power-of-two sequences of the rest begin and end."""
    rest = total % length
    sizes = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return total - rest, list(accumulate(sizes, initial=total - rest))


def _cut(first: dict[int, int], total: int, length: int) -> Callable[[pa.Table], pa.Table]:
    """Pieces of one stretch of the curve whose first token has position ``first[bucket]`` in the whole stream."""
    full, tail = sequence_starts(total, length)

    def cut(table: pa.Table) -> pa.Table:
        table = table.sort_by([("curve", "ascending"), ("id", "ascending"), ("n", "ascending")])
        n = np.asarray(table["n"])
        begin = first[table["bucket"][0].as_py()] + np.cumsum(n) - n
        rows = {c: [] for c in ("doc", "start", "length", "sequence", "offset", "ids")}
        for doc, (at, size, ids) in enumerate(zip(begin.tolist(), n.tolist(), table["ids"].to_pylist())):
            ids = np.frombuffer(ids, dtype=f"<u{len(ids) // size}").astype("<u4").tobytes()
            done = 0
            while done < size:
                spot = at + done
                if spot < full:
                    sequence, opened = spot // length, spot - spot % length
                    closed = opened + length
                else:
                    k = next(i for i in range(len(tail) - 1) if spot < tail[i + 1])
                    sequence, opened, closed = full // length + k, tail[k], tail[k + 1]
                take = min(size - done, closed - spot)
                for c, v in zip(rows, (doc, done, take, sequence, spot - opened, ids[4 * done: 4 * (done + take)])):
                    rows[c].append(v)
                done += take
        doc = np.array(rows["doc"], np.int64)
        return pa.table({"id": table["id"].take(pa.array(doc)), "start": pa.array(rows["start"], pa.int64()),
                         "length": pa.array(rows["length"], pa.int64()), "doc_tokens": pa.array(n[doc]),
                         "sequence_id": pa.array(rows["sequence"], pa.int64()),
                         "offset": pa.array(rows["offset"], pa.int64()), "ids": pa.array(rows["ids"], pa.binary())})
    return cut


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = 2_048,
                   end_id: int = 1, stretch_tokens: int = 4_000_000) -> DataFrame:
    """Token pieces of all documents, laid out in sequences of at most ``length`` tokens without padding.

    ``tokenizer`` is the path of a tokenizers file, readable on every executor,
    whose tokens end at white space.  Each document's ids end with ``end_id``.
    Returns one row per piece: ``id``, ``start`` (ids of its document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (tokens before
    it in its sequence) and ``ids`` (little-endian unsigned 32-bit).

    The curve is cut into stretches of about ``stretch_tokens`` tokens, one
    task each; copies of a text are told apart by a hash of key and length, so
    they spread over several stretches.  A null text is an empty one, of one
    token.  A null key stays null.  Every row is packed, repeated ones too; an
    empty table gives no pieces.
    """
    tie = F.xxhash64(F.col(key), F.monotonically_increasing_id())
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), tie.alias("tie"))
    tokens = stored(rows.mapInArrow(_tokenized(tokenizer, end_id), "id long, curve long, n long, ids binary"), "tokens")
    total = tokens.agg(F.sum("n")).first()[0] or 0
    stretches = -(-total // stretch_tokens) or 1
    inner = [i / stretches for i in range(1, stretches)]
    bounds = np.array(tokens.agg(F.percentile_approx("curve", inner, 100 * stretches)).first()[0] if inner else [], np.int64)

    @F.pandas_udf("long")
    def bucket(curve: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, curve.to_numpy(), side="left"))

    dealt = tokens.withColumn("bucket", bucket("curve"))
    sizes = dict(dealt.groupBy("bucket").agg(F.sum("n")).orderBy("bucket").toArrow().to_pandas().itertuples(index=False))
    first = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    return dealt.groupBy("bucket").applyInArrow(
        _cut(first, total, length), "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
