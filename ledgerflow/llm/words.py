"""Words and word shingles of Arrow text columns as 64-bit hashes, by array operations.

A word is a run of characters other than space and the control characters
tab to carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
HASHED_BYTES = 1 << 16
_rng = np.random.default_rng(20_240_229)
_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_PLACE = _rng.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch that hold about SLICE_BYTES of text each, whole rows only."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    part = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after the other, and where each text begins and ends. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[ends[0]: ends[-1]] if raw and len(texts) else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the power of 0 to n, modulo 2^64."""
    factors = np.full(n + 1, base)
    factors[0] = 1
    return np.cumprod(factors, out=factors)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word, wherever it stands.

    The running sums need many times the room of their text, so they are made for about HASHED_BYTES at a time.
    """
    hashes = np.zeros(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), HASHED_BYTES)), len(starts)))
    longest = int((ends[cuts[1:] - 1] - starts[cuts[:-1]]).max(initial=0))
    powers, back = _powers(_BASE, longest), _powers(_INVERSE, longest)
    for i, j in zip(cuts, cuts[1:]):
        part = data[starts[i]: ends[j - 1]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * powers[:len(part)], out=total[1:])
        first = starts[i:j] - starts[i]
        hashes[i:j] = (total[ends[i:j] - starts[i]] - total[first]) * back[first]
    return mix(hashes)


class Words:
    """The words of some texts: ``starts`` and ``ends`` in ``data``, ``counts`` per text, ``hashes``."""

    def __init__(self, texts: pa.Array):
        self.data, edges = text_bytes(texts)
        n = len(self.data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = _IN_WORD[self.data]
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        cut = edges[(edges > 0) & (edges < n)]
        first[cut] = inside[1:-1][cut]
        last[cut - 1] = inside[1:-1][cut - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.counts = np.diff(np.searchsorted(self.starts, edges))
        self.hashes = _word_hashes(self.data, self.starts, self.ends)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``width`` words.

    A text with fewer words has one run, all of it; a text without words has none.
    """
    words = Words(texts)
    h = words.hashes
    runs = np.zeros(max(0, len(h) - width + 1), dtype=np.uint64)
    for i in range(width):
        runs += h[i: i + len(runs)] * _PLACE[i]
    runs = mix(runs)
    at = 0
    for n in words.counts.tolist():
        if n >= width:
            yield np.unique(runs[at: at + n - width + 1])
        elif n:
            yield mix(np.array([(h[at: at + n] * _PLACE[:n]).sum(dtype=np.uint64) + np.uint64(n)]))
        else:
            yield np.zeros(0, dtype=np.uint64)
        at += n
