"""Hidden Markov language model: Baum-Welch over all training texts, exact sequence likelihoods.

Hidden states emit word classes.  The most frequent words are classes of their
own; the others share classes by their last letters.  Within a class, a word's
probability follows from its count.  Every text ends with an end token.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.chains import forward_backward
from ledgerflow.llm.storage import stored
from ledgerflow.llm.words import Words, mix, slices

SHARED = 4_096
OWN = 16_384
KNOWN = 262_144
END = np.uint64(0)
FLUSH = 1_000_000


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and shared class of every token, end tokens included, and tokens per text."""
    words = Words(texts)
    ends = np.cumsum(words.counts)
    last = np.zeros(len(words.hashes), np.uint64)
    for back in (1, 2, 3):
        at = np.maximum(words.ends - back, 0)
        inside = words.ends - back >= words.starts
        last = last << np.uint64(8) | np.where(inside, words.data[at] if len(at) else 0, 0).astype(np.uint64)
    hashes = np.maximum(words.hashes, np.uint64(1))
    return (np.insert(hashes, ends, END), np.insert((mix(last) % np.uint64(SHARED)).astype(np.int64), ends, 0),
            words.counts + 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of distinct tokens, combined over several slices before they are sent on."""
    def combined(parts):
        token, kind, n = (np.concatenate(x) for x in zip(*parts))
        token, first, where = np.unique(token, return_index=True, return_inverse=True)
        return token, kind[first], np.bincount(where, n).astype(np.int64)

    held, size = [], 0
    for batch in batches:
        for part in slices(batch, "text"):
            token, kind, _ = _tokens(part.column("text"))
            held.append(combined([(token, kind, np.ones(len(token)))]))
            size += len(held[-1][0])
            if size > FLUSH:
                held = [combined(held)]
                size = len(held[0][0])
                if size > FLUSH // 2:
                    yield _counts(held.pop())
                    size = 0
    if held:
        yield _counts(combined(held))


def _counts(rows) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[0].view(np.int64)), pa.array(rows[1].astype(np.int32)),
                                       pa.array(rows[2])], ["token", "kind", "n"])


@dataclass
class Vocabulary:
    """Counts of the most frequent tokens, in the order of their hashes, and totals of all classes.

    ``own`` is the number of each token's own class, or -1.  Its size doesn't
    grow with the corpus; counts of other tokens are joined from the full table.
    """

    token: np.ndarray
    count: np.ndarray
    own: np.ndarray
    total: int
    distinct: int
    class_total: np.ndarray
    class_distinct: np.ndarray

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.token, tokens), len(self.token) - 1)
        return at, self.token[at] == tokens


def _vocabulary(table: DataFrame) -> Vocabulary:
    total, distinct = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = table.orderBy(F.desc("n"), "token").limit(KNOWN).toArrow()
    token, count, kind = (np.asarray(top[c]) for c in ("token", "n", "kind"))
    token = token.view(np.uint64)
    own = np.full(len(token), -1)
    own[:OWN] = np.arange(min(OWN, len(token)))
    if not (token == END).any():  # nothing to learn from
        token, count, own, kind = (np.append(a, b) for a, b in ((token, END), (count, 0), (own, 0), (kind, 0)))
    own[token == END] = np.where(own[token == END] < 0, OWN - 1, own[token == END])
    kinds = table.groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).toArrow()
    totals, sizes = np.zeros(OWN + SHARED), np.zeros(OWN + SHARED)
    totals[OWN + np.asarray(kinds["kind"])], sizes[OWN + np.asarray(kinds["kind"])] = kinds["n"], kinds["v"]
    mine = own >= 0
    np.subtract.at(totals, OWN + kind[mine], count[mine])
    np.subtract.at(sizes, OWN + kind[mine], 1)
    np.add.at(totals, own[mine], count[mine])
    order = np.argsort(token)
    return Vocabulary(token[order], count[order], own[order], total, distinct, totals, np.maximum(sizes, 0))


def _encode(words: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Classes of each text's tokens, what is known of their counts, and the tokens whose count isn't at hand."""
    within = np.log10(words.class_total + 0.5 * (words.class_distinct + 1))
    logs = np.log10(words.count + 0.5)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                token, kind, sizes = _tokens(part.column("text"))
                at, known = words.find(token)
                own = np.where(known, words.own[at], -1)
                classes = np.where(own >= 0, own, OWN + kind)
                ends = np.cumsum(sizes)
                total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], ends])])
                rare = token[~known].view(np.int64)
                edges = np.concatenate([[0], np.cumsum(total(~known))]).astype(np.int32)
                packed = classes.astype("<u2")
                where = pa.array(np.concatenate([[0], ends]).astype(np.int32) * 2).buffers()[1]
                yield pa.RecordBatch.from_arrays([
                    part.column("row"), part.column("id"), part.column("learn"), pa.array(sizes),
                    pa.array(total(known & (words.count[at] > 0)).astype(np.int64)),
                    pa.array(total(np.where(known, logs[at], 0.0))),
                    pa.array(total(np.where(own >= 0, -logs[at], -within[classes]))),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(rare)),
                    pa.Array.from_buffers(pa.binary(), len(sizes), [None, where, pa.py_buffer(packed)])],
                    ["row", "id", "learn", "n_tokens", "known", "logs", "inner", "rare", "classes"])
    return run


@dataclass
class HiddenStates:
    begin: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # a row per state, a column per class

    def sums(self, classes: np.ndarray, lengths: np.ndarray, learn: bool):
        weights = self.emits.T[classes].astype(np.float32 if learn else np.float64)
        kind = weights.dtype
        return forward_backward(weights, lengths, self.moves.astype(kind), self.begin.astype(kind), learn)

    def expected(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expected counts: emissions by class, then moves, then first states; a row for each, a column per state."""
        _, shares, moved = self.sums(classes, lengths, True)
        states = len(self.begin)
        emitted = np.stack([np.bincount(classes, shares[:, s], OWN + SHARED) for s in range(states)], axis=1)
        first = shares[(np.cumsum(lengths) - lengths)[lengths > 0]].sum(axis=0, dtype=np.float64)
        return np.vstack([emitted, moved, first])


def _states(counts: np.ndarray, usual: np.ndarray, strength: float = 200.0) -> HiddenStates:
    """Probabilities from expected counts, drawn towards the usual shares of the classes."""
    states = counts.shape[1]
    emitted, moved, first = counts[:len(usual)].T, counts[len(usual):-1], counts[-1]
    emits = (emitted + strength * usual) / (emitted.sum(axis=1, keepdims=True) + strength)
    moves = (moved + 1) / (moved.sum(axis=1, keepdims=True) + states)
    return HiddenStates((first + 1) / (first.sum() + states), moves, emits)


def _flat(column) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.frombuffer(x, "<u2") for x in column.to_pylist()]
    return np.concatenate(parts).astype(np.int64), np.array([len(p) for p in parts])


def _first_guess(classes: np.ndarray, lengths: np.ndarray, usual: np.ndarray, states: int, steps: int) -> HiddenStates:
    """States from a sample: texts with unlike words start in different states, then Baum-Welch steps."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    spots = 512
    table = np.sqrt(np.bincount(text * spots + classes % spots, minlength=len(lengths) * spots).reshape(-1, spots))
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    seeds = [int(np.argmax(lengths))]
    for _ in range(states - 1):
        alike = (table @ table[seeds].T).max(axis=1)
        alike[lengths < np.median(lengths)] = 2
        seeds.append(int(np.argmin(alike)))
    centres = table[seeds]
    for _ in range(5):
        state = (table @ centres.T).argmax(axis=1)
        centres = np.stack([table[state == s].sum(axis=0) + 1e-3 * centres[s] for s in range(states)])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    of = state[text]
    counts = np.zeros((len(usual) + states + 1, states))
    np.add.at(counts, (classes, of), 1.0)
    counts[len(usual):-1] = np.diag(np.bincount(of, minlength=states)) * 0.9 + len(of) * 0.1 / states ** 2
    counts[-1] = np.bincount(state, minlength=states)
    model = _states(counts, usual)
    for _ in range(steps):
        model = _states(model.expected(classes, lengths), usual)
    return model


def _expected_counts(model: HiddenStates) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        counts = np.zeros((OWN + SHARED + len(model.begin) + 1, len(model.begin)))
        for batch in batches:
            for part in slices(batch, "classes"):
                counts += model.expected(*_flat(part.column("classes")))
        rows = np.flatnonzero(counts.any(axis=1))
        for s in range(len(model.begin)):
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.full(len(rows), s)), pa.array(counts[rows, s])],
                                             ["at", "state", "n"])
    return run


def _score(model: HiddenStates) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            for part in slices(batch, "classes"):
                logs, _, _ = model.sums(*_flat(part.column("classes")), False)
                columns = [part.column(c) for c in ("row", "id", "learn", "n_tokens", "known", "logs", "inner", "rare")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(logs / math.log(10))],
                                                 ["row", "id", "learn", "n_tokens", "known", "logs", "inner", "rare", "path"])
    return run


def score_texts(docs: DataFrame, learn: str, key: str = "doc_id", text: str = "text", states: int = 4,
                rounds: int = 2, sample_rows: int = 1_000) -> DataFrame:
    """Log10 probability of every text under a hidden Markov model and under single token counts.

    The models learn from all texts that satisfy the SQL condition ``learn``:
    first all token counts, then ``rounds`` Baum-Welch passes whose expected
    counts are summed over all partitions.  Only the states' first guess comes
    from a sample of at most ``sample_rows`` texts.

    Returns, for each row, ``id``, ``learned``, ``n_tokens`` (with the end
    token), ``n_known`` (seen in training), ``train_tokens``, ``base_score``
    and ``score``.  A null text is an empty one: an end token alone.  Repeated
    rows and null keys are kept.  With nothing to learn from, every token is
    unknown.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text).alias("text"),
                       F.coalesce(F.expr(learn), F.lit(False)).alias("learn"))
    table = stored(rows.where("learn").select("text").mapInArrow(_count, "token long, kind int, n long").groupBy("token").agg(
        F.min("kind").alias("kind"), F.sum("n").alias("n")), "token-counts")
    words = _vocabulary(table)
    kind = dict(rows.dtypes)["id"]
    head = f"row long, id {kind}, learn boolean, n_tokens long, known long, logs double, inner double, rare array<long>"
    encoded = stored(rows.mapInArrow(_encode(words), f"{head}, classes binary"), "token-classes")

    usual = words.class_total + 0.5
    usual /= usual.sum()
    training = encoded.where("learn")
    sample = training.select("classes").orderBy(F.xxhash64("id"), "row").limit(sample_rows).toArrow()
    if len(sample):
        model = _first_guess(*_flat(sample["classes"]), usual, states, steps=6)
    else:
        model = _states(np.zeros((len(usual) + states + 1, states)), usual)
    for _ in range(rounds):
        sums = training.select("classes").mapInArrow(_expected_counts(model), "at long, state long, n double").groupBy(
            "at", "state").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros((len(usual) + states + 1, states))
        counts[np.asarray(sums["at"]), np.asarray(sums["state"])] = sums["n"]
        model = _states(counts, usual)
    scored = stored(encoded.mapInArrow(_score(model), f"{head}, path double"), "path-scores")

    asked = scored.select("row", F.explode("rare").alias("token")).groupBy("row", "token").count()
    found = asked.join(table.select("token", "n"), "token", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("count")).otherwise(0)).alias("more_known"),
        F.sum(F.col("count") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs"))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "id", F.col("learn").alias("learned"), "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(words.total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.lit(math.log10(words.total + 0.5 * (words.distinct + 1)))).alias("base_score"),
        (F.col("path") + logs + F.col("inner")).alias("score"))
