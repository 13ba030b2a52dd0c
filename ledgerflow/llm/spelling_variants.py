"""Words of a corpus grouped with their rare misspellings, one letter apart.

One inserted, deleted or replaced letter raises at most one letter count of a
word by one and lowers at most one.  Words are arranged in a trie by the counts
of successive groups of letters, and a depth-first search follows all branches
within that budget.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerflow.llm.storage import ascii_lower, stored

LETTERS = r"A-Za-zÀ-ÿ"
# Frequent letters have a group of their own; all letters not named here form the last group.
GROUPS = ["e", "n", "a", "t", "i", "o", "r", "h", "s", "u", "l", "c", "d", "fgb", "mzwy", "qxvpkj"]
LEAF = 16
FOUND = "word string, n long, n_near long, best struct<rank: long, form: string>"


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least_letters: int = 7) -> DataFrame:
    """Every run of letters (A-Z, a-z, À-ÿ) of at least ``least_letters``: ``id``, ``word`` with A-Z in lower case.

    A run that occurs several times comes as often.  Null and empty texts have none.
    """
    runs = F.regexp_extract_all(ascii_lower(F.col(text)), F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    return docs.select(F.col(key).alias("id"), F.explode(runs).alias("word"))


def _group_counts(word: str = "word") -> list:
    """How many letters of each group a word has."""
    named = [F.length(word) - F.length(F.translate(word, g, "")) for g in GROUPS]
    return [*named, F.length(F.translate(word, "".join(GROUPS), ""))]


class Trie:
    """Words by the letter counts of successive groups, searched for words one letter apart."""

    def __init__(self, words: list[str], counts: np.ndarray):
        self.counts = counts
        letters = [w.encode("latin-1") for w in words]
        self.length = np.array([len(w) for w in letters])
        self.begin = np.cumsum(self.length) - self.length
        self.letters = np.frombuffer(b"".join(letters), dtype=np.uint8)
        self.found: list[tuple[np.ndarray, np.ndarray]] = []

    def search(self, held: np.ndarray, asking: np.ndarray, more: np.ndarray, less: np.ndarray, level: int = 0) -> None:
        """Find the pairs of a word in ``asking`` and one in ``held`` that are one letter apart.

        ``more`` and ``less`` say which of the asking words have already used
        their surplus and their deficit above this node.
        """
        if len(held) <= LEAF or level == self.counts.shape[1]:
            step = max(1, 200_000 // len(held))
            for i in range(0, len(asking), step):
                part = slice(i, i + step)
                self._verify(held, asking[part], more[part], less[part], level)
            return
        there, wanted = self.counts[held, level], self.counts[asking, level]
        for count in np.unique(there):
            surplus, deficit = wanted == count + 1, wanted == count - 1
            go = (wanted == count) | surplus & ~more | deficit & ~less
            if go.any():
                self.search(held[there == count], asking[go], (more | surplus)[go], (less | deficit)[go], level + 1)

    def _verify(self, held: np.ndarray, asking: np.ndarray, more: np.ndarray, less: np.ndarray, level: int) -> None:
        x, y = self.counts[asking, level:], self.counts[held, level:]
        # Surplus and deficit together, then one less the other.
        both = sum(np.abs(x[:, i, None] - y[None, :, i]) for i in range(x.shape[1])) if x.shape[1] else 0
        net = x.sum(1)[:, None] - y.sum(1)[None]
        a, b = np.nonzero((both + net <= 2 - 2 * more[:, None]) & (both - net <= 2 - 2 * less[:, None]))
        a, b = asking[a], held[b]
        same = self._alike(a, b, 1) + self._alike(a, b, -1)
        near = (same >= np.maximum(self.length[a], self.length[b]) - 1) & (a != b)
        self.found.append((a[near], b[near]))

    def _alike(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many letters of the words agree from the start (``step`` 1) or from the end (-1)."""
        shorter = np.minimum(self.length[a], self.length[b])
        x, y = (self.begin[w] if step > 0 else self.begin[w] + self.length[w] - 1 for w in (a, b))
        alike, open_ = np.zeros(len(a), dtype=np.int64), np.flatnonzero(shorter)
        while len(open_):
            at = alike[open_] * step
            open_ = open_[self.letters[x[open_] + at] == self.letters[y[open_] + at]]
            alike[open_] += 1
            open_ = open_[alike[open_] < shorter[open_]]
        return alike


def _near(group: pa.Table) -> pa.Table:
    """The words of one subtree, and what is near them among themselves and among the visiting words."""
    group = group.sort_by("word")
    words, n = group.column("word").to_pylist(), group.column("n").to_numpy()
    counts = np.stack([c.to_numpy() for c in group.select([c for c in group.column_names if c.startswith("g_")]).columns], 1)
    trie, visits = Trie(words, counts), group.column("visits").to_numpy(zero_copy_only=False)
    own, free = np.flatnonzero(~visits), np.zeros(len(words), dtype=bool)
    if len(own):
        trie.search(own, np.arange(len(words)), free, free)
    a, b = (np.concatenate([f[i] for f in trie.found] or [np.zeros(0, np.int64)]) for i in (0, 1))
    # The visited words don't visit in return: count those pairs for both.
    a, b = np.concatenate([a, b[visits[a]]]), np.concatenate([b, a[visits[a]]])
    order = np.lexsort((b, -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.diff(a, prepend=-1))
    a, best, near = a[first], b[first], np.diff(first, append=len(a))
    names = group.column("word").combine_chunks()
    form = pa.StructArray.from_arrays([pa.array(-n[best]), names.take(pa.array(best))], ["rank", "form"])
    return pa.table({"word": names.take(pa.array(a)), "n": pa.nulls(len(a), pa.int64()), "n_near": pa.array(near), "best": form})


def spelling_variants(words: DataFrame, word: str = "word", least_letters: int = 7, least_count: int = 2,
                      ratio: int = 10, words_each: int = 50_000) -> DataFrame:
    """The distinct words with the more frequent word that each is probably a misspelling of.

    ``words`` has a row per occurrence.  Words with fewer than ``least_letters``
    letters or ``least_count`` occurrences are left out.  Returns ``word``,
    ``n`` (occurrences), ``n_near`` (words one inserted, deleted or replaced
    letter apart), ``form`` (of these the most frequent one, the first in code
    point order if several are, if it is at least ``ratio`` times as frequent
    as the word; else null), ``form_n`` and ``root``, to which the forms lead.

    Words consist of the letters that ``letter_runs`` gives; null words are left
    out.  Repeated rows count as occurrences.  An empty table gives an empty result.

    The top levels of the trie cut it into subtrees of up to ``words_each``
    words, one per task; there are as many top levels as that takes.  A word also visits the
    subtrees after its own that its budget allows.
    """
    counts = words.where(F.col(word).isNotNull() & (F.length(word) >= least_letters)).groupBy(F.col(word).alias("word")).agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    groups = [f"g_{i}" for i in range(len(GROUPS) + 1)]
    most = Observation()
    known = stored(counts.select("word", "n", *[c.cast("int").alias(g) for g, c in zip(groups, _group_counts())]).observe(
        most, F.max("n").alias("n")), "words")

    top = 0
    while top < len(groups):
        top += 1
        largest = known.groupBy(*groups[:top]).count().agg(F.max("count")).first()[0] or 0
        if largest <= words_each:
            break
    # Own subtree first, then those that one letter more, one less or both lead to, if they come later.
    own = [F.col(g) for g in groups[:top]]
    moves = [[0] * top]
    for up in range(-1, top):
        for down in range(-1, top):
            move = [(i == up) - (i == down) for i in range(top)]
            if up != down and move > [0] * top:
                moves.append(move)
    visits = [F.struct(F.array(*[c + F.lit(d) for c, d in zip(own, move)]).alias("subtree"), F.lit(any(move)).alias("visits"))
              for move in moves]
    sent = known.withColumn("visit", F.explode(F.array(*visits))).select("*", "visit.*").drop("visit")
    near = sent.groupBy("subtree").applyInArrow(_near, FOUND)

    alone = known.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<rank: long, form: string>").alias("best"))
    found = near.unionByName(alone).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    found = stored(found.select("word", "n", "n_near", F.when(is_form, F.col("best.form")).alias("form"),
                                F.when(is_form, -F.col("best.rank")).alias("form_n")), "near-words")
    # Each form is ``ratio`` times as frequent as the one before, so few steps lead to the last. Each round doubles them.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    steps = log(max(2, most.get["n"] or 0), ratio)
    for _ in range(ceil(log(max(1.0, steps), 2)) + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
