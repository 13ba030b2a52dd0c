"""Language of every word of a text by a linear-chain conditional random field.

A word's features are its hashed self (the lexicon), its affixes, and its
letter n-grams.  Their weights and those of moves between
languages are learned together.  Forward-backward sums then give each word's
languages in the light of its neighbours, so short runs of another language
are found, and single ambiguous words are not mistaken for one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.chains import forward_backward
from ledgerflow.llm.words import Words, mix, slices

BUCKETS = 1 << 16
EDGE = 1


def word_features(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the chosen words, one word after the other, and where each word's begin.

    They are the word itself and its n-grams of three and four bytes, with a
    mark at either edge, so those at the edges tell how the word begins and ends.
    """
    sizes = words.ends[which] - words.starts[which]
    room = sizes + 2  # with an edge mark on both sides
    begin = np.cumsum(room) - room
    letters = np.full(room.sum() + 3, EDGE, np.uint64)
    inner = np.arange(sizes.sum()) + np.repeat(words.starts[which] - (np.cumsum(sizes) - sizes), sizes)
    raw = words.data[inner]
    letters[np.arange(sizes.sum()) + np.repeat(begin + 1 - (np.cumsum(sizes) - sizes), sizes)] = np.where(
        (raw >= 65) & (raw <= 90), raw + 32, raw)
    two = letters[:-1] << np.uint64(8) | letters[1:]
    three = two[:-1] << np.uint64(8) | letters[2:]
    four = three[:-1] << np.uint64(8) | letters[3:]
    spot = np.arange(room.sum())
    left = np.repeat(begin + room, room) - spot
    grams = np.stack([three[:len(spot)], four[:len(spot)] | np.uint64(1 << 40)], axis=1)
    fits = np.stack([left >= 3, left >= 4], axis=1)
    counts = np.add.reduceat(fits.sum(axis=1), begin) if len(begin) else np.zeros(0, int)
    features = (mix(grams[fits]) & np.uint64(BUCKETS - 1)).astype(np.int64)
    at = np.cumsum(counts) - counts
    return np.insert(features, at, (words.hashes[which] & np.uint64(BUCKETS - 1)).astype(np.int64)), at + np.arange(len(at))


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word the number of its kind, and one example of each kind."""
    codes, kinds = pd.factorize(words.hashes)
    example = np.zeros(len(kinds), np.int64)
    example[codes] = np.arange(len(codes))
    return codes, example


class LanguageModel:
    """Feature weights, and weights of moves between neighbouring words' languages."""

    def __init__(self, languages: list[str]):
        n = len(languages)
        self.languages = languages
        self.features = np.zeros((BUCKETS, n), np.float32)
        self.moves = np.where(np.eye(n, dtype=bool), 2.0, 0.0).astype(np.float32)

    def _weights(self, scores: np.ndarray) -> np.ndarray:
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30)).astype(np.float32)

    def fit(self, texts: list[str], labels: list[int], steps: int = 30, rate: float = 0.4, seed: int = 11) -> None:
        """Maximise the likelihood of the labels by gradient steps scaled per weight.

        Besides the texts themselves, sequences spliced from pieces of several
        texts are learned from, so that moves between languages occur.
        """
        words = Words(pa.array(texts, pa.large_string()))
        codes, example = _distinct(words)
        features, begin = word_features(words, example)
        of = np.repeat(np.arange(len(example)), np.diff(begin, append=len(features)))
        truth = np.repeat(labels, words.counts)
        random = np.random.default_rng(seed)
        cuts = np.flatnonzero(random.random(len(codes)) < 1 / 20)
        pieces = np.split(np.arange(len(codes)), cuts)
        random.shuffle(pieces)
        spliced = np.concatenate(pieces)
        order = np.concatenate([np.arange(len(codes)), spliced])
        lengths = np.concatenate([words.counts, np.diff(np.append(np.arange(0, len(spliced), 200), len(spliced)))])
        codes, truth, n = codes[order], truth[order], len(self.languages)
        right = np.eye(n, dtype=np.float32)[truth]
        later = np.ones(len(codes), dtype=bool)
        later[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
        after = np.flatnonzero(later)
        seen_moves = np.bincount(truth[after - 1] * n + truth[after], minlength=n * n).reshape(n, n)
        size_f, size_m = np.full_like(self.features, 1e-6), np.full_like(self.moves, 1e-6)
        for _ in range(steps):
            scores = np.add.reduceat(self.features[features], begin, axis=0)
            _, shares, moved = forward_backward(self._weights(scores)[codes], lengths, np.exp(self.moves),
                                                np.ones(n, np.float32))
            error = right - shares
            kinds = np.stack([np.bincount(codes, error[:, i], len(example)) for i in range(n)], axis=1)
            slope = np.stack([np.bincount(features, kinds[of, i], BUCKETS) for i in range(n)], axis=1) - 0.05 * self.features
            size_f += slope ** 2
            self.features += (rate * slope / np.sqrt(size_f)).astype(np.float32)
            slope = seen_moves - moved
            size_m += slope ** 2
            self.moves += (rate * slope / np.sqrt(size_m)).astype(np.float32)

    def word_shares(self, words: Words) -> np.ndarray:
        """Each word's probability of each language."""
        if not len(words.hashes):
            return np.zeros((0, len(self.languages)), np.float32)
        codes, example = _distinct(words)
        features, begin = word_features(words, example)
        kinds = self._weights(np.add.reduceat(self.features[features], begin, axis=0))
        return forward_backward(kinds[codes], words.counts, np.exp(self.moves), np.ones(len(self.languages), np.float32))[1]


def fit_languages(labelled: DataFrame, key: str, text: str, lang: str, rows_each: int = 60) -> LanguageModel | None:
    """A model of the languages in ``labelled``, from at most ``rows_each`` whole texts of each; None without any.

    The texts are those whose keys have the smallest hashes.
    """
    from pyspark.sql import Window

    order = Window.partitionBy(lang).orderBy(F.xxhash64(key), key)
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    chosen = rows.select(key, lang).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= rows_each)
    ids = [r[0] for r in chosen.select(key).collect()]
    sample = rows.where(F.col(key).isin(ids)).select(F.col(lang).cast("string"), text).limit(2 * len(ids)).collect() if ids else []
    sample = sorted((a, b) for a, b in sample if b.strip())
    if not sample:
        return None
    languages = sorted({a for a, _ in sample})
    model = LanguageModel(languages)
    model.fit([b for _, b in sample], [languages.index(a) for a, _ in sample])
    return model


def _labelled(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = pa.array(model.languages)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                shares = model.word_shares(words)
                ends = np.cumsum(words.counts)
                sums = np.vstack([np.zeros(shares.shape[1]), np.cumsum(shares, axis=0, dtype=np.float64)])
                mean = (sums[ends] - sums[ends - words.counts]) / np.maximum(words.counts, 1)[:, None]
                best = mean.argmax(axis=1)
                letters = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\p{L}"), False)
                score = np.where(np.asarray(letters), mean[np.arange(len(best)), best], 0).clip(0, 1)
                label = shares.argmax(axis=1) if len(shares) else np.zeros(0, int)
                turn = np.ones(len(label), dtype=bool)
                turn[1:] = label[1:] != label[:-1]
                turn[(ends - words.counts)[words.counts > 0]] = True
                at = np.flatnonzero(turn)
                runs = pa.StructArray.from_arrays([names.take(pa.array(label[at])), pa.array(
                    np.diff(at, append=len(label)), pa.int32())], ["lang", "words"])
                offsets = pa.array(np.searchsorted(at, np.concatenate([[0], ends])), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pc.if_else(letters, names.take(pa.array(best)), "und"), pa.array(score),
                     pa.ListArray.from_arrays(offsets, runs)], ["id", "lang", "score", "runs"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``lang``, ``score`` and ``runs`` of every row.

    ``lang`` is the language with the most words, ``score`` its expected share
    of them (0 to 1), ``runs`` the neighbouring words of one language with
    their number.  A null text or one without a letter is ``und`` with score 0;
    so is every text if there is no model.  Repeated rows and null keys are
    kept.  Texts are read whole.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = f"id {dict(rows.dtypes)['id']}, lang string, score double, runs array<struct<lang:string,words:int>>"
    if model is None:
        nothing = F.array().cast("array<struct<lang:string,words:int>>")
        return rows.select("id", F.lit("und").alias("lang"), F.lit(0.0).alias("score"), nothing.alias("runs"))
    return rows.mapInArrow(_labelled(model), kind)


def language_column(model: LanguageModel, text: str = "text") -> Column:
    """``lang`` and ``score`` of a text as a struct, as in ``identify_languages``; only the text is sent to Python."""
    label = _labelled(model)

    @F.arrow_udf("lang string, score double")
    def found(texts: pa.Array) -> pa.Array:
        parts = list(label([pa.RecordBatch.from_arrays([pa.nulls(len(texts)), texts], ["id", "text"])]))
        columns = [pa.concat_arrays([p.column(c) for p in parts]) if parts else pa.array([], t)
                   for c, t in (("lang", pa.string()), ("score", pa.float64()))]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    return found(F.col(text))
