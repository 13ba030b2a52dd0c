"""Spelling variants against a comparison of all words with each other. The words are made up for the tests."""

import random
from collections import Counter

import pytest

from ledgerflow.llm.spelling_variants import letter_runs, spelling_variants


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(words, letters, count, ratio=10):
    n = {w: c for w, c in Counter(words).items() if len(w) >= letters and c >= count}
    near = {w: [v for v in n if one_letter_apart(w, v)] for w in n}
    form = {w: min(v, key=lambda x: (-n[x], x)) if v else None for w, v in near.items()}
    form = {w: f if f and n[f] >= ratio * n[w] else None for w, f in form.items()}
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


@pytest.mark.parametrize("letters,words_each", [(1, 60), (4, 50_000)])
def test_variants_are_those_of_a_full_comparison(spark, letters, words_each):
    rng = random.Random(letters + words_each)
    stems = ["".join(rng.choice("aeéntzÿ") for _ in range(rng.randrange(1, 8))) for _ in range(60)]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([1, 3, 200])
        for _ in range(6):
            at = rng.randrange(len(stem) + 1)
            words += [stem[:at] + rng.choice(["", "e", "ß", "tt"]) + stem[at + rng.randrange(2):]] * rng.choice([1, 2, 15])
    words = [w for w in words if w]
    rows = spark.createDataFrame([(w, 0) for w in words] + [(None, 0)], "word string, n int")
    found = spelling_variants(rows, least_letters=letters, words_each=words_each)
    assert {tuple(r) for r in found.collect()} == expected(words, letters, 2)


def test_words_of_odd_texts(spark):
    texts = [(1, "The STRASSE, Éclairs; naïveté"), (2, None), (3, ""), (4, "b" * 200_000 + " ×÷aaaaaa"), (4, "İstanbul")]
    docs = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, word string")
    runs = letter_runs(docs)
    assert sorted((r.id, r.word) for r in runs.collect()) == [
        (1, "naïveté"), (1, "strasse"), (1, "Éclairs"), (4, "b" * 200_000), (4, "stanbul"), (4, "×÷aaaaaa")]
    assert spelling_variants(runs.limit(0)).count() == 0
    long = runs.where("id = 4").unionByName(runs.where("id = 4"))
    assert spelling_variants(long).count() == 3
