"""Small made-up texts and vectors for the tests."""

import re

import numpy as np

WORDS = {"en": "the of and over river stone walking brightly garden house winter morning".split(),
         "de": "der die und über fluss stein gehend hell garten häuser früh morgen".split()}


def text(lang: str, n: int, seed: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], n))


def odd_docs(spark):
    """Null and empty texts, ties, repeated rows, null keys and columns whose names the operators also use."""
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, text("en", 60, 1), "a", 0), (2, None, "a", 0), (3, "", None, 0), (4, text("en", 60, 1), "b", 0),
            (4, text("en", 60, 1), "b", 0), (None, text("de", 40, 2), None, 0), (6, "\n\n \n", "c", 0), (7, long, "c", 0),
            (8, long + " end", "c", 0), (9, "12 !", "a", 0), (10, "One", "a", 0)]
    return spark.createDataFrame([(*r, 1, 2, 3) for r in rows],
                                 "doc_id long, text string, source string, n int, id int, epoch int, removed_lines int")


def words(s):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), s or ""))
