"""What tasks hold in memory besides their results."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerflow.llm.curve_packing import WordTokenizer
from ledgerflow.llm.words import Words


def test_words_need_little_more_room_than_their_text():
    texts = pa.array(["some words of a text " * 5_000] * 20)
    tracemalloc.start()
    words = Words(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * len(words.data)


def test_a_word_has_one_hash_wherever_it_stands():
    long = "x" * 200_000
    hashes = Words(pa.array([f"one {long} two", None, "word " * 30_000 + "two", f"{long} ONE"])).hashes
    assert hashes[0] == hashes[-1] and hashes[1] == hashes[-2] and hashes[2] == hashes[-3]
    assert len(np.unique(hashes)) == 4


def test_known_words_take_little_room():
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = pa.array([" ".join(f"w{i}" for i in range(at, at + 20_000)) for at in (0, 10_000, 30_000)])
    tracemalloc.start()
    for i in range(len(texts)):
        tokenizer.encode(texts.slice(i, 1))
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(tokenizer.known) == 50_000 and kept < 80 * 50_000


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes], pa.int64())], ["size"])

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 40_000_000 and max(found) < 12_000_000
