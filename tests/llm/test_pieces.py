"""Token ids by merge rounds against the sentencepiece library."""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerflow.llm import piece_merges
from ledgerflow.llm.queries import encoded_texts
from tests.llm.samples import odd_docs


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def check(spark, model_file, texts):
    library = SentencePieceProcessor(model_file=model_file)
    rows = piece_merges.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model_file)
    for r in rows.collect():
        ids = library.encode(texts[r.id] or "")
        assert r.ids == ids and r.decoded == library.decode(ids), texts[r.id][:200]


def test_ids_equal_those_of_the_library(spark, model_file):
    rng = random.Random(7)
    letters = "abcde fghinoprst  ▁é\n=-_.,;0123日本𝔘\0"
    drawn = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(2000)]
    crowded = ["".join(rng.choice("aeint") for _ in range(rng.randrange(400))) for _ in range(300)]
    check(spark, model_file, [None, "", " ", "▁", "  x ", "<s> </s> <0x0A>", "\r\n", "ﬁ ½ é", *drawn, *crowded])


def test_long_texts_and_long_words(spark, model_file, monkeypatch):
    words = "in the beginning was a river of stones and everyone went walking there".split()
    rng = random.Random(8)
    text = [rng.choice(words) for _ in range(60_000)]
    check(spark, model_file, [" ".join(text), "".join(text), "a" * 100_001, "=-" * 50_000, "日" * 9999])
    model = piece_merges.model_at(model_file)
    monkeypatch.setattr(piece_merges, "LONGEST_PART", 50)
    parts = list(model.parts(" ".join(text[:2000])))
    assert len(parts) > 100 and "".join(parts) == " ".join(text[:2000])
    assert (model.encode(parts)[0] == model.encode([" ".join(text[:2000])])[0]).all()


def test_odd_rows_and_checksums(spark, model_file, tmp_path):
    docs = odd_docs(spark)
    assert piece_merges.encode_texts(docs, model_file).count() == docs.count()
    assert piece_merges.encode_texts(docs.limit(0), model_file).count() == 0
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    library = SentencePieceProcessor(model_file=model_file)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in encoded_texts(spark, str(tmp_path)).collect():
        ids = library.encode(texts[r.doc_id])
        assert tuple(r)[1:] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
