import corpus_pipeline

from tests.llm.samples import text


def test_texts_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "a clean text", None), (2, "été", None), (3, "12 !", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}


def test_repeated_passages_go_and_empty_documents_with_them(spark):
    passage = text("en", 40, 1)
    docs = spark.createDataFrame([(1, f"one\n{passage}", 9), (2, passage, 9), (3, f"three\n{passage}", 9), (4, "clean", 9)],
                                 "doc_id long, text string, n_chars int")
    kept = corpus_pipeline.without_repeated_passages(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(1, f"one\n{passage}", 9), (3, "three", 5), (4, "clean", 9)]
    assert corpus_pipeline.without_repeated_passages(spark, docs.drop("n_chars"), "").count() == 3


def test_a_clean_text_stays_when_its_id_is_also_that_of_a_copy(spark):
    first, other = text("en", 60, 1), text("de", 60, 2)
    docs = spark.createDataFrame([(1, first), (2, first), (2, other), (3, first + " end")], "doc_id long, text string")
    kept = {(r.doc_id, r.text) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()}
    assert kept >= {(1, first), (2, other)} and not any(i == 3 for i, _ in kept)


def test_mixing_and_packing_keep_every_document(spark):
    docs = spark.createDataFrame([(i, text("en", 30, i), "big" if i < 40 else "small") for i in range(50)],
                                 "doc_id long, text string, source string")
    mixed = corpus_pipeline.to_target_weights(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == 50
    assert corpus_pipeline.packed(spark, docs, "").select("doc_id").distinct().count() == 50
