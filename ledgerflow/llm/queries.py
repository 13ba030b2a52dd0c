"""The operators of this package applied to whole tables: ``f(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.curve_packing import pack_documents
from ledgerflow.llm.embedding_dedup import near_duplicate_vectors
from ledgerflow.llm.hidden_markov import score_texts
from ledgerflow.llm.html_layout import extract_text
from ledgerflow.llm.language_crf import fit_languages, identify_languages
from ledgerflow.llm.line_dedup import remove_shared_passages
from ledgerflow.llm.ngram_join import similar_texts
from ledgerflow.llm.piece_merges import encode_texts
from ledgerflow.llm.temperature_mixing import mix_sources
from ledgerflow.llm.url_templates import judge_urls
from ledgerflow.llm.vantage_trees import nearest
from ledgerflow.session import job


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@job
def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, the rule that fits it and whether to crawl it."""
    return judge_urls(_table(spark, data_dir, "pages"), "page_id")


@job
def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding."""
    return nearest(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "id % 20 = 0", k=20)


@job
def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences, with a checksum of each piece."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


@job
def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, with checksums of their ids and of the text they decode to."""
    found = encode_texts(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


@job
def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mixture: which copies of which documents go into which block."""
    return mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "source", "epoch", "block")


@job
def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that nearly coincide."""
    found = near_duplicate_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


@job
def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(_table(spark, data_dir, "pages")).withColumnRenamed("id", "page_id")


@job
def without_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_shared_passages(_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def _fold(key: str):
    """0 to 4, from a checksum of the key's text: a fixed split into training and held-out rows."""
    return F.crc32(F.col(key).cast("string")) % 5


@job
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from the labelled documents outside the held-out fold."""
    docs = _table(spark, data_dir, "documents")
    model = fit_languages(docs.where(_fold("doc_id") != 0), "doc_id", "text", "lang")
    found = identify_languages(docs, model)
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", (_fold("doc_id") == 0).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


@job
def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under a language model learned from the documents outside the held-out fold."""
    scored = score_texts(_table(spark, data_dir, "documents"), learn="crc32(cast(doc_id as string)) % 5 <> 1")
    return scored.select(F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


@job
def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word sequences."""
    found = similar_texts(_table(spark, data_dir, "documents"), width=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
