"""From raw documents to packed training sequences, one stage after the other.

``run(spark, data_dir)`` reads ``documents`` from ``data_dir`` and returns the
packed sequences.  Each stage gets what the one before it kept and is written
to the shared folder, so a restart or a lost executor goes back one stage at
most.  All stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.curve_packing import pack_documents
from ledgerflow.llm.language_crf import fit_languages, language_column
from ledgerflow.llm.line_dedup import remove_shared_passages
from ledgerflow.llm.ngram_join import similar_texts
from ledgerflow.llm.storage import free_name, stored
from ledgerflow.llm.temperature_mixing import mix_sources
from ledgerflow.session import job

LEAST_SHARE = 0.35


@job
def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters, and those in which no language has LEAST_SHARE of the words.

    The model learns from the documents that have a ``lang``.  If none has, every text with a letter stays.
    """
    model = fit_languages(docs, "doc_id", "text", "lang")
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = free_name(docs, "found")
    known = (F.col(f"{found}.lang") != "und") & (F.col(f"{found}.score") >= LEAST_SHARE)
    return docs.withColumn(found, language_column(model)).where(known).select(docs.columns)


@job
def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that an earlier document has, and documents of which nothing is left."""
    edited = remove_shared_passages(docs)
    changed = F.col(edited.columns[-1]) > 0
    left = edited.where(~changed | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")))
    return left.select(docs.columns)


@job
def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies: five-word sequences, 80% in common.

    If several rows have one id, they go only if each of them is a copy of another document.
    """
    copies = similar_texts(docs, width=5, percent=80).groupBy(F.col("id").alias("doc_id")).agg(
        F.every(F.col("id") != F.col("component")).alias("copy")).where("copy")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


@job
def to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, so that large sources weigh less. None is lost."""
    return mix_sources(docs, most_epochs=2.0).select(docs.columns)


@job
def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents' tokens out in sequences of 2048, similar documents next to each other."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", known_language),
    ("line dedup", without_repeated_passages),
    ("n-gram Jaccard join", one_of_each_group),
    ("mixing sources", to_target_weights),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
