"""A training corpus from raw documents, in stages.

Each stage is a function of ``(spark, docs, data_dir)``.  Its result is written as Parquet
before the next stage reads it.  All stages but the last return the columns of the
documents they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.cotraining import KEEP_FROM, quality_scores
from tidemark.llm.language_mix import language_mixture, learn_languages
from tidemark.llm.packing import pack, token_pieces
from tidemark.llm.paragraph_dedup import repeated_passages, without_spans
from tidemark.llm.queries import END_TOKEN, SEQUENCE_TOKENS
from tidemark.llm.simhash_dedup import simhash_groups
from tidemark.llm.tables import saved, table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents of which one known language makes up half or more."""
    mixture = language_mixture(docs, learn_languages(docs))
    return docs.where(mixture("text")["score"] >= 0.5)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are very likely bad."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    good = quality_scores(docs, labels).where(F.col("score") >= KEEP_FROM)
    return docs.join(good.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one row of it if it occurs twice."""
    first = simhash_groups(docs, size=3, bits=3).where("doc_id = component_id")
    kept = docs.join(first.select("doc_id").distinct(), "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def passages_once(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut repeated passages out of all documents but the first that has them.

    ``n_chars`` follows the text; documents of which nothing is left go.
    """
    left = without_spans(docs, repeated_passages(docs)).where(r"text rlike '\\S'")
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, file, END_TOKEN, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_of_near_copies),
    ("passages", passages_once),
    ("sequences", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), "corpus")
    return STAGES[-1][1](spark, docs, data_dir)
