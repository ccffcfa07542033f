"""Each operator applied to a whole input table, returning its complete result.

All are functions of ``(spark, data_dir)``.  Those that tokenise take the folder of the
tokenizer files as a third argument, which defaults to the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import merge_replay
from tidemark.llm.byte_prediction import text_scores
from tidemark.llm.cotraining import KEEP_FROM, quality_scores
from tidemark.llm.language_mix import language_mixture, learn_languages
from tidemark.llm.packing import pack, token_pieces
from tidemark.llm.simhash_dedup import simhash_groups
from tidemark.llm.tables import table
from tidemark.llm.token_counts import line_lengths, section_token_counter
from tidemark.llm.url_filter import host_of, path_of, url_judge
from tidemark.llm.vector_dedup import vector_groups

SEQUENCE_TOKENS = 2048
END_TOKEN = 0

#: Host, path and whether urls there are allowed.
URL_RULES = (
    ("org", "/", True),
    ("example.org", "/es/", False),
    ("example.org", "/en/1", False),
    ("com", "/fr/", True),
    ("com", "/de/", False),
)


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def line_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every line of every document, as counted in the whole document:
    ``doc_id, line, n_chars, n_tokens``.  A null text is one empty line."""
    count = section_token_counter(spark, _tokenizer("byte_bpe_50k.tiktoken", tokenizers))
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.withColumn("lengths", line_lengths(F.col("text"))).select(
        "doc_id", F.posexplode(F.arrays_zip("lengths", count("text", "lengths").alias("tokens"))).alias("line", "own")
    )
    return counted.select(
        "doc_id", "line", F.col("own.lengths").alias("n_chars"), F.col("own.tokens").alias("n_tokens")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    judge = url_judge(spark, URL_RULES)
    pages = table(spark, data_dir, "pages").select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return pages.withColumn("judged", judge("host", "path")).select("page_id", "host", "path", "judged.rule", "judged.verdict")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it is in."""
    groups = simhash_groups(table(spark, data_dir, "documents"), size=3, bits=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.withColumn("fingerprint", digits)


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    coded = merge_replay.bpe_round_trip(spark, _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizers))
    return table(spark, data_dir, "documents").select("doc_id", coded("text").alias("own")).select(
        "doc_id",
        F.size("own.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("own.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("own.decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    file = _tokenizer("word_bpe_49k.json", tokenizers)
    pieces = token_pieces(table(spark, data_dir, "documents"), file, END_TOKEN, SEQUENCE_TOKENS)
    return pack(pieces, SEQUENCE_TOKENS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, and whether to keep it."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    scores = quality_scores(table(spark, data_dir, "documents"), labels)
    return scores.withColumn("keep", F.col("score") >= KEEP_FROM)


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vector_groups(table(spark, data_dir, "embeddings"), least=0.95)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, learnt from three quarters of them; ``held_out``
    marks the quarter that the model never saw."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    mixture = language_mixture(docs, learn_languages(docs.where("not held_out")))
    found = docs.select("doc_id", "held_out", mixture("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them; ``held_out``
    marks the tenth that the model never saw."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = text_scores(table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
