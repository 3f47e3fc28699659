"""The operators applied to the tables of a folder, with production settings.

Each job takes (spark, folder) and returns a DataFrame over whole tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, language_id, main_text, mixing, near_duplicates, quality, repeated_passages, token_shards, toxicity, url_rules
from cohortlens.session import checkpoint_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fixed fold of a document, from its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds to three quarters or more."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with sources weighing 1, 2, 3 in turn."""
    mix = mixing.mixed(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", F.col("source_key").alias("source"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out to measure it."""
    held_out = _fold(4) == 2
    scores = quality.scored(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out to measure it."""
    held_out = _fold(5) == 0
    scores = toxicity.scored(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extracted(_table(spark, folder, "pages"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    left = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


HOST_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of each page may be crawled, by HOST_RULES and, where none fits, by blocked words."""
    rules = [url_rules.host_rule(*r) for r in HOST_RULES] + [url_rules.word_rule(w) for w in url_rules.BLOCKED_WORDS]
    return url_rules.judged(_table(spark, folder, "pages"), spark.createDataFrame(rules, url_rules.RULE_SCHEMA))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to, and whether it stays."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the labels is held out to measure it."""
    held_out = _fold(3) == 1
    found = language_id.identified(_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where the tokens of each document lie, read back from the searchable token files that this writes.

    ``tokenizer`` is a tokenizer's file; by default, the English one of the folder that TOKENIZER_DIR names.
    """
    path = f"{checkpoint_root(spark)}/token-shards-{uuid.uuid4().hex}"
    token_shards.write(_table(spark, folder, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return token_shards.documents(spark, path)
