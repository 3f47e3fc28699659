"""Turns raw documents into a training mix: STAGES in order, each on what the one before kept.

A stage takes (spark, docs, folder) and returns a DataFrame. All but the last
return the columns of ``documents``; the last adds how often the mix takes each row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, mixing, near_duplicates, quality, repeated_passages
from cohortlens.llm.wordsql import n_words
from cohortlens.session import checkpoint_root

LEAST_QUALITY = 0.7


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality model scores at LEAST_QUALITY or more; rows without an id stay."""
    scores = quality.scored(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.lit(True))
    bad = scores.where(F.col("score") < LEAST_QUALITY).select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-equal ones, and one row of each id; rows without an id stay.

    Of rows that repeat an id, one with text goes before one without, then the
    smallest hash of the text decides.
    """
    groups = near_duplicates.near_duplicates(docs).where("doc_id is not null").groupBy("doc_id")
    ids = groups.agg(F.min("kept").alias("kept"), F.count("*").alias("rows")).where("not kept or rows > 1").checkpoint()
    again = docs.join(ids.where("kept"), "doc_id", "left_semi")
    blank = F.coalesce(F.trim("text"), F.lit("")) == ""
    first = again.groupBy("doc_id").agg(F.min(F.struct(blank.alias("blank"), F.xxhash64("text").alias("hash"), F.struct(*docs.columns).alias("row"))).alias("first"))
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns).unionByName(first.select("first.row.*"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 20 words or more that occur earlier; a document of which nothing is left goes."""
    # The other columns travel as one, so that their names cannot clash with those of the operator.
    row = F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("row")
    cut = repeated_passages.remove_repeats(docs.select("doc_id", "text", row), carried=("row",), layout=True)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("carried.row.n_chars"))
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": n_chars}
    return cut.where("n_removed = 0 or n_removed < n_words").select(*(columns.get(c, F.col(f"carried.row.{c}")).cast(t).alias(c) for c, t in docs.dtypes))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = decontamination.contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``, how often it takes each; one without an id goes by its text.

    A column of that name that the documents already have is replaced.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    mix = mixing.mixed(docs.select(key.alias("doc_id"), "text", "source"))
    taken = mix.where("copies > 0").select(F.col("doc_id").alias("key"), "source_key", "size", "copies").distinct()
    rows = docs.select(key.alias("own_key"), F.struct(*docs.columns).alias("row"))
    own = (F.col("own_key") == F.col("key")) & F.col("row.source").eqNullSafe(F.col("source_key")) & (n_words(F.col("row.text")) == F.col("size"))
    return rows.join(taken, own).select(*(f"row.{c}" for c in docs.columns if c != "copies"), "copies")


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply STAGES to the documents of a folder, each written as Parquet for the next to read."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
