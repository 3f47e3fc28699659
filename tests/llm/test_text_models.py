"""Held-out accuracy of the text models, and their results on odd rows."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import language_id, quality, toxicity

ODD = [(None, "some words here", "x", 1), (1, None, "x", 1), (2, "", "x", 1), (3, " 12 !? ", "x", 1), (4, "the words " * 150_000, "x", 1), (4, "again", "x", 1)]
DOCS = "doc_id long, text string, score string, x int"


def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


@pytest.mark.parametrize("model,label,bound,least", [(quality, "quality", 0.7, 0.9), (toxicity, "toxic", 0.5, 0.9)])
def test_held_out_labels(spark, model, label, bound, least):
    docs, labels = tables(spark)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    rows = model.scored(docs, labels, ~held_out).where(held_out).join(labels, "doc_id").collect()
    assert sum((r.score >= bound) == (r[label] == 1) for r in rows) >= least * len(rows) > 50


def test_held_out_languages(spark):
    docs, _ = tables(spark)
    held_out = F.pmod(F.col("doc_id"), F.lit(3)) == 1
    rows = language_id.identified(docs, ~held_out).where(held_out).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows) > 50


def test_long_texts_are_counted_whole(monkeypatch):
    text = "Ab  c, déf g- - hij" * 9 + " . "
    want = [x.tolist() for x in language_id.frequent_grams(text)]
    for size in (1, 2, 3, 7, len(text)):
        monkeypatch.setattr(language_id, "_PIECE", size)
        assert [x.tolist() for x in language_id.frequent_grams(text)] == want


def test_quality_needs_no_bad_examples(spark):
    docs, labels = tables(spark)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    rows = quality.scored(docs, labels.where("quality = 1"), ~held_out).join(labels.where("quality = 0"), "doc_id").collect()
    assert sum(r.score < 0.7 for r in rows) >= 0.95 * len(rows) > 20


def test_rare_languages_are_learned(spark):
    # Made-up labels: one text each of 20 languages among 2,000 of one.
    rows = [(k, "plain words", "common") for k in range(2000)] + [(2000 + k, chr(97 + k) * 9, f"rare {k}") for k in range(20)]
    assert len(language_id.profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most=100)) == 21


def test_odd_rows_get_a_score_each(spark):
    docs, labels = tables(spark)
    odd = spark.createDataFrame(ODD, DOCS)
    both = docs.select("doc_id", "text", "lang").unionByName(odd.select((F.col("doc_id") - 10).alias("doc_id"), "text", F.lit(None).cast("string").alias("lang")))
    known = F.col("doc_id") >= 0
    for model in (quality, toxicity):
        got = model.scored(both, labels, known).where("doc_id is null or doc_id < 0").collect()
        assert len(got) == len(ODD) and all(0 <= r.score <= 1 for r in got)
    found = language_id.identified(both, known).where("doc_id is null or doc_id < 0").collect()
    assert sorted(r.lang_pred for r in found if r.doc_id in (-9, -8, -7)) == ["und"] * 3 and len(found) == len(ODD)


def test_nothing_to_learn_from(spark):
    odd = spark.createDataFrame(ODD, DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for model in (quality, toxicity):
        assert model.scored(odd, labels, F.lit(True)).count() == len(ODD)
        assert model.scored(odd.limit(0), labels, F.lit(True)).count() == 0
    assert {r.lang_pred for r in language_id.identified(odd.withColumn("lang", F.lit(None).cast("string")), F.lit(True)).collect()} == {"und"}


def test_label_model_sees_through_repeated_and_idle_voters():
    # Made-up votes: four good independent voters, eight copies of a poor one, and one that votes at random.
    rng = np.random.default_rng(5)
    truth = rng.random(4000) < 0.2
    vote = lambda right: np.where(rng.random(4000) < right, truth, ~truth) * 2 - 1
    poor = vote(0.65)
    votes = np.column_stack([vote(0.9), vote(0.9), vote(0.9), vote(0.9), *[poor] * 8, (rng.random(4000) < 0.05).astype(int)])
    found = toxicity.label_model(votes, 0.2) >= 0.5
    assert (found == truth).mean() > 0.9 and ((votes.sum(1) > 0) == truth).mean() < 0.7


def test_lexicons_for_a_text_are_filled_by_others(spark):
    # Made-up texts. "grobnik" is toxic in every part of the sample, "blarf" in one part only.
    rows = [("you grobnik", 1.0, k % toxicity.PARTS) for k in range(20)] + [("blarf", 1.0, 2)] * 6 + [("a fine day", 0.0, k % toxicity.PARTS) for k in range(200)]
    terms, strong = toxicity._mined(spark.createDataFrame(rows, "text string, toxic double, part int"))
    words = lambda text: np.isin(terms, np.concatenate([t for _, t in toxicity._terms(pa.array([text]))]))
    assert strong[:, words("grobnik")].all() and words("grobnik").any()
    assert strong[[0, 1, 3, 4]][:, words("blarf")].all() and not strong[2, words("blarf")].any() and words("blarf").any()
