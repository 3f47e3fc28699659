"""The pipeline over odd rows: columns stay, clean documents stay, planted ones go."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from cohortlens.llm import mixing


def test_stages_take_effect_on_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    bad = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 0").collect()}
    counts = [docs.count()]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, folder).checkpoint()
        assert out.columns[:5] == docs.columns[:5]
        assert k == 4 or out.dtypes == docs.dtypes
        if k == 0:
            assert len(bad & {r.doc_id for r in out.select("doc_id").collect()}) <= 0.2 * len(bad)
        if k == 2:
            same = out.alias("o").join(docs.alias("d"), "doc_id").where(F.expr("o.text <=> d.text and not o.n_chars <=> d.n_chars"))
            assert same.count() == 0
        counts.append(out.count())
        docs = out
    assert counts[0] > counts[1] > counts[2] >= counts[3] > counts[4] > 0.5 * counts[0]
    assert docs.agg(F.max("copies")).first()[0] <= 3


def test_a_repeated_id_leaves_one_row(spark):
    # Made-up texts: document 1 comes twice alike, document 2 with two texts and a null, and two rows have no id.
    texts = [" ".join(f"{w}{k}" for k in range(30)) for w in "abcde"]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (2, None), (3, texts[0]), (4, texts[3]), (None, texts[4]), (None, texts[4])]
    docs = spark.createDataFrame([(k, t, "s", 7) for k, t in rows], "doc_id long, text string, source string, n_chars int")
    runs = [corpus_pipeline.drop_near_duplicates(spark, d, "").collect() for d in (docs, docs.orderBy(F.desc("text")))]
    assert sorted(r.doc_id or 0 for r in runs[0]) == [0, 0, 1, 2, 4]
    assert {r.text for r in runs[0] if r.doc_id == 2} < {texts[1], texts[2]}
    assert sorted(runs[0], key=str) == sorted(runs[1], key=str)


def test_the_mix_keeps_rows_without_an_id(spark):
    # Made-up texts: three sources, one of them null; every other row has no id, and id 1 comes with several texts.
    rows = [(None if k % 2 else 1 if k % 10 == 0 else k, " ".join([f"w{k}"] * (5 + k % 7)), ("a", "b", None)[k % 3], 7) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    got = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert len({r.text for r in got}) == len(got) and {r.doc_id is None for r in got} == {True, False}
    targets = {r.source_key: r.target for r in mixing.mixed(docs).select("source_key", "target").distinct().collect()}
    for source, target in targets.items():
        assert abs(sum(len(r.text.split()) * r.copies for r in got if r.source == source) - target) <= 40


def test_further_columns_with_clashing_names_travel_along(spark):
    # Made-up texts; the further columns are named like those that the operators make.
    names = ["length", "size", "copies", "row", "part", "key", "n_words", "component_id", "kept", "carried"]
    rows = [(k, " ".join(f"w{k}x{i}" for i in range(30)), "s", 7, *[f"{n}{k}" for n in names]) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_repeated_passages):
        assert sorted(stage(spark, docs, "").collect()) == sorted(docs.collect())
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {(r.doc_id, r.size, r.row) for r in mixed} <= {(k, f"size{k}", f"row{k}") for k in range(40)} and all(r.copies in (1, 2, 3) for r in mixed)
