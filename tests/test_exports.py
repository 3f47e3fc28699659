"""CSV exports: the identifying-column guard refuses the whole export; a passing
export round-trips exactly."""

import os

import pytest

from cohortlens.sources.sinks import ExportRefused, export_csv, write_table


def test_guard_refuses_and_writes_nothing(spark, scratch_dir):
    df = spark.createDataFrame([("CENTRO", 3, "x@example.invalid")], "ubs_name string, participants long, Email string")
    path = os.path.join(scratch_dir, "out")
    with pytest.raises(ExportRefused):
        export_csv(df, path)
    assert not os.path.exists(path)


def test_whole_names_only(spark, scratch_dir):
    df = spark.createDataFrame(
        [("NÃO RESPONDEU", 3, 1.5, None, 50.0), ("CENTRO", 1, None, 2.0, 0.0)],
        "ubs_name string, participants long, phq_mean double, gad_mean double, completion_pct double",
    )
    back = export_csv(df, os.path.join(scratch_dir, "ok"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    text = "".join(open(os.path.join(scratch_dir, "ok", f), encoding="utf-8").read()
                   for f in os.listdir(os.path.join(scratch_dir, "ok")) if f.endswith(".csv"))
    assert text.startswith("ubs_name,participants") or "ubs_name,participants" in text


def test_awkward_texts_come_back_as_written(spark, scratch_dir):
    # Made-up values with quotes, separators, line breaks, padding and an empty text.
    rows = [('say "hi", twice', 1), ("two\nlines", 2), ("", 3), (None, 4), (" padded ", 5), ("back\\slash", None)]
    df = spark.createDataFrame(rows, "label string, n long")
    back = export_csv(df, os.path.join(scratch_dir, "awkward"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_failed_write_leaves_the_table(spark):
    write_table(spark, spark.range(3), "kept_table")
    with pytest.raises(Exception):
        write_table(spark, spark.range(3).selectExpr("raise_error('made up')"), "kept_table")
    assert spark.table("kept_table").count() == 3
