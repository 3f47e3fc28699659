"""Load lineage and the export log against direct counts of the same files."""

import json
import os

import pandas as pd

from cohortlens.operators import lineage
from cohortlens.plans.layers import Layers
from cohortlens.sources import sinks

from .conftest import data_dir


def bad(row):
    if row["operation"] == "DELETE":
        return False
    try:
        json.loads(row["data"])
        return False
    except (TypeError, ValueError):
        return True


def test_file_counts_match(spark):
    folder = data_dir("odd")
    x = Layers(spark, folder)
    got = {r["collection"]: r for r in lineage.file_lineage(x.session_log, "sessions").collect()}
    raw = pd.read_parquet(os.path.join(folder, "session_changelog.parquet"))
    row = got["sessions"]
    assert row["rows_read"] == len(raw)
    assert row["documents"] == raw["document_name"].nunique()
    assert row["rows_rejected"] == int(raw.apply(bad, axis=1).sum())
    assert row["source_file"].endswith("session_changelog.parquet")


def test_export_log_counts_exports(spark, scratch_dir):
    spark.conf.set("cohortlens.output.dir", scratch_dir)
    df = spark.createDataFrame([("CENTRO", 2)], "ubs_name string, participants long")
    sinks.export_csv(df, os.path.join(scratch_dir, "e1"), name="first")
    sinks.export_csv(df, os.path.join(scratch_dir, "e2"), name="second")
    log = sinks.read_export_log(spark)
    assert sorted(r["export_name"] for r in log.collect()) == ["first", "second"]
    assert {r["row_count"] for r in log.collect()} == {1}
