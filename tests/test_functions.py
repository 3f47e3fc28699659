"""Expression helpers on edge values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import labels as L
from cohortlens.functions import payload as P
from cohortlens.functions.text import title_case, trim_ws


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,want", [
    ("embu-guaçu", "Embu-Guaçu"), ("são brás do ribeirão", "São Brás Do Ribeirão"), ("VALE-SERENO", "Vale-Sereno"),
    ("", ""), ("3rd street", "3Rd Street"), ("S\u00e3o paulo", "S\u00e3o Paulo"),
    # A decomposed accent (a + combining tilde) is not a letter, so it ends the run.
    ("Sa\u0303o paulo", "Sa\u0303O Paulo"),
])
def test_title_case(spark, raw, want):
    assert one(spark, title_case, raw) == want


def test_trim_tabs(spark):
    assert one(spark, trim_ws, " \tF\t ") == "F"


@pytest.mark.parametrize("raw,want", [("3", 3), (" 3", 3), ("-5", -5), ("3.0", None), ("x", None), ("", None), (None, None),
                                      ("99999999999999999999", None)])
def test_json_int(spark, raw, want):
    assert one(spark, P.json_int, raw) == want


@pytest.mark.parametrize("raw,want", [("12.5", 12.5), ("7", 7.0), ("NaN", None), ("Infinity", None), ("abc", None), ("", None),
                                      ("1e400", None), ("1d", None), (" 4 ", 4.0)])
def test_json_double(spark, raw, want):
    assert one(spark, P.json_double, raw) == want


def test_scalar_text(spark):
    assert one(spark, P.scalar_text, '{"name":"x"}') is None
    assert one(spark, P.scalar_text, "[1,2]") is None
    assert one(spark, P.scalar_text, "{not json") == "{not json"
    assert one(spark, P.scalar_text, "web") == "web"


def test_epoch_range(spark):
    assert one(spark, P.epoch_seconds_ts, "99999999999999") is None
    assert one(spark, P.epoch_seconds_ts, "0") == dt.datetime(1970, 1, 1)


@pytest.mark.parametrize("score,phq,gad", [
    (None, "N/D", "N/D"), (float("nan"), "N/D", "N/D"), (-1.0, "Sem depressão", "Mínima"), (4.0, "Sem depressão", "Mínima"),
    (4.5, "Leve", "Leve"), (9.0, "Leve", "Leve"), (14.0, "Moderada", "Moderada"), (14.5, "Moderadamente grave", "Grave"),
    (19.0, "Moderadamente grave", "Grave"), (20.0, "Grave", "Grave"),
])
def test_bands(spark, score, phq, gad):
    assert one(spark, L.phq_band, score, "double") == phq
    assert one(spark, L.gad_band, score, "double") == gad


def test_age_on_leap_birthday(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),), (dt.date(2008, 5, 14),), (dt.date(2008, 5, 13),)], "b date")
    ages = [r["a"] for r in df.select(L.whole_years(F.col("b"), dt.date(2026, 5, 13)).alias("a")).collect()]
    assert ages == [26, 17, 18]
    assert [r["x"] for r in df.select(L.age_band(F.lit(None).cast("int")).alias("x")).collect()][0] == "Não informado"
