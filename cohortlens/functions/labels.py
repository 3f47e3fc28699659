"""Value mappings and bands as single ``CASE`` expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config as cfg
from .text import norm_upper, trim_ws


def curated_gender(c: Column) -> Column:
    g = norm_upper(c)
    return (
        F.when(g.isin(cfg.GENDER_FEMALE), "FEMININO")
        .when(g.isin(cfg.GENDER_MALE), "MASCULINO")
        .when(g.isNull() | g.isin(cfg.GENDER_UNINFORMED), "NAO_INFORMADO")
        .otherwise("OUTRO")
    )


def form_gender(c: Column) -> Column:
    g = norm_upper(c)
    return (
        F.when(g.isin(cfg.FORM_GENDER_FEMALE), "F")
        .when(g.isin(cfg.FORM_GENDER_MALE), "M")
        .otherwise("N/I")
    )


def display_gender(c: Column) -> Column:
    """Dashboard gender label of a curated gender."""
    return (
        F.when(c == "FEMININO", "Feminino")
        .when(c == "MASCULINO", "Masculino")
        .when(c == "OUTRO", "Outro")
        .otherwise("Não informado")
    )


def risk_level(c: Column) -> Column:
    r = norm_upper(c)
    return (
        F.when(r.isin(cfg.RISK_LOW), "BAIXO")
        .when(r.isin(cfg.RISK_MODERATE), "MODERADO")
        .when(r.isin(cfg.RISK_HIGH), "ALTO")
        .otherwise("NAO_CLASSIFICADO")
    )


def journey_type(c: Column) -> Column:
    t = norm_upper(c)
    return (
        F.when(t.isin(cfg.JOURNEY_ANXIETY), "ANXIETY")
        .when(t.isin(cfg.JOURNEY_DEPRESSION), "DEPRESSION")
        .when(t.isNull() | (t == ""), "UNKNOWN")
        .otherwise(t)
    )


def journey_score_type(c: Column) -> Column:
    """Instrument of a journey score: the type upper-cased but not trimmed."""
    t = F.upper(c)
    return (
        F.when(t.isin(cfg.SCORE_JOURNEY_GAD), "GAD_JOURNEY")
        .when(t.isin(cfg.SCORE_JOURNEY_PHQ), "PHQ_JOURNEY")
        .otherwise("OTHER_JOURNEY")
    )


def is_test_city(c: Column) -> Column:
    return norm_upper(c).isin(cfg.TEST_CITIES)


def phq_band(c: Column) -> Column:
    """Dashboard PHQ band; bounds are upper bounds and a missing score is 'N/D'."""
    return (
        F.when(c.isNull() | F.isnan(c), cfg.NOT_AVAILABLE)
        .when(c <= 4, "Sem depressão")
        .when(c <= 9, "Leve")
        .when(c <= 14, "Moderada")
        .when(c <= 19, "Moderadamente grave")
        .otherwise("Grave")
    )


def gad_band(c: Column) -> Column:
    """Dashboard GAD band; bounds are upper bounds and a missing score is 'N/D'."""
    return (
        F.when(c.isNull() | F.isnan(c), cfg.NOT_AVAILABLE)
        .when(c <= 4, "Mínima")
        .when(c <= 9, "Leve")
        .when(c <= 14, "Moderada")
        .otherwise("Grave")
    )


def whole_years(birth: Column, as_of: dt.date) -> Column:
    """Age in whole years on ``as_of``: one less until the birthday's month and day."""
    d = F.lit(as_of)
    before_birthday = (F.month(d) < F.month(birth)) | (
        (F.month(d) == F.month(birth)) & (F.dayofmonth(d) < F.dayofmonth(birth))
    )
    return (F.year(d) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_band(age: Column) -> Column:
    return (
        F.when(age.isNull(), "Não informado")
        .when(age < 18, "< 18")
        .when(age <= 29, "18–29")
        .when(age <= 39, "30–39")
        .when(age <= 49, "40–49")
        .when(age <= 59, "50–59")
        .when(age <= 69, "60–69")
        .when(age <= 79, "70–79")
        .otherwise("80+")
    )


def null_like(c: Column) -> Column:
    """True for NULL or a trimmed, upper-cased '', NONE, NULL or NAN."""
    t = F.upper(trim_ws(c))
    return c.isNull() | t.isin("", "NONE", "NULL", "NAN")
