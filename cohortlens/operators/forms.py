"""Web-form cohort: users who signed up through the web form, their consent,
first-form status, baseline answers and enabled journeys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as cfg
from ..functions import labels as L
from ..functions import payload as P
from ..functions.text import path_segment_after
from .curate import user_fields

FORM_USER_COLUMNS = [
    "user_id", "created_at", "data_cadastro", "genero", "status_whatsapp", "completou_form_app", "org_name",
    "org_validate", "source_name", "whatsapp_id", "whatsapp_last_confirm",
]

FORM_COHORT_COLUMNS = [
    "patient_id", "data_cadastro", "genero", "status_whatsapp", "completou_form_app", "jornadas", "org_name",
    "org_validate", "source_name", "whatsapp_id", "whatsapp_last_confirm",
]


def created_micros(u) -> F.Column:
    """Creation time in microseconds from either spelling of ``createdAt``."""
    secs = F.coalesce(P.json_int(u.getField("createdAt").getField("_seconds")), P.json_int(u.getField("createdAt").getField("seconds")))
    nanos = F.coalesce(
        P.json_int(u.getField("createdAt").getField("_nanoseconds")),
        P.json_int(u.getField("createdAt").getField("nanos")),
        F.lit(0),
    )
    micros = F.try_add(F.try_multiply(secs, F.lit(1_000_000)), (nanos / 1000).cast("long"))
    in_range = secs.between(-62135596800, 253402300799)
    return F.when(in_range, F.timestamp_micros(micros))


def flagged_by_flags(u) -> F.Column:
    """The form's test policy: isTestUser or isTest 'true', or invalid present and
    not exactly 'false'."""
    test_user = F.lower(P.scalar_text(u.getField("isTestUser"))) == "true"
    test = F.lower(P.scalar_text(u.getField("isTest"))) == "true"
    invalid = P.scalar_text(u.getField("invalid"))
    return F.coalesce(test_user, F.lit(False)) | F.coalesce(test, F.lit(False)) | (
        invalid.isNotNull() & (invalid != "false")
    )


def form_users(latest_users: DataFrame, cutoff: dt.datetime = cfg.DEFAULT_CUTOFF) -> DataFrame:
    """Web-form users created at or after ``cutoff`` and not flagged, with gender,
    messaging consent and first-form status."""
    u = user_fields(latest_users)
    uc = F.col("u")
    created = created_micros(uc)
    status = P.scalar_text(P.json_field(uc.getField("forms"), "$[0].status"))
    source = uc.getField("source")
    return (
        u.withColumn("created_at", created)
        .where(F.col("created_at") >= F.lit(cutoff))
        .where(~flagged_by_flags(uc))
        .select(
            F.col("document_id").alias("user_id"),
            "created_at",
            F.to_date("created_at").alias("data_cadastro"),
            L.form_gender(P.scalar_text(uc.getField("gender"))).alias("genero"),
            F.when(uc.getField("whatsapp").getField("authorizedNotifications") == "true", "Habilitado")
            .otherwise("Desabilitado")
            .alias("status_whatsapp"),
            F.when(F.coalesce(status, F.lit("")) != "", "Sim").otherwise("Não").alias("completou_form_app"),
            P.scalar_text(uc.getField("organization").getField("name")).alias("org_name"),
            P.scalar_text(uc.getField("organization").getField("validate")).alias("org_validate"),
            F.when(P.is_object_text(source), P.scalar_text(F.get_json_object(source, "$.name"))).alias("source_name"),
            P.scalar_text(uc.getField("whatsapp").getField("whatsappId")).alias("whatsapp_id"),
            P.scalar_text(uc.getField("whatsapp").getField("lastConfirmationResponseAt")).alias("whatsapp_last_confirm"),
        )
    )


def baseline_answers(latest_users: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """One column ``baseline_<v>`` per variable: the first answer to it in the first
    baseline, as text."""
    variables = variables or cfg.DEFAULT_BASELINE_VARIABLES
    u = user_fields(latest_users)
    answers = P.text_array(P.json_field(F.col("u.baseline"), "$[0].answers"))
    return u.select(F.col("document_id").alias("user_id"), answers.alias("answers")).select(
        "user_id",
        *[P.scalar_text(P.first_matching(F.col("answers"), "variable", v, "value")).alias(f"baseline_{v}") for v in variables],
    )


def enabled_journeys(latest_journeys: DataFrame) -> DataFrame:
    """Per user id from the path: enabled journeys and whether any is completed."""
    j = latest_journeys.withColumn("j", P.parse(F.col("data"), "enabled STRING, isCompleted STRING"))
    enabled = F.lower(P.scalar_text(F.col("j.enabled"))) == "true"
    completed = F.lower(P.scalar_text(F.col("j.isCompleted"))) == "true"
    return (
        j.where(enabled)
        .select(path_segment_after(F.col("document_name"), "/users/").alias("user_id"), completed.alias("completed"))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("num_jornadas"),
            F.coalesce(F.bool_or("completed"), F.lit(False)).alias("has_completed_journey"),
        )
    )


def form_cohort(users: DataFrame, enabled: DataFrame, baseline: DataFrame | None = None) -> DataFrame:
    """Form users with enabled journeys (inner join), optionally with baseline
    answers, ordered by sign-up date."""
    c = users.join(enabled, "user_id", "inner").select(
        F.col("user_id").alias("patient_id"),
        "data_cadastro", "genero", "status_whatsapp", "completou_form_app",
        F.col("num_jornadas").alias("jornadas"),
        "org_name", "org_validate", "source_name", "whatsapp_id", "whatsapp_last_confirm",
    )
    if baseline is not None:
        b = baseline.withColumnRenamed("user_id", "patient_id")
        c = c.join(b, "patient_id", "left")
    return c.orderBy("data_cadastro", "patient_id")


def filter_forms(
    df: DataFrame, genero: str | None = None, status_whatsapp: str | None = None, completou_form_app: str | None = None
) -> DataFrame:
    """AND of up to three equality filters; ``None`` keeps all."""
    for col, value in (("genero", genero), ("status_whatsapp", status_whatsapp), ("completou_form_app", completou_form_app)):
        if value is not None:
            df = df.where(F.col(col) == value)
    return df


def form_kpis(cohort: DataFrame) -> DataFrame:
    """Patients; count and percentage with messaging on and with the form done;
    mean journeys."""
    n = F.count(F.lit(1))
    on = F.count_if(F.col("status_whatsapp") == "Habilitado")
    done = F.count_if(F.col("completou_form_app") == "Sim")
    return cohort.agg(
        n.alias("patients"),
        on.alias("whatsapp_on"),
        F.try_divide(F.lit(100.0) * on, n).alias("whatsapp_pct"),
        done.alias("form_done"),
        F.try_divide(F.lit(100.0) * done, n).alias("form_pct"),
        F.avg("jornadas").alias("mean_journeys"),
    )


def form_summary(cohort: DataFrame) -> DataFrame:
    """Distinct patients and mean journeys per gender × messaging × form status."""
    return cohort.groupBy("genero", "status_whatsapp", "completou_form_app").agg(
        F.count_distinct("patient_id").alias("patients"), F.avg("jornadas").alias("mean_journeys")
    )


def masked_roster(cohort: DataFrame) -> DataFrame:
    """Listing with the id cut to 6 characters plus '…'."""
    return cohort.select(
        F.concat(F.substring("patient_id", 1, 6), F.lit("…")).alias("patient_id_masked"),
        "data_cadastro", "genero", "status_whatsapp", "completou_form_app", "jornadas",
    )
