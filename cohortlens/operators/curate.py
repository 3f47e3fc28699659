"""Curated layer: typed, cleaned entities without direct personal data.

Each function takes latest-state documents (see ``sources.changelog``) and
returns one curated table. JSON is parsed once per table with text leaves and
only the fields the table needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as cfg
from ..functions import labels as L
from ..functions import payload as P
from ..functions.memo import per_context
from ..functions.text import blank_to_null, is_blank, norm_lower, norm_upper, path_segment_after, title_case, trim_ws

PARTICIPANT_COLUMNS = [
    "participant_master_id", "source_document_id", "source_user_id", "source_respondent_id",
    "id_reconciliation_status", "gender", "risk", "health_unit_key", "is_test_record",
    "created_at", "participant_group", "registration_source", "record_quality_flag",
]


def user_fields(latest_users: DataFrame) -> DataFrame:
    """Latest users with their payload parsed into the struct column ``u``."""
    return latest_users.withColumn("u", P.parse(F.col("data"), P.USER_FIELDS))


def owner_of(document_name: str = "document_name"):
    """Owner user id: the path segment after '/users/'."""
    return path_segment_after(F.col(document_name), "/users/")


@per_context
def _participant_exprs():
    city = P.scalar_text(F.col("u.organization.city"))
    gender = L.curated_gender(P.scalar_text(F.col("u.gender")))
    risk = L.risk_level(P.scalar_text(F.col("u.risk")))
    unit = F.coalesce(blank_to_null(P.scalar_text(F.col("u.organization.id"))), F.lit(cfg.UNKNOWN_UNIT))
    source = F.col("u.source")
    keep = ~is_blank(F.col("document_id")) & ~F.coalesce(L.is_test_city(city), F.lit(False))
    cols = [
        F.col("document_id").alias("participant_master_id"),
        F.col("document_id").alias("source_document_id"),
        P.scalar_text(F.col("u.id")).alias("source_user_id"),
        F.lit(None).cast("string").alias("source_respondent_id"),
        F.lit(cfg.RESOLVED).alias("id_reconciliation_status"),
        gender.alias("gender"),
        risk.alias("risk"),
        unit.alias("health_unit_key"),
        F.when(~is_blank(city), F.lit(False)).alias("is_test_record"),
        P.epoch_seconds_ts(F.col("u.createdAt._seconds")).alias("created_at"),
        P.scalar_text(F.col("u.group")).alias("participant_group"),
        F.when(~P.is_object_text(source), P.scalar_text(source)).alias("registration_source"),
    ]
    quality = F.when(
        (F.col("gender") == "NAO_INFORMADO")
        | (F.col("risk") == "NAO_CLASSIFICADO")
        | (F.col("health_unit_key") == cfg.UNKNOWN_UNIT),
        "WARN",
    ).otherwise("OK").alias("record_quality_flag")
    return keep, cols, quality


def participants(latest_users: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per user document with a non-blank id, outside the test cities; ``carried`` columns come along.

    Gender and risk are normalised, the unit key is the trimmed organization id
    (``UNK_UHS`` when missing), the test flag is NULL when no city is known, and
    the quality flag is WARN when gender, risk or unit is unknown.
    """
    keep, cols, quality = _participant_exprs()
    return user_fields(latest_users).where(keep).select(*cols, *carried).select("*", quality)


@per_context
def _unit_exprs():
    key = trim_ws(P.scalar_text(F.col("u.organization.id")))
    city = trim_ws(P.scalar_text(F.col("u.organization.city")))
    name = norm_upper(P.scalar_text(F.col("u.organization.name")))
    raw = [key.alias("health_unit_key"), city.alias("city"), name.alias("name")]
    keep = (
        (F.col("health_unit_key") != "")
        & (F.col("health_unit_key") != cfg.UNKNOWN_UNIT)
        & (F.col("city") != "")
        & ~F.upper(F.col("city")).isin(cfg.TEST_CITIES)
    )
    out = [
        F.col("health_unit_key"),
        F.when(F.coalesce(F.col("name"), F.lit("")) == "", F.lit("NI")).otherwise(F.col("name")).alias("ubs_name"),
        title_case(F.col("city")).alias("ubs_city"),
    ]
    return raw, keep, out


def unit_candidates(latest_users: DataFrame) -> DataFrame:
    """(key, name, city) named on user documents with a usable id and a real city."""
    raw, keep, out = _unit_exprs()
    return user_fields(latest_users).select(*raw).where(keep).select(*out)


def health_units(latest_users: DataFrame, unique: bool = True) -> DataFrame:
    """Health-unit dimension derived from the organizations on user documents.

    With ``unique`` (the default) there is one row per key: the candidate with
    the smallest (name, city) in code-point order. ``unique=False`` keeps every
    distinct (key, name, city).
    """
    cand = unit_candidates(latest_users)
    if unique:
        best = F.min(F.struct("ubs_name", "ubs_city")).alias("b")
        cand = cand.groupBy("health_unit_key").agg(best).select(
            "health_unit_key", "b.ubs_name", "b.ubs_city"
        )
    else:
        cand = cand.distinct()
    return cand.withColumn("health_unit_status", F.lit("ACTIVE"))


@per_context
def _journey_exprs():
    enabled = norm_lower(P.scalar_text(F.col("j.enabled")))
    last_session = trim_ws(F.col("j.lastSession"))
    return [
        F.col("owner").alias("participant_master_id"),
        F.col("owner").alias("source_user_id"),
        F.lit(cfg.RESOLVED).alias("id_reconciliation_status"),
        F.col("document_id").alias("journey_id"),
        L.journey_type(P.scalar_text(F.col("j.type"))).alias("journey_type"),
        F.when(enabled == "true", "ACTIVE").when(enabled == "false", "INACTIVE").otherwise("UNKNOWN").alias(
            "journey_status"
        ),
        F.when(last_session.rlike(r"^-?[0-9]+$"), last_session.try_cast("long")).alias("last_session_number"),
        P.json_double(F.col("j.score")).alias("journey_score"),
        P.epoch_seconds_ts(F.col("j.lastAccess._seconds")).alias("journey_updated_at"),
    ]


def journeys(latest_journeys: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per journey document whose owner (from the path) is known; ``carried`` columns come along."""
    j = latest_journeys.select(
        "document_id", *carried, P.parse(F.col("data"), P.JOURNEY_FIELDS).alias("j"), owner_of().alias("owner")
    )
    return j.where(~is_blank(F.col("owner"))).select(*_journey_exprs(), *carried)


@per_context
def _session_exprs():
    user_id = P.scalar_text(F.col("pp.userId"))
    completed = F.coalesce(norm_lower(P.scalar_text(F.col("s.isCompleted"))) == "true", F.lit(False))
    number = P.json_int(P.scalar_text(F.col("s.sessionNumber")))
    cols = [
        user_id.alias("participant_master_id"),
        user_id.alias("source_user_id"),
        F.lit(cfg.RESOLVED).alias("id_reconciliation_status"),
        F.coalesce(blank_to_null(P.scalar_text(F.col("pp.journeyId"))), F.lit(cfg.UNKNOWN_JOURNEY)).alias(
            "journey_id"
        ),
        F.col("document_id").alias("session_document_id"),
        number.alias("session_number"),
        P.scalar_text(F.col("s.name")).alias("session_name"),
        completed.alias("is_completed"),
    ]
    status = (
        F.when(F.col("is_completed"), "COMPLETED")
        .when(F.col("session_number").isNull(), "UNKNOWN")
        .when(F.col("session_number") == 1, "NOT_STARTED")
        .otherwise("IN_PROGRESS")
        .alias("session_status")
    )
    return ~is_blank(user_id), cols, [status, F.lit(None).cast("timestamp").alias("event_timestamp")]


def sessions(latest_sessions: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per session document whose owner (from path_params) is known; ``carried`` columns come along."""
    keep, cols, derived = _session_exprs()
    s = latest_sessions.select(
        "document_id",
        *carried,
        P.parse(F.col("data"), P.SESSION_FIELDS).alias("s"),
        P.parse(F.col("path_params"), P.PATH_PARAM_FIELDS).alias("pp"),
    )
    return s.where(keep).select(*cols, *carried).select("*", *derived)


@per_context
def _form_exprs():
    scores_text = P.json_field(F.col("u.forms"), "$[0].scores")
    return [
        "document_id",
        "document_name",
        P.text_array(scores_text).alias("scores"),
        P.epoch_seconds_ts(P.json_field(F.col("u.forms"), "$[0].date._seconds")).alias("form_date"),
    ]


def _form_scores(latest_users: DataFrame) -> DataFrame:
    """Users whose first form has a scores array, with that array and the form date."""
    return user_fields(latest_users).select(*_form_exprs()).where(F.col("scores").isNotNull())


@per_context
def _instrument_pair(label: str, value: str):
    """The PHQ and GAD entries of a first-form scores array, as two structs."""
    def entry(instrument):
        v = P.json_double(P.first_matching(F.col("scores"), "type", instrument, "score"))
        return F.struct(F.lit(instrument).alias(label), v.alias(value))

    return F.explode(F.array(entry("PHQ"), entry("GAD"))).alias("x")


@per_context
def _journey_score_exprs():
    return [
        "document_id",
        "document_name",
        L.journey_score_type(P.scalar_text(F.col("j.type"))).alias("instrument"),
        P.json_double(F.col("j.score")).alias("value"),
        P.epoch_seconds_ts(F.col("j.lastAccess._seconds")).alias("at"),
    ]


def _journey_scores(latest_journeys: DataFrame) -> DataFrame:
    """Latest journeys whose score is present and not JSON null."""
    j = latest_journeys.select("document_id", "document_name", P.parse(F.col("data"), P.JOURNEY_FIELDS).alias("j"))
    return j.where(F.col("j.score").isNotNull()).select(*_journey_score_exprs())


def scores(latest_users: DataFrame, latest_journeys: DataFrame) -> DataFrame:
    """Scores in mart shape: first-form PHQ and GAD plus every scored journey.

    Form rows keep only non-NULL values; journey rows keep a value that fails
    to cast (quality FAIL). No test filter is applied.
    """
    forms = _form_scores(latest_users)
    form_rows = (
        forms.select("document_id", "form_date", _instrument_pair("t", "v"))
        .where(F.col("x.v").isNotNull())
        .select(
            F.col("document_id").alias("participant_master_id"),
            F.col("document_id").alias("source_document_id"),
            F.col("x.t").alias("score_type"),
            F.col("x.v").alias("score_value"),
            F.col("form_date").alias("score_reference_date"),
            F.lit("FORM_INITIAL").alias("score_source"),
        )
    )
    owner = owner_of()
    journey_rows = (
        _journey_scores(latest_journeys)
        .withColumn("owner", owner)
        .where(~is_blank(F.col("owner")))
        .select(
            F.col("owner").alias("participant_master_id"),
            F.col("document_id").alias("source_document_id"),
            F.col("instrument").alias("score_type"),
            F.col("value").alias("score_value"),
            F.col("at").alias("score_reference_date"),
            F.lit("JOURNEY_AGGREGATE").alias("score_source"),
        )
    )
    return (
        form_rows.unionByName(journey_rows)
        .withColumn("id_reconciliation_status", F.lit(cfg.RESOLVED))
        .withColumn(
            "score_quality_flag",
            F.when(F.col("score_value").isNull(), "FAIL")
            .when(F.col("score_reference_date").isNull(), "WARN")
            .otherwise("OK"),
        )
        .select(
            "participant_master_id", "source_document_id", "id_reconciliation_status", "score_type",
            "score_value", "score_reference_date", "score_source", "score_quality_flag",
        )
    )


def score_log(latest_users: DataFrame, latest_journeys: DataFrame) -> DataFrame:
    """Scores in dashboard shape: two screening rows per user, plus scored journeys.

    Every user whose first form has a scores array gets a PHQ and a GAD row,
    with a NULL total when the instrument is missing. Journey rows take their
    owner from the document path. Rows carry the path and the rule version.
    """
    forms = _form_scores(latest_users)
    user_rows = forms.select(
        F.col("document_id").alias("participant_id"),
        F.lit(cfg.USERS_SCORE_SOURCE).alias("score_source"),
        _instrument_pair("i", "v"),
        F.col("form_date").alias("score_timestamp"),
        F.col("document_id").alias("source_document_id"),
        F.col("document_name").alias("source_document_name"),
    ).select(
        "participant_id", "score_source", F.col("x.i").alias("instrument"), F.col("x.v").alias("score_total"),
        "score_timestamp", "source_document_id", "source_document_name",
    )
    journey_rows = _journey_scores(latest_journeys).select(
        path_segment_after(F.col("document_name"), "documents/users/").alias("participant_id"),
        F.lit(cfg.JOURNEYS_SCORE_SOURCE).alias("score_source"),
        "instrument",
        F.col("value").alias("score_total"),
        F.col("at").alias("score_timestamp"),
        F.col("document_id").alias("source_document_id"),
        F.col("document_name").alias("source_document_name"),
    )
    return user_rows.unionByName(journey_rows).withColumn("score_rule_version", F.lit(cfg.SCORE_RULE_VERSION))
