"""Dashboard cohort: post-cutoff participants, their sessions, unit and scores,
cleaned for display and split into adherent and non-adherent domains.

All participant attributes are settled at participant grain before sessions
are attached, so per-participant reports never touch the session rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as cfg
from ..functions import labels as L
from ..functions import payload as P
from ..functions.memo import per_context
from ..functions.text import title_case, trim_ws

SESSION_COLUMNS = {"sessionNumber": "bigint", "isCompleted": "boolean", "completedDate": "string"}

COHORT_COLUMNS = [
    "user_id", "health_unit_key", "sessionNumber", "isCompleted", "completedDate", "ubs_name", "ubs_city",
    "gender", "phq_score", "gad_score", "created_at", "created_at_seconds", "is_test_record",
]

ADHERENCE_COLUMNS = [
    "user_id", "health_unit_key", "sessionNumber", "isCompleted", "ubs_name", "ubs_city", "gender",
    "phq_score", "gad_score", "created_at", "protocol_status", "ubs_status",
]

USER_COLUMNS = ["user_id", "health_unit_key", "ubs_name", "ubs_city", "gender", "phq_score", "gad_score", "created_at"]


def cohort_filter(participants: DataFrame, cutoff: dt.datetime = cfg.DEFAULT_CUTOFF) -> DataFrame:
    """Participants created at or after ``cutoff`` and not known to be tests."""
    return participants.where(F.col("created_at") >= F.lit(cutoff)).where(
        ~F.col("is_test_record").eqNullSafe(True)
    )


def cohort_participants(
    participants: DataFrame, units: DataFrame, latest: DataFrame, cutoff: dt.datetime = cfg.DEFAULT_CUTOFF
) -> DataFrame:
    """One row per cohort participant with unit name, city and current scores."""
    p = cohort_filter(participants, cutoff).select(
        F.col("participant_master_id").alias("user_id"), "health_unit_key", "gender", "created_at", "is_test_record"
    )
    u = units.select("health_unit_key", "ubs_name", "ubs_city")
    s = latest.select(F.col("participant_id").alias("user_id"), "phq_score", "gad_score")
    return p.join(u, "health_unit_key", "left").join(s, "user_id", "left")


def heavy_owners(counts: DataFrame, share: float) -> DataFrame:
    """Owners holding at least ``share`` of all rows, from per-owner counts.

    At most ``1 / share`` owners can qualify, so the result has a proven size
    bound and may be broadcast. The total is a scalar subquery, computed once.
    """
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(share)).select("user_id", F.lit(True).alias("heavy"))


def with_sessions(
    people: DataFrame, sessions: DataFrame, salt_buckets: int = 16, heavy_share: float = 0.001
) -> DataFrame:
    """Attach each participant's sessions; a participant without sessions keeps one
    row with NULL session columns.

    One account may own a large share of all sessions. Owners holding at least
    ``heavy_share`` of the sessions are found from per-owner counts (a partial
    aggregation); their sessions are spread over ``salt_buckets`` by a hash of
    the session id and their participant row is repeated once per bucket, so
    no join task receives a whole heavy account. Participants without sessions
    come from an anti-join on the same counts.
    """
    s = sessions.select(
        F.col("participant_master_id").alias("user_id"),
        F.col("session_number").alias("sessionNumber"),
        F.col("is_completed").alias("isCompleted"),
        F.col("event_timestamp").cast("string").alias("completedDate"),
        "session_document_id",
    )
    counts = s.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    heavy = F.broadcast(heavy_owners(counts, heavy_share))
    is_heavy = F.coalesce(F.col("heavy"), F.lit(False))
    salted_sessions = s.join(heavy, "user_id", "left").withColumn(
        "salt", F.when(is_heavy, F.pmod(F.xxhash64("session_document_id"), F.lit(salt_buckets))).otherwise(F.lit(0))
    ).drop("heavy", "session_document_id")
    salted_people = people.join(heavy, "user_id", "left").withColumn(
        "salt", F.explode(F.when(is_heavy, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0))))
    ).drop("heavy")
    matched = salted_people.join(salted_sessions, ["user_id", "salt"], "inner").drop("salt")
    alone = people.join(counts.select("user_id"), "user_id", "left_anti").select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in SESSION_COLUMNS.items()]
    )
    return matched.unionByName(alone)


def with_progress(people: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add to each participant how many cohort rows (one per session, one if none),
    rows with a completion flag and completed sessions it has.

    Sessions are summed up by owner before the join, so reports on completion
    never join single sessions, and a heavy account is one row.
    """
    totals = sessions.groupBy(F.col("participant_master_id").alias("user_id")).agg(
        F.count("*").alias("session_rows"), F.count("is_completed").alias("flagged_rows"), F.count_if("is_completed").alias("done_rows"))
    return people.join(totals, "user_id", "left").withColumns({
        "session_rows": F.coalesce("session_rows", F.lit(1)), "flagged_rows": F.coalesce("flagged_rows", F.lit(0)), "done_rows": F.coalesce("done_rows", F.lit(0))})


def dashboard_cohort(
    participants: DataFrame,
    sessions: DataFrame,
    units: DataFrame,
    latest: DataFrame,
    cutoff: dt.datetime = cfg.DEFAULT_CUTOFF,
) -> DataFrame:
    """Participant × session rows of the dashboard cohort."""
    return cohort_rows(cohort_participants(participants, units, latest, cutoff), sessions)


def cohort_rows(people: DataFrame, sessions: DataFrame) -> DataFrame:
    """Cohort participants with their sessions, in the dashboard cohort's columns."""
    rows = with_sessions(people, sessions)
    return rows.withColumn("created_at_seconds", F.unix_seconds(F.col("created_at"))).select(*COHORT_COLUMNS)


@per_context
def _clean_exprs():
    name = F.upper(trim_ws(F.coalesce(F.col("ubs_name"), F.lit(cfg.NOT_ANSWERED))))
    city = title_case(trim_ws(F.coalesce(F.col("ubs_city"), F.lit(cfg.NOT_ANSWERED))))
    gender = F.coalesce(F.col("gender"), F.lit("N/A"))
    status = protocol_status(F.col("health_unit_key"), F.col("ubs_name"), F.col("ubs_city"))
    unit_status = F.when(F.col("protocol_status") == cfg.NON_ADHERENT, cfg.UNIT_NOT_INFORMED).otherwise(
        cfg.UNIT_INFORMED
    )
    return {"ubs_name": name, "ubs_city": city, "gender": gender}, status, unit_status


def _clean(df: DataFrame) -> DataFrame:
    cleaned, _, _ = _clean_exprs()
    return df.withColumns(cleaned).where(~F.col("ubs_city").isin("Fake City", "N/A", ""))


def protocol_status(key, name, city):
    """'Não Aderiu' when the unit key is unknown or missing with no unit or city."""
    k = F.upper(trim_ws(key))
    unanswered = F.lit(cfg.NOT_ANSWERED.upper())
    missing = L.null_like(key) & ((F.upper(name) == unanswered) | (F.upper(city) == unanswered))
    return F.when(
        F.coalesce(k.isin(cfg.UNKNOWN_UNIT, cfg.NO_MATCH_UNIT), F.lit(False)) | missing, cfg.NON_ADHERENT
    ).otherwise(cfg.ADHERENT)


def classify(df: DataFrame) -> DataFrame:
    """Clean territory labels and classify protocol adherence."""
    _, status, unit_status = _clean_exprs()
    return _clean(df).withColumn("protocol_status", status).withColumn("ubs_status", unit_status)


def adherence_status(cohort: DataFrame) -> DataFrame:
    """Cohort rows cleaned for display and classified as adherent or not."""
    return classify(cohort).select(*ADHERENCE_COLUMNS)


def adherent_rows(adherence: DataFrame) -> DataFrame:
    return adherence.where(F.col("protocol_status") == cfg.ADHERENT)


def non_adherent_rows(adherence: DataFrame) -> DataFrame:
    return adherence.where(F.col("protocol_status") == cfg.NON_ADHERENT)


def adherent_users(rows: DataFrame) -> DataFrame:
    """One row per adherent participant: the participant columns, equal on all of
    its rows, de-duplicated with a map-side partial aggregation."""
    return rows.select(*USER_COLUMNS).distinct()


def split_domains(adherence: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Adherent rows, non-adherent rows and one row per adherent participant."""
    a = adherent_rows(adherence)
    return a, non_adherent_rows(adherence), adherent_users(a)


def territory_options(rows: DataFrame) -> DataFrame:
    """Distinct (city, unit) pairs of adherent rows."""
    return rows.select("ubs_city", "ubs_name").distinct()


def filter_territory(df: DataFrame, cities: list[str] | None = None, units: list[str] | None = None) -> DataFrame:
    """City filter, then unit filter; an empty or missing list keeps everything."""
    if cities:
        df = df.where(F.col("ubs_city").isin(cities))
    if units:
        df = df.where(F.col("ubs_name").isin(units))
    return df


def with_severity(df: DataFrame) -> DataFrame:
    """Add dashboard PHQ and GAD bands."""
    return df.withColumn("phq_band", L.phq_band(F.col("phq_score"))).withColumn(
        "gad_band", L.gad_band(F.col("gad_score"))
    )


def participant_profile(users: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Unit, city, gender, current scores and bands of adherent participants."""
    if ids is not None:
        users = users.join(ids.select("user_id").distinct(), "user_id", "left_semi")
    return with_severity(users).select(
        "user_id", "ubs_name", "ubs_city", "gender", "phq_score", "gad_score", "phq_band", "gad_band"
    )


def birth_dates(latest_users: DataFrame) -> DataFrame:
    """UTC birth date per user document id; used inside jobs, never published."""
    b = P.parse(F.col("data"), "birthDate STRUCT<_seconds: STRING>")
    return (
        latest_users.select(
            F.col("document_id").alias("user_id"),
            F.to_date(P.epoch_seconds_ts(b.getField("birthDate").getField("_seconds"))).alias("birth_date"),
        )
        .groupBy("user_id")
        .agg(F.max("birth_date").alias("birth_date"))
    )


def with_demographics(users: DataFrame, births: DataFrame, as_of: dt.date = cfg.DEFAULT_AS_OF) -> DataFrame:
    """Display gender, age and age band; the birth date itself is dropped."""
    age = L.whole_years(F.col("birth_date"), as_of)
    return (
        users.join(births, "user_id", "left")
        .withColumn("display_gender", L.display_gender(F.col("gender")))
        .withColumn("age", age)
        .withColumn("age_band", L.age_band(F.col("age")))
        .drop("birth_date")
    )


def participant_demographics(users: DataFrame, births: DataFrame, as_of: dt.date = cfg.DEFAULT_AS_OF) -> DataFrame:
    return with_demographics(users, births, as_of).select("user_id", "display_gender", "age", "age_band")


def domain_checks(
    adherence: DataFrame, users: DataFrame, cutoff: dt.datetime = cfg.DEFAULT_CUTOFF
) -> DataFrame:
    """Run-time guards on the dashboard domains as a (check, passed) table.

    Each row check is one aggregation over a domain, the subset check is an
    anti-join, and the column checks read the schemas only.
    """
    adh, non = adherent_rows(adherence), non_adherent_rows(adherence)
    st = F.col("protocol_status")

    def check(name: str, frame: DataFrame, bad) -> DataFrame:
        return frame.agg((F.count_if(bad) == 0).alias("passed")).select(F.lit(name).alias("check"), "passed")

    missing = users.select("user_id").join(adh.select("user_id"), "user_id", "left_anti")
    names = {c.lower() for c in adh.columns} | {c.lower() for c in non.columns}
    required = all(c in {x.lower() for x in adherence.columns} for c in ["user_id", "protocol_status", "ubs_status"])
    sensitive = not (names & set(cfg.DOMAIN_SENSITIVE_COLUMNS))
    # The column checks read the schemas only; they ride on the last row check's row.
    schema_rows = check("users_subset", missing, F.lit(True)).select(
        F.explode(
            F.array(
                F.struct(F.lit("required_columns").alias("check"), F.lit(required).alias("passed")),
                F.struct(F.lit("no_sensitive_columns").alias("check"), F.lit(sensitive).alias("passed")),
            )
        ).alias("c")
    ).select("c.check", "c.passed")
    return (
        check("adherent_pure", adh, st != cfg.ADHERENT)
        .unionByName(check("non_adherent_pure", non, st != cfg.NON_ADHERENT))
        .unionByName(check("after_cutoff", adh, F.col("created_at") < F.lit(cutoff)))
        .unionByName(check("users_subset", missing, F.lit(True)))
        .unionByName(schema_rows)
    )
