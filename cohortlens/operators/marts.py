"""Marts: indicators per health unit, per city and overall.

Every fact is first rolled up to the participant with one grouped aggregation
over a stacked frame of participant, journey, session and score rows. That is
one shuffle on the participant key with map-side partial aggregation, so a
participant who owns a large share of the sessions is combined before the
shuffle, and no fact table is ever joined to another (which would multiply
rows). Unit, city and global figures then aggregate the one-row-per-participant
rollup, where partial aggregation also absorbs the large ``UNK_UHS`` group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as cfg
from ..functions.memo import per_context

# Typed columns of the stacked fact frame; each branch fills what it has.
_STACK = {
    "participant_master_id": "string",
    "is_base": "boolean",
    "health_unit_key": "string",
    "record_quality_flag": "string",
    "created_at": "timestamp",
    "journey_rows": "long",
    "session_rows": "long",
    "score_rows": "long",
    "has_baseline": "boolean",
    "has_overdue": "boolean",
    "has_active": "boolean",
    "has_active_recent": "boolean",
    "has_inactive": "boolean",
    "first_journey_update": "timestamp",
    "complete_journeys": "long",
    "form_phq": "double",
    "form_gad": "double",
    "form_score": "boolean",
    "score_not_ok": "boolean",
}


def _stack_cols(**cols) -> list:
    """The stacked frame's full column list, typed NULLs where a branch has no value."""
    out = []
    for name, typ in _STACK.items():
        c = cols.get(name)
        out.append((c if c is not None else F.lit(None)).cast(typ).alias(name))
    return out


@per_context
def _journey_fact_exprs(as_of: dt.date | str):
    recent_from = F.date_sub(F.col(as_of) if isinstance(as_of, str) else F.lit(as_of), 7)
    j = [
        "participant_master_id",
        "journey_id",
        F.lit(1).alias("is_journey"),
        F.col("journey_status"),
        F.col("last_session_number"),
        F.col("journey_updated_at"),
        F.lit(None).cast("long").alias("session_number"),
        F.lit(None).cast("boolean").alias("is_completed"),
        F.lit(None).cast("string").alias("session_status"),
    ]
    s = [
        "participant_master_id",
        "journey_id",
        F.lit(0).alias("is_journey"),
        F.lit(None).cast("string").alias("journey_status"),
        F.lit(None).cast("long").alias("last_session_number"),
        F.lit(None).cast("timestamp").alias("journey_updated_at"),
        "session_number",
        "is_completed",
        "session_status",
    ]
    status = F.col("journey_status")
    upd = F.col("journey_updated_at")
    is_j = F.col("is_journey") == 1
    aggs = [
        F.count_if(is_j).alias("journey_rows"),
        F.count_if(~is_j).alias("session_rows"),
        F.max("last_session_number").alias("last_session_number"),
        F.coalesce(F.max(F.when(F.col("is_completed"), F.col("session_number"))), F.lit(0)).alias("max_completed"),
        F.bool_or(F.col("session_number") >= 1).alias("has_baseline"),
        F.bool_or(F.col("session_status") == "OVERDUE").alias("has_overdue"),
        F.bool_or(status == "ACTIVE").alias("has_active"),
        F.bool_or((status == "ACTIVE") & (upd.isNull() | (F.to_date(upd) >= recent_from))).alias("has_active_recent"),
        F.bool_or(status == "INACTIVE").alias("has_inactive"),
        F.min(upd).alias("first_journey_update"),
    ]
    complete = (F.col("journey_rows") > 0) & F.coalesce(
        (F.col("last_session_number") > 0) & (F.col("max_completed") >= F.col("last_session_number")),
        F.lit(False),
    )
    return j, s, aggs, complete


def journey_facts(
    journeys: DataFrame, sessions: DataFrame, as_of: dt.date | str = cfg.DEFAULT_AS_OF, by: tuple[str, ...] = ()
) -> DataFrame:
    """One row per (participant, journey id) seen in journeys or sessions.

    ``by`` names further columns to group on, and ``as_of`` may be one of them.

    Journeys and sessions are stacked and grouped once on the two keys; the
    session side is combined map-side, so a heavy account costs no skewed join.
    """
    j_cols, s_cols, aggs, complete = _journey_fact_exprs(as_of)
    return (
        journeys.select(*by, *j_cols)
        .unionByName(sessions.select(*by, *s_cols))
        .groupBy(*by, "participant_master_id", "journey_id")
        .agg(*aggs)
        .withColumn("is_complete", complete)
    )


def journey_completion(journeys: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per curated journey: expected last session, highest completed session (0 if
    none) and whether the journey is complete."""
    return (
        journey_facts(journeys, sessions)
        .where(F.col("journey_rows") > 0)
        .select("participant_master_id", "journey_id", "last_session_number", "max_completed", "is_complete")
    )


@per_context
def _rollup_exprs():
    base = _stack_cols(
        participant_master_id=F.col("participant_master_id"),
        is_base=F.lit(True),
        health_unit_key=F.col("health_unit_key"),
        record_quality_flag=F.col("record_quality_flag"),
        created_at=F.col("created_at"),
    )
    facts = _stack_cols(
        participant_master_id=F.col("participant_master_id"),
        journey_rows=F.col("journey_rows"),
        session_rows=F.col("session_rows"),
        has_baseline=F.col("has_baseline"),
        has_overdue=F.col("has_overdue"),
        has_active=F.col("has_active"),
        has_active_recent=F.col("has_active_recent"),
        has_inactive=F.col("has_inactive"),
        first_journey_update=F.col("first_journey_update"),
        complete_journeys=F.col("is_complete").cast("long"),
    )
    form = F.col("score_source") == "FORM_INITIAL"
    scored = _stack_cols(
        participant_master_id=F.col("participant_master_id"),
        score_rows=F.lit(1),
        form_phq=F.when(form & (F.col("score_type") == "PHQ"), F.col("score_value")),
        form_gad=F.when(form & (F.col("score_type") == "GAD"), F.col("score_value")),
        form_score=form & F.col("score_type").isin("PHQ", "GAD"),
        score_not_ok=F.col("score_quality_flag") != "OK",
    )
    phq, gad = F.col("form_phq"), F.col("form_gad")

    def band(c, lo, hi=None):
        return F.count_if(c >= lo if hi is None else c.between(lo, hi))

    aggs = [
        F.bool_or(F.col("is_base")).alias("is_base"),
        F.max("health_unit_key").alias("health_unit_key"),
        F.max("record_quality_flag").alias("record_quality_flag"),
        F.max("created_at").alias("created_at"),
        F.coalesce(F.sum("journey_rows"), F.lit(0)).alias("journeys"),
        F.coalesce(F.sum("session_rows"), F.lit(0)).alias("sessions"),
        F.coalesce(F.sum("score_rows"), F.lit(0)).alias("scores"),
        F.coalesce(F.bool_or("has_baseline"), F.lit(False)).alias("baseline"),
        F.coalesce(F.bool_or("has_overdue"), F.lit(False)).alias("overdue"),
        F.coalesce(F.bool_or("has_active"), F.lit(False)).alias("active"),
        F.coalesce(F.bool_or("has_active_recent"), F.lit(False)).alias("active_recent"),
        F.coalesce(F.bool_or("has_inactive"), F.lit(False)).alias("abandoned"),
        F.min("first_journey_update").alias("first_journey_update"),
        F.coalesce(F.sum("complete_journeys"), F.lit(0)).alias("completed_journeys"),
        F.coalesce(F.bool_or("form_score"), F.lit(False)).alias("with_score"),
        F.sum(phq).alias("phq_sum"),
        F.count(phq).alias("phq_n"),
        F.sum(gad).alias("gad_sum"),
        F.count(gad).alias("gad_n"),
        band(phq, 0, 4).alias("phq_0_4"),
        band(phq, 5, 9).alias("phq_5_9"),
        band(phq, 10, 14).alias("phq_10_14"),
        band(phq, 15, 19).alias("phq_15_19"),
        band(phq, 20).alias("phq_20_up"),
        band(gad, 0, 4).alias("gad_0_4"),
        band(gad, 5, 9).alias("gad_5_9"),
        band(gad, 10, 14).alias("gad_10_14"),
        band(gad, 15).alias("gad_15_up"),
        F.count_if(F.col("score_not_ok")).alias("score_warnings"),
    ]
    days = F.datediff(F.to_date("first_journey_update"), F.to_date("created_at")).cast("long").alias("days_to_app")
    weight = (
        F.greatest(F.col("sessions"), F.lit(1)) * F.greatest(F.col("journeys"), F.lit(1)) * F.greatest(F.col("scores"), F.lit(1))
    ).cast("long").alias("weight")
    return base, facts, scored, aggs, [days, weight]


def participant_rollup(
    participants: DataFrame,
    journeys: DataFrame,
    sessions: DataFrame,
    scores: DataFrame | None,
    as_of: dt.date | str = cfg.DEFAULT_AS_OF,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """One row per curated participant with every fact the marts count.

    ``by`` names further columns that all tables share, for a rollup of several
    days at once; ``as_of`` may be one of them. Without ``scores``, all facts
    about scores are zero or NULL.
    """
    base, facts, scored, aggs, derived = _rollup_exprs()
    stacked = participants.select(*by, *base).unionByName(journey_facts(journeys, sessions, as_of, by).select(*by, *facts))
    if scores is not None:
        stacked = stacked.unionByName(scores.select(*by, *scored))
    rolled = stacked.groupBy(*by, "participant_master_id").agg(*aggs).where(F.col("is_base")).drop("is_base")
    return rolled.select("*", *derived)


def _overdue_sessions(sessions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct OVERDUE session ids with their owner (usually empty)."""
    return sessions.where(F.col("session_status") == "OVERDUE").select(
        *by, "participant_master_id", "session_document_id"
    )


def _pct(num, den):
    return F.try_divide(F.lit(100.0) * num, den)


def _mean(total, n):
    return F.try_divide(total, n.cast("double"))


ENGAGEMENT_COLUMNS = [
    "health_unit_key", "participants", "quality_ok", "pct_quality_ok", "baseline_done", "active",
    "overdue_sessions", "overdue_participants", "abandoned", "completed_journeys",
]


def unit_engagement(rollup: DataFrame, sessions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per unit key (and ``by``): participants, quality OK, baseline, active in the last 7 days
    (or never accessed), overdue sessions and participants, abandoned, and
    completed journeys."""
    keys = [*by, "health_unit_key"]
    per_unit = rollup.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("participants"),
        F.count_if(F.col("record_quality_flag") == "OK").alias("quality_ok"),
        F.count_if("baseline").alias("baseline_done"),
        F.count_if("active_recent").alias("active"),
        F.count_if("overdue").alias("overdue_participants"),
        F.count_if("abandoned").alias("abandoned"),
        F.sum("completed_journeys").cast("long").alias("completed_journeys"),
    )
    overdue = (
        _overdue_sessions(sessions, by)
        .join(rollup.select(*keys, "participant_master_id"), [*by, "participant_master_id"])
        .groupBy(*keys)
        .agg(F.count_distinct("session_document_id").alias("overdue_sessions"))
    )
    return per_unit.join(overdue, keys, "left").select(
        *keys,
        "participants",
        "quality_ok",
        _pct(F.col("quality_ok"), F.col("participants")).alias("pct_quality_ok"),
        "baseline_done",
        "active",
        F.coalesce(F.col("overdue_sessions"), F.lit(0)).alias("overdue_sessions"),
        "overdue_participants",
        "abandoned",
        "completed_journeys",
    )


BAND_COLUMNS = [
    "phq_0_4", "phq_5_9", "phq_10_14", "phq_15_19", "phq_20_up", "gad_0_4", "gad_5_9", "gad_10_14", "gad_15_up",
]


def unit_score_bands(rollup: DataFrame) -> DataFrame:
    """Per unit key: mean first-form PHQ and GAD, closed-range band counts, and
    the count of scores of any source whose quality is not OK."""
    return rollup.groupBy("health_unit_key").agg(
        _mean(F.sum("phq_sum"), F.sum("phq_n")).alias("phq_mean"),
        _mean(F.sum("gad_sum"), F.sum("gad_n")).alias("gad_mean"),
        *[F.sum(c).cast("long").alias(c) for c in BAND_COLUMNS],
        F.sum("score_warnings").cast("long").alias("score_warnings"),
    )


def unit_screening_overview(rollup: DataFrame) -> DataFrame:
    """Participants and mean first-form PHQ and GAD per unit key."""
    return rollup.groupBy("health_unit_key").agg(
        F.count(F.lit(1)).alias("participants"),
        _mean(F.sum("phq_sum"), F.sum("phq_n")).alias("phq_mean"),
        _mean(F.sum("gad_sum"), F.sum("gad_n")).alias("gad_mean"),
    )


def time_to_app(rollup: DataFrame) -> DataFrame:
    """Days from sign-up to first app activity, with the participant's weight in the
    management mart's mean."""
    return rollup.where(F.col("days_to_app").isNotNull()).select("participant_master_id", "days_to_app", "weight")


def _with_city(rollup: DataFrame, units: DataFrame) -> DataFrame:
    return rollup.join(units.select("health_unit_key", "ubs_city"), "health_unit_key", "left")


FUNNEL_COLUMNS = [
    "scope_type", "scope_key", "participants", "baseline", "eligible", "active", "abandoned", "overdue_sessions",
    "quality_ok", "pct_quality_ok", "with_score", "pct_with_score", "mean_days_to_app", "mean_days_unweighted",
]


def city_funnel(rollup: DataFrame, units: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per city (NULL city included) and overall: the participant funnel, quality,
    and mean days to app (weighted as the management mart weighs, and plain).

    The GLOBAL row is a global aggregate, so it exists even for empty input.
    """
    p = _with_city(rollup, units)
    has_days = F.col("days_to_app").isNotNull()
    aggs = [
        F.count(F.lit(1)).alias("participants"),
        F.count_if("baseline").alias("baseline"),
        F.count_if("with_score").alias("eligible"),
        F.count_if("active").alias("active"),
        F.count_if("abandoned").alias("abandoned"),
        F.count_if(F.col("record_quality_flag") == "OK").alias("quality_ok"),
        F.count_if("with_score").alias("with_score"),
        F.try_divide(
            F.sum(F.when(has_days, F.col("days_to_app") * F.col("weight"))).cast("double"),
            F.sum(F.when(has_days, F.col("weight"))),
        ).alias("mean_days_to_app"),
        F.avg("days_to_app").alias("mean_days_unweighted"),
    ]
    cities = p.groupBy(F.col("ubs_city").alias("scope_key")).agg(*aggs).withColumn("scope_type", F.lit("CITY"))
    overall = p.agg(*aggs).withColumn("scope_key", F.lit("GLOBAL")).withColumn("scope_type", F.lit("GLOBAL"))
    od = _overdue_sessions(sessions).join(
        p.select("participant_master_id", "ubs_city"), "participant_master_id"
    )
    od_city = od.groupBy(F.col("ubs_city").alias("scope_key")).agg(
        F.count_distinct("session_document_id").alias("overdue_sessions")
    ).withColumn("scope_type", F.lit("CITY"))
    od_all = od.agg(F.count_distinct("session_document_id").alias("overdue_sessions")).select(
        F.lit("GLOBAL").alias("scope_key"), "overdue_sessions", F.lit("GLOBAL").alias("scope_type")
    )
    od_scope = od_city.unionByName(od_all)
    scopes = cities.unionByName(overall)
    joined = scopes.join(
        od_scope,
        (scopes.scope_type == od_scope.scope_type) & scopes.scope_key.eqNullSafe(od_scope.scope_key),
        "left",
    ).select(scopes["*"], od_scope.overdue_sessions)
    return joined.select(
        "scope_type",
        "scope_key",
        "participants",
        "baseline",
        "eligible",
        "active",
        "abandoned",
        F.coalesce(F.col("overdue_sessions"), F.lit(0)).alias("overdue_sessions"),
        "quality_ok",
        _pct(F.col("quality_ok"), F.col("participants")).alias("pct_quality_ok"),
        "with_score",
        _pct(F.col("with_score"), F.col("participants")).alias("pct_with_score"),
        "mean_days_to_app",
        "mean_days_unweighted",
    )


COVERAGE_COLUMNS = ["scope_type", "scope_key", "units", "active_units", "pct_active"]


def unit_coverage(units: DataFrame, rollup: DataFrame) -> DataFrame:
    """Per city of the unit dimension and overall: units, units where some
    participant has an ACTIVE journey, and the percentage."""
    active_keys = rollup.where(F.col("active")).select("health_unit_key").distinct().withColumn("is_active", F.lit(True))
    u = units.select("health_unit_key", "ubs_city").join(active_keys, "health_unit_key", "left")
    aggs = [
        F.count_distinct("health_unit_key").alias("units"),
        F.count_distinct(F.when(F.col("is_active"), F.col("health_unit_key"))).alias("active_units"),
    ]
    cities = u.groupBy(F.col("ubs_city").alias("scope_key")).agg(*aggs).withColumn("scope_type", F.lit("CITY"))
    overall = u.agg(*aggs).withColumn("scope_key", F.lit("GLOBAL")).withColumn("scope_type", F.lit("GLOBAL"))
    return cities.unionByName(overall).select(
        "scope_type", "scope_key", "units", "active_units", _pct(F.col("active_units"), F.col("units")).alias("pct_active")
    )


def _period(as_of: dt.date, snapshot_at: dt.datetime | None):
    snap = snapshot_at or dt.datetime.combine(as_of, dt.time(tzinfo=dt.timezone.utc))
    return [
        F.trunc(F.lit(as_of), "week").alias("period_start_date"),
        F.lit(as_of).alias("period_end_date"),
    ], F.lit(snap).cast("timestamp").alias("snapshot_timestamp")


def unit_monitoring_mart(
    rollup: DataFrame,
    units: DataFrame,
    sessions: DataFrame,
    as_of: dt.date = cfg.DEFAULT_AS_OF,
    snapshot_at: dt.datetime | None = None,
) -> DataFrame:
    """Weekly unit mart: engagement counts, mean scores, band counts, quality
    measures, availability flags and a lineage note, one row per unit key."""
    period, snap = _period(as_of, snapshot_at)
    eng = unit_engagement(rollup, sessions)
    bands = unit_score_bands(rollup)
    names = units.select("health_unit_key", "ubs_name", "ubs_city")
    m = eng.join(bands, "health_unit_key", "left").join(names, "health_unit_key", "left")
    return m.select(
        *period,
        "health_unit_key",
        "ubs_name",
        "ubs_city",
        F.col("participants").alias("participant_count_ubs"),
        F.col("baseline_done").alias("baseline_completed_count_ubs"),
        F.col("active").alias("active_participants_ubs"),
        F.col("overdue_sessions").alias("overdue_sessions_count_ubs"),
        F.col("overdue_participants").alias("overdue_participants_count_ubs"),
        F.col("abandoned").alias("abandoned_participants_count_ubs"),
        F.col("completed_journeys").alias("completed_journeys_count_ubs"),
        F.col("phq_mean").alias("phq9_score_avg_ubs"),
        F.col("gad_mean").alias("gad7_score_avg_ubs"),
        F.col("phq_0_4").alias("phq9_minimo_count"),
        F.col("phq_5_9").alias("phq9_leve_count"),
        F.col("phq_10_14").alias("phq9_moderado_count"),
        F.col("phq_15_19").alias("phq9_mod_severo_count"),
        F.col("phq_20_up").alias("phq9_severo_count"),
        F.col("gad_0_4").alias("gad7_minimo_count"),
        F.col("gad_5_9").alias("gad7_leve_count"),
        F.col("gad_10_14").alias("gad7_moderado_count"),
        F.col("gad_15_up").alias("gad7_severo_count"),
        F.col("quality_ok").alias("participant_quality_ok_count"),
        F.col("pct_quality_ok").alias("participant_quality_ok_percent"),
        F.col("score_warnings").alias("score_quality_warning_count"),
        F.lit(False).alias("igi_observavel"),
        F.lit(False).alias("notifications_observavel"),
        F.lit(False).alias("chatbot_observavel"),
        F.lit(False).alias("help_request_observavel"),
        F.lit(cfg.UNIT_MART_NOTE).alias("inherited_limits_note"),
        snap,
    )


def project_management_mart(
    rollup: DataFrame,
    units: DataFrame,
    sessions: DataFrame,
    as_of: dt.date = cfg.DEFAULT_AS_OF,
    snapshot_at: dt.datetime | None = None,
) -> DataFrame:
    """City and global management mart: funnel, unit coverage, quality, mean days to
    app, flags and note. Coverage joins on (scope type, scope key)."""
    period, snap = _period(as_of, snapshot_at)
    f = city_funnel(rollup, units, sessions)
    c = unit_coverage(units, rollup).withColumnRenamed("scope_type", "c_type").withColumnRenamed("scope_key", "c_key")
    m = f.join(c, (f.scope_type == c.c_type) & (f.scope_key == c.c_key), "left")
    return m.select(
        *period,
        F.col("scope_type").alias("management_scope_type"),
        F.col("scope_key").alias("management_scope_key"),
        F.col("participants").alias("participant_count"),
        F.col("participants").alias("web_initiated_count"),
        F.col("baseline").alias("baseline_completed_count"),
        F.col("eligible").alias("eligible_count_proxy"),
        F.col("baseline").alias("app_download_count_proxy"),
        F.col("active").alias("active_in_journey_count"),
        F.col("overdue_sessions").alias("overdue_sessions_count"),
        F.col("abandoned").alias("abandoned_participants_count"),
        F.coalesce(F.col("active_units"), F.lit(0)).alias("active_ubs_count"),
        F.coalesce(F.col("units"), F.lit(0)).alias("total_ubs_count"),
        F.col("pct_active").alias("active_ubs_percent"),
        F.col("quality_ok").alias("data_quality_ok_count"),
        F.col("pct_quality_ok").alias("data_quality_ok_percent"),
        F.col("with_score").alias("participants_with_score_count"),
        F.col("pct_with_score").alias("participants_with_score_percent"),
        F.col("mean_days_to_app").alias("avg_days_web_to_app_proxy"),
        F.col("mean_days_unweighted").alias("avg_days_web_to_app_unweighted"),
        F.lit(True).alias("time_metric_is_proxy"),
        F.lit(False).alias("notifications_observavel"),
        F.lit(False).alias("chatbot_observavel"),
        F.lit(False).alias("help_request_observavel"),
        F.lit(False).alias("igi_observavel"),
        F.lit(cfg.MANAGEMENT_MART_NOTE).alias("inherited_limits_note"),
        snap,
    )


EXPORT_COLUMNS = [
    "period_start_date", "period_end_date", "scope_level", "health_unit_key", "ubs_name", "ubs_city", "journey_type",
    "metric_name", "metric_value", "metric_denominator", "metric_rate_percent", "metric_unit", "metric_status",
    "source_layer", "source_phase", "inherited_limits_note", "snapshot_timestamp",
]


def _metric(name, value, unit, keep=None, denominator=None, rate=None, status="OBSERVAVEL"):
    return F.struct(
        F.lit(name).alias("metric_name"),
        value.cast("double").alias("metric_value"),
        (denominator if denominator is not None else F.lit(None)).cast("long").alias("metric_denominator"),
        (rate if rate is not None else F.lit(None)).cast("double").alias("metric_rate_percent"),
        F.lit(unit).alias("metric_unit"),
        F.lit(status).alias("metric_status"),
        (keep if keep is not None else F.lit(True)).alias("keep"),
    )


def metric_export_mart(
    rollup: DataFrame,
    units: DataFrame,
    sessions: DataFrame,
    as_of: dt.date = cfg.DEFAULT_AS_OF,
    snapshot_at: dt.datetime | None = None,
) -> DataFrame:
    """Long export mart: one row per scope and metric.

    Unit rows are sparse: a unit without journeys, sessions or scores has no row
    for the metric that needs them. City rows count participants, the global
    rows count participants and the quality percentage, and four rows mark the
    metrics that are not observable.
    """
    period, snap = _period(as_of, snapshot_at)
    p = _with_city(rollup, units)
    per_unit = p.groupBy("health_unit_key").agg(
        F.count(F.lit(1)).alias("participants"),
        F.count_if("active").alias("active"),
        F.sum("journeys").alias("journeys"),
        F.sum("sessions").alias("sessions"),
        F.sum("scores").alias("scores"),
        _mean(F.sum("phq_sum"), F.sum("phq_n")).alias("phq_mean"),
        _mean(F.sum("gad_sum"), F.sum("gad_n")).alias("gad_mean"),
    )
    overdue = (
        _overdue_sessions(sessions)
        .join(rollup.select("participant_master_id", "health_unit_key"), "participant_master_id")
        .groupBy("health_unit_key")
        .agg(F.count_distinct("session_document_id").alias("overdue"))
    )
    names = units.select("health_unit_key", "ubs_name", "ubs_city")
    u = per_unit.join(overdue, "health_unit_key", "left").join(names, "health_unit_key", "left")
    unit_rows = u.select(
        "health_unit_key",
        "ubs_name",
        "ubs_city",
        F.lit("UBS").alias("scope_level"),
        F.explode(
            F.array(
                _metric("participant_count_ubs", F.col("participants"), "COUNT"),
                _metric("active_participants_ubs", F.col("active"), "COUNT", keep=F.col("journeys") > 0),
                _metric(
                    "overdue_sessions_ubs", F.coalesce(F.col("overdue"), F.lit(0)), "COUNT", keep=F.col("sessions") > 0
                ),
                _metric("phq9_score_avg_ubs", F.col("phq_mean"), "AVG", keep=F.col("scores") > 0),
                _metric("gad7_score_avg_ubs", F.col("gad_mean"), "AVG", keep=F.col("scores") > 0),
            )
        ).alias("m"),
    )
    city_rows = p.groupBy("ubs_city").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(None).cast("string").alias("health_unit_key"),
        F.lit(None).cast("string").alias("ubs_name"),
        "ubs_city",
        F.lit("CITY").alias("scope_level"),
        _metric("participant_count_city", F.col("n"), "COUNT").alias("m"),
    )
    quality = _pct(F.count_if(F.col("record_quality_flag") == "OK"), F.count(F.lit(1)))
    global_rows = p.agg(F.count(F.lit(1)).alias("n"), quality.alias("q")).select(
        F.lit(None).cast("string").alias("health_unit_key"),
        F.lit(None).cast("string").alias("ubs_name"),
        F.lit("GLOBAL").alias("ubs_city"),
        F.lit("GLOBAL").alias("scope_level"),
        F.explode(
            F.array(
                _metric("participant_count_global", F.col("n"), "COUNT"),
                _metric("data_quality_ok_percent_global", F.col("q"), "PERCENT", denominator=F.lit(100), rate=F.col("q")),
                *[
                    _metric(name, F.lit(None), "NA", status="INDISPONIVEL")
                    for name in cfg.UNAVAILABLE_METRICS
                ],
            )
        ).alias("m"),
    )
    rows = unit_rows.unionByName(city_rows).unionByName(global_rows).where(F.col("m.keep"))
    return rows.select(
        *period,
        "scope_level",
        "health_unit_key",
        "ubs_name",
        "ubs_city",
        F.lit("ALL").alias("journey_type"),
        "m.metric_name",
        "m.metric_value",
        "m.metric_denominator",
        "m.metric_rate_percent",
        "m.metric_unit",
        "m.metric_status",
        F.lit("curated_v1").alias("source_layer"),
        F.lit("fase3.2").alias("source_phase"),
        F.lit(cfg.EXPORT_MART_NOTE).alias("inherited_limits_note"),
        snap,
    )
