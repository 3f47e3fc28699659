"""Named jobs. Each takes a Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected.

The folder holds ``user_changelog``, ``journey_changelog``,
``session_changelog`` and ``session_export`` as ``<name>.parquet``. Jobs whose
purpose is to publish a table write it (see ``sources.sinks``) and return the
written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as cfg
from ..operators import abandonment, alerts, cohort, curate, eligibility, forms, identity, lineage, marts, outcomes, privacy, quality, reports, schedule, scores, timeline
from ..session import checkpoint_root, output_root, table_path
from ..streaming import jobs as streams
from ..streaming import refresh
from ..sources import changelog, sinks, snapshot
from . import publish
from .layers import Layers


def _layers(spark: SparkSession, base_dir: str, materialize: bool = False) -> Layers:
    return Layers(spark, base_dir, materialize=materialize)


def _rollup(x: Layers) -> DataFrame:
    return marts.participant_rollup(x.participants, x.journeys, x.sessions, x.scores, x.as_of)


def _stored_rollup(x: Layers) -> DataFrame:
    """The participant rollup stored once in the checkpoint folder.

    Jobs that read the rollup in several branches would otherwise recompute it
    (and the session shuffle beneath it) per branch: column pruning gives every
    branch a differently pruned copy, so the shuffles cannot be reused. The
    stored rollup has one row per participant, far smaller than the facts.
    """
    checkpoint_root(x.spark)
    return _rollup(x).checkpoint(eager=True)


# Latest state ---------------------------------------------------------------


def latest_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest live version of every user document, written as a table."""
    x = _layers(spark, base_dir)
    return sinks.write_table(spark, x.latest_users, "latest_users")


def latest_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest live version of every journey document, written as a table."""
    x = _layers(spark, base_dir)
    return sinks.write_table(spark, x.latest_journeys, "latest_journeys")


def latest_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest live version of every session document, written as a table."""
    x = _layers(spark, base_dir)
    return sinks.write_table(spark, x.latest_sessions, "latest_sessions")


def invalid_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest documents whose payload is not valid JSON, written to quarantine."""
    x = _layers(spark, base_dir)
    bad = quality.invalid_documents(
        {"users": x.latest_users, "journeys": x.latest_journeys, "sessions": x.latest_sessions}
    )
    return sinks.write_table(spark, bad, "quarantine_documents")


# Curated layer --------------------------------------------------------------


def curated_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participant table without personal data, written as a table."""
    return sinks.write_table(spark, _layers(spark, base_dir).participants, "curated_participants")


def curated_health_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health-unit dimension, one row per unit key, written as a table."""
    return sinks.write_table(spark, _layers(spark, base_dir).units, "curated_health_units")


def curated_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journey table, written as a table."""
    return sinks.write_table(spark, _layers(spark, base_dir).journeys, "curated_journeys")


def curated_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session table, written as a table."""
    return sinks.write_table(spark, _layers(spark, base_dir).sessions, "curated_sessions")


def curated_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores in mart shape, written as a table."""
    return sinks.write_table(spark, _layers(spark, base_dir).scores, "curated_scores")


def score_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores in dashboard shape, written as a table."""
    return sinks.write_table(spark, _layers(spark, base_dir).score_log, "score_log")


def flat_snapshot_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed user × session rows of the older flat export."""
    snap = snapshot.read_snapshot(spark, f"{base_dir.rstrip('/')}/session_export.parquet")
    return snapshot.snapshot_sessions(snap)


def flat_snapshot_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users of the older flat export with their JSON document."""
    snap = snapshot.read_snapshot(spark, f"{base_dir.rstrip('/')}/session_export.parquet")
    return snapshot.snapshot_users(snap)


# Scores ---------------------------------------------------------------------


def latest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current PHQ and GAD per participant (larger of newest screening and journey)."""
    return _layers(spark, base_dir).latest_scores


def recent_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current PHQ and GAD per participant by recency."""
    return scores.recent_scores(_layers(spark, base_dir).score_log)


def score_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every PHQ and GAD score, newest first, with status and context."""
    return scores.score_history(_layers(spark, base_dir).score_log)


def score_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated scores with their change from the first and the previous score."""
    return scores.score_change(_layers(spark, base_dir).score_log)


def worsening_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participants whose latest score is at least 5 points above their first."""
    return scores.worsening_alerts(scores.score_change(_layers(spark, base_dir).score_log))


# Dashboard cohort -----------------------------------------------------------


def dashboard_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post-cutoff, non-test participants × sessions with unit and scores."""
    return _layers(spark, base_dir).dashboard_cohort


def adherence_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort rows cleaned for display and classified by protocol adherence."""
    return _layers(spark, base_dir).adherence


def adherent_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per adherent participant."""
    return _layers(spark, base_dir).adherent_users


def territory_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities and units of adherent participants, as filter choices."""
    x = _layers(spark, base_dir)
    return cohort.territory_options(x.adherent_users)


def participant_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile and severity bands of every adherent participant."""
    return cohort.participant_profile(_layers(spark, base_dir).adherent_users)


def participant_dossier(spark: SparkSession, base_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Profile, session progress and score history of chosen participants: by default, those who got worse.

    ``ids`` has a column user_id; an empty choice means all adherent participants.
    """
    x = _layers(spark, base_dir)
    if ids is None:
        ids = scores.worsening_alerts(scores.score_change(x.score_log)).select(F.col("participant_id").alias("user_id"))
    checkpoint_root(spark)
    ids = ids.select("user_id").distinct().checkpoint()
    rows, history_ids = x.adherent_rows, ids.withColumnRenamed("user_id", "participant_id")
    if ids.isEmpty():
        ids = history_ids = None
    else:
        rows = rows.join(ids, "user_id", "left_semi")
    return reports.participant_dossier(
        cohort.participant_profile(x.adherent_users, ids), reports.session_progress(rows), scores.score_history(x.score_log, history_ids))


def _demographics(x: Layers) -> DataFrame:
    return cohort.with_demographics(x.adherent_users, cohort.birth_dates(x.latest_users), x.as_of)


def participant_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display gender, age and age band of every adherent participant."""
    x = _layers(spark, base_dir)
    return _demographics(x).select("user_id", "display_gender", "age", "age_band")


def headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Head count, mean scores and completion rate of adherent participants."""
    x = _layers(spark, base_dir)
    return reports.headline_kpis(x.adherent_progress)


def participants_by_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of adherent participants per unit name."""
    return reports.participants_by_unit(_layers(spark, base_dir).adherent_users)


def scores_by_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean current PHQ and GAD of adherent participants per unit name (unrounded)."""
    return reports.scores_by_unit(_layers(spark, base_dir).adherent_users)


def completion_by_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session completion percentage of adherent participants per unit name (rows with a completion flag)."""
    return reports.completion_by_unit(_layers(spark, base_dir).adherent_progress)


def _unit_summary(x: Layers) -> DataFrame:
    return reports.unit_summary(x.adherent_progress)


def unit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-unit head count, means and completion, rounded for display."""
    return _unit_summary(_layers(spark, base_dir))


def city_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city: adherent participants, distinct units and mean scores rounded half-even."""
    return reports.city_summary(_layers(spark, base_dir).adherent_users)


def gender_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adherent participants per display gender."""
    return reports.gender_distribution(_layers(spark, base_dir).adherent_users)


def age_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adherent participants per age band; all nine bands, zero-filled."""
    return reports.age_distribution(_demographics(_layers(spark, base_dir)))


def severity_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adherent participants in each moderate-or-above PHQ and GAD band, zero-filled."""
    return reports.severity_distribution(_layers(spark, base_dir).adherent_users)


def territory_page(
    spark: SparkSession, base_dir: str, cities: tuple[str, ...] = ("Pedra Azulada", "Vale-Sereno"), units: tuple[str, ...] = ()
) -> DataFrame:
    """The unit statistics page for chosen cities and units (none chosen: all), as one long table."""
    checkpoint_root(spark)
    people = _layers(spark, base_dir).progress_in(list(cities), list(units)).checkpoint()  # six reports read it
    return reports.territory_page(people)


def severity_by_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit × moderate-or-above band counts per instrument, for units with such participants."""
    return reports.severity_by_unit(_layers(spark, base_dir).adherent_users)


def severity_prevalence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of adherent participants at moderate or above, per unit and overall."""
    return reports.severity_prevalence(_layers(spark, base_dir).adherent_users)


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and unit: participants, distinct session numbers, completed rows and their ratio."""
    return reports.session_summary(_layers(spark, base_dir).adherent_rows)


def session_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per adherent participant: sessions by number, completed ones and the completion rate."""
    return reports.session_progress(_layers(spark, base_dir).adherent_rows)


def session_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per adherent participant and session number: the display status of the session."""
    return reports.session_timeline(_layers(spark, base_dir).adherent_rows)


def non_adherence_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Governance figures on non-adherent participants: count, share, scores, missing-unit reasons."""
    x = _layers(spark, base_dir)
    people = cohort.non_adherent_rows(x.classified_people)
    return reports.non_adherence_kpis(people, x.adherent_users)


def non_adherence_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-adherent participants per sign-up month, with the first and last sign-up time."""
    x = _layers(spark, base_dir)
    return reports.non_adherence_by_month(cohort.non_adherent_rows(x.classified_people))


def territory_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-adherent rows per territorial status."""
    return reports.territory_status(_layers(spark, base_dir).non_adherent_rows)


def unit_summary_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the unit summary as a guarded UTF-8 CSV with header; return the rows."""
    return sinks.export_csv(
        _unit_summary(_layers(spark, base_dir)), sinks.export_run_path(spark, "unit_summary_csv"), name="unit_summary"
    )


def small_cell_suppression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit summary with units under five participants suppressed."""
    return reports.small_cell_suppression(_unit_summary(_layers(spark, base_dir)), k=5)


def domain_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run-time guards on the adherent and non-adherent domains as (check, passed)."""
    x = _layers(spark, base_dir)
    return cohort.domain_checks(x.adherence, x.adherent_users, x.cutoff)


def score_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per instrument family: cohort participants with a score, a dated score, several scores."""
    x = _layers(spark, base_dir)
    return quality.score_coverage(x.cohort_people, x.score_log)


# Web form -------------------------------------------------------------------


def _form_cohort(x: Layers, baseline: bool = False) -> DataFrame:
    b = forms.baseline_answers(x.latest_users) if baseline else None
    return forms.form_cohort(forms.form_users(x.latest_users, x.cutoff), forms.enabled_journeys(x.latest_journeys), b)


def form_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web-form users after the cutoff, not flagged, with gender, consent and first-form status."""
    x = _layers(spark, base_dir)
    return forms.form_users(x.latest_users, x.cutoff)


def baseline_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: the first answer to each default baseline variable, one column each."""
    return forms.baseline_answers(_layers(spark, base_dir).latest_users)


def enabled_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: number of enabled journeys and whether any is completed."""
    return forms.enabled_journeys(_layers(spark, base_dir).latest_journeys)


def form_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web-form users with enabled journeys, ordered by sign-up date."""
    return _form_cohort(_layers(spark, base_dir))


def form_cohort_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The web-form cohort with the three baseline answers."""
    return _form_cohort(_layers(spark, base_dir), baseline=True)


def form_cohort_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form cohort narrowed to women with messaging enabled, any form status."""
    c = forms.filter_forms(_form_cohort(_layers(spark, base_dir)), genero="F", status_whatsapp="Habilitado")
    return c.select("patient_id", "data_cadastro", "genero", "status_whatsapp", "completou_form_app", "jornadas")


def form_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web-form cohort headline: patients, messaging on, form completed, mean journeys."""
    return forms.form_kpis(_form_cohort(_layers(spark, base_dir)))


def form_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct patients and mean journeys per gender, messaging and form status."""
    return forms.form_summary(_form_cohort(_layers(spark, base_dir)))


def form_summary_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the form summary as a guarded UTF-8 CSV with header; return the rows."""
    summary = forms.form_summary(_form_cohort(_layers(spark, base_dir)))
    return sinks.export_csv(summary, sinks.export_run_path(spark, "form_summary_csv"), name="form_summary")


def masked_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """The web-form cohort listed with ids cut to six characters."""
    return forms.masked_roster(_form_cohort(_layers(spark, base_dir)))


# Marts ----------------------------------------------------------------------


def unit_screening_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participants and mean screening scores per unit key."""
    return marts.unit_screening_overview(_rollup(_layers(spark, base_dir)))


def unit_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unit key: participants, quality, baseline, recent activity, overdue, abandoned, completed journeys."""
    x = _layers(spark, base_dir, materialize=True)
    return marts.unit_engagement(_stored_rollup(x), x.sessions)


def unit_score_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unit key: mean first-form PHQ and GAD, closed-range band counts, non-OK scores."""
    return marts.unit_score_bands(_rollup(_layers(spark, base_dir)))


def journey_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per journey: expected last session, highest completed session and whether it is complete."""
    x = _layers(spark, base_dir)
    return marts.journey_completion(x.journeys, x.sessions)


def time_to_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per participant: days from sign-up to first app activity and the management mart's weight."""
    return marts.time_to_app(_rollup(_layers(spark, base_dir)))


def unit_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and overall: units, units with an active journey, and the percentage."""
    x = _layers(spark, base_dir, materialize=True)
    return marts.unit_coverage(x.units, _stored_rollup(x))


def city_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and overall: the participant funnel, quality and mean days to app."""
    x = _layers(spark, base_dir, materialize=True)
    return marts.city_funnel(_stored_rollup(x), x.units, x.sessions)


def unit_monitoring_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly unit mart, written as a snapshot partitioned by period end date."""
    x = _layers(spark, base_dir, materialize=True)
    m = marts.unit_monitoring_mart(_stored_rollup(x), x.units, x.sessions, x.as_of)
    return sinks.write_table(spark, m, "unit_monitoring_mart", partition_by=["period_end_date"])


def project_management_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """City and global management mart, written as a snapshot."""
    x = _layers(spark, base_dir, materialize=True)
    m = marts.project_management_mart(_stored_rollup(x), x.units, x.sessions, x.as_of)
    return sinks.write_table(spark, m, "project_management_mart", partition_by=["period_end_date"])


def metric_export_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long export mart, written as a snapshot."""
    x = _layers(spark, base_dir, materialize=True)
    m = marts.metric_export_mart(_stored_rollup(x), x.units, x.sessions, x.as_of)
    return sinks.write_table(spark, m, "metric_export_mart", partition_by=["period_end_date"])


# Data quality ---------------------------------------------------------------


def layer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw latest user documents against curated participants."""
    x = _layers(spark, base_dir)
    return quality.layer_counts(x.latest_users, x.participants)


def test_city_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw spelling of a test city on user documents."""
    return quality.test_city_spellings(_layers(spark, base_dir).latest_users)


def field_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per JSON path of the user document: documents carrying it, and as a scalar."""
    return quality.field_coverage(_layers(spark, base_dir).latest_users)


def test_record_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user document: the test flag under the city, flags and audit policies."""
    return quality.flag_test_records(_layers(spark, base_dir).latest_users)


def cutoff_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users before and after the cutoff, undated, flagged after it, and the curated test-flag split."""
    x = _layers(spark, base_dir)
    return quality.cutoff_audit(x.latest_users, x.participants, x.cutoff)


def denominator_waterfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post-cutoff user accounted for: flagged, with or without unit and score, zero residual."""
    x = _layers(spark, base_dir)
    return quality.denominator_waterfall(x.latest_users, x.participants, x.latest_scores, x.cutoff)


def status_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of curated participants per quality flag, gender and risk value."""
    return quality.status_shares(_layers(spark, base_dir).participants)


def record_status_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of sessions per session status and of participants per id reconciliation status."""
    x = _layers(spark, base_dir)
    return quality.record_status_shares(x.sessions, x.participants)


def participant_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated participant rows against distinct participant ids."""
    return quality.participant_counts(_layers(spark, base_dir).participants)


def unit_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated participants per unit key, UNK_UHS included."""
    return quality.unit_key_counts(_layers(spark, base_dir).participants)


def unit_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unit dimension listed by city and name."""
    return quality.unit_listing(_layers(spark, base_dir).units)


def journey_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journey totals and counts by type and by status."""
    return quality.journey_profile(_layers(spark, base_dir).journeys)


def multi_journey_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty participants with most distinct journeys among those with more than one."""
    return quality.multi_journey(_layers(spark, base_dir).journeys, k=20)


def session_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per journey id: sessions, participants and distinct session numbers."""
    return quality.session_profile(_layers(spark, base_dir).sessions)


def completed_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per journey id over completed sessions: highest and mean number, participants."""
    return quality.completed_depth(_layers(spark, base_dir).sessions)


def score_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per score type and source: count, mean, minimum and maximum."""
    return quality.score_profile(_layers(spark, base_dir).scores)


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores per type and quality flag."""
    return quality.score_quality(_layers(spark, base_dir).scores)


def link_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participants with and without a journey, and with and without a score."""
    x = _layers(spark, base_dir)
    return quality.link_coverage(x.participants, x.journeys, x.scores)


def orphan_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions whose participant and journey pair has no curated journey."""
    x = _layers(spark, base_dir)
    return quality.orphan_sessions(x.sessions, x.journeys)


def mart_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconcile the three marts with the curated layer."""
    x = _layers(spark, base_dir, materialize=True)
    r = _stored_rollup(x)
    return quality.check_marts(
        marts.unit_monitoring_mart(r, x.units, x.sessions, x.as_of),
        marts.project_management_mart(r, x.units, x.sessions, x.as_of),
        marts.metric_export_mart(r, x.units, x.sessions, x.as_of),
        x.participants,
        x.units,
    )


# Operational ----------------------------------------------------------------


def inactivity_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active journeys with no app access in the last 14 days."""
    return timeline.inactivity_alerts(_layers(spark, base_dir).journeys, cfg.DEFAULT_AS_OF_TS, 14)


def session_timeliness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session: release and due date, and whether it is completed, overdue, open or not released."""
    x = _layers(spark, base_dir)
    return schedule.session_timeliness(x.latest_sessions, spark.read.parquet(x.path("session_schedule")), cfg.DEFAULT_AS_OF_TS)


def unit_journey_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unit and journey: how far participants have come, and sessions completed and overdue."""
    return schedule.unit_journey_progress(_layers(spark, base_dir).participants, session_timeliness(spark, base_dir))


def _logged_alerts(spark: SparkSession, found: DataFrame, name: str, at: dt.datetime) -> DataFrame:
    """Write alerts to the log ``name`` in place of those of the same date, and return them."""
    day = at.date()
    log = sinks.replace_parts(spark, found.withColumn("alert_date", F.lit(day)), name, "alert_date", [day])
    return log.where(F.col("alert_date") == F.lit(day)).drop("alert_date")


def clinical_alerts(spark: SparkSession, base_dir: str, at: dt.datetime = cfg.DEFAULT_AS_OF_TS) -> DataFrame:
    """Worsened scores and severity bands that hold now, written to a log by date."""
    x = _layers(spark, base_dir)
    checkpoint_root(spark)
    changes = scores.score_change(x.score_log).checkpoint()
    return _logged_alerts(spark, alerts.clinical_alerts(scores.worsening_alerts(changes), changes, x.participants), "clinical_alerts", at)


def engagement_alerts(spark: SparkSession, base_dir: str, at: dt.datetime = cfg.DEFAULT_AS_OF_TS) -> DataFrame:
    """Inactive participants, overdue sessions and abandoned journeys that hold now, written to a log by date."""
    x = _layers(spark, base_dir)
    timeliness = schedule.session_timeliness(x.latest_sessions, spark.read.parquet(x.path("session_schedule")), at)
    return _logged_alerts(spark, alerts.engagement_alerts(timeline.inactivity_alerts(x.journeys, at), timeliness, x.journeys), "engagement_alerts", at)


def eligibility_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligibility and journeys of every participant by the protocol version in force at the screening."""
    x = _layers(spark, base_dir)
    return eligibility.eligibility_allocation(x.participants, x.scores, spark.read.parquet(x.path("eligibility_rules")))


IDENTITY_SECRET, IDENTITY_DIR = "cohortlens.identity.secret", "cohortlens.identity.dir"


def identity_vault(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write who participants are and what they did as two tables that share only a keyed surrogate; return the first.

    The session settings ``cohortlens.identity.secret`` and ``.dir`` give the secret
    and the restricted folder. Without a secret, one is made and kept in that folder.
    """
    vault = spark.conf.get(IDENTITY_DIR, None) or f"{output_root(spark)}/identity_vault"
    keyed = identity.with_key(_layers(spark, base_dir).latest_users, sinks.kept_secret(spark, f"{vault}/secret", spark.conf.get(IDENTITY_SECRET, None)))
    sinks.write_table(spark, identity.analytic(keyed), "analytic_participants")
    return sinks.write_table(spark, identity.identities(keyed), "participant_identities", path=f"{vault}/identities-{sinks.run_id()}")


def same_person_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: the person it belongs to, found by shared personal identifiers, and how many accounts that person has."""
    x = _layers(spark, base_dir)
    checkpoint_root(spark)
    return privacy.same_person_accounts(x.latest_users)


def research_release(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Write and return a participant-level dataset without ids, in which ``k`` people at least share unit, city, gender and age band.

    The table ``research_release_rounds`` tells how many participants each round
    of coarsening released, and how many were withheld (no round).
    """
    x = _layers(spark, base_dir)
    checkpoint_root(spark)
    progress = reports.session_progress(x.adherent_rows).select("user_id", "total_sessions", "completed_sessions")
    ages = _demographics(x).select("user_id", "age_band")
    people = cohort.participant_profile(x.adherent_users).join(ages, "user_id").join(progress, "user_id").select(*privacy.RELEASE_COLUMNS).checkpoint()
    rounds = privacy.release_rounds(people, k).checkpoint()
    sinks.write_table(spark, rounds.groupBy("round").agg(F.sum("people").alias("participants")), "research_release_rounds")
    release = privacy.released(people, rounds)
    sinks.guard_columns(release)
    return sinks.write_table(spark, release, "research_release")


def erase_deleted_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the raw tables anew without anything about users whose account was deleted, and report what went.

    The new tables have the file names of the old ones, in a folder of their own,
    which serves as input for every job. Its place is kept in the table
    ``purged_folders``, written once all of them are complete, so a failed run
    changes nothing. The old folder stays; removing it is up to its owner.
    """
    x = _layers(spark, base_dir)
    checkpoint_root(spark)
    ids, deletions = (df.checkpoint() for df in privacy.deleted_accounts(x.user_log))
    by_path = r"regexp_extract(document_name, '/users/([^/]*)', 1)"
    owners = {"user_changelog": by_path, "journey_changelog": by_path, "session_changelog": by_path, "session_schedule": by_path, "session_export": "user_id"}
    root, tables = table_path(spark, "purged", sinks.run_id()), {}
    for name, owner in owners.items():
        before = spark.read.parquet(x.path(name))
        after = privacy.without_accounts(before, F.expr(owner), ids)
        if name == "user_changelog":
            after = after.unionByName(privacy.tombstones(before, deletions))
        after.write.parquet(f"{root}/{name}.parquet")
        tables[name] = before, spark.read.parquet(f"{root}/{name}.parquet"), owner
    report = privacy.erasure_report(tables).checkpoint()
    sinks.write_table(spark, spark.createDataFrame([(base_dir, root)], "source string, purged string"), "purged_folders")
    return report


def unit_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Abandoned and completed journeys per unit against what its mix of participants would lead one to expect."""
    x = _layers(spark, base_dir)
    return outcomes.unit_comparison(x.participants, x.journeys, marts.journey_completion(x.journeys, x.sessions), x.scores)


def abandonment_risk(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2026, 4, 12), spans: int = 5) -> DataFrame:
    """Per journey active at the end of ``day``: the estimated risk of being abandoned within four weeks, and whether it was.

    The model is kept as the table ``abandonment_rates``, its errors as
    ``abandonment_errors``. It learns from ``spans`` earlier four-week spans only.
    """
    checkpoint_root(spark)
    rows = abandonment.active_journeys(_layers(spark, base_dir).journey_log, day, spans).checkpoint()
    rates = sinks.write_table(spark, abandonment.abandonment_rates(rows.where(F.col("day") < F.lit(day))), "abandonment_rates")
    scored = abandonment.with_risk(rows.where(F.col("day") == F.lit(day)), rates)
    sinks.write_table(spark, abandonment.risk_errors(scored), "abandonment_errors")
    return scored


def change_by_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score changes between two measurements by the number of sessions completed in between."""
    x = _layers(spark, base_dir)
    return outcomes.change_by_sessions(scores.score_change(x.score_log), x.session_log)


def session_step_dropoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per journey, session number and step: how many do it and how many get no further."""
    x = _layers(spark, base_dir)
    return outcomes.session_step_dropoff(x.latest_sessions, x.participants)


def participant_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clinical scores and operational journey and session events in one table."""
    x = _layers(spark, base_dir)
    return timeline.participant_timeline(x.score_log, x.journey_log, x.session_log)


def approx_unit_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct participants per unit with any session activity (HyperLogLog)."""
    x = _layers(spark, base_dir)
    return timeline.approx_unit_reach(x.participants, x.session_log)


def publish_curated_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the five curated tables and the three mart snapshots; report row counts."""
    return publish.publish(_layers(spark, base_dir))


def load_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source file of this load: rows read and rejected, plus the export-log
    entry count; appended as a new run of the append-only lineage table."""
    x = _layers(spark, base_dir)
    rid = sinks.run_id()
    rows = lineage.load_lineage(
        {"users": x.user_log, "journeys": x.journey_log, "sessions": x.session_log},
        sinks.read_export_log(spark),
        rid,
        dt.datetime.now(dt.timezone.utc),
    )
    return spark.read.parquet(sinks.append_run(spark, rows, "load_lineage"))


# Streaming refresh ----------------------------------------------------------


def _stream_run(spark: SparkSession, name: str, sources: dict[str, str]) -> tuple[str, str]:
    """Folder and checkpoint of a stream job over these sources. Later runs find them again and read only new files."""
    root = table_path(spark, "streams", name, refresh.source_key(spark, sources))
    return root, f"{root}/checkpoint"


def _stream_latest(spark: SparkSession, base_dir: str, collection: str) -> DataFrame:
    sources = streams.sources_in(base_dir, [collection])
    root, ckpt = _stream_run(spark, f"stream_latest_{collection}", sources)
    streams.run_once(spark, sources, root, ckpt)
    return streams.latest_state(spark, root, collection)


def stream_latest_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest users kept by folding the user change log read as a stream."""
    return _stream_latest(spark, base_dir, "users")


def stream_latest_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest journeys kept by folding the journey change log read as a stream."""
    return _stream_latest(spark, base_dir, "journeys")


def stream_latest_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest sessions kept by folding the session change log read as a stream."""
    return _stream_latest(spark, base_dir, "sessions")


def stream_unit_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit engagement rebuilt from the streamed latest states after each refresh."""
    x = _layers(spark, base_dir)
    sources = streams.sources_in(base_dir, ["users", "journeys", "sessions"])
    root, ckpt = _stream_run(spark, "stream_unit_engagement", sources)
    streams.run_once(spark, sources, root, ckpt, streams.engagement_hook(root, x.as_of))
    return streams.current_table(spark, root, "unit_engagement").select(*marts.ENGAGEMENT_COLUMNS)


def stream_refresh_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the three marts current from the streamed change logs; returns the
    refresh log (one row per refresh and mart, with its row count and time)."""
    x = _layers(spark, base_dir)
    sources = streams.sources_in(base_dir, ["users", "journeys", "sessions"])
    root, ckpt = _stream_run(spark, "stream_refresh_marts", sources)
    streams.run_once(spark, sources, root, ckpt, streams.marts_hook(root, x.as_of))
    return streams.read_refresh_log(spark, root)


def daily_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the states and unit engagement, rebuild them from the whole logs, and report any difference."""
    x = _layers(spark, base_dir)
    sources = streams.sources_in(base_dir, ["users", "journeys", "sessions"])
    root, ckpt = _stream_run(spark, "daily_rebuild", sources)
    streams.run_once(spark, sources, root, ckpt, streams.engagement_hook(root, x.as_of))
    return streams.rebuild(spark, sources, root, x.as_of)


__all__ = [
    name for name, obj in list(globals().items())
    if callable(obj) and not name.startswith("_") and getattr(obj, "__module__", "") == __name__
]
