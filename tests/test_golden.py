"""Golden case: seven made-up users whose expected results were worked out by hand."""

import datetime as dt

import pytest
from cohortlens.operators import cohort, forms, marts, quality, reports, scores
from cohortlens.plans.layers import Layers
from cohortlens.sources import changelog

from .fixtures import golden_logs

AS_OF = dt.date(2026, 4, 8)


@pytest.fixture(scope="module")
def x(spark):
    b = golden_logs()
    latest = {c: changelog.latest_state(b.frame(spark, c), c) for c in ("users", "journeys", "sessions")}
    return Layers.from_latest(spark, latest, as_of=AS_OF)


@pytest.fixture(scope="module")
def rollup(x):
    return marts.participant_rollup(x.participants, x.journeys, x.sessions, x.scores, AS_OF)


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_participants(x):
    p = by(x.participants, "participant_master_id")
    assert sorted(p) == ["u1", "u2", "u3", "u4", "u6", "u7"]
    assert {k for k, v in p.items() if v["record_quality_flag"] == "WARN"} == {"u3", "u4"}
    assert p["u3"]["gender"] == "OUTRO"
    assert p["u4"]["health_unit_key"] == "UNK_UHS" and p["u4"]["is_test_record"] is None
    assert p["u1"]["risk"] == "BAIXO" and p["u2"]["risk"] == "ALTO" and p["u7"]["risk"] == "MODERADO"
    assert p["u1"]["created_at"] == dt.datetime(2026, 2, 1)


def test_units(x):
    rows = sorted(tuple(r) for r in x.units.select("health_unit_key", "ubs_name", "ubs_city").collect())
    assert rows == [("h1", "CENTRO", "São Paulo"), ("h2", "NORTE", "Campinas")]


def test_session_status(x):
    counts = {r["session_status"]: r["count"] for r in x.sessions.groupBy("session_status").count().collect()}
    assert counts == {"COMPLETED": 3, "NOT_STARTED": 1, "IN_PROGRESS": 1, "UNKNOWN": 1}


def test_scores_and_log(x):
    sc = x.scores.collect()
    assert len(sc) == 9
    flags = sorted(r["score_quality_flag"] for r in sc)
    assert flags.count("OK") == 7
    warn = [r for r in sc if r["score_quality_flag"] == "WARN"]
    fail = [r for r in sc if r["score_quality_flag"] == "FAIL"]
    assert [(r["participant_master_id"], r["score_type"]) for r in warn] == [("u6", "PHQ")]
    assert [(r["participant_master_id"], r["score_source"]) for r in fail] == [("u2", "JOURNEY_AGGREGATE")]
    log = x.score_log.collect()
    assert len(log) == 10
    assert any(r["participant_id"] == "u6" and r["instrument"] == "GAD" and r["score_total"] is None for r in log)
    assert {r["score_rule_version"] for r in log} == {"d2_v1"}


def test_latest_scores_both_modes(x):
    got = {r["participant_id"]: (r["phq_score"], r["gad_score"]) for r in x.latest_scores.collect()}
    assert got == {"u1": (12.0, 4.0), "u2": (20.0, 15.0), "u6": (4.5, None), "u7": (0.0, 0.0)}
    recent = {r["participant_id"]: (r["phq_score"], r["gad_score"]) for r in scores.recent_scores(x.score_log).collect()}
    assert recent["u1"] == (7.0, 4.0)


def test_cohort_and_domains(x):
    rows = x.dashboard_cohort.collect()
    assert len(rows) == 8
    adh = x.adherent_rows.collect()
    assert len(adh) == 7
    assert sorted({r["user_id"] for r in adh}) == ["u1", "u2", "u3", "u7"]
    assert sorted(r["user_id"] for r in x.non_adherent_rows.collect()) == ["u4"]
    assert sorted(r["user_id"] for r in x.adherent_users.collect()) == ["u1", "u2", "u3", "u7"]


def test_headline_kpis(x):
    k = reports.headline_kpis(x.adherent_progress).first()
    assert k["participants"] == 4
    assert k["phq_mean"] == pytest.approx(32 / 3)
    assert k["gad_mean"] == pytest.approx(19 / 3)
    assert k["completion_rate"] == pytest.approx(300 / 7)


def test_completion_and_session_summary(x):
    c = {r["ubs_name"]: r["completion_pct"] for r in reports.completion_by_unit(x.adherent_progress).collect()}
    assert c == {"CENTRO": pytest.approx(60.0), "NORTE": 0.0}
    s = {r["ubs_name"]: r["completion_pct"] for r in reports.session_summary(x.adherent_rows).collect()}
    assert s == {"CENTRO": 150.0, "NORTE": None}


def test_prevalence(x):
    p = {r["ubs_name"]: r.asDict() for r in reports.severity_prevalence(x.adherent_users).collect()}
    overall = p[None]
    assert (overall["participants"], overall["phq_cases"], overall["gad_cases"]) == (4, 2, 1)


def test_form_cohort(x):
    fc = forms.form_cohort(forms.form_users(x.latest_users, x.cutoff), forms.enabled_journeys(x.latest_journeys))
    got = {r["patient_id"]: (r["genero"], r["status_whatsapp"], r["completou_form_app"], r["jornadas"]) for r in fc.collect()}
    assert got == {"u1": ("F", "Habilitado", "Sim", 1), "u2": ("M", "Desabilitado", "Não", 1)}


def test_unit_mart(x, rollup):
    m = by(marts.unit_monitoring_mart(rollup, x.units, x.sessions, AS_OF), "health_unit_key")
    assert len(m) == 3
    h1, h2 = m["h1"], m["h2"]
    assert h1["period_start_date"] == dt.date(2026, 4, 6)
    assert (h1["participant_count_ubs"], h1["baseline_completed_count_ubs"], h1["active_participants_ubs"]) == (2, 2, 1)
    assert (h1["abandoned_participants_count_ubs"], h1["completed_journeys_count_ubs"]) == (1, 1)
    assert (h1["phq9_score_avg_ubs"], h1["gad7_score_avg_ubs"], h1["score_quality_warning_count"]) == (16.0, 9.5, 1)
    assert (h2["participant_count_ubs"], h2["baseline_completed_count_ubs"], h2["active_participants_ubs"]) == (3, 0, 1)
    assert h2["phq9_score_avg_ubs"] == 2.25
    assert h2["phq9_minimo_count"] == 1
    assert sum(h2[c] for c in ["phq9_leve_count", "phq9_moderado_count", "phq9_mod_severo_count", "phq9_severo_count"]) == 0
    assert h2["score_quality_warning_count"] == 1


def test_management_mart(x, rollup):
    m = marts.project_management_mart(rollup, x.units, x.sessions, AS_OF).collect()
    keys = sorted((r["management_scope_type"], r["management_scope_key"] or "") for r in m)
    assert keys == [("CITY", ""), ("CITY", "Campinas"), ("CITY", "São Paulo"), ("GLOBAL", "GLOBAL")]
    g = [r for r in m if r["management_scope_type"] == "GLOBAL"][0]
    assert (g["participant_count"], g["active_in_journey_count"], g["eligible_count_proxy"]) == (6, 3, 4)
    assert (g["active_ubs_count"], g["total_ubs_count"]) == (2, 2)
    assert g["avg_days_web_to_app_proxy"] == pytest.approx(8.0)
    assert g["avg_days_web_to_app_unweighted"] == pytest.approx(6.0)


def test_export_mart(x, rollup):
    m = marts.metric_export_mart(rollup, x.units, x.sessions, AS_OF).collect()
    levels = [r["scope_level"] for r in m]
    assert len(m) == 20
    assert levels.count("UBS") == 11 and levels.count("CITY") == 3
    assert sum(1 for r in m if r["metric_status"] == "INDISPONIVEL") == 4


def test_link_and_orphans(x):
    lc = {(r["child"], r["status"]): r["participants"] for r in quality.link_coverage(x.participants, x.journeys, x.scores).collect()}
    assert lc == {("journey", "with"): 3, ("journey", "without"): 3, ("score", "with"): 4, ("score", "without"): 2}
    assert quality.orphan_sessions(x.sessions, x.journeys).first()["orphan_sessions"] == 1


def test_time_to_app(rollup):
    t = {r["participant_master_id"]: (r["days_to_app"], r["weight"]) for r in marts.time_to_app(rollup).collect()}
    assert t == {"u1": (10, 18), "u2": (2, 6)}


def test_domain_checks_pass(x):
    checks = {r["check"]: r["passed"] for r in cohort.domain_checks(x.adherence, x.adherent_users, x.cutoff).collect()}
    assert len(checks) == 6 and all(checks.values())


def test_no_personal_columns(x, rollup):
    banned = {"name", "email", "cpf", "birthdate", "birth_date", "phone", "telefone"}
    frames = [x.participants, x.units, x.journeys, x.sessions, x.scores, x.score_log, x.dashboard_cohort,
              marts.unit_monitoring_mart(rollup, x.units, x.sessions, AS_OF)]
    for f in frames:
        assert not banned & {c.lower() for c in f.columns}
