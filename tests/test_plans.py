"""Plan shape: native expressions only, no Cartesian products, and filters and
column pruning that reach the Parquet scan of a published table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import cohort, forms, marts, quality, reports, scores, timeline
from cohortlens.plans.layers import Layers
from cohortlens.sources.sinks import write_table

from .conftest import data_dir

BANNED = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.fixture(scope="module")
def x(spark):
    return Layers(spark, data_dir("sf0.001"))


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def frames(x):
    r = marts.participant_rollup(x.participants, x.journeys, x.sessions, x.scores, x.as_of)
    fc = forms.form_cohort(forms.form_users(x.latest_users), forms.enabled_journeys(x.latest_journeys))
    return {
        "unit_monitoring_mart": marts.unit_monitoring_mart(r, x.units, x.sessions, x.as_of),
        "project_management_mart": marts.project_management_mart(r, x.units, x.sessions, x.as_of),
        "metric_export_mart": marts.metric_export_mart(r, x.units, x.sessions, x.as_of),
        "unit_summary": reports.unit_summary(x.adherent_progress),
        "headline_kpis": reports.headline_kpis(x.adherent_progress),
        "severity_by_unit": reports.severity_by_unit(x.adherent_users),
        "age_distribution": reports.age_distribution(
            cohort.with_demographics(x.adherent_users, cohort.birth_dates(x.latest_users), x.as_of)
        ),
        "session_summary": reports.session_summary(x.adherent_rows),
        "score_history": scores.score_history(x.score_log),
        "worsening_alerts": scores.worsening_alerts(scores.score_change(x.score_log)),
        "domain_checks": cohort.domain_checks(x.adherence, x.adherent_users),
        "form_kpis": forms.form_kpis(fc),
        "link_coverage": quality.link_coverage(x.participants, x.journeys, x.scores),
        "denominator_waterfall": quality.denominator_waterfall(x.latest_users, x.participants, x.latest_scores),
        "participant_timeline": timeline.participant_timeline(x.score_log, x.journey_log, x.session_log),
    }


def test_no_python_or_cartesian_nodes(x):
    for name, df in frames(x).items():
        text = plan_text(df)
        for node in BANNED:
            assert node not in text, f"{name} plan has {node}"


def test_filter_and_pruning_reach_scan(spark, x):
    t = write_table(spark, x.participants, "plan_check_participants")
    q = t.where(F.col("health_unit_key") == "UNK_UHS").select("participant_master_id")
    text = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(health_unit_key), EqualTo(health_unit_key,UNK_UHS)]" in text
    assert "ReadSchema: struct<participant_master_id:string,health_unit_key:string>" in text


def test_partitioned_snapshot_prunes(spark, x):
    r = marts.participant_rollup(x.participants, x.journeys, x.sessions, x.scores, x.as_of)
    m = marts.unit_monitoring_mart(r, x.units, x.sessions, x.as_of)
    t = write_table(spark, m, "plan_check_unit_mart", partition_by=["period_end_date"])
    q = t.where(F.col("period_end_date") == F.lit(dt.date(2026, 5, 13)))
    text = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(period_end_date" in text
    assert q.count() == m.count()


def test_share_of_total_has_no_global_window(spark, x):
    from cohortlens.operators.quality import share_of_total

    df = share_of_total(x.participants, "participant_master_id")
    text = plan_text(df)
    assert "Window" not in text and "CartesianProduct" not in text and "NestedLoopJoin" not in text
    rows = df.collect()
    assert sum(r["participants"] for r in rows) == x.participants.count()
