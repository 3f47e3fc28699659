"""Audits, case reviews and schedules on the made-up golden participants, with results worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import quality, schedule, timeline
from cohortlens.plans import queries as jobs
from cohortlens.plans.layers import Layers
from cohortlens.streaming import jobs as streams
from cohortlens.streaming import refresh

from .fixtures import PREFIX, golden_logs


@pytest.fixture()
def folder(spark, scratch_dir):
    return golden_logs().write(spark, os.path.join(scratch_dir, "logs"))


def test_waterfall_names_test_units_and_shows_repeated_rows(spark, folder):
    x = Layers(spark, folder)
    steps = lambda people: {r.step: r.users for r in quality.denominator_waterfall(x.latest_users, people, x.latest_scores).collect()}
    assert steps(x.participants) == {
        "post_cutoff": 6, "flagged": 1, "test_unit": 1, "eligible": 4, "with_unit": 3, "without_unit": 1,
        "with_score": 2, "without_score": 2, "residual": 0}
    repeated = x.participants.unionByName(x.participants.where("participant_master_id = 'u1'"))
    assert steps(repeated)["residual"] == -1


def test_record_status_shares(spark, folder):
    got = {(r.attribute, r.value): (r.records, r.pct) for r in jobs.record_status_shares(spark, folder).collect()}
    sessions = {k[1]: v for k, v in got.items() if k[0] == "session_status"}
    assert sessions == {"COMPLETED": (3, 50.0), "NOT_STARTED": (1, 16.7), "IN_PROGRESS": (1, 16.7), "UNKNOWN": (1, 16.7)}
    assert [v for k, v in got.items() if k[0] == "id_reconciliation_status"] == [(6, 100.0)]


def test_session_timeliness_uses_the_newest_plan(spark, folder):
    day = lambda d: dt.datetime(2026, 5, d)
    name = lambda u, j, s: f"{PREFIX}/users/{u}/journeys/{j}/sessions/{s}"
    plans = spark.createDataFrame([
        ("1", name("u1", "DEPRESSION", "s1"), day(1), day(1), day(2)),
        ("2", name("u1", "GAD", "s3"), day(1), day(1), day(20)),
        ("3", name("u1", "GAD", "s3"), day(2), day(1), day(8)),  # brought forward
        ("3", name("u1", "GAD", "s3"), day(2), day(1), day(8)),
        ("4", name("u2", "GAD", "s5"), day(1), day(11), None),
        ("5", name("u9", "GAD", "s9"), day(1), day(1), day(2)),
    ], "plan_id string, document_name string, planned_at timestamp, release_at timestamp, due_at timestamp")
    rows = schedule.session_timeliness(Layers(spark, folder).latest_sessions, plans, day(10)).collect()
    got = {r.session_document_name[-2:]: (r.timeliness, r.days_overdue) for r in rows}
    assert got == {"s1": ("COMPLETED", None), "s2": ("COMPLETED", None), "s3": ("OVERDUE", 2), "s4": ("COMPLETED", None),
                   "s5": ("NOT_RELEASED", None), "s6": ("UNPLANNED", None)}


def test_dossier_of_chosen_participants(spark, folder):
    chosen = lambda *ids: jobs.participant_dossier(spark, folder, spark.createDataFrame([(i,) for i in ids], "user_id string"))
    known = {r.user_id for r in jobs.participant_profile(spark, folder).collect()}
    rows = chosen("u1", "u1", "nobody' OR '1'='1").collect()
    assert "u1" in known and {r.user_id for r in rows} == {"u1"}
    assert len(rows) == len({(r.instrument, r.rn) for r in rows}) == jobs.score_history(spark, folder).where("participant_id = 'u1'").count()
    assert {r.user_id for r in chosen().collect()} == known


def test_rebuild_finds_and_mends_a_damaged_state(spark, folder, scratch_dir):
    root = os.path.join(scratch_dir, "root")
    sources = streams.sources_in(folder, ["users", "journeys", "sessions"])
    run = lambda: streams.run_once(spark, sources, root, f"{root}/checkpoint", streams.engagement_hook(root))
    report = lambda: {r.table_name: tuple(r)[1:] for r in streams.rebuild(spark, sources, root).collect()}
    run()
    assert all(r[0] == r[1] > 0 and r[2:] == (0, 0) for r in report().values())
    users = refresh.read_state(spark, f"{root}/state", "users", with_tombstones=True)
    damaged = users.where("document_id <> 'u1'").withColumn("data", F.when(F.col("document_id") == "u2", "{}").otherwise(F.col("data")))
    damaged.write.parquet(refresh.attempt_path(f"{root}/state", "users", refresh.latest_version(spark, f"{root}/state", "users")))
    assert report()["latest_users"] == (6, 7, 1, 2)
    run()  # nothing new: continues from the rebuilt state
    assert report()["latest_users"] == (7, 7, 0, 0)


def test_stored_tables_hold_no_raw_documents(spark, folder, monkeypatch):
    stored = []
    write = type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, eager=True: stored.append(set(df.columns)) or write(df, eager))
    assert jobs.unit_monitoring_mart(spark, folder).count() > 0
    assert stored and not any("data" in columns for columns in stored)


def test_approximate_reach_is_near_the_exact_count(spark):
    people = spark.range(3000).select(F.col("id").cast("string").alias("participant_master_id"), (F.col("id") % 2).cast("string").alias("health_unit_key"))
    # Every third participant has session events, and one account has very many.
    owners = spark.range(3000).where("id % 3 = 0").select("id").unionByName(spark.range(5000).select(F.lit(0).cast("long").alias("id")))
    log = owners.select(F.concat(F.lit(f"{PREFIX}/users/"), F.col("id").cast("string"), F.lit("/sessions/s")).alias("document_name"))
    reach = {r.health_unit_key: r.reach for r in timeline.approx_unit_reach(people, log).collect()}
    assert reach == {"0": pytest.approx(500, rel=0.05), "1": pytest.approx(500, rel=0.05)}
