"""A participant owning most sessions: the cohort × sessions join salts the heavy
account over several tasks, aggregates combine map-side, and every row is kept."""

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.operators import cohort, marts
from cohortlens.plans.layers import Layers
from cohortlens.sources import changelog

from .fixtures import LogBuilder, epoch

HOT_SESSIONS = 1200
OTHERS = 60


def skewed_logs():
    """Made-up users: one load-test account with most sessions, many small ones."""
    b = LogBuilder()
    org = {"id": "h1", "name": "Centro", "city": "Campinas"}
    for i in range(OTHERS + 1):
        uid = "hot" if i == 0 else f"u{i:03d}"
        b.user(uid, {"id": uid, "createdAt": {"_seconds": epoch("2026-02-01")}, "gender": "F", "risk": "low",
                     "organization": org})
        b.journey(uid, "GAD", {"type": "GAD", "enabled": True, "lastSession": 2})
        n = HOT_SESSIONS if i == 0 else 2
        for k in range(n):
            b.session(uid, "GAD", f"{uid}-s{k}", {"sessionNumber": k + 1, "isCompleted": k % 2 == 0})
    return b


def test_hot_participant_is_salted_and_kept(spark):
    b = skewed_logs()
    latest = {c: changelog.latest_state(b.frame(spark, c), c) for c in ("users", "journeys", "sessions")}
    x = Layers.from_latest(spark, latest, as_of=dt.date(2026, 5, 13), store_people=False)
    people = x.cohort_people
    sessions = x.sessions
    settings = {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = cohort.with_sessions(people, sessions)
        n = rows.count()
        rows.collect()
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert n == HOT_SESSIONS + 2 * OTHERS
    assert "xxhash64" in plan and "salt" in plan
    per_user = {r["user_id"]: r["count"] for r in rows.groupBy("user_id").count().collect()}
    assert per_user["hot"] == HOT_SESSIONS and all(v == 2 for k, v in per_user.items() if k != "hot")


def test_heavy_owner_bound(spark):
    counts = spark.createDataFrame([("a", 600), ("b", 2), ("c", 2)], "user_id string, n long")
    assert [r["user_id"] for r in cohort.heavy_owners(counts, 0.5).collect()] == ["a"]
    assert cohort.heavy_owners(counts, 0.999).count() == 0


def test_rollup_combines_hot_participant(spark):
    b = skewed_logs()
    latest = {c: changelog.latest_state(b.frame(spark, c), c) for c in ("users", "journeys", "sessions")}
    x = Layers.from_latest(spark, latest, as_of=dt.date(2026, 5, 13), store_people=False)
    r = marts.participant_rollup(x.participants, x.journeys, x.sessions, x.scores, x.as_of)
    hot = r.where(F.col("participant_master_id") == "hot").first()
    assert hot["sessions"] == HOT_SESSIONS and hot["journeys"] == 1 and hot["completed_journeys"] == 1
    plan = r._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in plan
