"""Erasure, releases, linked accounts, participant history and outcomes, against slower ways to the same result."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import outcomes, privacy
from cohortlens.plans import queries as jobs
from cohortlens.plans.layers import Layers
from cohortlens.sources import changelog

from .conftest import data_dir
from .fixtures import LogBuilder


def test_linked_accounts(spark):
    # Made-up personal data.
    born, other = {"_seconds": 86400}, {"_seconds": "864000"}
    b = LogBuilder()
    b.user("a", {"cpf": "123.456.789-01", "email": "x@mail.invalid", "birthDate": born})
    b.user("b", {"cpf": 12345678901, "whatsapp": {"whatsappId": "+55 1"}, "birthDate": other})
    b.user("c", {"whatsapp": {"whatsappId": "551"}, "birthDate": other, "cpf": "11111111111"})
    b.user("d", {"email": " X@mail.invalid ", "birthDate": other, "cpf": "111.111.111-11"})
    b.user("e", {"email": " X@mail.invalid\t", "birthDate": born, "cpf": "1234567890"})
    b.user("f", {"email": " ", "whatsapp": {"whatsappId": "-"}, "birthDate": born, "cpf": "1234567890"})
    b.user("g", {"email": "", "whatsapp": {"whatsappId": ""}, "birthDate": born})
    b.user("h", None, raw='{"cpf": "12345678901"')
    rows = privacy.same_person_accounts(b.frame(spark, "users")).collect()
    name = lambda s: s.rsplit("/", 1)[1]
    assert {name(r.document_name): (name(r.person), r.accounts) for r in rows} == {
        **{u: ("a", 4) for u in "abce"}, **{u: (u, 1) for u in "dfgh"}}


def test_a_long_chain_of_accounts_is_one_person(spark):
    # Made-up tax ids and addresses; neighbours share one or the other in turn.
    b = LogBuilder()
    for k in range(40):
        b.user(f"u{k:02}", {"cpf": f"{10_000_000_000 + k // 2}", "email": f"m{(k + 1) // 2}@mail.invalid", "birthDate": {"_seconds": 0}})
    (row,) = privacy.same_person_accounts(b.frame(spark, "users")).groupBy("person", "accounts").count().collect()
    assert row.person.endswith("/u00") and row.accounts == row["count"] == 40


def test_release_rounds(spark):
    groups = {("a", "x", "F", "18-29"): 5, ("b", "x", "F", "18-29"): 3, ("c", "x", "F", "18-29"): 2, ("c", "x", "F", "30-39"): 4, (None, "x", "F", None): 1,
              ("d", "y", "F", "18-29"): 4, ("e", None, "F", "18-29"): 1, ("f", "z", "M", "18-29"): 4}
    people = spark.createDataFrame([(*g, 1.0, None, 2, n) for g, size in groups.items() for n in range(size)],
                                   "ubs_name string, ubs_city string, gender string, age_band string, phq_score double, gad_score double, total_sessions long, completed_sessions long")
    got = collections.Counter(tuple(r)[:4] for r in privacy.released(people, privacy.release_rounds(people, 5)).collect())
    assert got == {("a", "x", "F", "18-29"): 5, ("*", "x", "F", "18-29"): 5, ("*", "x", "F", "*"): 5, ("*", "*", "F", "*"): 5}


def test_release_holds_every_combination_often_enough(spark, scratch_dir):
    got = jobs.research_release(spark, data_dir("sf0.01"))
    assert got.columns == privacy.RELEASE_COLUMNS and got.count() > 0
    assert got.groupBy("ubs_name", "ubs_city", "gender", "age_band").count().where("count < 5").count() == 0
    rounds = {r["round"]: r.participants for r in spark.table("research_release_rounds").collect()}
    assert sum(rounds.values()) == jobs.participant_profile(spark, data_dir("sf0.01")).count()
    assert got.count() == sum(n for r, n in rounds.items() if r)


def test_erasure_leaves_everything_else_and_is_final(spark):
    folder = data_dir("odd")
    report = {r.table_name: r for r in jobs.erase_deleted_users(spark, folder).collect()}
    purged = spark.table("purged_folders").first().purged
    log = spark.read.parquet(f"{folder}/user_changelog.parquet").collect()
    user = lambda name: name.split("/users/")[1].split("/")[0] if "/users/" in name else None
    newest = {}
    for e in log:
        newest[e.document_name] = max(newest.get(e.document_name, e), e, key=lambda e: (e.timestamp, e.event_id))
    gone = {user(n) for n, e in newest.items() if e.operation == "DELETE"} - {user(n) for n, e in newest.items() if e.operation != "DELETE"}
    assert gone
    for name in ("user_changelog", "journey_changelog", "session_changelog", "session_schedule", "session_export"):
        before, after = (spark.read.parquet(f"{f}/{name}.parquet") for f in (folder, purged))
        assert before.schema == after.schema
        rows, owner = before.collect(), lambda r: r.user_id if name == "session_export" else user(r.document_name)
        last = lambda r: name == "user_changelog" and r.operation == "DELETE" and (r.timestamp, r.event_id) == (newest[r.document_name].timestamp, newest[r.document_name].event_id)
        kept = collections.Counter(tuple(r) for r in rows if owner(r) not in gone)
        kept += collections.Counter(tuple(None if c == "old_data" else r[c] for c in before.columns) for r in rows if owner(r) in gone and last(r))
        assert collections.Counter(map(tuple, after.collect())) == kept
        users = {owner(r) for r in rows if owner(r) in gone and not last(r)}
        assert tuple(report[name])[1:] == (len(rows), len(rows) - kept.total(), kept.total(), len(users))
    again = jobs.erase_deleted_users(spark, purged).collect()
    assert len(again) == 5 and all(r.rows_erased == r.users_erased == 0 for r in again)
    latest = lambda f: collections.Counter(changelog.latest_state(Layers(spark, f).user_log, "users").collect())
    assert latest(folder) == latest(purged)


def test_unit_comparison_equals_a_walk_through_participants(spark):
    x = Layers(spark, data_dir("sf0.01"))
    band = lambda v: next((k for k, top in enumerate((4, 9, 14, 19)) if v <= top), 4) if v is not None else None
    phq = {r.participant_master_id: r.score_value for r in x.scores.where("score_source = 'FORM_INITIAL' and score_type = 'PHQ'").collect()}
    left = {r.participant_master_id for r in x.journeys.where("journey_status = 'INACTIVE'").collect()}
    done = {r.participant_master_id for r in jobs.journey_completion(spark, x.base_dir).where("is_complete").collect()}
    enrolled = {r.participant_master_id for r in x.journeys.collect()}
    people = [r for r in x.participants.collect() if r.participant_master_id in enrolled]
    got = {(r.health_unit_key, r.outcome): r for r in jobs.unit_comparison(spark, x.base_dir).collect()}
    for outcome, members in (("ABANDONED", left), ("COMPLETED", done)):
        strata, units = collections.defaultdict(list), collections.defaultdict(list)
        for r in people:
            strata[r.gender, band(phq.get(r.participant_master_id))].append(r.participant_master_id in members)
        for r in people:
            of = strata[r.gender, band(phq.get(r.participant_master_id))]
            units[r.health_unit_key].append((r.participant_master_id in members, sum(of) / len(of)))
        assert {u for u, o in got if o == outcome} == set(units)
        for unit, rows in units.items():
            r, expected, spread = got[unit, outcome], sum(p for _, p in rows), sum(p * (1 - p) for _, p in rows) ** 0.5
            assert (r.participants, r.observed) == (len(rows), sum(o for o, _ in rows))
            assert r.expected == pytest.approx(expected)
            assert r.ratio == (pytest.approx(r.observed / expected) if expected else None)
            assert r.z == (pytest.approx((r.observed - expected) / spread, abs=2e-6) if spread else None)


def test_change_by_sessions(spark):
    day = lambda d: dt.datetime(2026, 3, d)
    b = LogBuilder()
    b.session("a", "GAD", "s1", {"isCompleted": True}, ts=day(2))
    b.session("a", "GAD", "s1", {"isCompleted": False}, op="UPDATE", ts=day(4))
    b.session("a", "GAD", "s1", {"isCompleted": True}, op="UPDATE", ts=day(6))
    b.session("a", "DEPRESSION", "s1", {"isCompleted": " TRUE"}, ts=day(5))
    b.session("a", "DEPRESSION", "s1", None, op="DELETE", ts=day(6))
    b.session("a", "DEPRESSION", "s2", {"isCompleted": "no"}, ts=day(3))
    b.session("b", "GAD", "s1", {"isCompleted": True}, ts=day(1))
    rows = [("a", "PHQ", 1, day(1), None), ("a", "PHQ", 2, day(5), -3.0), ("a", "PHQ", 3, day(9), 1.0), ("a", "GAD", 1, day(2), None), ("a", "GAD", 2, day(4), 0.0),
            ("b", "PHQ", 1, day(1), None), ("b", "PHQ", 2, day(2), 2.0), ("c", "PHQ", 1, day(1), None)]
    changes = spark.createDataFrame(rows, "participant_id string, family string, seq int, score_timestamp timestamp, change_from_previous double")
    got = {tuple(r) for r in outcomes.change_by_sessions(changes, b.frame(spark, "sessions")).collect()}
    assert got == {("PHQ", 2, 1, -3.0, 1, 0), ("PHQ", 0, 2, 1.5, 0, 2), ("GAD", 0, 1, 0.0, 0, 0)}


def test_step_dropoff_equals_a_walk_through_sessions(spark):
    b = LogBuilder()
    b.user("a", {"gender": "F"})
    lists = [[{"done": True}, {"done": " TRUE "}, {"done": "no"}, {"done": True}], [{"done": False}, "x", None, 3, [{"done": True}]], [{"done": True}], [], "[]", {"done": True}, None, ['{"done": true}', {"done": True}]]
    for k, steps in enumerate(lists):
        b.session("a", "GAD", f"s{k}", {"sessionNumber": k % 2 + 1, "isCompleted": k == 7, "steps": steps})
    b.session("a", "GAD", "bad", None, raw='{"steps": [{"done": true}')
    b.session("z", "GAD", "s", {"sessionNumber": 1, "steps": [{"done": True}]})
    want = collections.defaultdict(lambda: [0, 0, 0])
    for k, steps in enumerate(lists):
        if isinstance(steps, list):
            done = [isinstance(s, dict) and str(s["done"]).strip().lower() == "true" for s in steps]
            for n, d in enumerate(done):
                row = want["GAD", k % 2 + 1, n + 1]
                row[0], row[1], row[2] = row[0] + 1, row[1] + d, row[2] + (k != 7 and not d and all(done[:n]))
    got = outcomes.session_step_dropoff(b.frame(spark, "sessions"), Layers.from_latest(spark, {"users": b.frame(spark, "users")}).participants).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == want


def test_abandonment_risk(spark, scratch_dir):
    folder = data_dir("sf0.1")
    got = jobs.abandonment_risk(spark, folder).collect()
    at = lambda day: Layers.from_latest(spark, {"journeys": changelog.latest_state(Layers(spark, folder).journey_log.where(F.col("timestamp") < F.lit(day)), "journeys")}).journeys
    status = lambda day, value: {(r.participant_master_id, r.journey_id) for r in at(day).where(F.col("journey_status") == value).collect()}
    left = status("2026-05-11", "INACTIVE")
    assert {(r.participant_master_id, r.journey_id): r.abandoned for r in got} == {k: k in left for k in status("2026-04-13", "ACTIVE")}
    gone, other = ([r.risk for r in got if r.abandoned == x] for x in (True, False))
    right = sum((a > b) + (a == b) / 2 for a in gone for b in other) / len(gone) / len(other)
    errors = spark.table("abandonment_errors").first()
    assert errors.ranked_right == pytest.approx(right) and right > 0.65
    assert errors.mean_risk == pytest.approx(sum(r.risk for r in got) / len(got)) == pytest.approx(errors.share_abandoned, abs=0.03)
    # What happens from the day on leaves the risk as it is.
    early = Layers(spark, folder).journey_log.where(F.col("timestamp") < F.lit("2026-04-13"))
    early.write.parquet(f"{scratch_dir}/journey_changelog.parquet")
    again = {(r.participant_master_id, r.journey_id): r.risk for r in jobs.abandonment_risk(spark, scratch_dir).collect()}
    assert again == {(r.participant_master_id, r.journey_id): r.risk for r in got}


def test_abandonment_risk_without_a_past(spark, scratch_dir):
    b = LogBuilder()
    b.journey("a", "GAD", {"enabled": True}, ts=dt.datetime(2026, 4, 1))
    folder = b.write(spark, f"{scratch_dir}/in")
    assert [tuple(r) for r in jobs.abandonment_risk(spark, folder).collect()] == [("a", "GAD", 0.0, False)]
