"""Jobs that read every version of a document, against slower ways to the same result."""

import datetime as dt
import json
import math
import re

import pytest
from pyspark.sql import functions as F
from cohortlens.plans import queries as jobs
from cohortlens.plans.layers import Layers

from .conftest import data_dir
from .fixtures import LogBuilder, epoch


def number(v):
    """A finite decimal, or None."""
    if isinstance(v, bool) or not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", str(v)):
        return None
    return float(v) if math.isfinite(float(v)) else None


@pytest.fixture(scope="module")
def programme(spark, tmp_path_factory):
    """Made-up participants: a and b in unit h1, c without unit, d with a session but no user document."""
    b = LogBuilder()
    day = lambda d: dt.datetime(2026, 3, d)
    form = lambda phq, gad, d: [{"date": {"_seconds": epoch(f"2026-03-{d:02}")}, "scores": [{"type": "PHQ", "score": phq}, {"type": "GAD", "score": gad}]}]
    unit = {"id": "h1", "name": "Norte", "city": "Vale"}
    b.user("a", {"createdAt": {"_seconds": epoch("2026-03-01")}, "organization": unit, "gender": "F", "forms": form(12, 3, 2)}, ts=day(1))
    b.user("b", {"createdAt": {"_seconds": epoch("2026-03-01")}, "organization": unit, "gender": "M", "forms": form(2, None, 3)}, ts=day(1))
    b.user("c", {"createdAt": {"_seconds": epoch("2026-04-01")}}, ts=day(1))
    b.journey("a", "DEPRESSION", {"type": "PHQ", "enabled": True, "score": 21, "lastAccess": {"_seconds": epoch("2026-04-10")}}, ts=day(3))
    b.journey("b", "GAD", {"type": "GAD", "enabled": False}, ts=day(5))
    b.session("a", "DEPRESSION", "s1", {"sessionNumber": 1, "isCompleted": False}, ts=day(4))
    b.session("a", "DEPRESSION", "s1", {"sessionNumber": 1, "isCompleted": "TRUE "}, op="UPDATE", ts=day(7))
    b.session("a", "DEPRESSION", "s2", {"sessionNumber": 2, "isCompleted": False}, ts=day(8))
    b.session("b", "DEPRESSION", "s1", {"sessionNumber": 1, "isCompleted": False}, ts=day(9))
    b.session("d", "GAD", "s1", {"sessionNumber": 1, "isCompleted": False}, ts=day(9))
    folder = b.write(spark, str(tmp_path_factory.mktemp("programme")))
    plans = [(f"{k}", r["document_name"], day(1), day(2), None if k == 2 else day(20)) for k, r in enumerate(b.rows["sessions"]) if k]
    spark.createDataFrame(plans, "plan_id string, document_name string, planned_at timestamp, release_at timestamp, due_at timestamp").write.parquet(f"{folder}/session_schedule.parquet")
    rules = [("1", "v1", dt.datetime(2026, 1, 1), "PHQ", 10, "DEPRESSION"), ("2", "v1", dt.datetime(2026, 1, 1), "GAD", 10, "GAD"),
             ("3", "v2", dt.datetime(2026, 3, 3), "PHQ", 2, "DEPRESSION"), ("3", "v2", dt.datetime(2026, 3, 3), "PHQ", 2, "DEPRESSION")]
    spark.createDataFrame(rules, "rule_id string, rule_version string, valid_from timestamp, instrument string, min_score long, journey_id string").write.parquet(f"{folder}/eligibility_rules.parquet")
    return folder


def test_unit_journey_progress(spark, programme):
    (row,) = jobs.unit_journey_progress(spark, programme).collect()
    assert tuple(row) == ("h1", "DEPRESSION", 2, 0.5, 3, 1, 1, 1)


def test_eligibility(spark, programme):
    got = {r.participant_id: (r.rule_version, r.status, r.reason, r.journeys) for r in jobs.eligibility_allocation(spark, programme).collect()}
    assert got == {"a": ("v1", "ELIGIBLE", "PHQ>=10", "DEPRESSION"), "b": ("v2", "ELIGIBLE", "PHQ>=2", "DEPRESSION"), "c": (None, "UNDECIDED", "NO_SCREENING", None)}


def test_alerts_and_their_log(spark, programme, scratch_dir):
    before = spark.conf.get("cohortlens.output.dir")
    spark.conf.set("cohortlens.output.dir", scratch_dir)
    try:
        at = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
        clinical = {tuple(r)[:3] for r in jobs.clinical_alerts(spark, programme, at).collect()}
        assert clinical == {("a", "SCORE_WORSENED", "PHQ"), ("a", "BAND_WORSENED", "PHQ")}
        found = [(r.participant_id, r.rule) for r in jobs.engagement_alerts(spark, programme, at).collect()]
        assert len(found) == 4 and set(found) == {("a", "INACTIVE"), ("b", "JOURNEY_ABANDONED"), ("b", "SESSION_OVERDUE"), ("d", "SESSION_OVERDUE")}
        jobs.clinical_alerts(spark, programme, at + dt.timedelta(days=1))
        jobs.clinical_alerts(spark, programme, at)
        none = spark.createDataFrame([], "participant_id string, rule string, subject string, since timestamp, alert_date date")
        log = jobs.sinks.replace_parts(spark, none, "clinical_alerts", "alert_date", [at.date()])
        assert [tuple(r) for r in log.groupBy("alert_date").count().collect()] == [(dt.date(2026, 5, 2), 2)]
    finally:
        spark.conf.set("cohortlens.output.dir", before)


def test_identity_vault(spark, scratch_dir):
    # Made-up personal data.
    b = LogBuilder()
    b.user("a", {"name": " Ana ", "email": "ana@mail.invalid", "cpf": 123, "whatsapp": {"whatsappId": "55"}, "birthDate": {"_seconds": "86400"}, "gender": "F"})
    b.user("b", {"name": {"first": "B"}, "birthDate": {"_seconds": 1.5}})
    b.user("c", None, raw='{"name":"C"} {"name":"D"}')
    folder = b.write(spark, f"{scratch_dir}/in")
    before = spark.conf.get("cohortlens.output.dir")
    spark.conf.set("cohortlens.output.dir", f"{scratch_dir}/out")
    try:
        runs = [{r.document_id: tuple(r) for r in jobs.identity_vault(spark, folder).collect()} for _ in range(2)]
        assert runs[0] == runs[1] and len({r[0] for r in runs[0].values()}) == 3
        assert runs[0]["a"][3:] == (" Ana ", "ana@mail.invalid", "123", "55", dt.date(1970, 1, 2))
        assert runs[0]["b"][3:] == runs[0]["c"][3:] == (None,) * 5
        table = spark.table("analytic_participants")
        assert table.columns == ["participant_key", "gender", "risk", "health_unit_key", "created_at", "record_quality_flag"]
        assert {r.participant_key for r in table.collect()} == {r[0] for r in runs[0].values()}
        spark.conf.set("cohortlens.identity.secret", "another one")
        assert {r.participant_key for r in jobs.identity_vault(spark, folder).collect()}.isdisjoint({r[0] for r in runs[0].values()})
    finally:
        spark.conf.unset("cohortlens.identity.secret")
        spark.conf.set("cohortlens.output.dir", before)


@pytest.mark.parametrize("payload, valid", [
    ('{"gender":"F"}', True), (' {"gender":"F","gender":"F"} ', True), ('{"gender":"F"} junk', False), ('{"gender":"F"}{"gender":"M"}', False),
    ('{"gender":"F"},{"gender":"M"}', False), ('{"gender":"F"}]', False), ('{"gender":"F"', False), ("", False), (None, False)])
def test_only_one_whole_json_value_counts(spark, payload, valid):
    b = LogBuilder()
    b.user("a", None, raw=payload)
    x = Layers.from_latest(spark, {"users": b.frame(spark, "users")})
    assert x.participants.first().gender == ("FEMININO" if valid else "NAO_INFORMADO")
    assert x.latest_users.where(~jobs.quality.P.is_valid_json(F.col("data"))).count() == (not valid)


def test_territory_page_equals_its_reports(spark):
    folder = data_dir("odd")
    page = jobs.territory_page(spark, folder, (), ()).collect()
    keys = {"headline_kpis": [], "unit_summary": ["ubs_name"], "city_summary": ["ubs_city"], "gender_distribution": ["display_gender"],
            "severity_distribution": ["instrument", "band"], "severity_prevalence": ["ubs_name"]}
    want = {(name, " / ".join(r[k] or "" for k in key), c): None if r[c] is None else float(r[c])
            for name, key in keys.items() for r in getattr(jobs, name)(spark, folder).collect() for c in r.asDict() if c not in key}
    assert {(r.report, r.item, r.measure): r.value for r in page} == want and len(page) == len(want)
    cities = sorted({r.item for r in page if r.report == "city_summary"})[:2]
    some = jobs.territory_page(spark, folder, tuple(cities), ()).collect()
    assert sorted({r.item for r in some if r.report == "city_summary"}) == cities
    pick = lambda rows: {(r.item, r.measure): r.value for r in rows if r.report == "city_summary" and r.item in cities}
    assert pick(some) == pick(page)


def test_text_that_looks_like_json_stays_text(spark):
    b = LogBuilder()
    b.user("a", {"group": '{"a":1}', "source": "[1]", "gender": 'say "{F}"', "organization": {"id": "[]", "city": " {x}"}})
    b.user("b", {"group": {"a": 1}, "source": [1], "organization": {"id": [], "city": "{"}})
    b.user("c", {"group": "", "source": "a\\", "organization": '{"id":"h1"}'})
    x = Layers.from_latest(spark, {"users": b.frame(spark, "users")})
    got = {r.participant_master_id: (r.participant_group, r.registration_source, r.health_unit_key, r.is_test_record) for r in x.participants.collect()}
    assert got == {"a": ('{"a":1}', "[1]", "[]", False), "b": (None, None, "UNK_UHS", False), "c": ("", "a\\", "UNK_UHS", None)}
    cover = {r.path: (r.present, r.scalar) for r in jobs.quality.field_coverage(x.latest_users, ["group", "source"]).collect()}
    assert cover == {"group": (3, 2), "source": (3, 2)}
