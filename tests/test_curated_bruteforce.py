"""The latest-state and curated tables against row-by-row Python versions of the
same rules, on sample tables with dirty data and on the copy with odd rows."""

import math

import pytest

from cohortlens.plans.layers import Layers

from . import bruteforce as B
from .conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(df, cols):
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def expected(recs, cols):
    return sorted(tuple(norm(r[c]) for c in cols) for r in recs)


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = data_dir(request.param)
    x = Layers(spark, folder)
    raw = {t: B.load(folder, t) for t in ["user_changelog", "journey_changelog", "session_changelog"]}
    latest = {t: B.latest(df) for t, df in raw.items()}
    return x, latest


def test_latest_states(case):
    x, latest = case
    for frame, table in [(x.latest_users, "user_changelog"), (x.latest_journeys, "journey_changelog"),
                         (x.latest_sessions, "session_changelog")]:
        cols = ["document_name", "event_id", "operation", "data"]
        want = sorted(tuple(r) for r in latest[table][cols].itertuples(index=False))
        assert rows(frame, cols) == [tuple(norm(v) for v in w) for w in want]


def test_participants(case):
    x, latest = case
    cols = ["participant_master_id", "source_user_id", "gender", "risk", "health_unit_key", "is_test_record",
            "created_at", "participant_group", "registration_source", "record_quality_flag"]
    assert rows(x.participants, cols) == expected(B.participants(latest["user_changelog"]), cols)


def test_health_units(case):
    x, latest = case
    cols = ["health_unit_key", "ubs_name", "ubs_city"]
    assert rows(x.units, cols) == expected(B.health_units(latest["user_changelog"]), cols)


def test_journeys(case):
    x, latest = case
    cols = ["participant_master_id", "journey_id", "journey_type", "journey_status", "last_session_number",
            "journey_score", "journey_updated_at"]
    assert rows(x.journeys, cols) == expected(B.journeys(latest["journey_changelog"]), cols)


def test_sessions(case):
    x, latest = case
    cols = ["participant_master_id", "journey_id", "session_document_id", "session_number", "session_name",
            "is_completed", "session_status"]
    assert rows(x.sessions, cols) == expected(B.sessions(latest["session_changelog"]), cols)


def test_score_log_and_latest_scores(case):
    x, latest = case
    log = B.score_log(latest["user_changelog"], latest["journey_changelog"])
    cols = ["participant_id", "score_source", "instrument", "score_total", "score_timestamp", "source_document_id",
            "source_document_name"]
    assert rows(x.score_log, cols) == expected(log, cols)
    got = {r["participant_id"]: (r["phq_score"], r["gad_score"]) for r in x.latest_scores.collect()}
    assert got == B.latest_scores(log)
