"""Hand-built change-log rows for tests. All people, ids and values are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.changelog import ENVELOPES

PREFIX = "projects/demo/databases/(default)/documents"


def epoch(day: str) -> int:
    return int(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp())


class LogBuilder:
    """Collects change events and turns them into change-log DataFrames."""

    def __init__(self):
        self.rows = {"users": [], "journeys": [], "sessions": []}
        self._seq = 0

    def _event(self, collection, name, doc_id, data, op="CREATE", ts=None, path_params=None, event_id=None, raw=None):
        self._seq += 1
        ts = ts or dt.datetime(2026, 1, 1) + dt.timedelta(seconds=self._seq)
        payload = raw if raw is not None else (None if data is None else json.dumps(data))
        row = {
            "document_name": name,
            "document_id": doc_id,
            "timestamp": ts,
            "event_id": event_id or f"{self._seq:020d}",
            "operation": op,
            "data": payload,
            "old_data": None,
        }
        if collection != "journeys":
            row["path_params"] = path_params
        self.rows[collection].append(row)
        return row

    def user(self, uid, data, **kw):
        return self._event("users", f"{PREFIX}/users/{uid}", uid, data, path_params="{}", **kw)

    def journey(self, uid, jid, data, **kw):
        return self._event("journeys", f"{PREFIX}/users/{uid}/journeys/{jid}", jid, data, **kw)

    def session(self, uid, jid, sid, data, params="default", **kw):
        pp = json.dumps({"userId": uid, "journeyId": jid}) if params == "default" else params
        return self._event("sessions", f"{PREFIX}/users/{uid}/journeys/{jid}/sessions/{sid}", sid, data, path_params=pp, **kw)

    def frame(self, spark: SparkSession, collection: str) -> DataFrame:
        schema = ENVELOPES[collection]
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in self.rows[collection]]
        return spark.createDataFrame(rows, schema)

    def write(self, spark: SparkSession, folder: str) -> str:
        names = {"users": "user_changelog", "journeys": "journey_changelog", "sessions": "session_changelog"}
        for c, n in names.items():
            self.frame(spark, c).coalesce(1).write.parquet(f"{folder}/{n}.parquet")
        return folder


def golden_logs() -> LogBuilder:
    """Seven made-up users with journeys and sessions; expected results are worked
    out by hand from the curation and mart rules."""
    b = LogBuilder()

    def created(day):
        return {"_seconds": epoch(day), "_nanoseconds": 0}

    org_h1 = {"id": "h1", "name": "Centro", "city": "são paulo"}
    org_h2 = {"id": "h2", "name": "Norte", "city": "Campinas"}
    b.user("u1", {"id": "u1", "createdAt": created("2026-02-01"), "gender": "F", "risk": "low", "organization": org_h1,
                  "whatsapp": {"authorizedNotifications": "true"},
                  "forms": [{"status": "done", "date": {"_seconds": epoch("2026-02-01")},
                             "scores": [{"type": "PHQ", "score": 12}, {"type": "GAD", "score": 4}]}]})
    b.user("u2", {"id": "u2", "createdAt": created("2026-02-10"), "gender": "M", "risk": "HIGH", "organization": org_h1,
                  "forms": [{"date": {"_seconds": epoch("2026-02-10")},
                             "scores": [{"type": "PHQ", "score": 20}, {"type": "GAD", "score": 15}]}]})
    b.user("u3", {"id": "u3", "createdAt": created("2026-03-01"), "gender": "x", "organization": org_h2})
    b.user("u4", {"id": "u4", "createdAt": created("2026-03-05")})
    b.user("u5", {"id": "u5", "createdAt": created("2026-03-06"), "gender": "F", "risk": "B",
                  "organization": {"id": "h9", "name": "Demo", "city": "Fake City"}})
    b.user("u6", {"id": "u6", "createdAt": created("2025-12-01"), "gender": "F", "risk": "A", "organization": org_h2,
                  "forms": [{"scores": [{"type": "PHQ", "score": 4.5}]}]})
    b.user("u7", {"id": "u7", "createdAt": created("2026-03-10"), "gender": "M", "risk": "MED", "organization": org_h2,
                  "isTestUser": True,
                  "forms": [{"date": {"_seconds": epoch("2026-03-10")},
                             "scores": [{"type": "PHQ", "score": 0}, {"type": "GAD", "score": 0}]}]})
    b.journey("u1", "DEPRESSION", {"type": "DEPRESSION", "enabled": True, "lastSession": 2,
                                   "lastAccess": {"_seconds": epoch("2026-04-05")}, "score": 7})
    b.journey("u1", "GAD", {"type": "GAD", "enabled": False, "lastSession": 1,
                            "lastAccess": {"_seconds": epoch("2026-02-11")}})
    b.journey("u2", "GAD", {"type": "GAD", "enabled": True, "lastSession": 3,
                            "lastAccess": {"_seconds": epoch("2026-02-12")}, "score": "abc"})
    b.journey("u7", "GAD", {"type": "GAD", "enabled": True})
    b.session("u1", "DEPRESSION", "s1", {"sessionNumber": 1, "isCompleted": True})
    b.session("u1", "DEPRESSION", "s2", {"sessionNumber": 2, "isCompleted": True})
    b.session("u1", "GAD", "s3", {"sessionNumber": 1, "isCompleted": False})
    b.session("u2", "GAD", "s4", {"sessionNumber": 1, "isCompleted": True})
    b.session("u2", "GAD", "s5", {"sessionNumber": 2, "isCompleted": False})
    b.session("u3", "GAD", "s6", {"sessionNumber": "x"})
    return b
