"""Row-by-row Python versions of the latest-state and curation rules, written
independently of the Spark plans, to check them on real sample tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd

TEST_CITIES = {"FAKE CITY", "TEST", "TESTE", "TESTCITY", "TESTE CITY"}
_WS = re.compile(r"^\s+|\s+$")
_INT = re.compile(r"^-?[0-9]+$")
_DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def trim(s):
    return None if s is None else _WS.sub("", s)


def load(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{table}.parquet")


def latest(df: pd.DataFrame) -> pd.DataFrame:
    d = df.drop_duplicates()
    d = d.sort_values(["document_name", "timestamp", "event_id"], ascending=[True, False, False])
    d = d.drop_duplicates("document_name", keep="first")
    return d[d["operation"] != "DELETE"].drop(columns=["old_data"])


def parse(text):
    if text is None:
        return {}
    try:
        v = json.loads(text)
    except ValueError:
        return {}
    return v if isinstance(v, dict) else {}


def as_text(v):
    """A JSON value read as text; objects and arrays are not scalars."""
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v)
    return str(v)


def raw_text(v):
    """Text of any JSON value; containers as compact JSON."""
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return as_text(v)


def get(d, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(d, list) or len(d) <= p:
                return None
            d = d[p]
        else:
            if not isinstance(d, dict):
                return None
            d = d.get(p)
    return d


def to_int(v):
    t = trim(as_text(v))
    if t is None or not _INT.match(t):
        return None
    n = int(t)
    return n if -(2**63) <= n < 2**63 else None


def to_double(v):
    t = trim(as_text(v))
    if t is None or not _DEC.match(t):
        return None
    x = float(t)
    return x if math.isfinite(x) else None


def ts(v):
    n = to_int(v)
    if n is None or not (-62135596800 <= n <= 253402300799):
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=n)


def up(v):
    t = trim(v)
    return None if t is None else t.upper()


def gender(v):
    g = up(v)
    if g in {"F", "FEMININO", "FEMALE", "MULHER"}:
        return "FEMININO"
    if g in {"M", "MASCULINO", "MALE", "HOMEM"}:
        return "MASCULINO"
    if g is None or g in {"", "N/A", "NAO INFORMADO"}:
        return "NAO_INFORMADO"
    return "OUTRO"


def risk(v):
    r = up(v)
    if r in {"BAIXO", "LOW", "B"}:
        return "BAIXO"
    if r in {"MODERADO", "MODERATE", "M", "MED"}:
        return "MODERADO"
    if r in {"ALTO", "HIGH", "A", "H"}:
        return "ALTO"
    return "NAO_CLASSIFICADO"


def title(s):
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


def owner(name):
    m = re.search(r"/users/([^/]*)", name)
    return m.group(1) if m else None


def participants(users: pd.DataFrame) -> list[dict]:
    out = []
    for r in users.itertuples():
        u = parse(r.data)
        if trim(r.document_id) in (None, ""):
            continue
        city = as_text(get(u, "organization", "city"))
        if up(city) in TEST_CITIES:
            continue
        unit = trim(as_text(get(u, "organization", "id")))
        unit = unit if unit else "UNK_UHS"
        g, k = gender(as_text(u.get("gender"))), risk(as_text(u.get("risk")))
        src = u.get("source")
        out.append({
            "participant_master_id": r.document_id,
            "source_user_id": as_text(u.get("id")),
            "gender": g,
            "risk": k,
            "health_unit_key": unit,
            "is_test_record": False if trim(city) not in (None, "") else None,
            "created_at": ts(get(u, "createdAt", "_seconds")),
            "participant_group": as_text(u.get("group")),
            "registration_source": None if isinstance(src, dict) else as_text(src),
            "record_quality_flag": "WARN" if "NAO_INFORMADO" == g or k == "NAO_CLASSIFICADO" or unit == "UNK_UHS" else "OK",
        })
    return out


def health_units(users: pd.DataFrame) -> list[dict]:
    best = {}
    for r in users.itertuples():
        u = parse(r.data)
        key = trim(as_text(get(u, "organization", "id")))
        city = trim(as_text(get(u, "organization", "city")))
        if not key or key == "UNK_UHS" or not city or city.upper() in TEST_CITIES:
            continue
        name = up(as_text(get(u, "organization", "name"))) or "NI"
        cand = (name, title(city))
        if key not in best or cand < best[key]:
            best[key] = cand
    return [{"health_unit_key": k, "ubs_name": v[0], "ubs_city": v[1]} for k, v in best.items()]


def journeys(js: pd.DataFrame) -> list[dict]:
    out = []
    for r in js.itertuples():
        o = owner(r.document_name)
        if trim(o) in (None, ""):
            continue
        j = parse(r.data)
        t = up(as_text(j.get("type")))
        if t in {"GAD", "ANXIETY", "ANSIEDADE"}:
            jt = "ANXIETY"
        elif t in {"PHQ", "DEPRESSION", "DEPRESSAO", "DEPRESSÃO"}:
            jt = "DEPRESSION"
        elif t in (None, ""):
            jt = "UNKNOWN"
        else:
            jt = t
        e = trim(as_text(j.get("enabled")))
        e = e.lower() if e is not None else None
        out.append({
            "participant_master_id": o,
            "journey_id": r.document_id,
            "journey_type": jt,
            "journey_status": {"true": "ACTIVE", "false": "INACTIVE"}.get(e, "UNKNOWN"),
            "last_session_number": to_int(j.get("lastSession")),
            "journey_score": to_double(j.get("score")),
            "journey_updated_at": ts(get(j, "lastAccess", "_seconds")),
        })
    return out


def sessions(ss: pd.DataFrame) -> list[dict]:
    out = []
    for r in ss.itertuples():
        pp = parse(r.path_params)
        uid = as_text(pp.get("userId"))
        if trim(uid) in (None, ""):
            continue
        s = parse(r.data)
        jid = trim(as_text(pp.get("journeyId")))
        n = to_int(s.get("sessionNumber"))
        c = trim(as_text(s.get("isCompleted")))
        done = c is not None and c.lower() == "true"
        status = "COMPLETED" if done else "UNKNOWN" if n is None else "NOT_STARTED" if n == 1 else "IN_PROGRESS"
        out.append({
            "participant_master_id": uid,
            "journey_id": jid if jid else "UNK",
            "session_document_id": r.document_id,
            "session_number": n,
            "session_name": as_text(s.get("name")),
            "is_completed": done,
            "session_status": status,
        })
    return out


def _score_type(t):
    t = None if t is None else t.upper()
    if t in {"GAD", "ANXIETY"}:
        return "GAD_JOURNEY"
    if t in {"PHQ", "DEPRESSION", "DEPRESSAO", "DEPRESSÃO"}:
        return "PHQ_JOURNEY"
    return "OTHER_JOURNEY"


def _first(scores, kind):
    for e in scores:
        if isinstance(e, dict) and as_text(e.get("type")) == kind:
            return to_double(e.get("score"))
    return None


def score_log(users: pd.DataFrame, js: pd.DataFrame) -> list[dict]:
    out = []
    for r in users.itertuples():
        u = parse(r.data)
        sc = get(u, "forms", 0, "scores")
        if not isinstance(sc, list):
            continue
        at = ts(get(u, "forms", 0, "date", "_seconds"))
        for inst in ("PHQ", "GAD"):
            out.append({"participant_id": r.document_id, "score_source": "users_raw_latest", "instrument": inst,
                        "score_total": _first(sc, inst), "score_timestamp": at,
                        "source_document_id": r.document_id, "source_document_name": r.document_name})
    for r in js.itertuples():
        j = parse(r.data)
        if j.get("score") is None:
            continue
        m = re.search(r"documents/users/([^/]*)", r.document_name)
        out.append({"participant_id": m.group(1) if m else None, "score_source": "journeys_raw_latest",
                    "instrument": _score_type(as_text(j.get("type"))), "score_total": to_double(j.get("score")),
                    "score_timestamp": ts(get(j, "lastAccess", "_seconds")),
                    "source_document_id": r.document_id, "source_document_name": r.document_name})
    return out


def latest_scores(log: list[dict]) -> dict[str, tuple]:
    best = {}
    for r in log:
        key = (r["participant_id"], r["instrument"])
        rank = (r["score_timestamp"] is not None, r["score_timestamp"] or dt.datetime.min, r["source_document_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r["score_total"])
    out = {}
    for (pid, inst), (_, v) in best.items():
        phq, gad = out.get(pid, (None, None))
        if inst in ("PHQ", "PHQ_JOURNEY") and v is not None:
            phq = v if phq is None else max(phq, v)
        if inst in ("GAD", "GAD_JOURNEY") and v is not None:
            gad = v if gad is None else max(gad, v)
        out[pid] = (phq, gad)
    return out
