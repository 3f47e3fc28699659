"""Data-quality jobs: profiles, referential checks, audits and reconciliations.

Each check is an aggregation that returns a small table; none collects data to
the driver. Checks that compare two tables stack them and aggregate once, or
use semi- and anti-joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as cfg
from ..functions import labels as L
from ..functions import payload as P
from ..functions.text import is_blank
from .curate import user_fields
from .forms import created_micros


def layer_counts(latest_users: DataFrame, participants: DataFrame) -> DataFrame:
    """Raw latest user documents against curated participants (two rows)."""
    return latest_users.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("raw").alias("layer"), "row_count").unionByName(
        participants.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("curated").alias("layer"), "row_count")
    )


def test_city_spellings(latest_users: DataFrame) -> DataFrame:
    """Distinct raw spellings of the test cities."""
    city = P.scalar_text(F.col("u.organization.city"))
    return user_fields(latest_users).where(L.is_test_city(city)).select(city.alias("raw_city")).distinct()


FIELD_PATHS = [
    "createdAt._seconds", "organization.id", "organization.city", "source", "isTestUser", "invalid",
    "whatsapp.authorizedNotifications", "forms[0].scores",
]


def field_coverage(latest_users: DataFrame, paths: list[str] | None = None) -> DataFrame:
    """Per JSON path: documents where it holds a non-null value, and where it holds a
    scalar (string, number or boolean). One pass with conditional counts, then
    unpivoted to one row per path."""
    paths = paths or FIELD_PATHS
    aggs = []
    data = F.when(P.is_valid_json(F.col("data")), P.with_marks(F.col("data")))
    for i, path in enumerate(paths):
        v = F.get_json_object(data, "$." + path)
        aggs += [F.count(v).alias(f"p{i}"), F.count(P.scalar_text(v)).alias(f"s{i}")]
    counts = latest_users.agg(*aggs)
    rows = [F.struct(F.lit(p).alias("path"), F.col(f"p{i}").alias("present"), F.col(f"s{i}").alias("scalar")) for i, p in enumerate(paths)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def flagged_by_audit(u: Column) -> Column:
    """Test flag, invalid flag or test environment 'true', or a city that contains a test marker."""
    def low(c):
        return F.coalesce(F.lower(P.scalar_text(c)) == "true", F.lit(False))

    organization = u.getField("organization")
    city = F.lower(P.scalar_text(organization.getField("city")))
    flag = low(u.getField("isTestUser")) | low(u.getField("invalid")) | low(organization.getField("testEnvironment"))
    for m in cfg.AUDIT_CITY_MARKERS:
        flag = flag | F.coalesce(city.contains(m), F.lit(False))
    return flag


def flag_test_records(latest_users: DataFrame) -> DataFrame:
    """Test or invalid flag of every user document under the three policies.

    ``city``: the city is one of the test cities (NULL without a city).
    ``flags``: isTestUser or isTest 'true', or invalid present and not 'false'.
    ``audit``: isTestUser, invalid or organization.testEnvironment 'true', or a
    city containing a test marker.
    """
    from .forms import flagged_by_flags

    u = user_fields(latest_users)
    uc = F.col("u")
    city = P.scalar_text(uc.getField("organization").getField("city"))
    city_policy = F.when(~is_blank(city), L.is_test_city(city))

    audit = flagged_by_audit(uc)
    return u.select(
        F.col("document_id").alias("user_id"),
        city_policy.alias("city_policy"),
        flagged_by_flags(uc).alias("flags_policy"),
        audit.alias("audit_policy"),
    )


def cutoff_audit(latest_users: DataFrame, participants: DataFrame, cutoff: dt.datetime = cfg.DEFAULT_CUTOFF) -> DataFrame:
    """Users before, at-or-after and without a creation time; flagged users after the
    cutoff; true / false / NULL counts of the curated test flag.

    The user side and the participant side are stacked and counted in one pass.
    """
    users = user_fields(latest_users).select(
        created_micros(F.col("u")).alias("created_at"), flagged_by_audit(F.col("u")).alias("flagged"),
        F.lit(None).cast("boolean").alias("is_test_record"), F.lit(True).alias("raw"),
    )
    curated = participants.select(
        F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("boolean").alias("flagged"),
        "is_test_record", F.lit(False).alias("raw"),
    )
    raw, after = F.col("raw"), F.col("created_at") >= F.lit(cutoff)
    return users.unionByName(curated).agg(
        F.count_if(raw & ~after).alias("before"),
        F.count_if(raw & after).alias("after"),
        F.count_if(raw & F.col("created_at").isNull()).alias("undated"),
        F.count_if(raw & after & F.col("flagged")).alias("flagged_after"),
        F.count_if(~raw & F.col("is_test_record").eqNullSafe(True)).alias("test_true"),
        F.count_if(~raw & F.col("is_test_record").eqNullSafe(False)).alias("test_false"),
        F.count_if(~raw & F.col("is_test_record").isNull()).alias("test_null"),
    )


def share_of_total(df: DataFrame, column: str, attribute: str | None = None) -> DataFrame:
    """Count and 1-decimal percentage (halves away from zero) per value of a column.

    The column may have many values, so the total is a scalar subquery
    (computed once) rather than a whole-table window, which would move every
    group into one task.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("participants"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        F.lit(attribute or column).alias("attribute"),
        "value",
        "participants",
        F.round(F.lit(100.0) * F.col("participants") / total, 1).alias("pct"),
    )


def status_shares(participants: DataFrame) -> DataFrame:
    """Share of participants per quality flag, gender and risk value.

    The three attributes are unpivoted into one long frame and grouped once;
    the whole-table total is a window over the small grouped result.
    """
    long = participants.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ["record_quality_flag", "gender", "risk"]]
            )
        ).alias("x")
    ).select("x.*")
    counts = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("participants"))
    total = F.sum("participants").over(Window.partitionBy("attribute"))
    return counts.select(
        "attribute", "value", "participants", F.round(F.lit(100.0) * F.col("participants") / total, 1).alias("pct")
    )


def record_status_shares(sessions: DataFrame, participants: DataFrame) -> DataFrame:
    """Share of sessions per session status, and of participants per id reconciliation status."""
    def counted(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(column).alias("attribute"), "value", "records")

    counts = counted(sessions, "session_status").unionByName(counted(participants, "id_reconciliation_status"))
    total = F.sum("records").over(Window.partitionBy("attribute"))
    return counts.withColumn("pct", F.round(F.lit(100.0) * F.col("records") / total, 1))


def participant_counts(participants: DataFrame) -> DataFrame:
    """Rows against distinct participant ids."""
    return participants.agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("participant_master_id").alias("distinct_ids")
    )


def unit_key_counts(participants: DataFrame) -> DataFrame:
    return participants.groupBy("health_unit_key").agg(F.count(F.lit(1)).alias("participants"))


def unit_listing(units: DataFrame) -> DataFrame:
    """The unit dimension listed by city, then name."""
    return units.select("health_unit_key", "ubs_city", "ubs_name").orderBy("ubs_city", "ubs_name", "health_unit_key")


def journey_profile(journeys: DataFrame) -> DataFrame:
    """Totals, and counts by journey type and by status, as grouping sets."""
    aggs = [
        F.count(F.lit(1)).alias("journeys"),
        F.count_distinct("participant_master_id").alias("participants"),
        F.count_distinct("journey_id").alias("journey_ids"),
    ]
    total = journeys.agg(*aggs).select(F.lit("ALL").alias("grouping"), F.lit(None).cast("string").alias("value"), *[a for a in ["journeys", "participants", "journey_ids"]])
    by_type = journeys.groupBy(F.col("journey_type").alias("value")).agg(*aggs).withColumn("grouping", F.lit("TYPE"))
    by_status = journeys.groupBy(F.col("journey_status").alias("value")).agg(*aggs).withColumn("grouping", F.lit("STATUS"))
    return total.unionByName(by_type).unionByName(by_status).select("grouping", "value", "journeys", "participants", "journey_ids")


def multi_journey(journeys: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` participants with most distinct journeys, among those with more
    than one; ties broken by participant id."""
    return (
        journeys.groupBy("participant_master_id")
        .agg(F.count_distinct("journey_id").alias("journeys"))
        .where(F.col("journeys") > 1)
        .orderBy(F.col("journeys").desc(), F.col("participant_master_id"))
        .limit(k)
    )


def session_profile(sessions: DataFrame) -> DataFrame:
    """Per journey id: sessions, participants and distinct session numbers."""
    return sessions.groupBy("journey_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("participant_master_id").alias("participants"),
        F.count_distinct("session_number").alias("session_numbers"),
    )


def completed_depth(sessions: DataFrame) -> DataFrame:
    """Per journey id over completed sessions: highest and mean number, participants."""
    return sessions.where(F.col("is_completed")).groupBy("journey_id").agg(
        F.max("session_number").alias("max_number"),
        F.avg("session_number").alias("mean_number"),
        F.count_distinct("participant_master_id").alias("participants"),
    )


def score_profile(scores: DataFrame) -> DataFrame:
    """Count, mean (2 decimals, halves away from zero), min and max per type × source."""
    return scores.groupBy("score_type", "score_source").agg(
        F.count(F.lit(1)).alias("scores"),
        F.round(F.avg("score_value"), 2).alias("mean_value"),
        F.min("score_value").alias("min_value"),
        F.max("score_value").alias("max_value"),
    )


def score_quality(scores: DataFrame) -> DataFrame:
    return scores.groupBy("score_type", "score_quality_flag").agg(F.count(F.lit(1)).alias("scores"))


def link_coverage(participants: DataFrame, journeys: DataFrame, scores: DataFrame) -> DataFrame:
    """Participants with and without a journey, and with and without a score.

    Child ids are stacked and de-duplicated per child, then semi-joined to the
    participants; one aggregation yields the four counts.
    """
    ids = participants.select("participant_master_id")
    children = (
        journeys.select("participant_master_id", F.lit("journey").alias("child"))
        .unionByName(scores.select("participant_master_id", F.lit("score").alias("child")))
        .groupBy("participant_master_id")
        .agg(
            F.bool_or(F.col("child") == "journey").alias("has_journey"),
            F.bool_or(F.col("child") == "score").alias("has_score"),
        )
    )
    flags = ids.join(children, "participant_master_id", "left")
    hj = F.coalesce(F.col("has_journey"), F.lit(False))
    hs = F.coalesce(F.col("has_score"), F.lit(False))
    counts = flags.agg(
        F.count_if(hj).alias("jw"), F.count_if(~hj).alias("jo"), F.count_if(hs).alias("sw"), F.count_if(~hs).alias("so")
    )
    rows = [
        ("journey", "with", "jw"), ("journey", "without", "jo"), ("score", "with", "sw"), ("score", "without", "so"),
    ]
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("child"), F.lit(s).alias("status"), F.col(n).alias("participants")) for c, s, n in rows])
        ).alias("r")
    ).select("r.*")


def orphan_sessions(sessions: DataFrame, journeys: DataFrame) -> DataFrame:
    """Sessions whose (participant, journey id) has no curated journey."""
    key = ["participant_master_id", "journey_id"]
    # Counted per journey first, so that an account with very many sessions is one row in the join.
    counts = sessions.groupBy(*key).agg(F.count(F.lit(1)).alias("sessions"))
    return counts.join(journeys.select(*key).distinct(), key, "left_anti").agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).alias("orphan_sessions")
    )


def score_coverage(cohort: DataFrame, score_log: DataFrame) -> DataFrame:
    """Per instrument family: cohort participants with a score, a dated score,
    several scores, and the date range of those scores."""
    from .scores import family_of

    people = cohort.select(F.col("user_id").alias("participant_id")).distinct()
    s = (
        score_log.where(F.col("score_total").isNotNull())
        .withColumn("family", family_of(F.col("instrument")))
        .where(F.col("family").isNotNull())
        .join(people, "participant_id", "left_semi")
        .groupBy("participant_id", "family")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("score_timestamp").alias("dated"),
            F.min("score_timestamp").alias("first_ts"),
            F.max("score_timestamp").alias("last_ts"),
        )
    )
    per_family = s.groupBy("family").agg(
        F.count(F.lit(1)).alias("covered"),
        F.count_if(F.col("dated") > 0).alias("dated"),
        F.count_if(F.col("n") >= 2).alias("multiple"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    n_cohort = people.agg(F.count(F.lit(1)).alias("cohort"))
    fam = n_cohort.select(
        "cohort", F.explode(F.array(F.lit("PHQ"), F.lit("GAD"))).alias("family")
    )
    return fam.join(per_family, "family", "left").select(
        "family",
        "cohort",
        F.coalesce(F.col("covered"), F.lit(0)).alias("covered"),
        F.coalesce(F.col("dated"), F.lit(0)).alias("dated"),
        F.coalesce(F.col("multiple"), F.lit(0)).alias("multiple"),
        "first_ts",
        "last_ts",
    )


def denominator_waterfall(
    latest_users: DataFrame, participants: DataFrame, latest_scores: DataFrame, cutoff: dt.datetime = cfg.DEFAULT_CUTOFF
) -> DataFrame:
    """Account for every post-cutoff user: minus flagged ones and those of test
    units, with and without a unit, with and without a score; the residual must be 0.

    Users are classified once at user grain and counted in one aggregation;
    the result is unpivoted into ordered steps. The total is counted before the
    joins, so a join that repeats or drops users shows in the residual.
    """
    from .forms import flagged_by_flags

    u = user_fields(latest_users).select(
        F.col("document_id").alias("user_id"),
        created_micros(F.col("u")).alias("created_at"),
        flagged_by_flags(F.col("u")).alias("flagged"),
        F.coalesce(L.is_test_city(P.scalar_text(F.col("u.organization.city"))), F.lit(False)).alias("test_unit"),
    ).where(F.col("created_at") >= F.lit(cutoff))
    units = participants.select(F.col("participant_master_id").alias("user_id"), "health_unit_key")
    scored = latest_scores.where(F.col("phq_score").isNotNull() | F.col("gad_score").isNotNull()).select(
        F.col("participant_id").alias("user_id"), F.lit(True).alias("scored")
    )
    x = u.join(units, "user_id", "left").join(scored, "user_id", "left")
    kept = ~F.col("flagged") & ~F.col("test_unit")
    has_unit = F.coalesce(F.col("health_unit_key") != cfg.UNKNOWN_UNIT, F.lit(False))
    has_score = F.coalesce(F.col("scored"), F.lit(False))
    total = u.agg(F.count(F.lit(1)).alias("post_cutoff"))  # one row
    c = x.agg(
        F.count_if(F.col("flagged")).alias("flagged"),
        F.count_if(~F.col("flagged") & F.col("test_unit")).alias("test_unit"),
        F.count_if(kept).alias("eligible"),
        F.count_if(kept & has_unit).alias("with_unit"),
        F.count_if(kept & ~has_unit).alias("without_unit"),
        F.count_if(kept & has_score).alias("with_score"),
        F.count_if(kept & ~has_score).alias("without_score"),
    ).withColumn("post_cutoff", total.scalar())
    residual = (
        F.col("post_cutoff") - F.col("flagged") - F.col("test_unit") - F.col("with_unit") - F.col("without_unit")
    ) + (F.col("eligible") - F.col("with_score") - F.col("without_score"))
    steps = ["post_cutoff", "flagged", "test_unit", "eligible", "with_unit", "without_unit", "with_score", "without_score"]
    return c.withColumn("residual", residual).select(
        F.posexplode(
            F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).alias("users")) for s in steps + ["residual"]])
        ).alias("position", "r")
    ).select((F.col("position") + 1).alias("position"), "r.step", "r.users")


def check_marts(unit_mart: DataFrame, management_mart: DataFrame, export_mart: DataFrame, participants: DataFrame, units: DataFrame) -> DataFrame:
    """Reconcile the marts with the curated layer: (check, expected, actual, passed).

    Expected row counts come from the facts present; the city sum must equal
    the overall count; sub-counts stay within participants; means and
    percentages lie in range; four unavailable rows exist.
    """
    um = unit_mart.agg(
        F.count(F.lit(1)).alias("unit_rows"),
        F.sum("participant_count_ubs").alias("unit_sum"),
        F.count_if(
            (F.col("baseline_completed_count_ubs") > F.col("participant_count_ubs"))
            | (F.col("active_participants_ubs") > F.col("participant_count_ubs"))
            | (F.col("abandoned_participants_count_ubs") > F.col("participant_count_ubs"))
            | (F.col("participant_quality_ok_count") > F.col("participant_count_ubs"))
        ).alias("unit_over"),
        F.count_if(
            ~F.coalesce(F.col("participant_quality_ok_percent").between(0, 100), F.lit(True))
        ).alias("unit_pct_bad"),
    )
    mm = management_mart.agg(
        F.sum(F.when(F.col("management_scope_type") == "CITY", F.col("participant_count"))).alias("city_sum"),
        F.sum(F.when(F.col("management_scope_type") == "GLOBAL", F.col("participant_count"))).alias("global_count"),
        F.count_if(F.col("management_scope_type") == "GLOBAL").alias("global_rows"),
        F.count_if(
            (F.col("baseline_completed_count") > F.col("participant_count"))
            | (F.col("active_in_journey_count") > F.col("participant_count"))
            | (F.col("eligible_count_proxy") > F.col("participant_count"))
            | (F.col("active_ubs_count") > F.col("total_ubs_count"))
        ).alias("mgmt_over"),
        F.count_if(
            ~F.coalesce(F.col("data_quality_ok_percent").between(0, 100), F.lit(True))
            | ~F.coalesce(F.col("active_ubs_percent").between(0, 100), F.lit(True))
        ).alias("mgmt_pct_bad"),
    )
    em = export_mart.agg(
        F.count_if(F.col("metric_status") == "INDISPONIVEL").alias("unavailable"),
        F.count_if(
            ((F.col("metric_name") == "phq9_score_avg_ubs") & ~F.coalesce(F.col("metric_value").between(0, 27), F.lit(True)))
            | ((F.col("metric_name") == "gad7_score_avg_ubs") & ~F.coalesce(F.col("metric_value").between(0, 21), F.lit(True)))
        ).alias("avg_bad"),
        F.count_if(F.col("metric_name") == "participant_count_ubs").alias("export_unit_rows"),
    )
    pc = participants.agg(F.count_distinct("health_unit_key").alias("keys"), F.count(F.lit(1)).alias("participants"))
    # Stack the one-row aggregates and fold them into one row, without a cross join.
    parts = [um, mm, em, pc]
    names = [c for p in parts for c in p.columns]
    stacked = None
    for p in parts:
        row = p.select(*[(F.col(c) if c in p.columns else F.lit(None)).cast("long").alias(c) for c in names])
        stacked = row if stacked is None else stacked.unionByName(row)
    one = stacked.agg(*[F.max(c).alias(c) for c in names])
    checks = [
        ("unit_rows_equal_unit_keys", "keys", "unit_rows"),
        ("unit_sum_equals_participants", "participants", "unit_sum"),
        ("city_sum_equals_global", "global_count", "city_sum"),
        ("global_equals_participants", "participants", "global_count"),
        ("one_global_row", None, "global_rows"),
        ("export_unit_rows_equal_unit_keys", "keys", "export_unit_rows"),
        ("unit_subcounts_within_participants", None, "unit_over"),
        ("management_subcounts_within_participants", None, "mgmt_over"),
        ("unit_percentages_in_range", None, "unit_pct_bad"),
        ("management_percentages_in_range", None, "mgmt_pct_bad"),
        ("export_means_in_range", None, "avg_bad"),
        ("four_unavailable_rows", None, "unavailable"),
    ]
    fixed = {"one_global_row": 1, "four_unavailable_rows": 4}
    structs = []
    for name, exp_col, act_col in checks:
        expected = F.col(exp_col) if exp_col else F.lit(fixed.get(name, 0)).cast("long")
        structs.append(
            F.struct(F.lit(name).alias("check"), expected.alias("expected"), F.col(act_col).alias("actual"))
        )
    return one.select(F.explode(F.array(*structs)).alias("r")).select(
        "r.check", "r.expected", "r.actual", F.coalesce(F.col("r.expected") == F.col("r.actual"), F.lit(False)).alias("passed")
    )


def invalid_documents(latest: dict[str, DataFrame]) -> DataFrame:
    """Latest documents whose payload does not parse as JSON, across collections."""
    out = None
    for collection, df in latest.items():
        bad = df.where(~P.is_valid_json(F.col("data"))).select(
            F.lit(collection).alias("collection"), "document_name", "event_id", "timestamp"
        )
        out = bad if out is None else out.unionByName(bad)
    return out
