"""Who is eligible for which journey, by the protocol version in force at the screening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def eligibility_allocation(participants: DataFrame, scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Per curated participant: status, reason, protocol version and the journeys that the screening assigns.

    The first form's PHQ and GAD scores are held against the criteria of the newest
    version whose ``valid_from`` is not after the form's date. status is ELIGIBLE,
    NOT_ELIGIBLE, or UNDECIDED; reason names the criteria met (``PHQ>=10``), or says
    BELOW_THRESHOLDS, INCOMPLETE_SCREENING (nothing met, but a score that a criterion
    needs is missing), NO_SCREENING, UNDATED_SCREENING or NO_RULES_IN_FORCE.

    A protocol has a handful of criteria, so all versions are attached to each
    participant as one value; dates are then compared without a join by range.
    """
    versions = rules.distinct().groupBy("rule_version").agg(F.max("valid_from").alias("valid_from"), F.array_sort(F.collect_list(F.struct("instrument", "min_score", "journey_id"))).alias("criteria"))
    protocol = versions.agg(F.collect_list(F.struct("valid_from", "rule_version", "criteria"))).scalar()
    form = scores.where("score_source = 'FORM_INITIAL'").groupBy("participant_master_id").agg(
        F.max(F.when(F.col("score_type") == "PHQ", F.col("score_value"))).alias("phq_score"),
        F.max(F.when(F.col("score_type") == "GAD", F.col("score_value"))).alias("gad_score"),
        F.max("score_reference_date").alias("screened_at"))
    value = lambda r: F.when(r["instrument"] == "PHQ", F.col("phq_score")).when(r["instrument"] == "GAD", F.col("gad_score"))
    rows = participants.select("participant_master_id").join(form, "participant_master_id", "left").withColumn("protocol", protocol)
    rows = rows.withColumn("rule", F.array_max(F.filter("protocol", lambda v: v["valid_from"] <= F.col("screened_at"))))
    rows = rows.withColumn("met", F.filter("rule.criteria", lambda r: value(r) >= r["min_score"]))
    screened = F.coalesce("phq_score", "gad_score").isNotNull()
    missing = F.exists("rule.criteria", lambda r: value(r).isNull())
    reason = (
        F.when(~screened, "NO_SCREENING").when(F.col("screened_at").isNull(), "UNDATED_SCREENING").when(F.col("rule").isNull(), "NO_RULES_IN_FORCE")
        .when(F.size("met") > 0, F.array_join(F.transform("met", lambda r: F.concat(r["instrument"], F.lit(">="), r["min_score"].cast("string"))), ", "))
        .when(missing, "INCOMPLETE_SCREENING").otherwise("BELOW_THRESHOLDS"))
    status = F.when(F.col("reason") == "BELOW_THRESHOLDS", "NOT_ELIGIBLE").when(F.size("met") > 0, "ELIGIBLE").otherwise("UNDECIDED")
    journeys = F.array_join(F.array_sort(F.array_distinct(F.transform("met", lambda r: r["journey_id"]))), ", ")
    return rows.withColumn("reason", reason).select(
        F.col("participant_master_id").alias("participant_id"), "screened_at", "phq_score", "gad_score", F.col("rule.rule_version").alias("rule_version"),
        status.alias("status"), "reason", F.when(F.size("met") > 0, journeys).alias("journeys"))
