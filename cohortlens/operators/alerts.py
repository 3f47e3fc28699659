"""Alerts that hold at a moment, in one shape: participant_id, rule, subject, since."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as cfg
from ..functions import labels as L


def _alerts(rows: DataFrame, rule: str, participant: str, subject: str, since: str) -> DataFrame:
    return rows.select(F.col(participant).alias("participant_id"), F.lit(rule).alias("rule"), F.col(subject).alias("subject"), F.col(since).alias("since"))


def _band(family: Column, score: Column) -> Column:
    """Rank of the severity band that a score lies in."""
    place = lambda bands, band: F.array_position(F.array(*map(F.lit, bands)), band)
    return F.when(family == "PHQ", place(cfg.PHQ_BANDS, L.phq_band(score))).otherwise(place(cfg.GAD_BANDS, L.gad_band(score)))


def clinical_alerts(worsened: DataFrame, changes: DataFrame, participants: DataFrame) -> DataFrame:
    """Participants whose last score is clearly above their first, or lies in a higher severity band.

    ``worsened`` and ``changes`` are as in ``scores``. Only curated participants count.
    """
    ends = changes.groupBy("participant_id", "family").agg(
        F.min_by("score", "seq").alias("first"), F.max_by("score", "seq").alias("last"), F.max_by("score_timestamp", "seq").alias("at"))
    family = F.col("family")
    higher = ends.where(_band(family, F.col("last")) > _band(family, F.col("first")))
    rows = _alerts(worsened, "SCORE_WORSENED", "participant_id", "family", "latest_at").unionByName(_alerts(higher, "BAND_WORSENED", "participant_id", "family", "at"))
    return rows.join(participants.select(F.col("participant_master_id").alias("participant_id")), "participant_id", "left_semi")


def engagement_alerts(inactive: DataFrame, timeliness: DataFrame, journeys: DataFrame) -> DataFrame:
    """Inactive participants, overdue sessions and abandoned journeys, whether or not a user document exists."""
    late = timeliness.where("timeliness = 'OVERDUE'")
    left = journeys.where("journey_status = 'INACTIVE'")
    return (
        _alerts(inactive, "INACTIVE", "participant_master_id", "journey_id", "journey_updated_at")
        .unionByName(_alerts(late, "SESSION_OVERDUE", "participant_master_id", "session_document_name", "due_at"))
        .unionByName(_alerts(left, "JOURNEY_ABANDONED", "participant_master_id", "journey_id", "journey_updated_at"))
    )
