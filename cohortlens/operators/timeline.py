"""Operational views: dual timelines, inactivity alerts and approximate reach."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as cfg
from ..functions.text import path_segment_after


def participant_timeline(score_log: DataFrame, journey_log: DataFrame, session_log: DataFrame) -> DataFrame:
    """Clinical score rows and operational change events in one long table.

    Operational rows are the distinct events (by event id) of the journey and
    session change logs, deleted documents included.
    """
    clinical = score_log.where(F.col("score_total").isNotNull() & F.col("score_timestamp").isNotNull()).select(
        "participant_id",
        F.lit("clinical").alias("line"),
        F.col("instrument").alias("kind"),
        F.col("score_timestamp").alias("event_time"),
        F.col("source_document_name").alias("ref"),
        F.col("score_total").alias("value"),
    )

    def operational(log: DataFrame, prefix: str) -> DataFrame:
        events = log.select("event_id", "document_name", "timestamp", "operation").dropDuplicates(["event_id"])
        return events.select(
            path_segment_after(F.col("document_name"), "/users/").alias("participant_id"),
            F.lit("operational").alias("line"),
            F.concat(F.lit(prefix), F.lower(F.col("operation"))).alias("kind"),
            F.col("timestamp").alias("event_time"),
            F.col("document_name").alias("ref"),
            F.lit(None).cast("double").alias("value"),
        )

    return clinical.unionByName(operational(journey_log, "journey_")).unionByName(operational(session_log, "session_"))


def inactivity_alerts(
    journeys: DataFrame, as_of: dt.datetime = cfg.DEFAULT_AS_OF_TS, window_days: int = 14
) -> DataFrame:
    """ACTIVE journeys whose last app access is older than ``window_days``."""
    limit = as_of - dt.timedelta(days=window_days)
    return journeys.where(
        (F.col("journey_status") == "ACTIVE")
        & F.col("journey_updated_at").isNotNull()
        & (F.col("journey_updated_at") < F.lit(limit))
    ).select(
        "participant_master_id",
        "journey_id",
        "journey_updated_at",
        F.datediff(F.lit(as_of.date()), F.to_date("journey_updated_at")).cast("long").alias("days_inactive"),
    )


def approx_unit_reach(participants: DataFrame, session_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct participants per unit with any session event.

    Session events are reduced to distinct owners first (partial aggregation
    absorbs an account with a large share of the log), joined to the
    participants' unit, and counted with HyperLogLog++ at relative standard
    deviation ``rsd``.
    """
    owners = (
        session_log.select(path_segment_after(F.col("document_name"), "/users/").alias("participant_master_id"))
        .where(F.col("participant_master_id").isNotNull())
        .distinct()
    )
    return (
        participants.select("participant_master_id", "health_unit_key")
        .join(owners, "participant_master_id", "inner")
        .groupBy("health_unit_key")
        .agg(F.approx_count_distinct("participant_master_id", rsd).alias("reach"))
    )
