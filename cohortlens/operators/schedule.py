"""Sessions against the dates on which they open and are due."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import curate


def current_plans(schedule: DataFrame) -> DataFrame:
    """The plan in force of each session: the newest by (planned_at, plan_id)."""
    newest = F.max(F.struct("planned_at", "plan_id", "release_at", "due_at")).alias("plan")
    return schedule.groupBy("document_name").agg(newest).select("document_name", "plan.release_at", "plan.due_at")


def session_timeliness(latest_sessions: DataFrame, schedule: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per session: its dates and how it stands at ``as_of``.

    COMPLETED, OVERDUE (due before ``as_of``), OPEN (released, not yet due),
    NOT_RELEASED, or UNPLANNED without a usable date. ``days_overdue`` counts
    whole days and is NULL for sessions that are not overdue.
    """
    sessions = curate.sessions(latest_sessions, carried=("document_name",))
    now = F.lit(as_of)
    state = (
        F.when(F.col("is_completed"), "COMPLETED")
        .when(F.col("due_at") < now, "OVERDUE")
        .when(F.col("release_at") > now, "NOT_RELEASED")
        .when(F.coalesce("release_at", "due_at").isNull(), "UNPLANNED")
        .otherwise("OPEN")
    )
    late = F.floor((F.unix_micros(now) - F.unix_micros("due_at")) / 86_400_000_000).cast("int")
    return sessions.join(current_plans(schedule), "document_name", "left").withColumn("timeliness", state).select(
        F.col("document_name").alias("session_document_name"), "participant_master_id", "journey_id", "session_number",
        "release_at", "due_at", "timeliness", F.when(F.col("timeliness") == "OVERDUE", late).alias("days_overdue"),
    )


def unit_journey_progress(participants: DataFrame, timeliness: DataFrame) -> DataFrame:
    """Per unit and journey: how far participants have come, and how their sessions stand against their due dates.

    Sessions are summed up per participant and journey before units are joined, so
    an account with most of the sessions is one row there.
    """
    is_done, is_late = F.col("timeliness") == "COMPLETED", F.col("timeliness") == "OVERDUE"
    own = timeliness.groupBy("participant_master_id", "journey_id").agg(
        F.coalesce(F.max(F.when(is_done, F.col("session_number"))), F.lit(0)).alias("reached"),
        F.count("*").alias("sessions"), F.count_if(is_done).alias("completed"), F.count_if(is_late).alias("overdue"))
    units = participants.select("participant_master_id", "health_unit_key")
    return own.join(units, "participant_master_id").groupBy("health_unit_key", "journey_id").agg(
        F.count("*").alias("participants"), F.avg("reached").alias("mean_completed"), F.sum("sessions").alias("sessions"),
        F.sum("completed").alias("completed_sessions"), F.sum("overdue").alias("overdue_sessions"), F.count_if(F.col("overdue") > 0).alias("overdue_participants"))
