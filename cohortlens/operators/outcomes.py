"""What becomes of participants: units beside expectation, scores beside sessions, and where sessions break off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions import payload as P
from ..functions.text import norm_lower
from . import curate


def unit_comparison(participants: DataFrame, journeys: DataFrame, completion: DataFrame, scores: DataFrame) -> DataFrame:
    """Abandoned and completed journeys per unit beside what its mix of participants lets one expect.

    A participant is expected to do as all those of the same gender and first PHQ
    band do on average. ``z`` says by how many standard deviations a unit departs
    from that. Participants are counted per unit and stratum first; all else works
    on these counts.
    """
    left = journeys.groupBy("participant_master_id").agg(F.bool_or(F.col("journey_status") == "INACTIVE").alias("ABANDONED"))
    done = completion.groupBy("participant_master_id").agg(F.bool_or("is_complete").alias("COMPLETED"))
    first = scores.where("score_source = 'FORM_INITIAL' and score_type = 'PHQ'").groupBy("participant_master_id").agg(F.max("score_value").alias("phq"))
    people = participants.join(left, "participant_master_id").join(done, "participant_master_id", "left").join(first, "participant_master_id", "left")
    cells = people.groupBy("health_unit_key", "gender", L.phq_band(F.col("phq")).alias("band")).agg(
        F.count("*").alias("n"), *[F.count_if(c).alias(c) for c in ("ABANDONED", "COMPLETED")])
    cells = cells.select("*", F.explode(F.array(*[F.struct(F.lit(c).alias("outcome"), F.col(c).alias("k")) for c in ("ABANDONED", "COMPLETED")])).alias("x"))
    alike = Window.partitionBy("gender", "band", "x.outcome")
    p = F.sum("x.k").over(alike) / F.sum("n").over(alike)
    units = cells.select("health_unit_key", "x.outcome", "n", "x.k", p.alias("p")).groupBy("health_unit_key", "outcome").agg(
        F.sum("n").alias("participants"), F.sum("k").alias("observed"), F.sum(F.col("n") * F.col("p")).alias("expected"),
        F.sqrt(F.sum(F.col("n") * F.col("p") * (1 - F.col("p")))).alias("spread"))
    ratio = F.when(F.col("expected") > 0, F.col("observed") / F.col("expected"))
    z = F.when(F.col("spread") > 0, F.round((F.col("observed") - F.col("expected")) / F.col("spread"), 6))
    return units.select("health_unit_key", "outcome", "participants", "observed", "expected", ratio.alias("ratio"), z.alias("z"))


def change_by_sessions(changes: DataFrame, session_log: DataFrame) -> DataFrame:
    """Score changes by how many sessions the participant completed between the two measurements.

    A session counts from the first event that shows it completed, whatever happens
    to it later. A lower score is an improvement.
    """
    order = Window.partitionBy("participant_id", "family").orderBy("seq")
    spans = changes.withColumn("since", F.lag("score_timestamp").over(order)).where("seq > 1")
    is_done = norm_lower(P.scalar_text(P.parse(F.col("data"), P.SESSION_FIELDS)["isCompleted"])) == "true"
    done = session_log.where(is_done).groupBy("document_name").agg(F.min("timestamp").alias("at")).select(curate.owner_of().alias("participant_id"), "at")
    keys = ["participant_id", "family", "seq"]
    inside = done.join(spans.select(*keys, "since", "score_timestamp"), "participant_id").where("at > since and at <= score_timestamp")
    counted = spans.select(*keys, F.col("change_from_previous").alias("change"), F.lit(0).alias("n")).unionByName(
        inside.select(*keys, F.lit(None).cast("double").alias("change"), F.lit(1).alias("n")))
    own = counted.groupBy(*keys).agg(F.max("change").alias("change"), F.sum("n").alias("completed_sessions"))
    return own.groupBy("family", "completed_sessions").agg(
        F.count("*").alias("changes"), F.avg("change").alias("mean_change"),
        F.count_if(F.col("change") < 0).alias("improved"), F.count_if(F.col("change") > 0).alias("worsened"))


def session_step_dropoff(latest_sessions: DataFrame, participants: DataFrame) -> DataFrame:
    """Per journey, session number and step: sessions with that step, those that did it, and those that stopped there.

    An open session stops at its first step not done. Steps are summed up per
    participant before curated participants are picked, so an account with most of
    the sessions is a few rows there.
    """
    step = lambda s: F.coalesce(P.is_object_text(s) & (norm_lower(P.scalar_text(F.from_json(s, "done STRING")["done"])) == "true"), F.lit(False))
    texts = P.parse(F.col("data"), "steps STRING")["steps"]
    steps = F.transform(P.text_array(F.when(texts.startswith("["), texts)), step)
    rows = curate.sessions(latest_sessions.withColumn("steps", steps).where(F.size("steps") > 0), carried=("steps",))
    stop = F.when(~F.col("is_completed"), F.array_position("steps", F.lit(False)))
    keys = ["journey_id", "session_number", "step_number"]
    each = rows.select("participant_master_id", "journey_id", "session_number", stop.alias("stop"), F.posexplode("steps").alias("at", "is_done")).withColumn("step_number", F.col("at") + 1)
    own = each.groupBy("participant_master_id", *keys).agg(
        F.count("*").alias("sessions"), F.count_if("is_done").alias("done"), F.count_if(F.col("stop") == F.col("step_number")).alias("stopped"))
    return own.join(participants.select("participant_master_id"), "participant_master_id", "left_semi").groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("sessions", "done", "stopped")])
