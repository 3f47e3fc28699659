"""How likely active journeys are to be abandoned within four weeks, learned from earlier spans of that length."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources import changelog
from . import curate

SPAN_DAYS = 28
JOURNEY = ["participant_master_id", "journey_id"]
TRAITS = ["access_weeks", "change_weeks", "has_score"]
# Journeys of the whole programme that each group's share is blended with, so that small groups don't mislead.
BLENDED = 10


def active_journeys(journey_log: DataFrame, day: dt.date, spans: int) -> DataFrame:
    """Journeys active at the end of ``day`` or of one of ``spans`` days before it, each a span apart.

    One row per journey and day, with its TRAITS on that day and whether it is
    inactive one span later (``abandoned``). The log is read once.
    """
    days = [day + dt.timedelta(days=SPAN_DAYS * k) for k in range(-spans, 2)]
    states = changelog.states_at(journey_log, "journeys", days).withColumnRenamed("timestamp", "changed_at")
    rows = curate.journeys(states, carried=("days", "changed_at")).withColumn("day", F.explode("days"))
    own = Window.partitionBy(*JOURNEY).orderBy("day")
    later = (F.lead("day").over(own) == F.date_add("day", SPAN_DAYS)) & (F.lead("journey_status").over(own) == "INACTIVE")
    weeks = lambda c: F.when(F.col(c).isNull(), -1).otherwise(F.greatest(F.lit(0), F.least(F.lit(4), F.floor(F.datediff("day", c) / 7))))
    return rows.select(
        *JOURNEY, "day", "journey_status", F.coalesce(later, F.lit(False)).alias("abandoned"), weeks("journey_updated_at").alias("access_weeks"),
        weeks("changed_at").alias("change_weeks"), F.col("journey_score").isNotNull().alias("has_score"),
    ).where((F.col("journey_status") == "ACTIVE") & (F.col("day") <= F.lit(day)))


def abandonment_rates(past: DataFrame) -> DataFrame:
    """The model: per combination of TRAITS, the share abandoned, drawn towards that of all journeys.

    A row without traits holds the share of all, for combinations not seen before.
    """
    groups = past.groupBy(*TRAITS).agg(F.count("*").alias("n"), F.count_if("abandoned").alias("k"))
    overall = groups.agg((F.coalesce(F.sum("k"), F.lit(0)) / F.greatest(F.coalesce(F.sum("n"), F.lit(0)), F.lit(1))).alias("share"))
    each = groups.crossJoin(F.broadcast(overall)).select(*TRAITS, ((F.col("k") + BLENDED * F.col("share")) / (F.col("n") + BLENDED)).alias("risk"))
    return each.unionByName(overall.select(F.col("share").alias("risk")), allowMissingColumns=True)


def with_risk(journeys: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the ``risk`` of each journey by its TRAITS. ``rates`` has at most 61 rows."""
    overall = rates.where("has_score is null").select(F.col("risk").alias("share"))
    known = journeys.join(F.broadcast(rates.where("has_score is not null")), TRAITS, "left").crossJoin(F.broadcast(overall))
    return known.select(*JOURNEY, F.coalesce("risk", "share").alias("risk"), "abandoned")


def risk_errors(scored: DataFrame) -> DataFrame:
    """Mean risk, share abandoned, and the share of (abandoned, other) pairs ranked right, ties counting half.

    Pairs are counted by distinct risk values, of which there are few.
    """
    levels = scored.groupBy("risk").agg(F.count_if("abandoned").alias("k"), F.count_if(~F.col("abandoned")).alias("rest"))
    below = F.sum("rest").over(Window.orderBy("risk")) - F.col("rest")
    return levels.select("*", below.alias("below")).agg(
        F.try_divide(F.sum(F.col("risk") * (F.col("k") + F.col("rest"))), F.sum(F.col("k") + F.col("rest"))).alias("mean_risk"),
        F.try_divide(F.sum("k"), F.sum(F.col("k") + F.col("rest"))).alias("share_abandoned"),
        F.try_divide(F.sum(F.col("k") * (F.col("below") + F.col("rest") / 2)), F.sum("k") * F.sum("rest")).alias("ranked_right"))
