"""Current scores, score history and score changes from the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as cfg


def _newest(cond, value: str = "score_total"):
    """Struct ordered newest-first: dated before undated, then time, then document id."""
    ts = F.col("score_timestamp")
    return F.max(F.when(cond, F.struct(ts.isNotNull(), ts, F.col("source_document_id"), F.col(value))))


def latest_scores(score_log: DataFrame) -> DataFrame:
    """Current PHQ and GAD per participant: the larger of the newest screening
    score and the newest journey score of each family.

    Within each (participant, instrument) the newest row wins (time descending,
    undated last, then document id descending). One grouped aggregation per
    participant does the ranking with map-side partial aggregation, so no
    window sort over the whole log is needed.
    """
    i = F.col("instrument")
    newest = {name: _newest(i == name).alias(name) for name in ["PHQ", "PHQ_JOURNEY", "GAD", "GAD_JOURNEY"]}
    ranked = score_log.groupBy("participant_id").agg(*newest.values())

    def larger(a: str, b: str):
        va, vb = F.col(f"{a}.score_total"), F.col(f"{b}.score_total")
        return F.when(va.isNull(), vb).when(vb.isNull(), va).otherwise(F.greatest(va, vb))

    return ranked.select(
        "participant_id",
        larger("PHQ", "PHQ_JOURNEY").alias("phq_score"),
        larger("GAD", "GAD_JOURNEY").alias("gad_score"),
    )


def recent_scores(score_log: DataFrame) -> DataFrame:
    """Current PHQ and GAD per participant by recency: the newest non-NULL score
    of each instrument family."""
    i, v = F.col("instrument"), F.col("score_total")
    return score_log.groupBy("participant_id").agg(
        _newest(i.isin(cfg.PHQ_FAMILY) & v.isNotNull()).alias("p"),
        _newest(i.isin(cfg.GAD_FAMILY) & v.isNotNull()).alias("g"),
    ).select(
        "participant_id",
        F.col("p.score_total").alias("phq_score"),
        F.col("g.score_total").alias("gad_score"),
    )


def score_context(path):
    """Where a score was recorded, from its document path."""
    session_id = F.regexp_extract(path, r"journeys/.*?/sessions/([^/]+)", 1)
    return (
        F.when(path.isNull() | (path == ""), "Vínculo não observável")
        .when(path.contains("journeys/") & (session_id != ""), F.concat(F.lit("Sessão "), session_id))
        .when(path.contains("journeys/"), "Jornada")
        .otherwise("Triagem/Baseline")
    )


def score_history(score_log: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every PHQ and GAD score of every participant, newest first.

    Rank 1 within (participant, instrument) is 'Atual', the rest 'Histórico'.
    ``ids`` (a frame with ``participant_id``) narrows the output with a semi-join.
    """
    rows = score_log.where(F.col("instrument").isin(cfg.PHQ_FAMILY + cfg.GAD_FAMILY))
    if ids is not None:
        rows = rows.join(ids.select("participant_id").distinct(), "participant_id", "left_semi")
    w = Window.partitionBy("participant_id", "instrument").orderBy(
        F.col("score_timestamp").desc_nulls_last(), F.col("source_document_id").desc()
    )
    return rows.select(
        "participant_id",
        "instrument",
        F.col("score_total").alias("score"),
        F.col("score_timestamp").alias("data_avaliacao"),
        F.col("score_source").alias("fonte"),
        F.col("source_document_name").alias("document_path"),
        F.row_number().over(w).alias("rn"),
    ).select(
        "*",
        F.when(F.col("rn") == 1, "Atual").otherwise("Histórico").alias("status"),
        score_context(F.col("document_path")).alias("context"),
    )


def family_of(instrument):
    return F.when(instrument.isin(cfg.PHQ_FAMILY), "PHQ").when(instrument.isin(cfg.GAD_FAMILY), "GAD")


def score_change(score_log: DataFrame) -> DataFrame:
    """Each dated score with its change from the first and from the previous score
    of the same participant and instrument family."""
    rows = score_log.where(F.col("score_total").isNotNull() & F.col("score_timestamp").isNotNull()).withColumn(
        "family", family_of(F.col("instrument"))
    ).where(F.col("family").isNotNull())
    w = Window.partitionBy("participant_id", "family").orderBy("score_timestamp", "source_document_id")
    return rows.select(
        "participant_id",
        "family",
        F.row_number().over(w).alias("seq"),
        "score_timestamp",
        F.col("score_total").alias("score"),
        (F.col("score_total") - F.first("score_total").over(w)).alias("change_from_baseline"),
        (F.col("score_total") - F.lag("score_total").over(w)).alias("change_from_previous"),
    )


def worsening_alerts(changes: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Participants whose latest score in a family is at least ``threshold``
    points above their first."""
    last = changes.groupBy("participant_id", "family").agg(
        F.max(F.struct("seq", "score", "score_timestamp", "change_from_baseline")).alias("l"),
        F.max(F.when(F.col("seq") == 1, F.col("score"))).alias("baseline_score"),
    )
    return last.where((F.col("l.seq") > 1) & (F.col("l.change_from_baseline") >= threshold)).select(
        "participant_id",
        "family",
        "baseline_score",
        F.col("l.score").alias("latest_score"),
        (F.col("l.score") - F.col("baseline_score")).alias("delta"),
        F.col("l.score_timestamp").alias("latest_at"),
    )
