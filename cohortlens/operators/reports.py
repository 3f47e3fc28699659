"""Dashboard reports over the adherent and non-adherent domains.

``users`` is one row per adherent participant and ``rows`` the adherent
participant × session rows (see ``operators.cohort``). Reports group by unit
*name*, as the dashboard shows them. Every report is a grouped aggregation
with map-side partial aggregation; zero-filled band lists come from one
aggregation exploded into fixed rows, so no join against a literal table and
no cross join is needed.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as cfg
from ..functions import labels as L


def _pct(num, den):
    """100 × num / den; NULL when den is 0."""
    return F.try_divide(F.lit(100.0) * num, den)


def _round1(c):
    """Round to 1 decimal, ties to even."""
    return F.bround(c, 1)


def headline_kpis(people: DataFrame) -> DataFrame:
    """Participants, mean PHQ and GAD, and completed ÷ all session rows × 100 (0 if
    none), from participants with their progress (``cohort.with_progress``)."""
    rate = F.lit(100.0) * F.sum("done_rows") / F.sum("session_rows")
    return people.agg(
        F.count("*").alias("participants"), F.avg("phq_score").alias("phq_mean"), F.avg("gad_score").alias("gad_mean"),
        F.coalesce(rate, F.lit(0.0)).alias("completion_rate"))


def participants_by_unit(users: DataFrame) -> DataFrame:
    """Head count per unit name."""
    return users.groupBy("ubs_name").agg(F.count(F.lit(1)).alias("participants"))


def scores_by_unit(users: DataFrame) -> DataFrame:
    """Mean current PHQ and GAD per unit name, unrounded."""
    return users.groupBy("ubs_name").agg(F.avg("phq_score").alias("phq_mean"), F.avg("gad_score").alias("gad_mean"))


def scores_by_unit_long(users: DataFrame) -> DataFrame:
    """Mean current scores per unit in long form (unit, instrument, mean)."""
    return scores_by_unit(users).unpivot("ubs_name", ["phq_mean", "gad_mean"], "instrument", "mean")


def _completion_pct():
    flagged = F.sum("flagged_rows")
    return F.when(flagged == 0, F.lit(0.0)).otherwise(F.try_divide(F.lit(100.0) * F.sum("done_rows"), flagged))


def completion_by_unit(people: DataFrame) -> DataFrame:
    """100 × completed ÷ rows with a completion flag, per unit name; 0 when none."""
    return people.groupBy("ubs_name").agg(_completion_pct().alias("completion_pct"))


def unit_summary(people: DataFrame) -> DataFrame:
    """Head count, mean scores and completion per unit, rounded to 1 decimal."""
    return people.groupBy("ubs_name").agg(
        F.count("*").alias("participants"), _round1(F.avg("phq_score")).alias("phq_mean"), _round1(F.avg("gad_score")).alias("gad_mean"),
        _round1(_completion_pct()).alias("completion_pct"))


def city_summary(users: DataFrame) -> DataFrame:
    """Head count, distinct unit names and rounded mean scores per city."""
    return users.groupBy("ubs_city").agg(
        F.count(F.lit(1)).alias("participants"),
        F.count_distinct("ubs_name").alias("units"),
        _round1(F.avg("phq_score")).alias("phq_mean"),
        _round1(F.avg("gad_score")).alias("gad_mean"),
    )


def gender_distribution(users: DataFrame) -> DataFrame:
    """Participants per display gender."""
    return users.groupBy(L.display_gender(F.col("gender")).alias("display_gender")).agg(
        F.count(F.lit(1)).alias("participants")
    )


def _fixed_rows(agg_row: DataFrame, entries: list[tuple[dict, object]]) -> DataFrame:
    """Explode one aggregated row into fixed rows: each entry is (labels, count)."""
    structs = [
        F.struct(*[F.lit(v).alias(k) for k, v in labels.items()], count.alias("participants"))
        for labels, count in entries
    ]
    return agg_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def age_distribution(demographics: DataFrame) -> DataFrame:
    """Participants per age band; all nine bands, in display order, zero-filled."""
    entries = [({"age_band": b}, F.col(f"n{i}")) for i, b in enumerate(cfg.AGE_BANDS)]
    counts = demographics.agg(*[F.count_if(F.col("age_band") == b).alias(f"n{i}") for i, b in enumerate(cfg.AGE_BANDS)])
    return _fixed_rows(counts, entries)


def _severe_entries():
    return [("PHQ", b) for b in cfg.PHQ_SEVERE_BANDS] + [("GAD", b) for b in cfg.GAD_SEVERE_BANDS]


def _band_col(instrument: str):
    return L.phq_band(F.col("phq_score")) if instrument == "PHQ" else L.gad_band(F.col("gad_score"))


def severity_distribution(users: DataFrame, unit: str | None = None) -> DataFrame:
    """Participants in each moderate-or-above band (3 PHQ, 2 GAD), zero-filled;
    overall, or for one unit name."""
    if unit is not None:
        users = users.where(F.col("ubs_name") == unit)
    entries = _severe_entries()
    counts = users.agg(*[F.count_if(_band_col(i) == b).alias(f"n{k}") for k, (i, b) in enumerate(entries)])
    return _fixed_rows(counts, [({"instrument": i, "band": b}, F.col(f"n{k}")) for k, (i, b) in enumerate(entries)])


def severity_by_unit(users: DataFrame) -> DataFrame:
    """Unit × band counts at moderate or above, per instrument; a unit appears for
    an instrument only when it has at least one such participant."""
    entries = _severe_entries()
    per_unit = users.groupBy("ubs_name").agg(
        *[F.count_if(_band_col(i) == b).alias(f"n{k}") for k, (i, b) in enumerate(entries)]
    )
    any_for = {
        inst: sum((F.col(f"n{k}") for k, (i, _) in enumerate(entries) if i == inst), F.lit(0)) > 0
        for inst in ("PHQ", "GAD")
    }
    structs = [
        F.struct(
            F.lit(i).alias("instrument"), F.lit(b).alias("band"), F.col(f"n{k}").alias("participants"),
            any_for[i].alias("keep"),
        )
        for k, (i, b) in enumerate(entries)
    ]
    return (
        per_unit.select("ubs_name", F.explode(F.array(*structs)).alias("r"))
        .where(F.col("r.keep"))
        .select(F.col("r.instrument"), "ubs_name", F.col("r.band"), F.col("r.participants"))
    )


def severity_prevalence(users: DataFrame) -> DataFrame:
    """Participants and moderate-or-above cases per instrument, per unit and overall
    (unit NULL); the denominator includes participants without a score."""
    phq = L.phq_band(F.col("phq_score")).isin(cfg.PHQ_SEVERE_BANDS)
    gad = L.gad_band(F.col("gad_score")).isin(cfg.GAD_SEVERE_BANDS)
    aggs = [
        F.count(F.lit(1)).alias("participants"),
        F.count_if(phq).alias("phq_cases"),
        F.count_if(gad).alias("gad_cases"),
    ]
    per_unit = users.groupBy("ubs_name").agg(*aggs)
    overall = users.agg(*aggs).select(F.lit(None).cast("string").alias("ubs_name"), "*")
    return per_unit.unionByName(overall).select(
        "ubs_name",
        "participants",
        "phq_cases",
        _pct(F.col("phq_cases"), F.col("participants")).alias("phq_pct"),
        "gad_cases",
        _pct(F.col("gad_cases"), F.col("participants")).alias("gad_pct"),
    )


def session_summary(rows: DataFrame) -> DataFrame:
    """Per city and unit: participants, distinct session numbers, completed rows and
    completed ÷ distinct numbers × 100 (1 decimal; may pass 100; NULL when no numbers).

    The two distinct counts are computed by two small two-level aggregations
    instead of one multi-distinct aggregate, which would replicate every row.
    """
    keys = ["ubs_city", "ubs_name"]
    per_user = rows.groupBy(*keys, "user_id").agg(F.count_if(F.col("isCompleted")).alias("done")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("participants"), F.sum("done").alias("completed")
    )
    numbers = (
        rows.where(F.col("sessionNumber").isNotNull())
        .select(*keys, "sessionNumber")
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("total_sessions"))
    )
    return per_user.join(numbers, keys, "left").select(
        *keys,
        "participants",
        F.coalesce(F.col("total_sessions"), F.lit(0)).alias("total_sessions"),
        F.col("completed").cast("long").alias("completed"),
        _round1(_pct(F.col("completed"), F.col("total_sessions"))).alias("completion_pct"),
    )


def non_adherence_kpis(non_adherent_people: DataFrame, users: DataFrame) -> DataFrame:
    """Non-adherent participants, their share of everyone, with and without a score,
    and counts by missing-unit reason.

    Both inputs are at participant grain (one row per participant), so plain
    conditional counts are exact; they are stacked and aggregated once.
    """
    n = non_adherent_people.select(
        "user_id", F.lit(True).alias("non"), "health_unit_key",
        (F.col("phq_score").isNotNull() | F.col("gad_score").isNotNull()).alias("scored"),
    )
    a = users.select(
        "user_id", F.lit(False).alias("non"), F.lit(None).cast("string").alias("health_unit_key"),
        F.lit(False).alias("scored"),
    )
    non = F.col("non")
    stats = n.unionByName(a).agg(
        F.count_if(non).alias("non_adherent"),
        F.count_if(~non).alias("adherent"),
        F.count_if(non & F.col("scored")).alias("with_score"),
        F.count_if(non & (F.col("health_unit_key") == cfg.UNKNOWN_UNIT)).alias("unk_uhs"),
        F.count_if(non & (F.col("health_unit_key") == cfg.NO_MATCH_UNIT)).alias("no_match"),
    )
    total = F.col("non_adherent") + F.col("adherent")
    return stats.select(
        "non_adherent",
        F.when(total == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("non_adherent") / total).alias("share_pct"),
        "with_score",
        (F.col("non_adherent") - F.col("with_score")).alias("without_score"),
        "unk_uhs",
        "no_match",
    )


def non_adherence_by_month(non_adherent_rows: DataFrame) -> DataFrame:
    """Distinct non-adherent participants per sign-up month (yyyy-MM), with the
    overall first and last sign-up time on every row. The whole-table window runs
    over the monthly aggregate only, which is bounded by the calendar."""
    monthly = non_adherent_rows.groupBy(F.date_format("created_at", "yyyy-MM").alias("month")).agg(
        F.count_distinct("user_id").alias("participants"),
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
    )
    everything = Window.partitionBy()
    return monthly.select(
        "month",
        "participants",
        F.min("first").over(everything).alias("first_signup"),
        F.max("last").over(everything).alias("last_signup"),
    )


def territory_status(non_adherent_rows: DataFrame) -> DataFrame:
    """Non-adherent rows (not participants) per territorial status."""
    return non_adherent_rows.groupBy("ubs_status").agg(F.count(F.lit(1)).alias("row_count"))


def _session_groups(rows: DataFrame) -> DataFrame:
    """One row per (participant, session number), NULL number being one group.
    Completed wins: a number is completed if any of its rows is."""
    return rows.groupBy("user_id", "sessionNumber").agg(
        F.bool_or(F.coalesce(F.col("isCompleted"), F.lit(False))).alias("done"),
        F.bool_or(F.col("isCompleted") == F.lit(False)).alias("not_done"),
    )


def session_progress(rows: DataFrame) -> DataFrame:
    """Per participant: sessions by number, completed ones and the completion rate."""
    return _session_groups(rows).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_sessions"), F.count_if(F.col("done")).alias("completed_sessions")
    ).select(
        "user_id", "total_sessions", "completed_sessions",
        _pct(F.col("completed_sessions"), F.col("total_sessions")).alias("completion_pct"),
    )


def session_timeline(rows: DataFrame) -> DataFrame:
    """Per participant and session number: 'Concluída', 'Não concluída' or 'N/D'."""
    g = _session_groups(rows.where(F.col("sessionNumber").isNotNull()))
    return g.select(
        "user_id",
        "sessionNumber",
        F.concat(F.lit("Sessão "), F.col("sessionNumber").cast("string")).alias("session_label"),
        F.when(F.col("done"), "Concluída").when(F.coalesce(F.col("not_done"), F.lit(False)), "Não concluída")
        .otherwise(cfg.NOT_AVAILABLE)
        .alias("label"),
    )


def small_cell_suppression(summary: DataFrame, k: int = 5) -> DataFrame:
    """Suppress counts and means of units with fewer than ``k`` participants."""
    small = F.col("participants") < k
    return summary.select(
        "ubs_name",
        *[F.when(~small, F.col(c)).alias(c) for c in ["participants", "phq_mean", "gad_mean", "completion_pct"]],
        small.alias("suppressed"),
    )


def participant_dossier(profile: DataFrame, progress: DataFrame, history: DataFrame) -> DataFrame:
    """Profile, session progress and score history of the participants in ``profile``.

    One row per participant and score; a participant without scores has one row
    with NULL in the score columns.
    """
    scores = history.select(
        F.col("participant_id").alias("user_id"), "instrument", "rn", "score", "data_avaliacao", "status", "context")
    return profile.join(progress, "user_id", "left").join(scores, "user_id", "left")


def territory_page(people: DataFrame) -> DataFrame:
    """The reports of the unit statistics page as one long table: report, item, measure, value.

    ``people`` are adherent participants with their progress, already narrowed to
    the chosen cities and units. item joins a row's key values by ' / '.
    """
    page = {
        "headline_kpis": (headline_kpis(people), []), "unit_summary": (unit_summary(people), ["ubs_name"]),
        "city_summary": (city_summary(people), ["ubs_city"]), "gender_distribution": (gender_distribution(people), ["display_gender"]),
        "severity_distribution": (severity_distribution(people), ["instrument", "band"]), "severity_prevalence": (severity_prevalence(people), ["ubs_name"]),
    }
    long = []
    for name, (rows, keys) in page.items():
        values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in rows.columns if c not in keys]
        long.append(rows.select(F.lit(name).alias("report"), F.concat_ws(" / ", *keys).alias("item"), F.explode(F.array(*values)).alias("x")))
    return functools.reduce(DataFrame.unionByName, long).select("report", "item", "x.measure", "x.value")
