"""Duties towards participants: erasure on request, releases without ids, and one count per person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import payload as P
from ..functions.text import blank_to_null, norm_lower
from . import curate
from .components import components

RELEASE_COLUMNS = ["ubs_name", "ubs_city", "gender", "age_band", "phq_score", "gad_score", "total_sessions", "completed_sessions"]


def deleted_accounts(user_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ids (``erased_id``) of users who have only deleted documents, and the events that deleted them.

    Payloads are not read. Both results hold about one row per deleted user.
    """
    newest = user_log.groupBy("document_name").agg(F.max(F.struct("timestamp", "event_id", "operation")).alias("e"))
    last = newest.select(curate.owner_of().alias("erased_id"), "document_name", "e.*")
    ids = last.groupBy("erased_id").agg(F.bool_and(F.col("operation") == "DELETE").alias("gone")).where("gone and erased_id <> ''").select("erased_id")
    return ids, last.join(ids, "erased_id", "left_semi").select("document_name", "timestamp", "event_id", "operation")


def without_accounts(table: DataFrame, owner: Column, ids: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``owner`` is none of ``ids``; all columns and repeated rows stay."""
    return table.join(ids, owner == F.col("erased_id"), "left_anti")


def tombstones(user_log: DataFrame, deletions: DataFrame) -> DataFrame:
    """The deleting events, emptied of what the document held before.

    They stay in the log, so that an older event that arrives late cannot bring a user back.
    """
    kept = user_log.join(deletions, deletions.columns, "left_semi")
    return kept.select(*[F.lit(None).cast("string").alias(c) if c == "old_data" else F.col(c) for c in user_log.columns])


def erasure_report(tables: dict[str, tuple[DataFrame, DataFrame, str]]) -> DataFrame:
    """Per table: rows before, erased and kept, and users with erased rows.

    ``tables`` maps a name to the table before, the table after and its SQL
    expression for the user. Rows are counted per user in one grouped pass, so
    the report tells what was written, not what was meant to be.
    """
    stacked = None
    for name, (before, after, owner) in tables.items():
        for rows, kept in ((before, 0), (after, 1)):
            part = rows.select(F.lit(name).alias("table_name"), F.expr(owner).alias("owner"), F.lit(1 - kept).alias("before"), F.lit(kept).alias("kept"))
            stacked = part if stacked is None else stacked.unionByName(part)
    own = stacked.groupBy("table_name", "owner").agg(F.sum("before").alias("before"), F.sum("kept").alias("kept"))
    counts = own.groupBy("table_name").agg(
        F.sum("before").alias("rows_before"), F.sum(F.col("before") - F.col("kept")).alias("rows_erased"),
        F.sum("kept").alias("rows_kept"), F.count_if(F.col("before") > F.col("kept")).alias("users_erased"))
    missing = stacked.sparkSession.createDataFrame([(name,) for name in tables], "table_name string")
    return missing.join(counts, "table_name", "left").na.fill(0)


def release_rounds(people: DataFrame, k: int) -> DataFrame:
    """How far each combination of unit, city, gender and age band must be coarsened to be shared by ``k`` people.

    Returns the combinations with their ``people`` and ``round``: 1 keeps all four
    values, 2 hides the unit, 3 also the age band, 4 also the city; NULL means that
    even then too few are alike. People with equal values always share a round, so
    the rounds are worked out on combinations, which are few, not on people.
    """
    cells = people.groupBy("ubs_name", "ubs_city", "gender", "age_band").agg(F.count("*").alias("people"))
    cells = cells.withColumn("round", F.when(F.col("people") >= k, 1))
    for number, shared in ((2, "ubs_city, gender, age_band"), (3, "ubs_city, gender"), (4, "gender")):
        left = F.expr(f"sum(if(round is null, people, 0)) over (partition by {shared})")
        cells = cells.withColumn("left", left).withColumn("round", F.coalesce("round", F.when(F.col("left") >= k, number))).drop("left")
    return cells


def released(people: DataFrame, rounds: DataFrame) -> DataFrame:
    """``people`` as coarsened by ``release_rounds``, without those it withholds.

    Rows are ordered by what they show, so their order tells nothing more.
    """
    r, shown = rounds.where("round is not null").alias("r"), people.alias("p")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("ubs_name", "ubs_city", "gender", "age_band")]
    hidden_from = {"ubs_name": 2, "age_band": 3, "ubs_city": 4}
    out = [F.when(F.col("r.round") >= hidden_from[c], "*").otherwise(F.col(f"p.{c}")).alias(c) if c in hidden_from else F.col(f"p.{c}") for c in RELEASE_COLUMNS]
    return shown.join(r, same).select(*out).orderBy(*RELEASE_COLUMNS)


def same_person_accounts(latest_users: DataFrame) -> DataFrame:
    """Accounts that belong to one person, linked by shared personal identifiers.

    Two accounts are linked by the same tax id, or by the same birth date with the
    same e-mail address or messaging number; links chain. One row per account:
    ``person`` is the smallest document name of its group, ``accounts`` the
    group's size. Identifiers are compared as hashes and appear in no output.
    """
    p = latest_users.select("document_name", P.parse(F.col("data"), "cpf STRING, email STRING, whatsapp STRUCT<whatsappId: STRING>, birthDate STRUCT<_seconds: STRING>").alias("p"))
    text = lambda c: P.scalar_text(F.col(f"p.{c}"))
    digits = lambda c: blank_to_null(F.regexp_replace(text(c), "[^0-9]", ""))
    born = F.to_date(P.epoch_seconds_ts(F.col("p.birthDate._seconds"))).cast("string")
    tax_id = F.when(digits("cpf").rlike(r"^[0-9]{11}$") & ~digits("cpf").rlike(r"^([0-9])\1{10}$"), digits("cpf"))
    keys = [F.concat(F.lit("tax id "), tax_id), F.concat(F.lit("mail "), born, F.lit(" "), blank_to_null(norm_lower(text("email")))),
            F.concat(F.lit("phone "), born, F.lit(" "), digits("whatsapp.whatsappId"))]
    held = p.select("document_name", F.explode(F.array(*[F.sha2(k, 256) for k in keys])).alias("key")).where("key is not null")
    first = held.groupBy("key").agg(F.min("document_name").alias("b"), F.count("*").alias("n")).where("n > 1").select("key", "b")
    links = held.join(first, "key").select(F.col("document_name").alias("a"), "b").where("a <> b")
    groups = components(links).select(F.col("id").alias("document_name"), F.col("component").alias("person"))
    sizes = groups.groupBy("person").agg(F.count("*").alias("accounts"))
    return latest_users.select("document_name").join(groups.join(sizes, "person"), "document_name", "left").select(
        "document_name", F.coalesce("person", "document_name").alias("person"), F.coalesce("accounts", F.lit(1)).alias("accounts"))
