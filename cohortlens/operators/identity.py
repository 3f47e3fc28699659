"""Personal data apart from analytic data: two tables that share only a surrogate key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import payload as P
from . import curate

IDENTITY_FIELDS = "name STRING, email STRING, cpf STRING, whatsapp STRUCT<whatsappId: STRING>, birthDate STRUCT<_seconds: STRING>"
ANALYTIC_COLUMNS = ["participant_key", "gender", "risk", "health_unit_key", "created_at", "record_quality_flag"]


def with_key(latest_users: DataFrame, secret: DataFrame) -> DataFrame:
    """Add ``participant_key``, a keyed hash of the document name.

    ``secret`` has one row with the column ``secret``. It is joined as data, so
    query plans and event logs do not show it.
    """
    inner = F.sha2(F.concat("secret", F.lit("/"), "document_name"), 256)
    return latest_users.crossJoin(F.broadcast(secret.limit(1))).withColumn("participant_key", F.sha2(F.concat("secret", F.lit(":"), inner), 256)).drop("secret")


def identities(keyed: DataFrame) -> DataFrame:
    """The restricted table: who is behind each key. Texts are kept as given; objects and lists count as missing."""
    p = keyed.withColumn("p", P.parse(F.col("data"), IDENTITY_FIELDS))
    return p.select(
        "participant_key", "document_name", "document_id", *[P.scalar_text(F.col(f"p.{c}")).alias(c) for c in ("name", "email", "cpf")],
        P.scalar_text(F.col("p.whatsapp.whatsappId")).alias("whatsapp_id"), F.to_date(P.epoch_seconds_ts(F.col("p.birthDate._seconds"))).alias("birth_date"))


def analytic(keyed: DataFrame) -> DataFrame:
    """Curated participants under their key, without any id."""
    return curate.participants(keyed, carried=("participant_key",)).select(*ANALYTIC_COLUMNS)
