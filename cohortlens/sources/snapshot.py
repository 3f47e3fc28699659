"""The older flat export: one row per (user, session), all columns text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.text import norm_lower, trim_ws

SNAPSHOT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ["user_id", "json_data_user", "sessionNumber", "isCompleted", "completedDate", "email"]]
)


def read_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the flat export under its declared all-text schema."""
    reader = spark.read.schema(SNAPSHOT_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", True).option("escape", '"')
    return reader.load(path)


def snapshot_sessions(snapshot: DataFrame) -> DataFrame:
    """Distinct typed (user, session number, completed) rows with a session number.

    The number is whole: '3' and '3.0' are 3; other text drops the row.
    """
    t = trim_ws(F.col("sessionNumber"))
    whole = t.rlike(r"^-?[0-9]+(\.0*)?$")
    number = F.when(whole, F.regexp_replace(t, r"\.0*$", "").try_cast("long"))
    done = norm_lower(F.col("isCompleted"))
    return (
        snapshot.select(
            "user_id",
            number.alias("session_number"),
            F.when(done == "true", True).when(done == "false", False).alias("is_completed"),
        )
        .where(F.col("session_number").isNotNull())
        .distinct()
    )


def snapshot_users(snapshot: DataFrame) -> DataFrame:
    """Distinct (user, JSON document) pairs, rows without a session included."""
    return snapshot.select("user_id", "json_data_user").distinct()


def snapshot_as_user_documents(snapshot: DataFrame, newest: bool = False) -> DataFrame:
    """The snapshot's users in the latest-state shape, ready for the curation jobs.

    A user may come with several documents. With ``newest``, only the greatest in
    code-point order is kept, NULL being the least.
    """
    u = snapshot.groupBy("user_id").agg(F.max("json_data_user").alias("json_data_user")) if newest else snapshot_users(snapshot)
    return u.select(
        F.concat(F.lit("snapshot/documents/users/"), F.col("user_id")).alias("document_name"),
        F.col("user_id").alias("document_id"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("string").alias("event_id"),
        F.lit("IMPORT").alias("operation"),
        F.col("json_data_user").alias("data"),
        F.lit("{}").alias("path_params"),
    )
