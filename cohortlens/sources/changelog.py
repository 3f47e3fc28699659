"""Change-log scans and the latest live state of each document.

A change log holds one row per change event of a document. The latest state
keeps, per ``document_name``, the newest event by (``timestamp``, ``event_id``
as text); a document whose newest event is a DELETE is gone. Exact repeated
deliveries of an event collapse, and arrival order does not matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

COLLECTIONS = ("users", "journeys", "sessions")

_BASE = [
    StructField("document_name", StringType()),
    StructField("document_id", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("event_id", StringType()),
    StructField("operation", StringType()),
    StructField("data", StringType()),
    StructField("old_data", StringType()),
]

# Declared envelopes; journeys carry no path_params column.
ENVELOPES = {
    "users": StructType(_BASE + [StructField("path_params", StringType())]),
    "journeys": StructType(_BASE),
    "sessions": StructType(_BASE + [StructField("path_params", StringType())]),
}

TABLE_NAMES = {
    "users": "user_changelog",
    "journeys": "journey_changelog",
    "sessions": "session_changelog",
}


def envelope(collection: str) -> StructType:
    return ENVELOPES[collection]


def state_columns(collection: str) -> list[str]:
    """Columns of a latest-state row: the envelope without ``old_data``."""
    return [f.name for f in ENVELOPES[collection].fields if f.name != "old_data"]


def state_schema(collection: str) -> StructType:
    """Schema of a latest-state row."""
    return StructType([f for f in ENVELOPES[collection].fields if f.name != "old_data"])


def read_changelog(spark: SparkSession, path: str, collection: str, fmt: str = "parquet") -> DataFrame:
    """Scan a change log under its declared envelope schema, never an inferred one."""
    return spark.read.schema(ENVELOPES[collection]).format(fmt).load(path)


def newest_events(changelog: DataFrame, collection: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Newest event of every document, tombstones (DELETE) included.

    Columns ``within``, equal for all events of a document, are kept; events dealt
    out by them are not shuffled again.

    A grouped ``max`` over a struct ordered by (timestamp, event_id) picks the
    winner with a partial aggregation before the shuffle on document_name, so
    repeated deliveries and many versions of one document combine map-side.
    """
    cols = state_columns(collection)
    rest = [c for c in cols if c not in ("document_name", "timestamp", "event_id")]
    newest = F.max(F.struct("timestamp", "event_id", *rest)).alias("e")
    return changelog.groupBy(*within, "document_name").agg(newest).select(
        *within, "document_name", *[F.col(f"e.{c}").alias(c) for c in cols if c != "document_name"]
    ).select(*cols, *within)


def live(state: DataFrame) -> DataFrame:
    """Drop documents whose newest event is a DELETE."""
    return state.where(F.col("operation") != "DELETE")


def latest_state(changelog: DataFrame, collection: str) -> DataFrame:
    """Latest live version of every document of a change log."""
    return live(newest_events(changelog, collection))


def states_at(changelog: DataFrame, collection: str, days: list[dt.date]) -> DataFrame:
    """Versions of documents that were live at the end (UTC) of one or more of ``days``, which ascend.

    Each version comes once, with those days in the array column ``days``, so a
    payload is read once however many days it was in force. A version holds until
    the next event of its document. Repeated deliveries of an event change nothing.
    """
    cols = state_columns(collection)
    later = F.lead("timestamp").over(Window.partitionBy("document_name").orderBy("timestamp", "event_id"))
    ends = F.array(*[F.lit(dt.datetime.combine(d + dt.timedelta(days=1), dt.time(), dt.timezone.utc)) for d in days])
    held = F.filter(F.arrays_zip(ends.alias("end"), F.array(*map(F.lit, days)).alias("day")), lambda x: (F.col("timestamp") < x["end"]) & (F.col("until").isNull() | (F.col("until") >= x["end"])))
    versions = live(changelog.select(*cols, later.alias("until"))).withColumn("days", F.transform(held, lambda x: x["day"]))
    return versions.where(F.size("days") > 0).drop("until")
