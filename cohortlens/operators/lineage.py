"""Load lineage: what each load read and rejected, kept as an append-only table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import payload as P


def file_lineage(log: DataFrame, collection: str) -> DataFrame:
    """Per source file of a change log: rows read, documents touched, rows rejected.

    A row is rejected when its payload is not valid JSON although the event is
    not a DELETE, or when a required envelope field is missing. The source file
    comes from the scan's file metadata, so the count needs no extra listing.
    """
    required = ["document_name", "document_id", "timestamp", "event_id", "operation"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    bad_payload = (F.col("operation") != "DELETE") & ~F.coalesce(P.is_valid_json(F.col("data")), F.lit(False))
    return (
        log.select("*", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_size").alias("file_size"))
        .groupBy("source_file")
        .agg(
            F.max("file_size").alias("file_bytes"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count_distinct("document_name").alias("documents"),
            F.count_if(missing | bad_payload).alias("rows_rejected"),
            F.min("timestamp").alias("first_event"),
            F.max("timestamp").alias("last_event"),
        )
        .select(F.lit(collection).alias("collection"), "*")
    )


def load_lineage(
    logs: dict[str, DataFrame], export_log: DataFrame | None, load_id: str, loaded_at: dt.datetime
) -> DataFrame:
    """One row per source file of this load, plus one row for the export log,
    stamped with the load id and time."""
    out = None
    for collection, log in logs.items():
        f = file_lineage(log, collection)
        out = f if out is None else out.unionByName(f)
    exports = (
        export_log.agg(F.count(F.lit(1)).alias("export_entries"))
        if export_log is not None
        else out.agg(F.lit(0).cast("long").alias("export_entries"))
    )
    export_row = exports.select(
        F.lit("exports").alias("collection"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("long").alias("file_bytes"),
        F.col("export_entries").alias("rows_read"),
        F.lit(None).cast("long").alias("documents"),
        F.lit(0).cast("long").alias("rows_rejected"),
        F.lit(None).cast("timestamp").alias("first_event"),
        F.lit(None).cast("timestamp").alias("last_event"),
    )
    return out.unionByName(export_row).select(
        F.lit(load_id).alias("load_id"), F.lit(loaded_at).cast("timestamp").alias("loaded_at"), "*"
    )
