"""Sinks: named tables, snapshot marts and guarded CSV exports.

Every write goes to a fresh folder named by a run id, and a named table is
re-pointed at the new folder. A rerun therefore replaces what a table shows
without appending, and no earlier data is deleted by the job; retention of
old runs is left to the storage's lifecycle rules.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as cfg
from ..session import table_path


class ExportRefused(ValueError):
    """Raised when an export would carry an identifying column."""


def run_id() -> str:
    return uuid.uuid4().hex


def guard_columns(df: DataFrame, deny: list[str] | None = None) -> None:
    """Refuse a frame whose lower-cased column names hit the deny list (whole names)."""
    deny_set = {d.lower() for d in (deny or cfg.EXPORT_DENY_LIST)}
    hits = sorted(c for c in df.columns if c.lower() in deny_set)
    if hits:
        raise ExportRefused(f"export refused: identifying columns {hits}")


EXPORT_LOG = "export_log"
# Quotes are doubled, and white space and line breaks inside a value are kept.
CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# A value that no text holds stands for a missing one, so that "" is read as an empty text.
CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": True, "nullValue": "\x00"}


def export_csv(df: DataFrame, path: str, deny: list[str] | None = None, name: str | None = None) -> DataFrame:
    """Write ``df`` as one UTF-8 CSV data set with a header at ``path``, after the
    column guard. Nothing is written when the guard fails. Each export appends
    one entry (name, path, rows, columns, time) to the export log. Returns the
    written rows read back under the frame's own schema."""
    guard_columns(df, deny)
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    spark = df.sparkSession
    written = spark.read.schema(df.schema).options(**CSV_READ_OPTIONS).csv(path)
    entry = written.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name or path.rstrip("/").rsplit("/", 1)[-1]).alias("export_name"),
        F.lit(path).alias("path"),
        "row_count",
        F.lit(",".join(df.columns)).alias("columns"),
        F.lit(dt.datetime.now(dt.timezone.utc)).alias("exported_at"),
    )
    entry.write.mode("errorifexists").parquet(table_path(spark, EXPORT_LOG, run_id()))
    return written


def read_export_log(spark: SparkSession) -> DataFrame | None:
    """All export-log entries written below the output root, or None if none yet."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_path(spark, EXPORT_LOG))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    return spark.read.parquet(table_path(spark, EXPORT_LOG, "*"))


def export_run_path(spark: SparkSession, name: str) -> str:
    """A fresh export folder for ``name`` below the output root."""
    return table_path(spark, "exports", name, run_id())


def append_run(spark: SparkSession, df: DataFrame, name: str) -> str:
    """Append ``df`` to the append-only table ``name`` as a new run folder."""
    path = table_path(spark, name, f"run={run_id()}")
    df.write.mode("errorifexists").parquet(path)
    return path


def write_table(
    spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None, path: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder and (re)register table ``name``
    over it; return the table read back, which also cuts the lineage of later
    steps. The table is external, so replacing it drops metadata only."""
    location = path or table_path(spark, "tables", name, run_id())
    # The name moves to the new folder only once that is complete.
    df.write.mode("errorifexists").parquet(location, partitionBy=partition_by)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(name, path=location, source="parquet")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def replace_parts(spark: SparkSession, df: DataFrame, name: str, column: str, values: list) -> DataFrame:
    """Replace the parts of table ``name`` that hold ``values`` of ``column`` by ``df``; return the whole table.

    Other parts stay as earlier runs wrote them. A value without rows in ``df``
    leaves an empty part. Each run writes a folder of its own, named by its time,
    that also lists the values it covers; a part is read from the newest complete
    run that covers it. So nothing is deleted, and a failed run changes nothing.
    """
    fs, root = _folder(spark, table_path(spark, "parts", name))
    run = f"{root.toString()}/run={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{run_id()}"
    for value in values:
        fs.mkdirs(_folder(spark, f"{run}/covers/part={value}")[1])
    rows = df.where(F.col(column).isin(values)).withColumn("part", F.col(column).cast("string"))
    rows.write.mode("errorifexists").partitionBy("part").parquet(f"{run}/data")
    current: dict[str, str | None] = {}
    for status in sorted(fs.listStatus(root), key=lambda s: s.getPath().getName(), reverse=True):
        if fs.exists(_folder(spark, f"{status.getPath().toString()}/data/_SUCCESS")[1]):
            for part in fs.listStatus(_folder(spark, f"{status.getPath().toString()}/covers")[1]):
                data = _folder(spark, f"{status.getPath().toString()}/data/{part.getPath().getName()}")[1]
                current.setdefault(part.getPath().getName(), data.toString() if fs.exists(data) else None)
    paths = [p for p in current.values() if p]
    return spark.read.schema(df.schema).parquet(*paths) if paths else spark.createDataFrame([], df.schema)


def _folder(spark: SparkSession, path: str):
    """The file system of a path, and the path as its own type."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def kept_secret(spark: SparkSession, path: str, given: str | None = None) -> DataFrame:
    """One row with the column ``secret``: the given one, else the one kept at ``path``, made at first use."""
    if given:
        return spark.createDataFrame([(given,)], "secret string")
    fs, folder = _folder(spark, path)
    if not fs.exists(folder):
        spark.createDataFrame([(secrets.token_hex(32),)], "secret string").coalesce(1).write.parquet(path)
    return spark.read.schema("secret string").parquet(path)
