"""Streaming jobs: latest states, unit engagement and the three marts kept
current from the change logs.

Each job folds the logs into stored states with ``refresh.refresh`` and, after
every micro-batch, rebuilds its derived table from the refreshed states into
a new version folder, stamped with the refresh time in a refresh log.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from .. import config as cfg
from ..operators import marts
from ..plans.layers import Layers
from ..session import checkpoint_root
from ..sources import changelog
from . import refresh

LOG_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("table_name", StringType()),
        StructField("row_count", LongType()),
        StructField("refreshed_at", TimestampType()),
    ]
)


def sources_in(base_dir: str, collections: list[str]) -> dict[str, str]:
    """Change-log paths of ``collections`` in a folder of ``<table>.parquet`` files."""
    base = base_dir.rstrip("/")
    return {c: f"{base}/{changelog.TABLE_NAMES[c]}.parquet" for c in collections}


def log_refresh(spark: SparkSession, root: str, batch_id: int, counts: dict[str, int], at: dt.datetime) -> None:
    rows = [(batch_id, name, n, at) for name, n in counts.items()]
    refresh.write_version(spark.createDataFrame(rows, LOG_SCHEMA), root, "refresh_log", batch_id)


def read_refresh_log(spark: SparkSession, root: str) -> DataFrame:
    """All refresh-log entries written below ``root``."""
    paths = list(refresh.complete_versions(spark, root, "refresh_log").values())
    if not paths:
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(*paths)


def engagement_hook(root: str, as_of: dt.date = cfg.DEFAULT_AS_OF) -> refresh.RefreshHook:
    """Rebuild unit engagement from the refreshed states after each fold."""

    def hook(spark: SparkSession, states: dict[str, DataFrame], batch_id: int, at: dt.datetime) -> None:
        x = Layers.from_latest(spark, states, as_of=as_of)
        rollup = marts.participant_rollup(x.participants, x.journeys, x.sessions, x.scores, as_of)
        eng = marts.unit_engagement(rollup, x.sessions)
        refresh.write_version(eng, root, "unit_engagement", batch_id)
        n = refresh.read_version(spark, root, "unit_engagement").count()
        log_refresh(spark, root, batch_id, {"unit_engagement": n}, at)

    return hook


MART_BUILDERS = {
    "unit_monitoring_mart": marts.unit_monitoring_mart,
    "project_management_mart": marts.project_management_mart,
    "metric_export_mart": marts.metric_export_mart,
}


def marts_hook(root: str, as_of: dt.date = cfg.DEFAULT_AS_OF) -> refresh.RefreshHook:
    """Rebuild the three marts from the refreshed states after each fold, stamped
    with the refresh time as their snapshot time."""

    def hook(spark: SparkSession, states: dict[str, DataFrame], batch_id: int, at: dt.datetime) -> None:
        x = Layers.from_latest(spark, states, as_of=as_of)
        rollup = marts.participant_rollup(x.participants, x.journeys, x.sessions, x.scores, as_of).persist()
        counts = {}
        try:
            for name, build in MART_BUILDERS.items():
                m = build(rollup, x.units, x.sessions, as_of, snapshot_at=at)
                refresh.write_version(m, root, name, batch_id, partition_by=["period_end_date"])
                counts[name] = refresh.read_version(spark, root, name).count()
        finally:
            rollup.unpersist()
        log_refresh(spark, root, batch_id, counts, at)

    return hook


def run_once(
    spark: SparkSession,
    sources: dict[str, str],
    root: str,
    checkpoint: str,
    hook: refresh.RefreshHook | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """On-demand refresh: process everything available, then stop."""
    q = refresh.refresh(
        spark, sources, f"{root}/state", checkpoint, on_refresh=hook, max_files_per_trigger=max_files_per_trigger
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def start_every(
    spark: SparkSession,
    sources: dict[str, str],
    root: str,
    checkpoint: str,
    hook: refresh.RefreshHook | None = None,
    interval: str = "15 minutes",
):
    """Scheduled refresh on a processing-time trigger (every 15 minutes by default).
    ``rebuild`` is the daily full rebuild beside it."""
    return refresh.refresh(spark, sources, f"{root}/state", checkpoint, on_refresh=hook, interval=interval)


def _compared(name: str, refreshed: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """One row: the rows of two versions of a table, and how many of each the other lacks."""
    columns = refreshed.columns
    both = refreshed.select(*columns, F.lit(True).alias("is_old")).unionByName(rebuilt.select(*columns, F.lit(False).alias("is_old")))
    rows = both.groupBy(*columns).agg(F.count_if("is_old").alias("old"), F.count_if(~F.col("is_old")).alias("new"))
    total = lambda c, as_name: F.coalesce(F.sum(c), F.lit(0)).alias(as_name)
    return rows.agg(
        total(F.col("old"), "refreshed_rows"), total(F.col("new"), "rebuilt_rows"),
        total(F.greatest(F.col("old") - F.col("new"), F.lit(0)), "only_refreshed"),
        total(F.greatest(F.col("new") - F.col("old"), F.lit(0)), "only_rebuilt"),
    ).select(F.lit(name).alias("table_name"), "*")


def rebuild(spark: SparkSession, sources: dict[str, str], root: str, as_of: dt.date = cfg.DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the latest states and unit engagement from the change logs alone.

    Returns per table how the refreshed version differed from the rebuilt one.
    All tables are written aside and compared before the first is published, so a
    failure leaves the published ones in place. The next refresh continues from
    the rebuilt states.
    """
    state_root, aside = f"{root}/state", f"{root}/rebuild={uuid.uuid4().hex}"
    states, reports = {}, []
    for collection, path in sources.items():
        log = changelog.read_changelog(spark, path, collection)
        refresh.write_buckets(log.select(*changelog.state_columns(collection)), collection, f"{aside}/{collection}")
        states[collection] = changelog.live(spark.read.parquet(f"{aside}/{collection}").drop("bucket"))
        reports.append(_compared(f"latest_{collection}", refresh.read_state(spark, state_root, collection), states[collection]))
    x = Layers.from_latest(spark, states, as_of=as_of)
    rollup = marts.participant_rollup(x.participants, x.journeys, x.sessions, x.scores, as_of)
    marts.unit_engagement(rollup, x.sessions).write.parquet(f"{aside}/unit_engagement")
    reports.append(_compared("unit_engagement", current_table(spark, root, "unit_engagement"), spark.read.parquet(f"{aside}/unit_engagement")))
    checkpoint_root(spark)
    report = functools.reduce(DataFrame.unionByName, reports).checkpoint()
    for collection in sources:
        refresh.publish_attempt(spark, f"{aside}/{collection}", state_root, collection)
    refresh.publish_attempt(spark, f"{aside}/unit_engagement", root, "unit_engagement")
    return report


def latest_state(spark: SparkSession, root: str, collection: str) -> DataFrame:
    return refresh.read_state(spark, f"{root}/state", collection)


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    df = refresh.read_version(spark, root, name)
    if df is None:
        raise RuntimeError(f"no refresh of {name} has completed under {root}")
    return df
