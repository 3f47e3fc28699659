"""Publish the curated layer and the marts in one run.

The five curated tables are written first and read back, so the marts are
computed from the stored tables (the JSON is parsed once per run and the
lineage is cut at the curated layer). Marts are snapshots partitioned by
period end date. Each table is written to a fresh folder and the named table
re-pointed to it, so a rerun replaces and never appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import marts
from ..sources.sinks import write_table
from .layers import Layers

CURATED = ["curated_participants", "curated_health_units", "curated_journeys", "curated_sessions", "curated_scores"]
MARTS = ["unit_monitoring_mart", "project_management_mart", "metric_export_mart"]


def publish(x: Layers) -> DataFrame:
    """Write the curated tables and marts; return (table_name, row_count)."""
    spark = x.spark
    p = write_table(spark, x.participants, "curated_participants")
    u = write_table(spark, x.units, "curated_health_units")
    j = write_table(spark, x.journeys, "curated_journeys")
    s = write_table(spark, x.sessions, "curated_sessions")
    sc = write_table(spark, x.scores, "curated_scores")
    # The rollup reads the stored curated tables, so its lineage is already short.
    rollup = marts.participant_rollup(p, j, s, sc, x.as_of)
    builders = {
        "unit_monitoring_mart": marts.unit_monitoring_mart,
        "project_management_mart": marts.project_management_mart,
        "metric_export_mart": marts.metric_export_mart,
    }
    written = dict(zip(CURATED, [p, u, j, s, sc]))
    for name, build in builders.items():
        written[name] = write_table(spark, build(rollup, u, s, x.as_of), name, partition_by=["period_end_date"])
    report = None
    for name, table in written.items():
        row = table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        report = row if report is None else report.unionByName(row)
    return report
