"""Invariants: results do not depend on row order or partitioning; the domains
partition the cohort; city counts add up to the overall count."""

from pyspark.sql import functions as F

from cohortlens.operators import marts
from cohortlens.plans.layers import Layers
from cohortlens.sources import changelog

from .conftest import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_latest_state_ignores_order_and_partitioning(spark):
    log = spark.read.parquet(f"{data_dir('odd')}/session_changelog.parquet")
    shuffled = log.withColumn("r", F.xxhash64("event_id", "data")).orderBy("r").drop("r").repartition(7)
    assert rows(changelog.latest_state(shuffled, "sessions")) == rows(changelog.latest_state(log, "sessions"))


def test_domains_partition_the_cohort(spark):
    x = Layers(spark, data_dir("sf0.01"))
    a = x.adherence
    total = a.count()
    adherent = a.where(F.col("protocol_status") == "Aderiu").count()
    non = a.where(F.col("protocol_status") == "Não Aderiu").count()
    assert adherent + non == total
    assert total <= x.dashboard_cohort.count()
    users = x.adherent_users.count()
    assert users == x.adherent_rows.select("user_id").distinct().count()


def test_city_rows_add_up_to_global(spark):
    x = Layers(spark, data_dir("sf0.01"))
    r = marts.participant_rollup(x.participants, x.journeys, x.sessions, x.scores, x.as_of)
    f = {(row["scope_type"], row["scope_key"]): row for row in marts.city_funnel(r, x.units, x.sessions).collect()}
    g = f[("GLOBAL", "GLOBAL")]
    cities = [v for k, v in f.items() if k[0] == "CITY"]
    for col in ["participants", "baseline", "eligible", "active", "abandoned", "quality_ok", "with_score"]:
        assert sum(c[col] for c in cities) == g[col], col
    assert g["participants"] == x.participants.count()


def test_rollup_has_one_row_per_participant(spark):
    x = Layers(spark, data_dir("odd"))
    r = marts.participant_rollup(x.participants, x.journeys, x.sessions, x.scores, x.as_of)
    assert r.count() == r.select("participant_master_id").distinct().count() == x.participants.count()
