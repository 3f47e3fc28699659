"""Streaming refresh: any split into micro-batches, restarts and replays give the
same state as the batch latest state; tombstones stop late updates."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cohortlens.sources import changelog
from cohortlens.streaming import jobs, refresh

from .conftest import data_dir
from .fixtures import LogBuilder

COLS = ["document_name", "document_id", "timestamp", "event_id", "operation", "data", "path_params"]


def split_log(spark, src, dest, parts):
    """Write the change log as several files, rows deliberately out of arrival order."""
    df = spark.read.parquet(src).withColumn("part", F.abs(F.xxhash64("event_id", "data")) % parts)
    for i in range(parts):
        df.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(os.path.join(dest, f"chunk{i}"))
    return [os.path.join(dest, f"chunk{i}") for i in range(parts)]


def collect(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_restart_and_split_equal_batch(spark, scratch_dir):
    src = os.path.join(data_dir("odd"), "user_changelog.parquet")
    chunks = split_log(spark, src, os.path.join(scratch_dir, "chunks"), 4)
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)

    def arrive(i, days_old=0):
        for f in os.listdir(chunks[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(chunks[i], f), to := os.path.join(incoming, f"c{i}-{f}"))
                os.utime(to, (then := os.path.getmtime(to) - 86400 * days_old, then))

    root, ckpt = os.path.join(scratch_dir, "root"), os.path.join(scratch_dir, "ckpt")
    arrive(0)
    arrive(1)
    jobs.run_once(spark, {"users": incoming}, root, ckpt, max_files_per_trigger=1)
    arrive(2)
    arrive(3, days_old=30)  # delivered late, as its time tells
    jobs.run_once(spark, {"users": incoming}, root, ckpt, max_files_per_trigger=1)
    got = jobs.latest_state(spark, root, "users")
    want = changelog.latest_state(spark.read.parquet(src), "users")
    assert collect(got) == collect(want)
    assert len(refresh.complete_versions(spark, f"{root}/state", "users")) == 4


def test_replayed_batch_leaves_state_unchanged(spark, scratch_dir):
    src = os.path.join(data_dir("sf0.001"), "user_changelog.parquet")
    batch = spark.read.parquet(src).select(F.lit("users").alias("collection"), *COLS)
    root = os.path.join(scratch_dir, "state")
    refresh.fold_batch(spark, batch, 0, root, ["users"])
    first = collect(refresh.read_state(spark, root, "users"))
    refresh.fold_batch(spark, batch, 0, root, ["users"])
    assert collect(refresh.read_state(spark, root, "users")) == first
    refresh.fold_batch(spark, batch, 1, root, ["users"])
    assert collect(refresh.read_state(spark, root, "users")) == first


def test_a_small_batch_leaves_other_buckets_alone(spark, scratch_dir):
    src = os.path.join(data_dir("sf0.001"), "user_changelog.parquet")
    batch = spark.read.parquet(src).select(F.lit("users").alias("collection"), *COLS)
    root = os.path.join(scratch_dir, "state")
    refresh.fold_batch(spark, batch, 0, root, ["users"])
    before = refresh.bucket_paths(spark, root, "users")
    name = batch.agg(F.min("document_name")).first()[0]
    change = batch.where(F.col("document_name") == name).limit(1).withColumns(
        {"timestamp": F.lit(dt.datetime(2027, 1, 1)), "operation": F.lit("UPDATE"), "data": F.lit('{"gender":"X"}')})
    refresh.fold_batch(spark, change, 1, root, ["users"])
    after = refresh.bucket_paths(spark, root, "users")
    changed = [b for b in after if after[b] != before[b]]
    assert len(before) > 10 and after.keys() == before.keys() and len(changed) == 1
    state = {r.document_name: r.data for r in refresh.read_state(spark, root, "users").collect()}
    want = {r.document_name: r.data for r in changelog.latest_state(batch, "users").collect()}
    assert state == want | {name: '{"gender":"X"}'}


def test_a_rebuild_replaces_all_buckets(spark, scratch_dir):
    incoming, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "root")
    for table in changelog.TABLE_NAMES.values():
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet")).write.parquet(f"{incoming}/{table}.parquet")
    sources = jobs.sources_in(incoming, ["users", "journeys", "sessions"])
    jobs.run_once(spark, sources, root, f"{root}/checkpoint", jobs.engagement_hook(root))
    stray = spark.createDataFrame([("users", "x/users/ghost", "ghost", dt.datetime(2026, 1, 1), "9", "CREATE", "{}", "{}")], ["collection", *COLS])
    refresh.fold_batch(spark, stray, 7, f"{root}/state", ["users"])
    report = {r.table_name: (r.only_refreshed, r.only_rebuilt) for r in jobs.rebuild(spark, sources, root).collect()}
    assert report == {"latest_users": (1, 0), "latest_journeys": (0, 0), "latest_sessions": (0, 0), "unit_engagement": (0, 0)}
    want = changelog.latest_state(spark.read.parquet(sources["users"]), "users")
    assert collect(jobs.latest_state(spark, root, "users")) == collect(want)


def test_tombstone_blocks_late_update(spark, scratch_dir):
    b = LogBuilder()
    t = dt.datetime(2026, 3, 1)
    b.user("a", {"gender": "F"}, op="CREATE", ts=t)
    b.user("a", None, op="DELETE", ts=t + dt.timedelta(hours=2))
    b.user("b", {"gender": "M"}, op="CREATE", ts=t)
    first = b.frame(spark, "users").select(F.lit("users").alias("collection"), *COLS)
    late = LogBuilder()
    late._seq = 100
    late.user("a", {"gender": "M"}, op="UPDATE", ts=t + dt.timedelta(hours=1))
    second = late.frame(spark, "users").select(F.lit("users").alias("collection"), *COLS)
    root = os.path.join(scratch_dir, "state")
    refresh.fold_batch(spark, first, 0, root, ["users"])
    refresh.fold_batch(spark, second, 1, root, ["users"])
    live = [r["document_id"] for r in refresh.read_state(spark, root, "users").collect()]
    assert live == ["b"]
    stored = {r["document_id"]: r["operation"] for r in refresh.read_state(spark, root, "users", with_tombstones=True).collect()}
    assert stored == {"a": "DELETE", "b": "CREATE"}
