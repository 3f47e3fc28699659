"""Incremental refresh: change logs read as streams, folded into stored latest
states, with optional rebuilds of derived tables after each micro-batch.

The three change logs are read as one stream (a union of file sources, each
under its declared envelope). ``foreachBatch`` folds every micro-batch into
the stored state of each collection. The state is dealt into BUCKETS by a hash
of the document name, and only the buckets that the batch touches are read and
written:

    new bucket = newest event per document of (previous bucket ∪ its events)

The state keeps tombstones (documents whose newest event is a DELETE), so a
late, older update can never revive a deleted document; readers drop them.
Each fold is written to a new folder named by the micro-batch id. A bucket's
content is what the newest complete folder that has the bucket holds. Each
attempt writes its own sub-folder, so nothing is ever overwritten or deleted: a
replayed micro-batch recomputes the same content from the same inputs, and a
restart resumes from the checkpoint without loss or double counting. Order
comes from (timestamp, event_id), so no watermark is needed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import changelog

_VERSION = re.compile(r"^batch=(\d+)$")
_BUCKET = re.compile(r"^bucket=(\d+)$")
_ALL = changelog.state_columns("users")

# Parts of a stored state. About as many tasks can fold a large micro-batch, and a small one
# rewrites as many parts as it has documents at most. Fixed for the life of a state.
BUCKETS = 64

# Attempts named so replace the whole table, whatever earlier versions hold.
_WHOLE = "whole="

RefreshHook = Callable[[SparkSession, dict[str, DataFrame], int, dt.datetime], None]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def source_key(spark: SparkSession, sources: dict[str, str]) -> str:
    """Short name of a set of sources. A single file that was replaced is a new source; a folder stays the same."""
    parts = [f"{BUCKETS} buckets"]
    for _, path in sorted(sources.items()):
        fs, p = _fs(spark, path)
        parts.append(path.rstrip("/"))
        if _is_file(spark, path):
            status = fs.getFileStatus(p)
            parts.append(f"{status.getLen()}-{status.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def publish_attempt(spark: SparkSession, staged: str, root: str, name: str) -> None:
    """Make finished data, which must be whole, the current content of the newest version of ``name``."""
    fs, version = _fs(spark, version_path(root, name, latest_version(spark, root, name) or 0))
    fs.mkdirs(version)
    target = _fs(spark, f"{version.toString()}/{_WHOLE}{uuid.uuid4().hex}")[1]
    if not fs.rename(_fs(spark, staged)[1], target):
        raise OSError(f"could not publish {staged} as {target.toString()}")


def _complete_attempt(fs, version_dir) -> str | None:
    """The attempt folder of a version that finished last, by its _SUCCESS marker."""
    done = []
    for st in fs.listStatus(version_dir):
        marker = st.getPath().suffix("/_SUCCESS")
        if st.isDirectory() and fs.exists(marker):
            done.append((fs.getFileStatus(marker).getModificationTime(), st.getPath().toString()))
    return max(done)[1] if done else None


def _versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Complete versions below ``folder``: id -> path of a finished attempt."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return {}
    out = {}
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            done = _complete_attempt(fs, status.getPath())
            if done is not None:
                out[int(m.group(1))] = done
    return out


def complete_versions(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    """Finished versions of ``name`` below ``root``: id -> data path."""
    return _versions(spark, f"{root.rstrip('/')}/{name}")


def version_path(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch={batch_id:012d}"


def attempt_path(root: str, name: str, batch_id: int) -> str:
    """A new attempt folder for a version; attempts never overwrite each other."""
    return f"{version_path(root, name, batch_id)}/attempt={uuid.uuid4().hex}"


def version_data(spark: SparkSession, root: str, name: str, batch_id: int) -> str:
    """Path of the finished data of one version."""
    return _versions(spark, f"{root.rstrip('/')}/{name}")[batch_id]


def latest_version(spark: SparkSession, root: str, name: str, before: int | None = None) -> int | None:
    ids = sorted(v for v in _versions(spark, f"{root.rstrip('/')}/{name}") if before is None or v < before)
    return ids[-1] if ids else None


def changelog_stream(
    spark: SparkSession, sources: dict[str, str], fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """One stream over the change logs of several collections, tagged by collection.

    A source may be a folder of change files or a single file; a single file is
    read as its folder filtered to that file name.
    """
    frames = []
    for collection, path in sources.items():
        # By default, files a week older than the newest one are skipped; late deliveries must count.
        reader = spark.readStream.schema(changelog.envelope(collection)).format(fmt).option("maxFileAge", "36500d")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if _is_file(spark, path):
            folder, name = path.rstrip("/").rsplit("/", 1)
            reader = reader.option("pathGlobFilter", name)
            path = folder
        df = reader.load(path)
        cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in _ALL]
        frames.append(df.select(F.lit(collection).alias("collection"), *cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bucket_paths(spark: SparkSession, state_root: str, collection: str, before: int | None = None) -> dict[int, str]:
    """Where the current content of each bucket lies; versions from ``before`` on are passed over.

    A version that was written undivided holds every bucket in its one folder.
    """
    versions = complete_versions(spark, state_root, collection)
    found: dict[int, str] = {}
    for version in sorted((v for v in versions if before is None or v < before), reverse=True):
        fs, folder = _fs(spark, versions[version])
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        divided = {int(m.group(1)): f"{folder.toString()}/{m.group(0)}" for m in map(_BUCKET.match, names) if m}
        if not divided and any(name.startswith("part-") for name in names):
            divided = dict.fromkeys(range(BUCKETS), folder.toString())
        found = divided | found
        if len(found) == BUCKETS or folder.getName().startswith(_WHOLE):
            break
    return found


def _bucket():
    return F.pmod(F.xxhash64("document_name"), F.lit(BUCKETS)).cast("int").alias("bucket")


def write_buckets(events: DataFrame, collection: str, path: str) -> None:
    """Write the newest event of each document, a folder for each bucket.

    Events are dealt out by bucket once, which serves both the grouping and the files.
    """
    dealt = events.select("*", _bucket()).repartition("bucket")
    changelog.newest_events(dealt, collection, within=("bucket",)).write.mode("errorifexists").partitionBy("bucket").parquet(path)


def _read_buckets(spark: SparkSession, collection: str, held: dict[int, str]) -> DataFrame:
    schema = changelog.state_schema(collection)
    paths = [path for path in held.values() if _BUCKET.match(path.rsplit("/", 1)[-1])]
    state = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    for path in sorted(set(held.values()) - set(paths)):  # undivided versions, one at most
        state = state.unionByName(spark.read.schema(schema).parquet(path).where(_bucket().isin([b for b in held if held[b] == path])))
    return state


def read_state(spark: SparkSession, state_root: str, collection: str, with_tombstones: bool = False) -> DataFrame:
    """The newest stored state of a collection (live documents unless asked)."""
    state = _read_buckets(spark, collection, bucket_paths(spark, state_root, collection))
    return state if with_tombstones else changelog.live(state)


def fold_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_root: str, collections: list[str]) -> dict[str, DataFrame]:
    """Fold one micro-batch into the buckets that it touches of each collection's stored state."""
    for collection in collections:
        part = batch.where(F.col("collection") == collection).select(*changelog.state_columns(collection))
        touched = [r.bucket for r in part.select(_bucket()).distinct().collect()]  # BUCKETS at most
        if touched:
            held = bucket_paths(spark, state_root, collection, before=batch_id)
            old = _read_buckets(spark, collection, {b: held[b] for b in touched if b in held})
            write_buckets(old.unionByName(part), collection, attempt_path(state_root, collection, batch_id))
    return {c: read_state(spark, state_root, c) for c in collections}


def refresh(
    spark: SparkSession,
    sources: dict[str, str],
    state_root: str,
    checkpoint: str,
    *,
    interval: str | None = None,
    on_refresh: RefreshHook | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the refresh stream.

    With ``interval`` (for example ``"15 minutes"``) it keeps running on that
    trigger; without it, it processes what is available and stops, which is
    the on-demand refresh. ``on_refresh`` runs after every fold with the live
    latest states, the micro-batch id and the refresh time.
    """
    collections = list(sources)

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            states = fold_batch(spark, batch, batch_id, state_root, collections)
            if on_refresh is not None:
                on_refresh(spark, states, batch_id, dt.datetime.now(dt.timezone.utc))
        finally:
            batch.unpersist()

    writer = (
        changelog_stream(spark, sources, fmt, max_files_per_trigger)
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .queryName(f"refresh_{'_'.join(collections)}")
    )
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def write_version(df: DataFrame, root: str, name: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write a derived table for one refresh into its own version folder."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(attempt_path(root, name, batch_id))


def read_version(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    v = latest_version(spark, root, name)
    return None if v is None else spark.read.parquet(version_data(spark, root, name, v))
