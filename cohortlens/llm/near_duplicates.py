"""Near-duplicate documents by tensored MinHash banding with exact verification.

Two texts are linked when their sets of word shingles have a Jaccard similarity
of at least a threshold. Candidates come from hash tables whose keys join one
band of a first collection of minhashes with one band of a second: 2 x 16 bands
of three minhashes give 256 tables of six, for 96 minhashes a text instead of
1,536 (the others only refine the comparison below). A pair at exactly 0.75 is missed by all tables with a probability of
about 0.0003, one at 0.8 with 0.00002. Every link is confirmed on full sets.

Equal sets are one class from the start. Each class is then compared with the
smallest candidate of its tables, and what that leaves apart with a further
candidate a turn, as long as this links many of them. So a group of thousands of
copies costs a few comparisons a copy. Only then are the pairs left within a table
compared by all minhashes, and verified where the estimate is high enough, so texts that merely share a common passage are told
apart without emitting their pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.components import components
from cohortlens.llm.storage import prepare, release
from cohortlens.llm.texthash import mix, windows, word_hashes

SHINGLE = 5
PERCENT = 75
BANDS = 16
BAND_ROWS = 3
# Members compared with one centre in one group; a larger set of members is dealt over more groups.
GROUP = 512
# Table entries with more texts than this are keyed by a further band.
TABLE_ENTRY = 2000
# Minhashes by which pairs are compared before their texts are; the first 2 x BANDS x BAND_ROWS also make the bands.
# Half a byte is kept of each. Twice as many halves tell pairs apart better than whole bytes do.
HASHES = 640


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its lower-cased word shingles.

    A text of fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words (or a null) has none.
    """
    row = 0
    for first, last, words, counts in word_hashes(column, lower=True):
        for row in range(row, first):
            yield np.zeros(0, np.uint64)
        hashes, at = windows(words, counts, size)
        edges = np.concatenate([[0], np.cumsum(counts)])
        cuts = np.searchsorted(at, edges)
        for k, n in enumerate(counts):
            if 0 < n < size:
                yield windows(words[edges[k]: edges[k + 1]], np.array([n]), int(n))[0]
            else:
                yield np.unique(hashes[cuts[k]: cuts[k + 1]])
        row = last
    for row in range(row, len(column)):
        yield np.zeros(0, np.uint64)


# A further turn of single comparisons is worth its cost while it links at least this share of the texts.
WORTHWHILE = 0.1


def _sketch(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each non-empty set, 2 x BANDS band keys over BAND_ROWS minhashes each, and half a byte of every minhash."""
    values = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    seeds = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
    keys = np.zeros((len(sets), 2 * BANDS), np.uint64)
    marks = np.zeros((len(sets), HASHES // 2), np.uint8)
    for k, seed in enumerate(seeds):
        low = np.minimum.reduceat((values ^ seed) * (seed | np.uint64(1)), starts)
        if k < 2 * BANDS * BAND_ROWS:
            keys[:, k // BAND_ROWS] = mix(keys[:, k // BAND_ROWS] + low)
        marks[:, k // 2] |= (mix(low) >> np.uint64(60)).astype(np.uint8) << (4 * (k % 2))
    return keys, marks


def signatures(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, two sums that identify the shingle set, its band keys, and both kinds of hash in short."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
        """About 200,000 shingles at a time."""
        for batch in batches:
            held, size, first = [], 0, 0
            for s in shingle_sets(batch.column(1)):
                held.append(s)
                size += len(s)
                if size > 200_000:
                    yield batch.column(0)[first: first + len(held)], held
                    held, size, first = [], 0, first + len(held)
            if held:
                yield batch.column(0)[first:], held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in groups(batches):
            full = [len(s) > 0 for s in sets]
            keys, marks = np.zeros((len(sets), 2 * BANDS), np.int64), np.zeros((len(sets), HASHES // 2), np.uint8)
            if any(full):
                some, marks[full] = _sketch([s for s in sets if len(s)])
                keys[full] = some.view(np.int64)
            sums = [np.array([np.sum(f(s), dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for f in (np.asarray, mix)]
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums),
                pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * 2 * BANDS, keys.ravel()),
                pa.array([m.tobytes() + k.astype(np.uint32).tobytes() for m, k in zip(marks, keys)], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "marks"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, marks binary")


def _tables(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(slot, x, y, doc_id) for each table key of two bands that may be shared, and the shared (doc_id, band, value).

    Bands that no other text shares are dropped before the two collections are
    paired, so texts without neighbours never reach the tables.
    """
    bands = classes.select("doc_id", F.posexplode("bands").alias("band", "value"))
    shared = bands.groupBy("band", "value").count().where("count > 1").drop("count")
    alive = bands.join(shared, ["band", "value"]).select("doc_id", "band", "value").checkpoint()
    both = alive.groupBy("doc_id").agg(F.collect_list(F.struct("band", "value")).alias("bands"))  # 2 x BANDS at most
    slots = both.select("doc_id", F.explode(F.filter("bands", lambda x: x["band"] < BANDS)).alias("x"), "bands").select(
        "doc_id", "x", F.explode(F.filter("bands", lambda x: x["band"] >= BANDS)).alias("y"))
    return slots.select("doc_id", F.col("x.band").cast("byte").alias("x"), F.col("y.band").cast("byte").alias("y"), F.xxhash64("x", "y").alias("slot")), alive


def _undecided(slots: DataFrame, alive: DataFrame, found: DataFrame) -> DataFrame:
    """(slot, used, doc_id, component) of table entries that hold more than one component; ``used`` lists their bands.

    An entry of more than TABLE_ENTRY texts is divided by one more band, up to
    three times; a pair at the threshold shares none of the other bands with a
    probability of about 0.0000001.
    """
    rows = slots.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "slot", F.array("x", "y").alias("used"), "doc_id", F.coalesce("component", "doc_id").alias("component"))

    def mixed(rows: DataFrame) -> DataFrame:
        entries = rows.groupBy("slot").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("texts"))
        return rows.join(entries.where("low <> high").select("slot", "texts"), "slot").checkpoint()

    rows = mixed(rows)
    done = rows.where(F.col("texts") <= TABLE_ENTRY).drop("texts")
    for _ in range(3):
        large = rows.where(F.col("texts") > TABLE_ENTRY).drop("texts")
        if large.isEmpty():
            return done
        further = large.join(alive.withColumn("band", F.col("band").cast("byte")), "doc_id").where(~F.array_contains("used", F.col("band")))
        rows = mixed(further.select(F.xxhash64("slot", "band", "value").alias("slot"), F.array_append("used", F.col("band")).alias("used"), "doc_id", "component"))
        done = done.unionByName(rows.where(F.col("texts") <= TABLE_ENTRY).drop("texts"))
    return done.unionByName(rows.where(F.col("texts") > TABLE_ENTRY).drop("texts"))


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which rows of minhashes agree with those of ``b`` often enough for the threshold.

    The bound lies 3.7 standard deviations below the agreement of a pair at the
    threshold, one in 16 of the other minhashes agreeing by chance.
    """
    share = percent / 100 + (1 - percent / 100) / 16
    apart = a ^ b
    same = np.count_nonzero(apart & 15 == 0, axis=1) + np.count_nonzero(apart >> 4 == 0, axis=1)
    return same >= int(HASHES * share - 3.7 * (HASHES * share * (1 - share)) ** 0.5)


def _promising(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` that agree in enough minhashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, two = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(batch.num_rows, -1)[:, : HASHES // 2] for k in (2, 3))
                yield batch.select([0, 1]).filter(pa.array(_alike(one, two, percent)))

    one, two = (marks.select(F.col("doc_id").alias(k), F.col("marks").alias(f"marks_{k}")) for k in ("a", "b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "marks_a", "marks_b").mapInArrow(run, "a long, b long").distinct()


def _mixed(rows: DataFrame) -> DataFrame:
    """The entries of ``rows`` that hold more than one component."""
    entries = rows.groupBy("slot").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return rows.join(entries.where("low <> high").select("slot"), "slot").checkpoint()


def _further(docs: DataFrame, rows: DataFrame, marks: DataFrame, percent: int) -> tuple[DataFrame, list[DataFrame]]:
    """Compare each text of undecided entries with one text of another component, turn by turn.

    Each entry has one centre a turn, chosen by hash, so mostly from its largest
    component. Returns the entries still undecided, and the links found. Those of the
    last turn, which were few, are not yet taken out of the entries.
    """
    links: list[DataFrame] = []
    while True:
        turn = F.lit(len(links))
        centres = rows.groupBy("slot").agg(F.min(F.struct(F.xxhash64("doc_id", turn).alias("hash"), "doc_id", "component")).alias("centre"))
        apart = rows.join(centres, "slot").where("component <> centre.component")
        pairs = apart.groupBy(F.col("doc_id").alias("b")).agg(F.min("centre").alias("centre")).select(F.col("centre.doc_id").alias("a"), "b").checkpoint()
        links.append(_verified(docs, _promising(pairs, marks, percent).checkpoint(), percent).checkpoint())
        if links[-1].count() <= WORTHWHILE * pairs.count():
            return rows, links
        own = rows.select("doc_id", "component").distinct()
        edges = links[-1].join(own.toDF("a", "x"), "a").join(own.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
        merged = components(edges).select(F.col("id").alias("component"), F.col("component").alias("now"))
        rows = _mixed(rows.join(merged, "component", "left").select("slot", "used", "doc_id", F.coalesce("now", "component").alias("component")))


def _likely(rows: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Distinct (a, b) of two components in one table entry whose minhashes agree often enough.

    Only pairs above it leave the task, and of the many entries that a
    pair may share, only the one of its first common bands reports it.
    """
    def reports(used: list[int], same: np.ndarray) -> np.ndarray:
        """Whether the entry of the bands ``used`` is the one to report pairs that agree in the bands ``same``."""
        same = same.copy()
        own = (np.argmax(same[:, :BANDS], axis=1) == used[0]) & (np.argmax(same[:, BANDS:], axis=1) + BANDS == used[1])
        for k in range(2, len(used)):
            same[:, used[:k]] = False
            own &= np.argmax(same, axis=1) == used[k]
        return own

    def compare(used: list[int], part: np.ndarray, marks: np.ndarray) -> Iterator[np.ndarray]:
        """part: columns doc_id, component and n_shingles of one entry."""
        bands = np.ascontiguousarray(marks[:, HASHES // 2:]).view(np.uint32)
        for k in range(len(part) - 1):
            rest = part[k + 1:]
            at = np.flatnonzero((rest[:, 1] != part[k, 1]) & (100 * np.minimum(rest[:, 2], part[k, 2]) >= percent * np.maximum(rest[:, 2], part[k, 2])))
            if len(at):
                at = at[_alike(marks[k + 1:, : HASHES // 2][at], marks[k, : HASHES // 2], percent)]
                at = at[reports(used, bands[k + 1:][at] == bands[k])]
                yield np.column_stack([np.full(len(at), part[k, 0]), rest[at, 0]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = HASHES // 2 + 8 * BANDS
        slots, used, part, marks = np.zeros(0, np.int64), [], np.zeros((0, 3), np.int64), np.zeros((0, width), np.uint8)

        def out(upto: int) -> pa.RecordBatch:
            cuts = [0, *(np.flatnonzero(np.diff(slots[:upto])) + 1), upto]
            found = [np.zeros((0, 2), np.int64)]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                found += compare(used[lo], part[lo:hi], marks[lo:hi])
            pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            slots = np.concatenate([slots, batch.column(0).to_numpy()])
            part = np.concatenate([part, np.column_stack([batch.column(k).to_numpy() for k in (1, 2, 3)])])
            marks = np.concatenate([marks, np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(-1, width)])
            used += batch.column(5).to_pylist()
            last = int(np.searchsorted(slots, slots[-1]))  # this entry may go on in the next batch
            if last:
                yield out(last)
                slots, used, part, marks = slots[last:], used[last:], part[last:], marks[last:]
        if len(slots):
            yield out(len(slots))

    return rows.join(marks, "doc_id").select(
        "slot", "doc_id", "component", "n_shingles", "marks", F.col("used").cast("array<int>")).repartition("slot").sortWithinPartitions("slot").mapInArrow(
        run, "a long, b long").distinct()


def _verified(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose full shingle sets are similar enough.

    The text of ``a`` is sent once to each group of up to about GROUP partners,
    followed by theirs; a task holds the set of one ``a`` at a time.
    """
    spread = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    members = pairs.join(spread, "a").select("a", F.pmod(F.xxhash64("b"), "groups").alias("part"), F.lit(1).alias("role"), F.col("b").alias("doc_id"))
    centres = spread.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part"), F.lit(0).alias("role"), F.col("a").alias("doc_id"))
    places = members.unionByName(centres).groupBy("doc_id").agg(F.collect_list(F.struct("a", "part", "role")).alias("places"))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(places, "doc_id").select(
        F.explode("places").alias("p"), "doc_id", "text").select("p.a", "p.part", "p.role", "doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            a, role, ids = (batch.column(k).to_numpy() for k in (0, 2, 3))
            found = []
            for k, s in enumerate(shingle_sets(batch.column(4))):
                if role[k] == 0:
                    centre, own = a[k], s
                elif centre == a[k] and len(own) and len(s):
                    at = np.searchsorted(own, s)
                    both = int(np.count_nonzero(own[np.minimum(at, len(own) - 1)] == s))
                    if 100 * both >= percent * (len(own) + len(s) - both):
                        found.append((a[k], ids[k]))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return rows.repartition("a", "part").sortWithinPartitions("a", "part", "role").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by chains of near-equal texts.

    Returns a row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id that a chain of links reaches, its own included) and kept (whether
    that is its own id). Texts without words and nulls have no shingles and stay
    on their own. Rows that share an id count as linked. A row without an id is
    kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare(spark)
    signed = signatures(docs).checkpoint()
    sets = ["set_a", "set_b", "n_shingles"]
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*sets).agg(F.min("doc_id").alias("doc_id")).checkpoint()
    slots, alive = _tables(signed.select("doc_id", *sets, "bands").join(classes, ["doc_id", *sets], "left_semi").dropDuplicates(["doc_id", *sets]))
    slots = slots.checkpoint()
    release(spark)
    lowest = slots.groupBy("slot").agg(F.min("doc_id").alias("a"))
    stars = slots.join(lowest, "slot").groupBy("doc_id").agg(F.min("a").alias("a")).where("a <> doc_id")
    links = _verified(docs, stars.select("a", F.col("doc_id").alias("b")).checkpoint(), percent).checkpoint()
    del lowest, stars
    release(spark)
    rows = _undecided(slots, alive, components(links))
    del slots, alive
    release(spark)
    marks = signed.where("n_shingles > 0").join(rows.select("doc_id").distinct(), "doc_id").select("doc_id", "n_shingles", "marks").checkpoint()
    rows, further = _further(docs, rows, marks, percent)
    release(spark)
    likely = _likely(rows, marks, percent).checkpoint()
    del rows, marks
    release(spark)
    last = _verified(docs, likely, percent).checkpoint()
    found = components(functools.reduce(DataFrame.unionByName, [links, *further, last]))
    labels = classes.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    own = F.coalesce("component", "doc_id")
    return signed.join(labels, sets, "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))
