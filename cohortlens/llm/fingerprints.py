"""Document fingerprints by randomised edit embedding.

A walker reads a text character by character. At every step it writes the
character it stands on and then, by a coin that all walkers share for this step
and character, stays or moves on. Two texts a few edits apart soon fall back into
step, so their edit distance becomes a Hamming distance between what the walkers
wrote. Walks start anew at cuts that the text itself sets, so they are short, run
side by side, and an edit changes one of them.

What a walk wrote is sampled into bands, each a hash of about half of STRETCH
successive steps, by a shared random choice. The fingerprint keeps, for each of SLOTS hash functions,
eight bits of the smallest band of the text. Two fingerprints agree in as many
slots as the texts share bands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import prepare
from cohortlens.llm.texthash import mix

STRETCH = 24
SLOTS = 128
# Walks are cut where a hash of three characters allows it, about every 64, and after 256 at the latest.
CUT = 64
LONGEST = 256
SAME = 0.75
# Fingerprints of one band that are compared with all others of it in one group.
GROUP = 512
_PIECE = 1 << 18

_rng = np.random.Generator(np.random.PCG64(20))
_COIN = _rng.integers(0, 2, (3 * LONGEST, 256), np.int64)
_WRITE = _rng.integers(0, 1 << 63, (3 * LONGEST, 256), np.uint64)
_WRITE[_rng.permutation(3 * LONGEST) % 2 == 0] = 0  # steps that no band samples
_BANDS = 3 * LONGEST // STRETCH
_SEEDS = mix(np.arange(1, SLOTS + 1, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))


def _cuts(codes: np.ndarray) -> np.ndarray:
    """Where walks start: 0 and places set by the characters before them."""
    near = codes.astype(np.uint64)
    near = mix(near[2:] * np.uint64(0x9E3779B97F4A7C15) + near[1:-1] * np.uint64(0x85EBCA6B) + near[:-2]) if len(codes) > 2 else near[:0]
    at = np.concatenate([[0], np.flatnonzero(near % np.uint64(CUT) == 0) + 3])
    at = at[at < len(codes)] if len(codes) else at[:0]
    gaps = np.diff(at, append=len(codes))
    extra = (gaps - 1) // LONGEST
    if extra.any():
        more = np.repeat(at, extra) + LONGEST * (1 + np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra))
        at = np.sort(np.concatenate([at, more]))
    return at


def _walk(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bands that the walks write, walk after walk, and how many each has."""
    order = np.argsort(starts - ends, kind="stable")  # long walks first
    at, end = starts[order], ends[order]
    signs = np.concatenate([(codes ^ (codes >> 8)).astype(np.uint8), [0]])
    out = np.zeros((len(at), _BANDS), np.uint64)
    live = np.arange(len(at))
    for band in range(_BANDS):
        wrote = np.zeros(len(at), np.uint64)
        for step in range(band * STRETCH, (band + 1) * STRETCH):
            # A walk that has ended writes zeros until the band is full, whatever text comes next.
            sign = signs[at] * (at < end)
            wrote += _WRITE[step][sign]
            at = np.minimum(at + _COIN[step][sign], end)
        out[live, band] = mix(wrote + np.uint64(band)) | np.uint64(1)
        on = at < end
        at, end, live = at[on], end[on], live[on]
        if not len(at):
            break
    back = np.empty_like(out)
    back[order] = out
    written = back > 0
    return back[written], written.sum(axis=1)


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of SLOTS bytes for each whole text; equal texts have equal rows, and empty ones zeros."""
    lows = np.full((len(texts), SLOTS), np.iinfo(np.uint64).max, np.uint64)

    def work(held: list[tuple[int, np.ndarray]]) -> None:
        codes = np.concatenate([c for _, c in held])
        base = np.cumsum([0, *(len(c) for _, c in held)])
        cuts = [_cuts(c) for _, c in held]
        starts = np.concatenate([c + b for c, b in zip(cuts, base)])
        bands, counts = _walk(codes, starts, np.append(starts[1:], len(codes)))
        first = (np.cumsum(counts) - counts)[np.cumsum([0, *map(len, cuts)])[:-1]]
        rows = [r for r, _ in held]
        for k, seed in enumerate(_SEEDS):
            low = np.minimum.reduceat((bands ^ seed) * (seed | np.uint64(1)), first)
            np.minimum.at(lows[:, k], rows, low)

    held, size = [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text), _PIECE):
            held.append((row, np.frombuffer(text[at: at + _PIECE].encode("utf-32-le", "surrogatepass"), np.uint32)))
            size += len(held[-1][1])
            if size >= _PIECE:
                work(held)
                held, size = [], 0
    if held:
        work(held)
    full = np.array([len(t) > 0 for t in texts], bool)
    return np.where(full[:, None], mix(lows) >> np.uint64(56), 0).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the text that two have in common, 0 to 1, for each pair of rows.

    Equal slots, less what chance gives, estimate common bands over all bands.
    """
    both = np.maximum(0, (np.mean(a == b, axis=-1) - 1 / 256) / (1 - 1 / 256))
    return 2 * both / (1 + both)


def fingerprinted(rows: DataFrame, text: str = "text", others: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` without its texts, and with their fingerprints (hex) in place of columns of these names.

    Adds ``fingerprint`` of the column ``text``, and for each of the ``others``
    X_fingerprint and near_X, the likeness of the two, 0 to 1. Whole texts are
    read; null counts as empty. A text that follows in the same batch again, in
    whichever column, is walked once.
    """
    prepare(rows.sparkSession)
    names = [text, *others]
    made = {"fingerprint", *(f"{x}_fingerprint" for x in others), *(f"near_{x}" for x in others)}
    rest = [f for f in rows.schema.fields if f.name not in {*names, *made}]
    added = ["fingerprint string"] + [f"`{x}_fingerprint` string, `near_{x}` double" for x in others]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest] + added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                seen: dict[str, int] = {}
                at = [[seen.setdefault(x or "", len(seen)) for x in c.to_pylist()] for c in part.columns[len(rest):]]
                marks = fingerprints(list(seen))
                written = pa.array([m.tobytes().hex() for m in marks], pa.string())
                out = [*part.columns[:len(rest)], written.take(pa.array(at[0]))]
                for other in at[1:]:
                    out += [written.take(pa.array(other)), pa.array(likeness(marks[at[0]], marks[other]))]
                yield pa.RecordBatch.from_arrays(out, names=[x for x in [*(f.name for f in rest), "fingerprint", *(y for o in others for y in (f"{o}_fingerprint", f"near_{o}"))]])

    return rows.select(*(F.col(f"`{f.name}`") for f in rest), *(F.col(x).cast("string") for x in names)).mapInArrow(run, schema)


def first_alike(marked: DataFrame, fingerprint: str = "fingerprint", width: int = 8, least: float = SAME) -> DataFrame:
    """For rows (doc_id, fingerprint) like an earlier one: doc_id and twin, the smallest such doc_id of its bands.

    Fingerprints are cut into bands of ``width`` hex digits. Each distinct one is
    compared with the first of every band it is in, on the whole fingerprint. One
    that is not like the first is compared with all others of the band before it,
    in groups of about GROUP, so a band of any size is dealt over many tasks.
    Rows without an id and empty texts have no twin.
    """
    prepare(marked.sparkSession)
    n = 2 * SLOTS // width
    rows = marked.where(F.col("doc_id").isNotNull() & F.col(fingerprint).rlike("[1-9a-f]")).select(F.col("doc_id").cast("long"), F.col(fingerprint).alias("mark"))
    classes = rows.groupBy("mark").agg(F.min("doc_id").alias("id"), F.max("doc_id").alias("last")).checkpoint()
    cut = [F.struct(F.lit(k).alias("k"), F.substring("mark", 1 + k * width, width).alias("v")) for k in range(n)]
    bands = classes.select("id", "mark", F.explode(F.array(*cut)).alias("band"))
    first = bands.groupBy("band").agg(F.min(F.struct("id", "mark")).alias("first"), F.count("*").alias("n")).where("n > 1")
    equal = sum(((F.substring("mark", 1 + 2 * k, 2) == F.substring("first.mark", 1 + 2 * k, 2)).cast("int") for k in range(SLOTS)), F.lit(0))
    both = (equal / SLOTS - 1 / 256) / (1 - 1 / 256)
    met = bands.join(first, "band").where(F.col("first.id") < F.col("id")).select("band", "id", "mark", F.col("first.id").alias("twin"), (2 * both / (1 + both) >= least).alias("alike")).checkpoint()

    # The rest of a band, in groups; each group meets all members of the band, the first aside.
    rest = met.where("not alike")
    groups = rest.groupBy("band").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    asked = rest.join(groups, "band").select("band", F.pmod(F.xxhash64("id"), "groups").alias("part"), F.lit(0).alias("role"), "id", "mark")
    others = met.join(groups, "band").select("band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part"), F.lit(1).alias("role"), "id", "mark")
    dealt = asked.unionByName(others).select(F.struct("band", "part").alias("key"), "role", "id", "mark").repartition("key").sortWithinPartitions("key", "role", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, marks, open_ = None, [], [], np.zeros(0, bool)
        own, own_marks = np.zeros(0, np.int64), np.zeros((0, SLOTS), np.uint8)
        for batch in batches:
            found = []
            for now, role, one, mark in zip(*(c.to_pylist() for c in batch.columns)):
                if now != key:
                    key, ids, marks, own = now, [], [], None
                mark = np.frombuffer(bytes.fromhex(mark), np.uint8)
                if role == 0:
                    ids.append(one)
                    marks.append(mark)
                    continue
                if own is None:
                    own, own_marks, open_ = np.array(ids, np.int64), np.array(marks, np.uint8).reshape(-1, SLOTS), np.ones(len(ids), bool)
                # Members come by ascending id, so the first one alike is the smallest.
                at = np.flatnonzero(open_ & (own > one))
                at = at[likeness(own_marks[at], mark) >= least]
                found += [(int(x), one) for x in own[at]]
                open_[at] = False
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["id", "twin"])

    links = met.where("alike").select("id", "twin").unionByName(dealt.mapInArrow(compare, "id long, twin long")).groupBy("id").agg(F.min("twin").alias("twin"))
    # Equal fingerprints are alike: the later rows of a class have its first as a twin, or that one's twin.
    twins = classes.join(links, "id", "left").where("twin is not null or last > id").select("mark", "id", "twin")
    return rows.join(twins, "mark").select("doc_id", F.when(F.col("doc_id") > F.col("id"), F.least("id", "twin")).otherwise(F.col("twin")).alias("twin")).where(
        "twin is not null").groupBy("doc_id").agg(F.min("twin").alias("twin"))
