"""Removal of word passages that occur earlier in the corpus, found by fixed-block anchors.

A passage of ``size`` words that occurs twice contains, wherever it starts, one
whole block of the fixed grid of ``size // 2`` words that divides each text. So
grid blocks are indexed, every rolling window of that length probes the index,
and only around hits are whole windows compared, which extends the hits to the
maximal repeats. All three steps exchange packed hashes: about 6 bytes a word
for the probes, 11 for a word near a hit.

A hash is sent once a text at most, so one passage, or one word repeated for
ever, cannot fill a task; the number of index parts follows the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import prepare
from cohortlens.llm.texthash import buffers, mix, windows, word_hashes

WORDS = 20
# Characters of text per part of the index; a part holds about a fifth as many hashes.
PART_CHARS = 20_000_000
_PACKED = "part int, ids binary, counts binary, steps binary, hashes binary"
_REPLIES = "part int, ids binary, counts binary, places binary"
_PLACES = "doc_id long, places binary"


def _pack(ids: np.ndarray, row: np.ndarray, at: np.ndarray, hashes: np.ndarray, parts: int, kind: type) -> pa.RecordBatch:
    """A row for each index part: the documents' ids, their numbers of hashes, the steps between places, the hashes.

    ``row`` and ``at`` ascend. Hashes are cut to ``kind``; another 24 bits choose the part.
    """
    _, first = np.unique(hashes ^ mix(row.astype(np.uint64) + np.uint64(1)), return_index=True)
    first.sort()
    row, at, hashes = row[first], at[first], hashes[first]
    part = ((hashes >> np.uint64(40)) % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.uint32)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    rows = []
    for some in np.split(order, cuts):
        if len(some):
            start = np.flatnonzero(np.diff(row[some], prepend=-1))
            steps = np.diff(at[some], prepend=0)
            steps[start] = at[some[start]]
            steps = steps.astype(np.uint16 if steps.max() < 1 << 16 else np.uint32)
            counts = np.diff(start, append=len(some)).astype(np.uint32)
            rows.append((int(part[some[0]]), ids[row[some[start]]].tobytes(), counts.tobytes(), steps.tobytes(), hashes[some].astype(kind).tobytes()))
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=["part", "ids", "counts", "steps", "hashes"])


def _parts(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_id, place, hash) of one index part after another, from rows sorted by part."""

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, at, hashes = [], [], []
        for i, c, s, h in held:
            counts, hashed = np.frombuffer(c, np.uint32), np.frombuffer(h, kind)
            steps = np.frombuffer(s, np.uint16 if len(s) == 2 * len(hashed) else np.uint32)
            sums = np.cumsum(steps, dtype=np.int64)
            start = np.cumsum(counts) - counts
            ids.append(np.repeat(np.frombuffer(i, np.int64), counts))
            at.append((sums - np.repeat(sums[start] - steps[start], counts)).astype(np.int32))
            hashes.append(hashed)
        return np.concatenate(ids), np.concatenate(at), np.concatenate(hashes)

    held, now = [], None
    for batch in batches:
        for part, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if held and part != now:
                yield joined()
                held = []
            now = part
            held.append(row)
    if held:
        yield joined()


def _replies(ids: np.ndarray, at: np.ndarray, parts: int) -> pa.RecordBatch:
    """A row for each part of the documents: the ids, their numbers of places, the places."""
    part = ((mix(ids.view(np.uint64)) >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)
    order = np.lexsort([ids, part])
    rows = []
    for some in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(some):
            own, counts = np.unique(ids[some], return_counts=True)
            rows.append((int(part[some[0]]), own.tobytes(), counts.astype(np.int32).tobytes(), at[some].tobytes()))
    kinds = [pa.int32(), *[pa.binary()] * 3]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=["part", "ids", "counts", "places"])


def _gathered(replies: DataFrame) -> DataFrame:
    """(doc_id, places): one row for each document with all its places."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            ids = np.concatenate([np.repeat(np.frombuffer(i, np.int64), np.frombuffer(c, np.int32)) for i, c, _ in held])
            at = np.concatenate([np.frombuffer(p, np.int32) for *_, p in held])
            order = np.argsort(ids, kind="stable")
            own, start = np.unique(ids[order], return_index=True)
            return pa.RecordBatch.from_arrays([pa.array(own), pa.array([p.tobytes() for p in np.split(at[order], start[1:])], pa.binary())], names=["doc_id", "places"])

        held, now = [], None
        for batch in batches:
            for part, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and part != now:
                    yield out()
                    held = []
                now = part
                held.append(row)
        if held:
            yield out()

    return _by_part(replies).mapInArrow(merge, _PLACES)


def _by_part(packed: DataFrame) -> DataFrame:
    return packed.repartition("part").sortWithinPartitions("part")


def _anchored(docs: DataFrame, block: int, parts: int) -> DataFrame:
    """Replies: rolling windows that equal a grid block of another text, at their first place in the text."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, last, words, counts in word_hashes(batch.column(1)):
                hashes, at = windows(words, counts, block)
                if len(at):
                    row = np.repeat(np.arange(first, last), counts)[at]
                    place = at - np.repeat(np.cumsum(counts) - counts, counts)[at]
                    yield from _cut_rows(ids, row, place, hashes)

    def _cut_rows(ids: np.ndarray, row: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        # A hash that repeats within a text is sent for its place on the grid, if it has one.
        grid = at % block == 0
        for some in (grid, ~grid):
            if some.any():
                yield _pack(ids, row[some], at[some], hashes[some], parts, np.uint32)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, at, hashes in _parts(batches, np.uint32):
            order = np.argsort(hashes)
            hashes, ids, at = hashes[order], ids[order], at[order]
            start = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            size = np.diff(start, append=len(hashes))
            indexed = np.logical_or.reduceat(at % block == 0, start)
            hit = np.repeat(indexed & (size > 1), size)
            yield _replies(ids[hit], at[hit], parts)

    return _by_part(docs.mapInArrow(probe, _PACKED)).mapInArrow(look_up, _REPLIES)


def _later(near: DataFrame, size: int, parts: int) -> DataFrame:
    """Replies: windows near an anchor whose words also start in a document of a smaller id."""
    block = size // 2

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hits = batch.column(0).to_numpy(), batch.column(3).to_pylist()
            for first, last, words, counts in word_hashes(batch.column(1)):
                short, short_at = windows(words, counts, block)
                long, at = windows(words, counts, size)
                if not len(at):
                    continue
                base = np.cumsum(counts) - counts
                live = np.zeros(len(words) + 1, np.int64)
                for k, start in enumerate(base):
                    own = np.frombuffer(hits[first + k], np.int32)
                    lo, hi = np.searchsorted(short_at, [start, start + counts[k]])
                    found = np.isin(short[lo:hi], short[lo:hi][own[own < hi - lo]])
                    live[short_at[lo:hi][found] + 1] = 1
                live = np.cumsum(live)
                close = live[np.minimum(at + size - block + 1, len(words))] > live[at]
                row = np.repeat(np.arange(first, last), counts)[at[close]]
                if close.any():
                    yield _pack(ids, row, at[close] - base[row - first], long[close], parts, np.uint64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, at, hashes in _parts(batches, np.uint64):
            order = np.argsort(hashes)
            hashes, ids, at = hashes[order], ids[order], at[order]
            start = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            later = ids > np.repeat(np.minimum.reduceat(ids, start), np.diff(start, append=len(hashes)))
            yield _replies(ids[later], at[later], parts)

    return _by_part(near.mapInArrow(send, _PACKED)).mapInArrow(compare, _REPLIES)


def remove_repeats(docs: DataFrame, size: int = WORDS, carried: tuple[str, ...] = (), layout: bool = False) -> DataFrame:
    """Drop each word that a window of ``size`` words covers whose words also start earlier.

    Earlier means in a document of a smaller doc_id, or before in the same one.
    Windows are judged on the texts as given. Returns a row per input row:
    doc_id, n_words, n_removed and text (the kept words joined by one space).
    A null or blank text has no words. Rows that repeat an id are one document
    given more than once, not copies of one another; a row without an id is only
    held against itself. With ``layout``, a text that loses nothing stays as it
    is. The columns named in ``carried`` come back in a struct of that name; others
    are ignored.
    """
    prepare(docs.sparkSession)
    kinds = dict(docs.dtypes)
    # No cast where none is needed: it would keep Spark from seeing that both joins read the same shuffle.
    docs = docs.select(*(c if kinds[c] == kind else F.col(c).cast(kind) for c, kind in (("doc_id", "bigint"), ("text", "string"))),
                       F.struct(*carried).alias("carried") if carried else F.lit(0).alias("carried"))
    parts = 1 + int(docs.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS
    known = docs.where("doc_id is not null")
    narrow = known.drop("carried")
    anchored = _gathered(_anchored(narrow, size // 2, parts)).checkpoint()
    dealt = known.repartition("doc_id")  # one shuffle of the texts serves both joins
    later = _gathered(_later(dealt.join(anchored, "doc_id"), size, parts))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, edges = buffers(batch.column(1))
            places, n = batch.column(3).to_pylist(), batch.num_rows
            total, removed, texts = np.zeros(n, np.int64), np.zeros(n, np.int64), batch.column(1).cast(pa.binary()).to_pylist() if layout else [b""] * n
            for first, last, words, counts in word_hashes(batch.column(1)):
                hashes, at = windows(words, counts, size)
                base = np.concatenate([[0], np.cumsum(counts)])
                cuts = np.searchsorted(at, base)
                for k in range(last - first):
                    row, own = first + k, hashes[cuts[k]: cuts[k + 1]]
                    kept = data[edges[row]: edges[row + 1]].tobytes().split()
                    total[row] = len(kept)
                    again = np.ones(len(own), bool)
                    again[np.unique(own, return_index=True)[1]] = False
                    if places[row]:
                        marked = np.frombuffer(places[row], np.int32)
                        # A place stands for every window of the text with these words.
                        again |= np.isin(own, own[marked[marked < len(own)]])
                    if again.any():
                        change = np.zeros(len(kept) + 1, np.int64)
                        change[:len(own)] += again
                        change[size: size + len(own)] -= again
                        stays = np.cumsum(change[:-1]) == 0
                        removed[row] = len(kept) - np.count_nonzero(stays)
                        kept = compress(kept, stays)
                    if not layout or removed[row]:
                        texts[row] = b" ".join(kept)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total), pa.array(removed), pa.array(texts, pa.binary()).cast(pa.string()), batch.column(2)], names=["doc_id", "n_words", "n_removed", "text", "carried"])

    alone = docs.where("doc_id is null").withColumn("places", F.lit(None).cast("binary"))
    return dealt.join(later, "doc_id", "left").unionByName(alone).mapInArrow(cut, f"doc_id long, n_words long, n_removed long, text string, carried {dict(docs.dtypes)['carried']}").drop(*([] if carried else ["carried"]))
