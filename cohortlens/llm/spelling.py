"""Groups spelling variants of words: pairs one edit apart, found by letter counts.

One edit changes the counts of at most two letters. With the alphabet dealt into
four groups, two near words therefore agree in all counts of some two groups, and
words that do so meet in one block. In a block, products of count matrices give
the squared distance of every two words of equal or adjacent length. An edit makes
it one or two, so few pairs are left for a comparison letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import prepare
from cohortlens.llm.texthash import mix

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(65, 91)}
LEAST_LENGTH = 7
LEAST_COUNT = 2
# A word is a variant of a near one that is at least so many times as frequent.
RATIO = 10
PIECE = 1 << 20
DISTINCT = 200_000
GROUPS = 4
CHOICES = list(combinations(range(GROUPS), 2))
# Words of a block that one task compares with as many others; larger blocks are dealt over pairs of tiles.
TILE = 1024
# Small blocks are multiplied together, up to about so many words.
TOGETHER = 512

_INDEX = np.zeros(256, np.int64)
_INDEX[97:123] = np.arange(26)
_INDEX[192:256] = np.arange(26, 90)
_WEIGHTS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _pieces(text: str) -> Iterator[str]:
    """The text in parts of about PIECE characters that cut no word."""
    at = 0
    while at < len(text):
        word = LETTERS.match(text, at + PIECE)
        end = word.end() if word else at + PIECE
        yield text[at:end]
        at = end


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): how often each run of Latin letters occurs in ``text``, with A-Z in lower case.

    Shorter and rarer words are left out. Each task counts its own texts first.
    """

    def table(counts: Counter) -> pa.RecordBatch:
        kept = [(w.translate(LOWER), n) for w, n in counts.items() if len(w) >= least_length]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                for part in _pieces(value.as_py() or ""):
                    counts.update(LETTERS.findall(part))
                if len(counts) > DISTINCT:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    prepare(docs.sparkSession)
    partial = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class _Words:
    """Letters, counts and group keys of a list of words."""

    def __init__(self, column: pa.Array):
        words = [w.encode("latin-1") for w in column.to_pylist()]
        self.codes = np.frombuffer(b"".join(words), np.uint8)
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.keys = np.zeros((len(words), GROUPS), np.uint64)
        for g in range(GROUPS) if words else ():
            own = np.where(self.codes % GROUPS == g, _WEIGHTS[self.codes], np.uint64(0))
            self.keys[:, g] = np.add.reduceat(own, self.starts)

    def blocks(self) -> np.ndarray:
        """A column for each choice of two groups: the block of words with the same counts in both."""
        return np.column_stack([mix(self.keys[:, a] + mix(self.keys[:, b] + np.uint64(k + 1))) for k, (a, b) in enumerate(CHOICES)]).view(np.int64)

    def counts(self, some: np.ndarray) -> np.ndarray:
        """Letter counts of the words ``some``; long words need the wider type to stay exact."""
        size = self.lengths[some]
        row = np.repeat(np.arange(len(some)), size)
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(self.starts[some], size)
        kind = np.float32 if size.max(initial=0) < 4000 else np.float64
        return np.bincount(row * 90 + _INDEX[self.codes[at]], minlength=90 * len(some)).reshape(-1, 90).astype(kind)

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which words ``a`` are one edit from the words ``b``, all of one length and as long or one letter longer."""
        if not len(a):
            return np.zeros(0, bool)
        size, other = int(self.lengths[a[0]]), int(self.lengths[b[0]])
        x = self.codes[self.starts[a][:, None] + np.arange(size)]
        y = self.codes[self.starts[b][:, None] + np.arange(other)]
        if size == other:
            return np.count_nonzero(x != y, axis=1) == 1
        head = np.logical_and.accumulate(x == y[:, :-1], axis=1).sum(axis=1)
        tail = np.logical_and.accumulate((x == y[:, 1:])[:, ::-1], axis=1).sum(axis=1)
        return head + tail >= size


def _near(words: _Words, block: np.ndarray, choice: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows one edit apart that share a block and, in a block of two tiles, lie on both sides.

    Of the blocks that two words share, only that of the first choice reports them.
    """
    for length in np.unique(words.lengths):
        a = np.flatnonzero(words.lengths == length)
        x = words.counts(a)
        for longer in (0, 1):
            b = np.flatnonzero(words.lengths == length + longer) if longer else a
            if not len(b):
                continue
            y = words.counts(b) if longer else x
            squares = np.add.outer((x * x).sum(axis=1), (y * y).sum(axis=1)) - 2 * (x @ y.T)
            i, j = np.nonzero(squares <= 2)
            i, j = a[i], b[j]
            keep = (block[i] == block[j]) & ((side[i] < 0) | (side[i] != side[j])) & ((i < j) | (longer == 1))
            i, j = i[keep], j[keep]
            same = words.keys[i] == words.keys[j]
            first = np.argmax(np.column_stack([same[:, g] & same[:, h] for g, h in CHOICES]), axis=1) if len(i) else np.zeros(0, int)
            i, j = i[first == choice[i]], j[first == choice[i]]
            for k in range(0, len(i), 4096):
                found = words.one_edit(i[k:k + 4096], j[k:k + 4096])
                yield i[k:k + 4096][found], j[k:k + 4096][found]


def near_words(counts: DataFrame) -> DataFrame:
    """(word, other, other_n) for every two words of ``counts`` (word, n) one edit apart, in both directions."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = _Words(batch.column(0)).blocks()
            for k in range(len(CHOICES)):
                choice = pa.array(np.full(batch.num_rows, k, np.int8))
                yield pa.RecordBatch.from_arrays([pa.array(blocks[:, k]), choice, *batch.columns], names=["block", "choice", "word", "n"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(rows: pa.RecordBatch) -> pa.RecordBatch:
            words, n = _Words(rows.column("word")), rows.column("n").to_numpy()
            block, choice, side = (rows.column(c).to_numpy() for c in ("part", "choice", "side"))
            found = [*_near(words, block, choice, side), (np.zeros(0, int),) * 2]
            i, j = (np.concatenate([f[k] for f in found]) for k in (0, 1))
            one, two = np.concatenate([i, j]), np.concatenate([j, i])
            return pa.RecordBatch.from_arrays([rows.column("word").take(pa.array(one)), rows.column("word").take(pa.array(two)), pa.array(n[two])], names=["word", "other", "other_n"])

        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            part = held.column("part").to_numpy()
            cuts, done = np.flatnonzero(np.diff(part)) + 1, 0  # the last block may go on in the next batch
            while done + TOGETHER < len(part) and len(later := cuts[cuts > done]):
                end = int(later[min(np.searchsorted(later, done + TOGETHER), len(later) - 1)])
                yield pairs(held.slice(done, end - done))
                done = end
            held = held.slice(done)
        if held is not None and held.num_rows:
            yield pairs(held)

    rows = counts.select("word", "n").mapInArrow(keyed, "block long, choice byte, word string, n long")
    large = rows.groupBy("block").count().where(F.col("count") > TILE).select("block", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("word"), "tiles").cast("int")
    dealt = rows.join(large, "block", "left").withColumn("own", own).withColumn("tile", F.explode(
        F.when(F.col("tiles").isNull(), F.array(F.lit(None).cast("int"))).otherwise(F.sequence(F.lit(0), F.col("tiles") - 1))))
    # A tile meets itself and every other one; -1 marks rows that are all compared with one another.
    part = F.when(F.col("tile").isNull(), F.col("block")).otherwise(F.xxhash64("block", F.least("own", "tile"), F.greatest("own", "tile")))
    side = F.when(F.col("tile").isNull() | (F.col("own") == F.col("tile")), -1).otherwise((F.col("own") > F.col("tile")).cast("int"))
    return dealt.select(part.alias("part"), "choice", side.cast("int").alias("side"), "word", "n").repartition("part").sortWithinPartitions("part").mapInArrow(
        compared, "word string, other string, other_n long")


def variants(docs: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each frequent enough word of ``docs`` (text) with the word that it is a variant of.

    Returns word, n (occurrences), n_near (words one edit apart), form (of these
    the most frequent, the first in code-point order on ties, if at least
    ``ratio`` times as frequent as the word, else null), form_n, and root (the
    last word that forms lead to). Null and empty texts have no words; other
    columns are ignored.
    """
    counts = word_counts(docs).checkpoint()
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    words = counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()
    # Each turn doubles the steps followed; counts grow by ``ratio`` a step, so turns are few.
    links = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    return words.join(links.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
