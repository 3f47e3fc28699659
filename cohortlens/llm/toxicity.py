"""Toxicity by weak supervision.

Many cheap voters, lexicons and patterns, each say toxic, clean or nothing. A
generative label model estimates how accurate they are and how far they repeat
one another, and turns their votes into a probability. A linear classifier over
words, stems and patterns learns from these probabilities and scores all texts.

Lexicons are mined, not given: insults differ by language and time. A word or
word beginning enters one if it is frequent in toxic texts of the training labels
and rare in clean ones. The sample is cut into parts, and each part is judged by
lexicons that the others filled, so no text vouches for its own words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import prepare
from cohortlens.llm.texthash import LOWER, buffers, pieces, ranges_hash, word_spans

# About so many labelled texts at most teach the lexicons and models.
TRAINING_ROWS = 20_000
# Terms of the linear classifier at most, the most telling first.
TERMS = 2_000
# Whole words, and beginnings of so many bytes.
STEMS = (0, 4, 5, 6)
LEXICONS_PER_STEM = 2
# Parts of the sample.
PARTS = 5
# Ways of writing that may go with abuse: outcry, capitals, and words with masked letters.
PATTERNS = ("[!?]", r"\b[A-Z]{3,}\b", r"[A-Za-z][*#@$%&]+[A-Za-z]")

# Bytes that no word holds: ASCII other than letters.
_APART = np.arange(256) < 128
_APART[65:91] = _APART[97:123] = False


def _terms(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, term) of the words and stems of whole texts, distinct within a piece; only ``wanted`` terms if given."""
    data, at = buffers(column)
    if wanted is not None:
        sieve = np.zeros(1 << 16, bool)
        sieve[wanted.view(np.uint64) >> np.uint64(48)] = True
    for row, end_row, lo, hi in pieces(data, at):
        part, edges = data[lo:hi], np.clip(at[row: end_row + 1], lo, hi) - lo
        starts, ends = word_spans(part, edges, _APART)
        values = LOWER[part].astype(np.uint64) + np.uint64(1)
        rows = np.searchsorted(edges, starts, "right") - 1 + row
        for k, stem in enumerate(STEMS):
            long = ends - starts >= max(stem, 3)
            terms = ranges_hash(values, starts[long], (starts[long] + stem) if stem else ends[long])
            terms = (terms & ~np.uint64(3)) | np.uint64(k)
            own = rows[long]
            if wanted is not None:
                near = np.flatnonzero(sieve[terms >> np.uint64(48)])
                near = near[np.isin(terms[near].view(np.int64), wanted)]
                own, terms = own[near], terms[near]
            yield own, terms.view(np.int64)


def _found(column: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, index into the sorted ``wanted``) over whole texts."""
    got = [(r, np.searchsorted(wanted, t)) for r, t in _terms(column, wanted)]
    if not got:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = np.unique(np.concatenate([r * len(wanted) + t for r, t in got]))
    return keys // len(wanted), keys % len(wanted)


def _signs(column: pa.Array) -> np.ndarray:
    """How often each of PATTERNS occurs in each text, per byte."""
    size = np.maximum(1, pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    return np.column_stack([pc.fill_null(pc.count_substring_regex(column, p), 0).to_numpy(zero_copy_only=False) / size for p in PATTERNS])


def _mined(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most telling terms, sorted, and which of them the lexicons for each part of the sample hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, part = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for rows, terms in _terms(batch.column(0)):
                order = np.lexsort([terms, rows])
                rows, terms = rows[order], terms[order]
                new = np.concatenate([[True], (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])])[:len(rows)]
                found, back = np.unique(terms[new], return_inverse=True)
                own = rows[new]
                counts = [np.bincount(back, w[own], len(found)).astype(float) for k in range(PARTS) for w in (toxic * (part == k), (part == k).astype(float))]
                yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, counts)], names=["term", *names])

    names = [f"{c}{k}" for k in range(PARTS) for c in ("toxic", "n")]
    counts = names + ["toxic", "n"]
    counted = sample.select("text", "toxic", "part").mapInArrow(run, ", ".join(["term long", *(f"{c} double" for c in names)]))
    counted = counted.select("*", *[functools.reduce(Column.__add__, [F.col(f"{c}{k}") for k in range(PARTS)]).alias(c) for c in ("toxic", "n")]).groupBy("term").agg(*[F.sum(c).alias(c) for c in counts])
    share = sample.agg(F.avg("toxic")).first()[0]
    # Texts above what chance gives, in standard deviations.
    excess = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    top = counted.where("toxic >= 3").withColumn("excess", excess).where("excess > 3").orderBy(F.col("excess").desc(), "term").limit(TERMS).collect()
    top.sort()
    strong = [[r.toxic - r[f"toxic{k}"] >= max(2, 0.8 * (r.n - r[f"n{k}"])) for r in top] for k in range(PARTS)]
    return np.array([r.term for r in top], np.int64), np.array(strong, bool).reshape(PARTS, len(top))


def _votes(x: np.ndarray, patterns: np.ndarray, terms: np.ndarray, strong: np.ndarray) -> np.ndarray:
    """A row of votes for each text: 1 toxic, -1 clean, 0 none. ``strong`` says which terms count for each text."""
    kind = (terms & 3) * LEXICONS_PER_STEM + (terms >> 2) % LEXICONS_PER_STEM
    seen = (x > 0) & strong
    hits = np.column_stack([seen[:, kind == k].sum(1) for k in range(len(STEMS) * LEXICONS_PER_STEM)])
    every = hits.sum(1)
    return np.column_stack([np.where(hits > 0, 1, -1), np.where(every >= 2, 1, np.where(every == 0, -1, 0)), patterns.astype(int)])


def label_model(votes: np.ndarray, share: float, turns: int = 50) -> np.ndarray:
    """Probability that each text is toxic, from its votes alone.

    Expectation maximisation over how often each voter gives each vote on toxic
    and on clean texts. A voter counts less the more its errors agree with those
    of others, so ten copies of one lexicon weigh as much as one. It starts from
    the ``share`` of texts with most votes for toxic.
    """
    total = votes.sum(1)
    p = np.clip(np.where((total >= np.quantile(total, 1 - share)) & (total > total.min()), 0.9, share / 4), 0.01, 0.99)
    cases = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(turns):
        rates = [(np.einsum("n,nvc->vc", q, cases) + 0.5) / (q.sum() + 1.5) for q in (p, 1 - p)]
        apart = votes - (p[:, None] * (rates[0] @ [-1, 0, 1]) + (1 - p[:, None]) * (rates[1] @ [-1, 0, 1]))
        size = np.sqrt((apart**2).mean(0)) + 1e-6
        alike = np.abs(apart.T @ apart / len(votes) / np.outer(size, size))
        weight = 1 / np.maximum(1, alike.sum(0))
        told = np.einsum("nvc,vc,v->n", cases, np.log(rates[0] / rates[1]), weight)
        p = 1 / (1 + np.exp(-np.clip(told + np.log(p.mean() / (1 - p.mean())), -30, 30)))
        p = np.clip(p, 1e-4, 1 - 1e-4)
    return p


def _linear(x: np.ndarray, p: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights, with the bias last, of a logistic regression on the soft labels ``p``."""
    x = np.column_stack([x, np.ones(len(x), np.float32)]).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    w[-1] = np.log(p.mean() / (1 - p.mean()))
    # Accelerated gradient steps; the curvature is at most a quarter of the largest row sum of products.
    rate = 4 / max(1e-6, np.abs(x.T @ (x @ np.ones(x.shape[1], np.float32))).max() / len(x) + 4 * ridge)
    ahead = w
    for k in range(600):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - p).astype(np.float32) / len(x) + ridge * np.append(ahead[:-1], 0).astype(np.float32)
        new = ahead - np.float32(rate) * slope
        ahead = new + np.float32(k / (k + 3)) * (new - w)
        w = new
    return w.astype(float)


def scored(docs: DataFrame, labels: DataFrame, training: Column, most: int = TRAINING_ROWS) -> DataFrame:
    """Toxicity of every row of ``docs`` (doc_id, text): doc_id and score, 0 to 1, higher for more toxic.

    ``labels`` (doc_id, toxic) is read only for documents where ``training``, a
    condition on doc_id, holds. Without toxic examples all scores are 0. Null
    texts count as empty. Rows may repeat; other columns are ignored.
    """
    prepare(docs.sparkSession)
    kind = dict(docs.dtypes)["doc_id"]
    docs = docs.select("doc_id", F.col("text").cast("string"))
    known = labels.where(training & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    at = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000))
    share = min(1.0, most / max(1, known.count()))
    known = known.where(at < int(share * 1_000_000)).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).cast("int"))
    sample = docs.where(F.col("text").isNotNull()).join(known, "doc_id").select("text", "toxic", "part").checkpoint()
    toxic_share = sample.agg(F.avg("toxic")).first()[0]
    if not toxic_share or toxic_share == 1:
        return docs.select("doc_id", F.lit(float(toxic_share or 0)).alias("score"))
    terms, strong = _mined(sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits: list[list[int]] = [[] for _ in range(batch.num_rows)]
            if len(terms):
                for row, term in zip(*_found(batch.column(0), terms)):
                    hits[row].append(int(term))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(hits, pa.list_(pa.int32())), pa.array(list(_signs(batch.column(0))), pa.list_(pa.float64()))], names=["part", "hits", "signs"])

    rows = sample.select("text", "part").mapInArrow(describe, "part int, hits array<int>, signs array<double>").collect()  # about ``most`` short rows
    x = np.zeros((len(rows), len(terms)), np.float32)
    for k, r in enumerate(rows):
        x[k, r.hits] = 1
    signs = np.array([r.signs for r in rows])
    # A pattern speaks up where it is more frequent than in 19 of 20 texts.
    usual = np.quantile(signs, 0.95, axis=0)
    votes = _votes(x, signs > usual, terms, strong[[r.part for r in rows]])
    weights = _linear(np.column_stack([x, signs > usual]), label_model(votes, toxic_share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = weights[-1] + (_signs(batch.column(1)) > usual) @ weights[len(terms):-1]
            if len(terms):
                row, term = _found(batch.column(1), terms)
                total += np.bincount(row, weights[term], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(total, -50, 50))))], names=["doc_id", "score"])

    return docs.mapInArrow(run, f"doc_id {kind}, score double")
