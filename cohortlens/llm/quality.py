"""Text quality by positive-unlabelled learning.

Trusted good texts and the whole unlabelled corpus teach a linear model; labels
of bad texts are never read. With a class prior p it minimises the unbiased risk
p E_good[loss(+)] + E_all[loss(-)] - p E_good[loss(-)]. The last two terms
estimate the risk on bad texts, which cannot be negative: a step that would
make it so is shortened. For the logistic loss the risk is convex, and each
Newton step is one pass over a small table of features.

The prior is estimated from the same two sets. Among the texts that score best
under a first model, nearly all are good; there, the share of all texts is to the
share of trusted texts as the good texts are to all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import prepare
from cohortlens.llm.texthash import buffers, pieces, ranges_hash, word_spans

STEPS = 12
RIDGE = 1e-3
# The first model's prior. Any value ranks texts alike while the true one is not far below it.
FIRST_PRIOR = 0.5
# A corpus without any bad text would need no model.
MOST_PRIOR = 0.95
# Kinds of bytes whose share of a text is a feature.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"!?", b".,;:", b"|/\\_", b"#$%&*+=<>@^~", b"()[]{}\"'`-", b"\n"]
FEATURES = len(KINDS) + 7

_KIND = np.full(256, len(KINDS), np.uint8)
for _k, _chars in enumerate(KINDS):
    _KIND[list(_chars)] = _k


def text_features(column: pa.Array) -> np.ndarray:
    """A row of FEATURES numbers for each whole text: shares of kinds of bytes, word lengths and repeated words."""
    data, at = buffers(column)
    sums = np.zeros((len(column), FEATURES))
    for row, end_row, lo, hi in pieces(data, at):
        part, edges = data[lo:hi], np.clip(at[row: end_row + 1], lo, hi) - lo
        kind = _KIND[part].astype(np.int64) + np.repeat(np.arange(end_row - row), np.diff(edges)) * (len(KINDS) + 1)
        own = sums[row:end_row]
        own[:, :len(KINDS)] += np.bincount(kind, minlength=(end_row - row) * (len(KINDS) + 1)).reshape(-1, len(KINDS) + 1)[:, :-1]
        starts, ends = word_spans(part, edges)
        hashes, size = ranges_hash(part.astype(np.uint64) + np.uint64(1), starts, ends), ends - starts
        inside = np.searchsorted(edges, starts, "right") - 1
        of_rows = lambda values: np.bincount(inside, values, end_row - row)
        next_same = np.concatenate([(hashes[1:] == hashes[:-1]) & (inside[1:] == inside[:-1]), [False]]) if len(hashes) else np.zeros(0)
        upper = (part[starts] >= 65) & (part[np.maximum(ends - 1, starts)] < 91) & (part[starts] < 91)
        for k, values in enumerate([np.ones(len(size)), size <= 2, size >= 12, next_same, upper, size]):
            own[:, len(KINDS) + k] += of_rows(values)
    n_bytes, n_words = np.maximum(1, np.diff(at)), np.maximum(1, sums[:, len(KINDS)])
    out = np.zeros((len(column), FEATURES))
    # Small shares matter most, so shares are spread on a log scale.
    out[:, :len(KINDS)] = np.log1p(200 * sums[:, :len(KINDS)] / n_bytes[:, None])
    out[:, len(KINDS)] = np.log1p(sums[:, len(KINDS)])
    out[:, len(KINDS) + 1: len(KINDS) + 5] = np.log1p(50 * sums[:, len(KINDS) + 1: len(KINDS) + 5] / n_words[:, None])
    out[:, len(KINDS) + 5] = np.log1p(sums[:, len(KINDS) + 5] / n_words)
    out[:, len(KINDS) + 6] = sums[:, len(KINDS)] == 0
    return out


def _summed(rows: DataFrame, columns: list[str], of: callable) -> np.ndarray:
    """Sum over all rows of the vectors that ``of`` makes of a batch; added up by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = np.asarray(batch.column(0).flatten()).reshape(-1, FEATURES)
                new = of(x, *(c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]))
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["k", "v"])

    got = rows.select(*columns).mapInArrow(run, "k int, v double").groupBy("k").agg(F.sum("v").alias("v")).collect()
    return np.array([r.v for r in sorted(got)])


def fit(rows: DataFrame, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias from all ``rows`` (x, good), where ``good`` is 1.0 for trusted texts and 0.0 otherwise."""
    d = FEATURES
    basic = _summed(rows, ["x", "good"], lambda x, good: np.concatenate([[len(x), good.sum()], x.sum(0), (x * x).sum(0)]))
    if not len(basic) or not basic[1]:
        return np.zeros(d), float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6)))
    n, n_good = basic[:2]
    mean = basic[2: 2 + d] / n
    scale = np.sqrt(np.maximum(basic[2 + d:] / n - mean**2, 0)) + 1e-6
    weights = np.zeros(d + 1)
    weights[-1] = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))

    def measured(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Estimated risk on bad texts, gradient and curvature at ``w``."""

        def of(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            x = np.column_stack([(x - mean) / scale, np.ones(len(x))])
            g = x @ w
            p = 1 / (1 + np.exp(-np.clip(g, -50, 50)))
            loss = np.logaddexp(0, g)
            return np.concatenate([[loss.sum() / n - prior * (loss * good).sum() / n_good], p @ x / n - prior * (good @ x) / n_good, ((x * (p * (1 - p))[:, None]).T @ x / n).ravel()])

        got = _summed(rows, ["x", "good"], of)
        return got[0], got[1: d + 2], got[d + 2:].reshape(d + 1, d + 1)

    risk, slope, bend = measured(weights)
    ridge = np.full(d + 1, RIDGE)
    for _ in range(STEPS):
        step = np.linalg.solve(bend + np.diag(ridge), slope + ridge * weights)
        step *= min(1.0, 4.0 / max(1e-9, np.abs(step).max()))
        while True:
            new = weights - step
            risk, slope, bend = measured(new)
            if risk >= 0 or np.abs(step).max() < 1e-2:
                break
            step /= 2
        if risk < 0:
            break
        weights = new
        if np.abs(step).max() < 1e-2:
            break
    return weights[:-1] / scale, float(weights[-1] - (weights[:-1] * mean / scale).sum())


def _score(weights: np.ndarray, bias: float) -> Column:
    """The linear score of a row's features ``x``."""
    total = F.lit(bias)
    for k, w in enumerate(weights):
        total += F.col("x")[k] * float(w)
    return total


def class_prior(rows: DataFrame, score: Column) -> float:
    """Share of good texts among all ``rows`` (x, good), from those above the most telling bound of ``score``.

    Each bound gives an upper estimate: the share of all texts above it, over that
    of the trusted ones. The least one counts, with a margin of one standard error
    for either set, so that a small sample costs no good texts.
    """
    step = F.floor(20 * F.greatest(F.lit(-50.0), F.least(F.lit(50.0), score)))  # 2,001 steps at most
    steps = sorted(rows.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.sum("good").alias("good")).collect(), reverse=True)
    n, good = (np.cumsum([r[k] for r in steps]).astype(float) for k in ("n", "good"))
    if not len(n) or not good[-1]:
        return FIRST_PRIOR
    n, good, margin = n[good > 0] / n[-1], good[good > 0] / good[-1], sum(0.5 / np.sqrt(x[-1]) for x in (n, good))
    return float(min(MOST_PRIOR, np.min((n + margin) / good)))


def scored(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """Quality of every row of ``docs`` (doc_id, text): doc_id and score, 0 to 1, higher for better.

    ``labels`` (doc_id, quality) is read only for documents where ``training``, a
    condition on doc_id, holds, and only where it is 1: those are the trusted
    texts. Without any, all scores are equal.
    Null texts count as empty. Rows may repeat; other columns are ignored.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_features(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * FEATURES, x.ravel())], names=["doc_id", "x"])

    made = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, x array<double>").checkpoint()
    trusted = labels.where(training & (F.col("quality") == 1)).select("doc_id", F.lit(1.0).alias("good")).distinct()
    rows = made.join(trusted, "doc_id", "left").select("x", F.coalesce("good", F.lit(0.0)).alias("good")).checkpoint()
    prior = class_prior(rows, _score(*fit(rows, FIRST_PRIOR)))
    return made.select("doc_id", (1 / (1 + F.exp(-_score(*fit(rows, prior))))).alias("score"))
