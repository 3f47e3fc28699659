"""Language identification by rank-order profiles of character n-grams.

The most frequent n-grams of a text, ranked, are compared with the ranked
n-grams of each language: the distance adds up how far each is out of place.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import prepare

GRAMS = 3
PROFILE = 300
# About so many labelled texts of each language at most teach its profile.
TRAINING_ROWS = 20_000
UNKNOWN = "und"
_PIECE = 1 << 19


@functools.cache
def _letters() -> np.ndarray:
    """By code point: itself for a letter, 0 for anything else."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[[k for k in range(0x110000) if unicodedata.category(chr(k))[0] != "L"]] = 0
    return points


def frequent_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(n-grams, counts) of a whole lower-cased text, for n from 1 to GRAMS; words are set off by one mark."""
    grams, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    before = np.zeros(1, np.uint64)
    for at in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[at: at + _PIECE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        # Each piece starts with the last letters of the one before, and counts only n-grams that end in its own part.
        codes = np.concatenate([before, _letters()[codes], [0] * (at + _PIECE >= len(text))]).astype(np.uint64)
        codes = codes[(codes > 0) | np.concatenate([[True], codes[:-1] > 0])]
        own = codes[len(before):]
        joint, found = codes, [own[own > 0]]
        for n in range(1, GRAMS):
            joint = joint[:len(codes) - n] << np.uint64(21) | codes[n:]
            found.append(joint[max(0, len(before) - n):])
        before = codes[1 - GRAMS:]
        new, size = np.unique(np.concatenate(found), return_counts=True)
        if len(grams):
            grams, back = np.unique(np.concatenate([grams, new]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([counts, size])).astype(np.int64)
        else:
            grams, counts = new, size
    return grams, counts


def profiles(labelled: DataFrame, most: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """For each language of ``labelled`` (doc_id, text, lang), its PROFILE most frequent n-grams in order.

    A language of up to ``most`` texts is learned from all of them, a larger one
    from a sample of about that size.
    """
    known = labelled.where("lang is not null and text is not null")
    # A row per language, as few as the profiles that are collected below.
    shares = known.groupBy("lang").agg((F.lit(most) / F.count("*")).alias("share"))
    known = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id", F.lit("profile")), F.lit(1 << 40)) < F.col("share") * (1 << 40))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                by_lang.setdefault(lang, []).append(frequent_grams(text.as_py()))
            for lang, rows in by_lang.items():
                grams, back = np.unique(np.concatenate([r[0] for r in rows]), return_inverse=True)
                sums = np.bincount(back, np.concatenate([r[1] for r in rows]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(sums)], names=["lang", "gram", "n"])

    counted = known.select("lang", "text").mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    top = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE).select("lang", "gram", "place").collect()
    found: dict[str, list] = {}
    for r in sorted(top):
        found.setdefault(r.lang, []).append((r.place, r.gram))
    return {lang: np.array([g for _, g in sorted(rows)], np.int64).view(np.uint64) for lang, rows in found.items()}


def identified(docs: DataFrame, training: Column) -> DataFrame:
    """The language of each row of ``docs`` (doc_id, text, lang), learned from the rows where ``training`` holds.

    Returns doc_id, lang_pred and score, 1 for a text whose n-grams are all in
    place and 0 for one that shares none with any profile. A text without a
    letter, or a null, is ``und`` with 0, as is every text if there is nothing to
    learn from. Ties go to the first language by code point. Labels of other rows
    and other columns are never read.
    """
    prepare(docs.sparkSession)
    learned = profiles(docs.where(training).select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")))
    names = sorted(learned)
    grams = np.unique(np.concatenate([learned[n] for n in names])) if names else np.zeros(0, np.uint64)
    places = np.full((len(names), len(grams) + 1), -1, np.int64)  # the last column is for all other n-grams
    for k, name in enumerate(names):
        places[k, np.searchsorted(grams, learned[name])] = np.arange(len(learned[name]))

    def judge(text: str | None) -> tuple[str, float]:
        own, counts = frequent_grams(text or "")
        if not names or not (own > 0).any() or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        if len(own) > PROFILE:
            least = np.partition(counts, -PROFILE)[-PROFILE]
            own, counts = own[counts >= least], counts[counts >= least]
        own = own[np.argsort(-counts, kind="stable")[:PROFILE]]
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        found = places[:, np.where(grams[at] == own, at, len(grams))]
        away = np.where(found < 0, PROFILE, np.minimum(PROFILE, np.abs(found - np.arange(len(own))))).sum(axis=1)
        best = int(np.argmin(away))
        return names[best], float(1 - away[best] / (PROFILE * len(own)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")
