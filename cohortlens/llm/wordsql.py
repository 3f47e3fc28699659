"""Words and word shingles as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The runs of characters between white space (space, tab to carriage return); null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACE)
    blank = lambda k: F.when(F.element_at(parts, k) == "", 1).otherwise(0)
    return F.greatest(F.lit(0), F.size(parts) - blank(1) - blank(-1)).cast("long")


def shingles(words: Column, size: int) -> Column:
    """Hashes of every run of ``size`` consecutive words; none for fewer words."""
    # The outer transform binds the hashes once, for the inner one to look up.
    once = F.array(F.transform(words, lambda w: F.xxhash64(w)))
    return F.transform(once, lambda h: F.transform(F.slice(h, 1, F.greatest(F.lit(0), F.size(h) - (size - 1))),
                                                   lambda first, k: F.xxhash64(first, *(F.get(h, k + i) for i in range(1, size)))))[0]
