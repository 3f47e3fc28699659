"""String expressions: trimming, case mapping and title case, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, tabs and line breaks included.
_EDGE_SPACE = r"^\s+|\s+$"


def trim_ws(c: Column) -> Column:
    """Trim white space of any kind from both ends (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def norm_upper(c: Column) -> Column:
    """Trimmed, upper-cased text."""
    return F.upper(trim_ws(c))


def norm_lower(c: Column) -> Column:
    """Trimmed, lower-cased text."""
    return F.lower(trim_ws(c))


def blank_to_null(c: Column) -> Column:
    """Trimmed text, NULL when empty."""
    t = trim_ws(c)
    return F.when(t != "", t)


def is_blank(c: Column) -> Column:
    """True for NULL or text that is empty after trimming."""
    return F.coalesce(trim_ws(c) == "", F.lit(True))


def title_case(c: Column) -> Column:
    """Each run of letters starts upper-case and continues lower-case.

    ``Embu-guaçu`` becomes ``Embu-Guaçu``; Spark's ``initcap`` only breaks at
    spaces. The text is split into alternating letter and non-letter runs, the
    letter runs are recased, and the runs are joined again.
    """
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    recased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(c.isNotNull(), F.array_join(recased, ""))


def path_segment_after(c: Column, marker: str) -> Column:
    """Text between ``marker`` and the next ``/`` of a document path; NULL if absent."""
    pattern = _regex_quote(marker) + r"([^/]*)"
    return F.when(c.contains(marker), F.regexp_extract(c, pattern, 1))


def _regex_quote(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch)
    return "".join(out)
