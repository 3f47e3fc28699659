"""Target weights, bounds and rounding of the source mix."""

import random
from collections import defaultdict

import pytest

from cohortlens.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, p int"


def targets(sizes):
    """Share words by weight, cap at three times the source and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    fixed, free = {}, set(names)
    while free:
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > 3 * sizes[s]}
        if not above:
            return fixed | share
        fixed |= {s: 3 * sizes[s] for s in above}
        free -= above
    return fixed


def made_up_rows(n=3000):
    rnd = random.Random(4)
    rows = []
    for k in range(n):
        source = rnd.choice(["b", "b", "b", "a", "a", "é", "z", None, "Z"] + ["tiny"] * (k % 50 == 0))
        rows.append((k, " ".join("w" * (1 + k % 3) for _ in range(rnd.choice([1, 3, 9, 40]))), source, "clash", 7))
    return rows + [(n + 1, None, "a", "", 0), (n + 2, " \n", "only blank", "", 0), (None, "x y", "b", "", 0)] + [(n + 3, "p q r", "b", "", 0)] * 5


def test_targets_bounds_and_totals(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 8)  # several levels of the tree
    rows = made_up_rows()
    got = mixing.mixed(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((r[0] or -1, len((r[1] or "").split())) for r in rows)
    want = targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source_key] and r.target == pytest.approx(want[r.source_key])
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 3
        taken[r.source_key] += r.taken
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 40


def test_reruns_agree_whatever_the_order(spark):
    rows = made_up_rows(400)
    key = lambda r: (r.doc_id or -1, r.size, r.taken)
    runs = [sorted(map(key, mixing.mixed(spark.createDataFrame(x, SCHEMA).repartition(n)).collect())) for x, n in ((rows, 1), (rows[::-1], 5))]
    assert runs[0] == runs[1]


def test_empty_table_and_no_words(spark):
    assert mixing.mixed(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r.taken for r in mixing.mixed(spark.createDataFrame([(1, None, None, "", 0)], SCHEMA)).collect()] == [0]
