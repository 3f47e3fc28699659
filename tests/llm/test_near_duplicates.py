"""Near duplicates against a brute-force comparison of all pairs."""

import random
import re

import numpy as np

from cohortlens.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, kept string, component_id int"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(5, len(words))
    return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()


def brute(rows):
    """doc_id -> smallest doc_id reachable over links of all pairs."""
    sets = {r[0]: shingles(r[1]) for r in rows}
    label = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {k: (len(sets[k]), v, v == k) for k, v in label.items()}


def made_up_rows():
    """Texts of random letters: copies, chains of small edits, a passage that many share, and odd values."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choices("abcdefghij", k=4))
    rows, passage = [], [word() for _ in range(40)]
    for _ in range(12):
        words = [word() for _ in range(rnd.randint(30, 90))]
        for _ in range(rnd.randint(1, 6)):
            rows.append(" ".join(words))
            words = list(words)
            words[rnd.randrange(len(words))] = word()
    rows += [" ".join(passage + [word() for _ in range(rnd.randint(0, 60))]) for _ in range(40)]
    rows += [None, "", " \t\n", "one", "One", "one two", "two one", "a b c d", "A  b\tc d", "é É", "x " * 300, "x " * 400]
    rnd.shuffle(rows)
    return [(3 * k, t, "clash", 1) for k, t in enumerate(rows)]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    got = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute(rows)


def test_divided_table_entries_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(nd, "TABLE_ENTRY", 3)
    monkeypatch.setattr(nd, "GROUP", 2)
    rows = made_up_rows()
    got = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute(rows)


def test_thousands_of_near_copies(spark):
    """One text with 3,000 variants: half link to it, the others only to some variants or to none."""
    rnd = random.Random(9)
    base = ["".join(rnd.choices("abcdefghij", k=4)) for _ in range(120)]
    rows = []
    for k in range(3000):
        words = list(base)
        for at in rnd.sample(range(0, 120, 5), rnd.choice([1, 2, 3, 4, 5])):
            words[at] = f"w{rnd.randrange(40)}"
        rows.append((k, " ".join(words), "x", 1))
    got = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    sets = [shingles(r[1]) for r in rows]
    ids = {s: i for i, s in enumerate(set().union(*sets))}
    grid = np.zeros((len(rows), len(ids)), np.float32)
    for k, own in enumerate(sets):
        grid[k, [ids[s] for s in own]] = 1
    both, size = grid @ grid.T, grid.sum(axis=1)
    near = 100 * both >= 75 * (size[:, None] + size - both)
    label = np.arange(len(rows))
    while True:
        lower = np.where(near, label, len(rows)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    assert [r.component_id for r in sorted(got)] == label.tolist() and 1 < len(set(label.tolist())) < 2900


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d e f", None, None), (4, "a b c d e f", None, None), (4, "a b c d e f", None, None), (7, "A b c d e f", None, None)]
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == [(4, 4, True), (4, 4, True), (7, 4, False), (None, 4, True)]


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
