"""Removed passages against a brute-force scan of all windows."""

import random
import re

from cohortlens.llm import repeated_passages as rp

SCHEMA = "doc_id long, text string, n_words string"


def brute(rows, size):
    seen, out = set(), {}
    for i, text, _ in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - size + 1):
            window = tuple(words[k:k + size])
            if window in seen:
                gone.update(range(k, k + size))
            seen.add(window)
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def made_up_rows():
    """Texts of random words with passages of 15 to 60 words that recur, whole copies, and odd values."""
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choices("abcdeé", k=3))
    shared = [[word() for _ in range(rnd.randint(15, 60))] for _ in range(8)]
    rows = []
    for _ in range(60):
        words = []
        for _ in range(rnd.randint(1, 5)):
            words += [word() for _ in range(rnd.randint(0, 40))] + (rnd.choice(shared) if rnd.random() < 0.6 else [])
        rows.append(rnd.choice([" ", "\n", " \t"]).join(words))
    rows += [rows[3], rows[3], None, "", "  ", "a " * 19, "a " * 20, "a " * 21, "b a " * 200, "x y " * 9 + "x"]
    rnd.shuffle(rows)
    return [(k * 7 - 20, t, "clash") for k, t in enumerate(rows)]


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in df.collect()}


def test_equals_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr(rp, "PART_CHARS", 2000)
    assert result(rp.remove_repeats(spark.createDataFrame(rows, SCHEMA))) == brute(rows, 20)


def test_long_text_in_pieces(spark):
    # One text longer than the pieces that the hashing works in, given twice.
    text = " ".join(str(k) for k in range(300_000))
    got = result(rp.remove_repeats(spark.createDataFrame([(1, text, ""), (2, text + " end", "")], SCHEMA)))
    assert got == {1: (300_000, 0, text), 2: (300_001, 300_000, "end")}


def test_missing_and_repeated_ids(spark):
    text = " ".join(str(k) for k in range(30))
    rows = [(None, text, ""), (5, text, ""), (5, text, ""), (6, text, "")]
    got = sorted(((r.doc_id, r.n_removed) for r in rp.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == [(5, 0), (5, 0), (6, 30), (None, 0)]


def test_empty_table(spark):
    assert rp.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
