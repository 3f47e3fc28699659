"""Fingerprints: equal for equal texts, alike after edits, apart otherwise."""

import random

import numpy as np

from cohortlens.llm import fingerprints as fp


def made_up_texts(n=40):
    rnd = random.Random(8)
    return [" ".join("".join(rnd.choices("abcdefghijklé", k=rnd.randint(2, 9))) for _ in range(rnd.choice([60, 300, 900]))) for _ in range(n)]


def test_likeness_follows_edits():
    texts = made_up_texts()
    edited = [t[:50] + "xy" + t[50:200] + t[203:] for t in texts]
    marks, near = fp.fingerprints(texts), fp.fingerprints(edited)
    assert np.array_equal(marks, fp.fingerprints(texts[::-1])[::-1])
    assert fp.likeness(marks, near).min() > 0.5 and fp.likeness(marks, near).mean() > 0.85
    assert fp.likeness(marks, np.roll(marks, 1, axis=0)).max() < 0.2


def test_whole_long_text_counts():
    text = " ".join(str(k * 7919) for k in range(100_000))
    a, b, half = fp.fingerprints([text, text, text[:len(text) // 2]])
    assert np.array_equal(a, b) and 0.5 < fp.likeness(a, half) < 0.85


def test_first_alike_finds_copies(spark):
    texts = made_up_texts(12)
    rows = [(k, t, "clash") for k, t in enumerate([*texts, texts[3], texts[5][:100] + texts[5][104:], None, "", "", "a"])] + [(None, texts[0], "")]
    marked = fp.fingerprinted(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    assert marked.count() == len(rows) and marked.columns == ["doc_id", "fingerprint"]
    assert {r.doc_id: r.twin for r in fp.first_alike(marked).collect()} == {12: 3, 13: 5}
    assert fp.fingerprinted(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_first_alike_agrees_with_all_pairs_of_a_template(spark, monkeypatch):
    monkeypatch.setattr(fp, "GROUP", 16)  # several groups a band
    # Made-up fingerprints: a shared template of 40 slots, and families that also share most of the others.
    rnd = np.random.default_rng(5)
    template, families = rnd.integers(1, 256, 40), rnd.integers(1, 256, (30, 88))
    marks = np.array([[*template, *np.where(rnd.random(88) < 0.25, rnd.integers(1, 256, 88), families[k % 30])] for k in range(150)], np.uint8)
    marks[140:] = marks[60:70]
    want = {}
    for k in range(1, len(marks)):
        alike = np.flatnonzero(fp.likeness(marks[:k], marks[k]) >= fp.SAME)
        if len(alike):
            want[k] = int(alike[0])
    rows = spark.createDataFrame([(k, m.tobytes().hex()) for k, m in enumerate(marks)], "doc_id long, fingerprint string")
    assert len(want) > 80 and {r.doc_id: r.twin for r in fp.first_alike(rows).collect()} == want
