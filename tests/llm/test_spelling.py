"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from cohortlens.llm import spelling

SCHEMA = "text string, word int, n string"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute(texts, ratio=10):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in form.items() if counts[v] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def made_up_texts():
    """Words of random letters with insertions, losses and swaps of letters, in chains of falling counts."""
    rnd = random.Random(3)
    words = []
    for _ in range(60):
        word = "".join(rnd.choices("abcdeéßxyzÿÀ×", k=rnd.randint(6, 12)))
        for n in (300, 30, 3, 2):
            words += [word] * rnd.choice([n, n, 2])
            at = rnd.randrange(len(word))
            word = word[:at] + rnd.choice(["", rnd.choice("abcé"), rnd.choice("abcé") + word[at]]) + word[at + 1:]
    rnd.shuffle(words)
    texts = [" ,1-\n"[rnd.randrange(5)].join(words[k:k + 50]) for k in range(0, len(words), 50)]
    long = "abcdefghij" * 600
    return texts + [None, "", " ", "Zebra zebRAS ZEBRAS", "stopped Stopped stoped", f"{long} {long} {long}k {long}k", "aaaaaaa " * 30, "aaaaaab baaaaaa " * 2]


@pytest.mark.parametrize("sizes", [{}, {"TILE": 3, "TOGETHER": 4, "PIECE": 20, "DISTINCT": 5}])
def test_equals_all_pairs(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(spelling, name, value)
    texts = made_up_texts()
    got = spelling.variants(spark.createDataFrame([(t, 1, "clash") for t in texts], SCHEMA).repartition(4)).collect()
    want = brute(texts)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(r.root not in (r.word, r.form) for r in got)


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling.variants(spark.createDataFrame([(None, 1, "x"), ("a b c", 1, "x")], SCHEMA)).count() == 0
