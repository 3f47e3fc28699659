"""Benchmark items found in documents, against a brute-force containment of all pairs."""

import random
import re

from cohortlens.llm.decontamination import contaminated

DOCS = "doc_id long, text string, item_id string, n_shared int"
ITEMS = "item_id long, text string, doc_id string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def test_equals_brute_force(spark):
    rnd = random.Random(9)  # made-up words
    word = lambda: "".join(rnd.choices("abcdefgh", k=3))
    items = [" ".join(word() for _ in range(n)) for n in [4, 5, 6, 8, 12, 20, 21, 30, 60, 200]]
    docs = []
    for _ in range(80):
        words = [word() for _ in range(rnd.choice([0, 3, 50, 2000]))]
        passage = rnd.choice(items).split()
        for _ in range(rnd.choice([0, 0, 1, 2])):
            passage[rnd.randrange(len(passage))] = word()
        docs.append(" ".join(words + passage[:rnd.choice([len(passage), len(passage) * 8 // 10])] + words[:9]).upper())
    docs += [None, "", " ", items[3], items[3]]
    docs = [(k, t, "x", 1) for k, t in enumerate(docs)] + [(None, items[4], "x", 1)]
    items = [(k, t, "x") for k, t in enumerate([*items, None, "", items[6]])] + [(None, items[6], "x")]
    want = {}
    for i, text, *_ in docs:
        for j, item, _ in items:
            own = shingles(item)
            both = len(own & shingles(text))
            if own and i is not None and j is not None and 100 * both >= 75 * len(own):
                want[i, j] = (both, len(own))
    got = contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert len(want) > 30 and len(got) == len(want)
    assert {(r.doc_id, r.item_id): (r.n_shared, r.n_shingles) for r in got} == want


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b c d e f", "", 1)], DOCS)
    assert contaminated(some, spark.createDataFrame([], ITEMS)).count() == 0
    assert contaminated(some.limit(0), spark.createDataFrame([(1, "a b c d e f", "")], ITEMS)).count() == 0


def test_items_of_one_template(spark):
    # Made-up questions: 20 words are the same in all of them, 12 are each one's own.
    own = lambda k: " ".join(f"own{k}x{j}" for j in range(12))
    frame = " ".join(f"frame{j}" for j in range(20))
    items = spark.createDataFrame([(k, f"{frame} {own(k)}", "") for k in range(150)], ITEMS)
    docs = spark.createDataFrame([(k, f"before {frame} {own(k) if k % 3 else own(k + 1000)} after", "", 1) for k in range(150)], DOCS)
    assert sorted((r.doc_id, r.item_id) for r in contaminated(docs, items).collect()) == [(k, k) for k in range(150) if k % 3]
