"""Merkle manifests against a tree built in plain Python."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import merkle

SCHEMA = "doc_id long, source string, text string, place int, hash string, proof string"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, fanout):
    """The root of a list of nodes, and the siblings on each node's way up."""
    proofs, spans = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        up, up_spans = [], []
        for k in range(0, len(nodes), fanout):
            run = nodes[k:k + fanout]
            for j in range(len(run)):
                for leaf in spans[k + j]:
                    proofs[leaf].append(("".join(run[:j]), "".join(run[j + 1:])))
            up.append(H(*run))
            up_spans.append([x for s in spans[k:k + fanout] for x in s])
        nodes, spans = up, up_spans
    return nodes[0], proofs


def brute(rows, fanout):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = sorted(((r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, H(*map(value, r[:3])), r) for r in rows), key=lambda x: x[:5])
    groups = [list(g) for _, g in groupby(leaves, key=lambda x: x[:2])]
    trees = [tree([x[4] for x in g], fanout) for g in groups]
    root, above = tree([t[0] for t in trees], fanout)
    return sorted((str(x[5][0]), x[4], sub, root, proof + up) for g, (sub, proofs), up in zip(groups, trees, above) for x, proof in zip(g, proofs))


def made_up_rows():
    rows = [(7 * k % 101, ["a", "b", "é", "Z", None, ""][(k % 11) % 6], f"text {k}\n", 1, "x", "y") for k in range(101)]
    return rows + [(500, "alone", "ü", 1, "x", "y"), (None, "a", "no id", 1, "x", "y"), (3, "a", None, 1, "x", "y"), (3, "a", None, 1, "x", "y"), (600, "long", "word " * 50_000, 1, "x", "y")]


@pytest.mark.parametrize("fanout", [2, 3, 7])
def test_equals_a_plain_tree(spark, fanout):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaf = merkle.leaf(F.col("doc_id"), F.col("source"), F.col("text"))
    got = merkle.manifest(docs, leaf, "source", "doc_id", {"doc_id": F.col("doc_id")}, fanout).withColumn("again", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got) == brute(rows, fanout)
    assert all(r.again == r.root for r in got)


def test_small_tables(spark):
    leaf = merkle.leaf(F.col("text"))
    make = lambda rows: merkle.manifest(spark.createDataFrame(rows, SCHEMA), leaf, "source", "doc_id", {"text": F.col("text")}).collect()
    assert make([]) == []
    (only,) = make([(1, "a", "é", 1, "x", "y")])
    assert only.leaf == only.subroot == only.root == H("2:é") and only.proof == []
