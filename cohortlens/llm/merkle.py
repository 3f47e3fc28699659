"""Merkle manifest of a table: one hash for all rows, and a short proof for each.

Rows are hashed to leaves. In each group, runs of ``fanout`` nodes become the hash
of their concatenation until one is left; the groups' hashes then do the same. A
level is one grouping: conditional aggregates spread the children of each parent
over ``fanout`` columns, their concatenation is hashed, and leaving out a child's
own column gives its siblings. Who keeps only the root can check any row.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import prepare

FANOUT = 3


def leaf(*values: Column) -> Column:
    """Hash of a row: each value as its number of bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(start: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_hash(proof: Column) -> Column:
    """One hash over all siblings of a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _placed(rows: DataFrame) -> DataFrame:
    """Add ``place`` (from 0, by ``at``) in each ``key``, and ``n``, the rows of the key.

    Rows are dealt out by ranges. Only the counts of the ranges are summed up
    across tasks, so a key may hold most of the rows.
    """
    dealt = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange("key", "at", "tie").withColumn("part", F.spark_partition_id()).checkpoint()
    parts, every = Window.partitionBy("key").orderBy("part"), Window.partitionBy("key")
    counts = dealt.groupBy("key", "part").count().select(
        "key", "part", (F.sum("count").over(parts) - F.col("count")).alias("before"), F.sum("count").over(every).alias("n"))
    own = Window.partitionBy("key", "part").orderBy("at", "tie")
    return dealt.join(counts, ["key", "part"]).select("key", (F.col("before") + F.row_number().over(own) - 1).alias("place"), "n", "hash", "row")


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes of every level, leaves first; all but leaves have their children in the columns slot_0, slot_1 ..."""
    levels = [leaves.checkpoint()]
    most = levels[0].agg(F.max("n")).first()[0] or 0
    while most > 1:
        slot = F.pmod("place", F.lit(fanout))
        child = F.struct("hash", "row")
        slots = [F.first(F.when(slot == k, child), ignorenulls=True).alias(f"slot_{k}") for k in range(fanout)]
        parents = levels[-1].where("n > 1").groupBy("key", F.floor(F.col("place") / fanout).alias("place")).agg(F.ceil(F.first("n") / fanout).alias("n"), *slots)
        joined = F.concat(*(F.coalesce(f"slot_{k}.hash", F.lit("")) for k in range(fanout)))
        levels.append(parents.withColumn("hash", F.sha2(joined, 256)).withColumn("row", F.lit(None).cast(leaves.schema["row"].dataType)).checkpoint())
        most = -(-most // fanout)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each key, with the level that it is on."""
    tops = [nodes.where("n = 1").select("key", "hash", F.lit(k).alias("level")) for k, nodes in enumerate(levels)]
    return functools.reduce(DataFrame.unionByName, tops)


def _proofs(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Leaves with the siblings on their way up, from the proof that ``tops`` (key, level, top, proof) give each key."""
    paths = None
    for k in range(len(levels) - 1, -1, -1):
        ended = levels[k].where("n = 1").join(tops.where(F.col("level") == k).drop("level"), "key").select("key", "place", "hash", "row", "top", "proof")
        if paths is not None:
            hashes = [F.coalesce(f"slot_{s}.hash", F.lit("")) for s in range(fanout)]
            side = lambda some: F.concat(*some) if some else F.lit("")
            kids = F.array(*(F.struct(
                (F.col("place") * fanout + s).alias("place"), F.col(f"slot_{s}").alias("kid"),
                F.struct(side(hashes[:s]).alias("left"), side(hashes[s + 1:]).alias("right")).alias("step")) for s in range(fanout)))
            parents = levels[k + 1].drop("hash", "row").join(paths.select("key", "place", "top", "proof"), ["key", "place"])
            below = parents.select("key", "top", "proof", F.explode(kids).alias("x")).where("x.kid is not null").select(
                "key", "x.place", "x.kid.hash", "x.kid.row", "top", F.concat(F.array("x.step"), "proof").alias("proof"))
            ended = ended.unionByName(below)
        paths = ended
    return paths


def manifest(docs: DataFrame, hashed: Column, group: str, order: str, kept: dict[str, Column], fanout: int = FANOUT) -> DataFrame:
    """A row per row of ``docs``: the columns ``kept``, and leaf, subroot, root and proof.

    ``hashed`` is the leaf of a row (see ``leaf``). Leaves are taken by ``group``
    (null first, then by bytes) and ascending ``order`` (null first). Rows that
    share both are taken by their hash. ``proof`` lists, from the leaf upwards,
    what stands left and right of a node in its run; ``folded`` turns it into the
    root. A table without rows has no root and gives no rows.
    """
    prepare(docs.sparkSession)
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = docs.select(key.alias("key"), F.col(order).alias("order"), hashed.alias("hash"), F.struct(*(c.alias(n) for n, c in kept.items())).alias("row"))
    levels = _levels(_placed(rows.select("key", F.struct("order", "hash").alias("at"), "hash", "row").checkpoint()), fanout)
    tops = _tops(levels).checkpoint()
    above = _levels(_placed(tops.select(F.lit("").alias("key"), F.col("key").alias("at"), "hash", F.struct("key", "level").alias("row"))), fanout)
    root = _tops(above).select("key", "level", F.col("hash").alias("top"), F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    subroots = _proofs(above, root, fanout).select("row.key", "row.level", F.struct(F.col("hash").alias("subroot"), F.col("top").alias("root")).alias("top"), "proof")
    return _proofs(levels, subroots.checkpoint(), fanout).select("row.*", F.col("hash").alias("leaf"), "top.subroot", "top.root", "proof")
