"""Mix sources to target weights by pivotal rounding over a reduction tree.

Every document of a source should be taken the same fractional number of times.
The whole part is taken outright. The rest is settled in pairs: two documents
shift words between them, in a random direction that keeps the expectation,
until one is in or out. What stays fractional in a block of documents meets the
remainders of other blocks on the next level, so a source of any size ends with
one remainder after a few levels, and its words come within a document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import prepare
from cohortlens.llm.wordsql import n_words

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
BLOCK = 256
_UNIT = ["place", "doc_id", "size", "rows", "source_key", "p"]


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source_key, source_size, target) from one row per source (source_key, source_size).

    Sources take the ``weights`` in turn, by code point with null last, and share
    all words by weight. A target stops at ``most`` times its source; what is
    above goes to the others by weight. The table is as long as the list of sources.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source_key").asc_nulls_last())))
    turns = F.array(*map(F.lit, weights))
    ranked = ranked.select("source_key", "source_size", F.get(turns, (F.col("rank") - 1) % len(weights)).cast("double").alias("weight"),
                           (most * F.col("source_size")).cast("double").alias("cap"))
    every = Window.partitionBy(F.lit(1))
    before = every.orderBy(F.col("cap") / F.col("weight"), F.col("source_key").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    past = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0.0))
    rest = (F.sum("source_size").over(every) - past("cap")) / (F.sum("weight").over(every) - past("weight"))
    capped = ranked.withColumn("full", F.col("cap") / F.col("weight") <= rest)
    of_full = lambda name, full: F.sum(F.when(F.col("full") == full, F.col(name)).otherwise(0)).over(every)
    level = F.try_divide(F.sum("source_size").over(every) - of_full("cap", True), of_full("weight", False))
    return capped.select("source_key", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * level).alias("target"))


def _settled(units: DataFrame, blocks: Column, level: int, seed: int) -> DataFrame:
    """One row per block: ``done``, units with p 0 or 1, and ``left``, the last unit."""
    chance = lambda x: F.pmod(F.xxhash64(F.lit(seed + level), x["doc_id"], x["size"]), F.lit(1 << 40)) / float(1 << 40)
    words = lambda x: (x["size"] * x["rows"]).cast("double")
    whole = lambda p: F.when(p < 1e-9, 0.0).when(p > 1 - 1e-9, 1.0).otherwise(p)
    unit = lambda x, p: F.struct(*(x[k].alias(k) for k in _UNIT[:-1]), p.alias("p"))

    def meet(acc: Column, x: Column) -> Column:
        own = acc["left"]
        up = F.least(words(own) * (1 - own["p"]), words(x) * x["p"])
        down = F.least(words(own) * own["p"], words(x) * (1 - x["p"]))
        shift = F.when(chance(x) * (up + down) < down, up).otherwise(-down)
        first, second = unit(own, whole(own["p"] + shift / words(own))), unit(x, whole(x["p"] - shift / words(x)))
        # Two steps over one-element arrays, so that the shift is worked out once.
        pair = F.transform(F.array(F.struct(first.alias("a"), second.alias("b"))), lambda two: F.when(
            two["a"]["p"].isin(0.0, 1.0), F.struct(two["b"].alias("left"), two["a"].alias("out"))).otherwise(
            F.struct(two["a"].alias("left"), two["b"].alias("out"))))
        return F.transform(pair, lambda r: F.struct(r["left"].alias("left"), F.concat(acc["done"], F.array(r["out"])).alias("done")))[0]

    # Large documents meet first, so that the remainder tends to be small.
    place = (-F.col("size") * F.col("rows")).alias("place")
    blocked = units.groupBy("source_key", F.pmod(F.xxhash64(F.lit(seed + level), "doc_id", "size"), blocks).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct(place, *_UNIT[1:]))).alias("units"))
    none = F.filter(F.slice("units", 1, 1), lambda x: F.lit(False))
    start = F.struct(F.col("units")[0].alias("left"), none.alias("done"))
    return blocked.select(F.aggregate(F.slice("units", 2, F.greatest(F.size("units") - 1, F.lit(0))), start, meet).alias("r")).select("r.done", "r.left")


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 11) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Returns a row per input row: doc_id, source_key, size (words), source_size,
    target (words of the source in the mix), copies (0 to ``most``) and taken
    (size x copies). A null text has no words; a null source is a source of its
    own, as is a null id an id. Equal rows share their fate. The result depends
    on the rows alone, not on their order. Other columns are ignored.
    """
    prepare(docs.sparkSession)
    units = docs.select("doc_id", F.col("source").alias("source_key"), n_words(F.col("text")).alias("size")).groupBy(
        "doc_id", "source_key", "size").agg(F.count("*").alias("rows")).checkpoint()
    sources = units.groupBy("source_key").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("units"))
    targets = source_targets(sources.select("source_key", "source_size"), weights, most).withColumn(
        "share", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    plan = targets.alias("t").join(sources.alias("s"), F.expr("t.source_key <=> s.source_key")).select("t.*", "s.units").checkpoint()
    # A handful of numbers a source; adaptive execution sends them to every task if they are few.
    owned = units.alias("u").join(plan.alias("p"), F.expr("u.source_key <=> p.source_key")).select("u.*", "p.units", (F.col("share") - F.floor("share")).alias("p"))
    settled = owned.where("p = 0 or size = 0").select("doc_id", "source_key", "size", "rows", F.lit(0.0).alias("p"))
    open_units, level = owned.where("p > 0 and size > 0"), 0
    most_units = plan.agg(F.max("units")).first()[0] or 0
    while most_units > 0:
        blocks = F.ceil(F.col("units") / BLOCK ** (level + 1)).cast("long")
        step = _settled(open_units, blocks, level, seed).checkpoint()
        settled = settled.unionByName(step.select(F.explode("done").alias("d")).select("d.doc_id", "d.source_key", "d.size", "d.rows", "d.p"))
        left = step.select("left.doc_id", "left.source_key", "left.size", "left.rows", "left.p")
        if most_units <= BLOCK ** (level + 1):
            settled = settled.unionByName(left.withColumn("p", F.round("p")))
            break
        open_units = left.alias("u").join(plan.alias("p"), F.expr("u.source_key <=> p.source_key")).select("u.*", "p.units")
        level += 1
    copies = (F.floor("share") + F.col("d.p")).cast("long")
    return settled.alias("d").join(plan.alias("p"), F.expr("d.source_key <=> p.source_key")).select(
        "d.doc_id", "d.source_key", "d.size", "p.source_size", "p.target", copies.alias("copies"), (F.col("d.size") * copies).alias("taken"), "d.rows").select(
        "*", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("rows", "col")
