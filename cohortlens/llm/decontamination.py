"""Find benchmark items inside training documents by size-partitioned MinHash containment search.

A document's own minhashes say nothing about thirty shingles among thousands, so
only items are sketched, and documents are probed with all their shingles. An
item's sketch holds its smallest shingles, by how many items share them and then
by hash. So items that follow one template are told apart by what is their own.
The length of a sketch follows from the item's size: it holds one shingle more
than a document may lack, so a document that contains the item meets it. What is
met is then verified on all shingles of the item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import prepare
from cohortlens.llm.wordsql import shingles, words

SHINGLE = 5
PERCENT = 75
# Rows up to which a side is sent to every task; beyond it, the join shuffles.
BROADCAST_ROWS = 500_000


def _small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if its counted rows allow it."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def contaminated(docs: DataFrame, items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it contains.

    Returns doc_id, item_id, n_shared, n_shingles and containment: the item's
    distinct five-word shingles, lower-cased, and the share that the document
    holds, at least ``percent``. Items of fewer than five words or without text
    are never reported, as any text may hold them; so are rows without an id.
    Rows that share an id count as one text. Other columns are ignored.
    """
    prepare(docs.sparkSession)
    own = lambda df, key: df.where(F.col(key).isNotNull() & F.col("text").isNotNull()).select(
        F.col(key), shingles(words(F.lower(F.col("text").cast("string"))), SHINGLE).alias("own"))
    whole = own(items, "item_id").select("item_id", F.explode("own").alias("shingle")).distinct().checkpoint()
    shared = whole.groupBy("shingle").agg(F.count("*").alias("items"))
    ranked = whole.join(_small(shared), "shingle").groupBy("item_id").agg(F.array_sort(F.collect_list(F.struct("items", "shingle"))).alias("all"))  # of one item's text
    lacking = F.floor(F.size("all") * (100 - percent) / 100).cast("int")
    sized = ranked.select("item_id", F.size("all").alias("n_shingles"), F.col("all.shingle").alias("all"), (lacking + 1).alias("sketch")).checkpoint()
    index = sized.select("item_id", F.explode(F.slice("all", F.lit(1), F.col("sketch"))).alias("shingle"))
    probes = own(docs, "doc_id").select("doc_id", F.explode("own").alias("shingle"))
    found = probes.join(_small(index), "shingle").select("doc_id", "item_id").distinct().checkpoint()
    wanted = found.join(_small(sized.select("item_id", "n_shingles", "all")), "item_id").select("doc_id", "item_id", "n_shingles", F.explode("all").alias("shingle"))
    near = own(docs.join(_small(found.select("doc_id").distinct()), "doc_id", "left_semi"), "doc_id").select("doc_id", F.explode("own").alias("shingle")).distinct()
    pairs = near.join(_small(wanted), ["doc_id", "shingle"]).groupBy("doc_id", "item_id", "n_shingles").agg(F.count("*").alias("n_shared"))
    return pairs.where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent).select(
        "doc_id", "item_id", "n_shared", F.col("n_shingles").cast("long"), (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
