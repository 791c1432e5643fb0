"""Benchmark decontamination: find benchmark items inside documents.

A passage leaks an item if it holds at least 80 % of the item's five-word
shingles by weight.  The search has two steps:

1. Windows as long as the item are laid where a document shares a shingle
   with it, so that both start at the same word.  A leaking passage always
   shares one.
2. The weighted shingles of every window and its item are compared exactly.
   No fingerprint sorts windows out first: it would cost more than the
   comparison and miss some leaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm.joins import computed
from jobscope.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: Items with their shingles that every executor can hold.
BROADCAST_ITEMS = 100_000


def _words(text: str) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.col(text)), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingle(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(SHINGLE)])


def _shingles(words: Column) -> Column:
    last = F.size(words) - SHINGLE
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda at: _shingle(words, at)))


def _identity(key: str, text: str) -> Column:
    """Tells rows apart that share a key but not their text."""
    return F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("copy"))


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document and benchmark item that it leaks.

    Columns: ``key``, ``item``, ``similarity`` (share of the item's shingle
    weight in the best passage) and ``first_word`` (where that passage
    starts, counted from 0).  A shingle weighs less the more items hold it,
    so that phrases which every question repeats count little.  Nulls and
    items or texts of fewer than five words leak nothing, nor do documents
    without a key.  Rows that share a key are searched one by one and reported
    together.
    """
    items = benchmark.select(_identity(item, item_text).alias("item"), _words(item_text).alias("item_words"))
    items = items.where(F.size("item_words") >= SHINGLE).dropDuplicates(["item"])
    positions = items.select("item", F.size("item_words").alias("length"), F.posexplode(_shingles(F.col("item_words"))).alias("item_at", "shingle"))
    positions = computed(positions)
    shared = positions.groupBy("shingle").agg(F.countDistinct("item").alias("items"))
    weighted = positions.select("item", "shingle").distinct().join(shared, "shingle").groupBy("item").agg(
        F.collect_list(F.struct("shingle", (1 / F.col("items")).alias("weight"))).alias("item_shingles"),
        F.sum(1 / F.col("items")).alias("item_weight"),
    )
    known = computed(weighted, BROADCAST_ITEMS)

    words = documents.select(_identity(key, text).alias("doc"), _words(text).alias("words"))
    words = words.where(F.size("words") >= SHINGLE).where("doc.id is not null")
    places = words.select("doc", "words", F.explode(F.sequence(F.lit(0), F.size("words") - SHINGLE)).alias("at"))
    hits = places.withColumn("shingle", _shingle(F.col("words"), F.col("at"))).join(positions, "shingle")
    start = F.greatest(F.col("at") - F.col("item_at"), F.lit(0))
    windows = hits.select("doc", "item", start.alias("start"), F.slice("words", start + 1, F.col("length")).alias("window"))
    # All the shingles that a passage shares with an item lay the same window.
    windows = windows.groupBy("doc", "item", "start").agg(F.first("window").alias("window"))
    # Written out, so that a window's shingles are hashed once and not for each of the item's.
    windows = computed(windows.select("doc", "item", "start", _shingles(F.col("window")).alias("window_shingles")), most=0)

    pairs = windows.join(known, "item")
    common = F.aggregate("item_shingles", F.lit(0.0), lambda total, s: total + F.when(F.array_contains("window_shingles", s["shingle"]), s["weight"]).otherwise(0.0))
    similar = pairs.select("doc", "item", "start", (common / F.col("item_weight")).alias("similarity")).where(F.col("similarity") >= SIMILARITY)
    best = similar.groupBy("doc.id", F.col("item.id").alias("item")).agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
    return best.select(F.col("id").alias(key), F.col("item").alias(item), "best.similarity", (-F.col("best.back")).alias("first_word"))


def drop_leaking(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that leak no benchmark item, with their columns unchanged."""
    leaking = computed(find_leaks(documents, benchmark, key).select(key).distinct())
    return documents.join(leaking, key, "left_anti").select(*documents.columns)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document leaks; see :func:`find_leaks`."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
