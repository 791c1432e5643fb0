"""Which further skill employers ask for along with others.

Sets of phrases that many postings share grow phrase by phrase.  Postings are
held as bitmaps, one bit per posting and frequent phrase, so each task counts
a set in its own postings by joining bitmaps, whatever its size, and only the
counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.text import skill_phrases
from jobscope.session import stored

RULES = "skills array<string>, next_skill string, n bigint, confidence double"

#: Postings in one bitmap at most.
BITMAP_POSTINGS = 1 << 14


def phrase_bitmaps(baskets: DataFrame, phrases: list[str]) -> DataFrame:
    """``bits``: for up to 16,384 rows of ``items``, a row of 64-bit words per phrase."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(phrases, pa.string())
        for batch in batches:
            for first in range(0, batch.num_rows, BITMAP_POSTINGS):
                items = batch.column(0).slice(first, BITMAP_POSTINGS)
                numbers = pc.index_in(items.flatten(), value_set=known)
                held = np.asarray(numbers.is_valid())
                postings = np.asarray(pc.list_parent_indices(items))[held]
                bits = np.zeros((len(phrases), -(-len(items) // 64) * 64), bool)
                bits[np.asarray(numbers.drop_null()), postings] = True
                yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary())], names=["bits"])

    return baskets.select("items").mapInArrow(pack, "bits binary")


def count_extensions(bitmaps: DataFrame, width: int, families: list[tuple[tuple[int, ...], list[int]]]) -> DataFrame:
    """``family``, ``item`` and ``n``, the postings with all phrases of a family and one of its further ones.

    A family is a set of phrases, by their places in the ``width`` rows of the
    bitmaps, and the list of further phrases.
    """
    sent = bitmaps.sparkSession.sparkContext.broadcast(families)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        further = [np.array(items) for _, items in sent.value]
        totals = [np.zeros(len(items), np.int64) for items in further]
        for batch in batches:
            for packed in batch.column(0):
                bits = np.frombuffer(packed.as_buffer(), np.uint64).reshape(width, -1)
                for (shared, _), items, total in zip(sent.value, further, totals):
                    both = np.bitwise_and.reduce(bits[list(shared)], axis=0)
                    total += np.bitwise_count(bits[items] & both).sum(axis=1, dtype=np.int64)
        numbers = np.repeat(np.arange(len(further)), [len(items) for items in further])
        columns = [pa.array(numbers), pa.array(np.concatenate(further)), pa.array(np.concatenate(totals))]
        yield pa.RecordBatch.from_arrays(columns, names=["family", "item", "n"]).filter(pc.greater(columns[2], 0))

    counts = bitmaps.mapInArrow(count, "family bigint, item bigint, n bigint")
    return counts.groupBy("family", "item").agg(F.sum("n").alias("n"))


def frequent_sets(baskets: DataFrame, least: int) -> list[tuple[list[str], int]]:
    """Sets of phrases that at least ``least`` rows of ``items`` hold, with their number of rows.

    Each phrase of a set is held by as many rows, so the number of sets depends
    on the share that ``least`` is of all rows, not on how many there are.
    """
    held = baskets.select(F.explode(F.array_distinct("items")).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    singles = sorted(map(tuple, held.where(F.col("n") >= least).collect()))
    phrases = [phrase for phrase, _ in singles]
    found = [([phrase], n) for phrase, n in singles]
    # A set's further phrases stand after its own, and are frequent with all but its last.
    families = [((i,), list(range(i + 1, len(phrases)))) for i in range(len(phrases) - 1)]
    if families:
        bitmaps = stored(phrase_bitmaps(baskets, phrases), "phrase_bitmaps")
    while families:
        grown: dict[int, list[int]] = {}
        for number, item, n in sorted(count_extensions(bitmaps, len(phrases), families).where(F.col("n") >= least).collect()):
            grown.setdefault(number, []).append(item)
            found.append(([phrases[i] for i in (*families[number][0], item)], n))
        families = [((*families[number][0], item), items[at + 1 :]) for number, items in grown.items() for at, item in enumerate(items[:-1])]
    return found


def next_skill_rules(postings: DataFrame, min_share: float = 0.01, skills: str = "Skills") -> DataFrame:
    """A row per frequent set of phrases and phrase in it.

    A set of two or more phrases is frequent if at least the share
    ``min_share`` of all ``postings`` hold all of it.  ``next_skill`` is the
    phrase, ``skills`` the set's others in order, ``n`` the postings with the
    whole set and ``confidence`` their share of those with ``skills``.
    Postings without phrases count too.  No postings give no rules.
    """
    spark = postings.sparkSession
    baskets = stored(postings.select(skill_phrases(skills).alias("items")), "skill_baskets")
    total = baskets.count()
    if not total:
        return spark.createDataFrame([], RULES)
    least = max(1, math.ceil(Fraction(str(min_share)) * total))
    sets = spark.createDataFrame(frequent_sets(baskets, least), "items array<string>, n bigint")
    rules = sets.where(F.size("items") > 1).select("items", "n", F.explode("items").alias("next_skill"))
    rules = rules.select(F.array_remove("items", F.col("next_skill")).alias("skills"), "next_skill", "n")
    return rules.join(sets.select(F.col("items").alias("skills"), F.col("n").alias("held")), "skills").select(
        "skills", "next_skill", "n", (F.col("n") / F.col("held")).alias("confidence")
    )
