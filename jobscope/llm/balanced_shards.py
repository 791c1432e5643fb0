"""Shards of nearly equal bytes by Karmarkar-Karp differencing.

Documents with equal texts form a group that stays together.  Differencing
starts with one partial partition per group (the group in one shard, nothing
in the others) and repeatedly combines the two whose largest and smallest
shards differ most, the large end of one onto the small end of the other.

The groups are dealt over tasks.  Each task combines its own groups into one
partial partition; those few, one row of totals per task, are combined in the
same way, which tells each task how its shards are to be numbered.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobscope.session import use_checkpoint_root
from jobscope.sources.tables import read_table

#: Groups that one task combines; more groups mean more tasks.
GROUPS_AT_ONCE = 50_000
#: Documents numbered together in the second pass.
ROWS_AT_ONCE = 100_000


def difference(totals: np.ndarray) -> np.ndarray:
    """Combines partial partitions; returns the shard of each of their parts.

    ``totals`` has a row per partial partition and a column per part.  Row i
    of the result is a permutation: entry j is the shard that takes part j.
    Ties go to the earlier row.
    """
    count, shards = totals.shape
    if not count:
        return np.zeros((0, shards), np.int32)
    # A node's entry s says which part of a child goes to its own part s.
    children: list[tuple[int, int, np.ndarray, np.ndarray]] = []
    heap = []
    for i, row in enumerate(totals):
        heap.append((-int(row.max() - row.min()), i, row))
    heapq.heapify(heap)
    made = count
    while len(heap) > 1:
        _, a, sums_a = heapq.heappop(heap)
        _, b, sums_b = heapq.heappop(heap)
        order_a, order_b = np.argsort(-sums_a, kind="stable"), np.argsort(sums_b, kind="stable")
        sums = sums_a[order_a] + sums_b[order_b]
        children.append((a, b, order_a, order_b))
        heapq.heappush(heap, (-int(sums.max() - sums.min()), made, sums))
        made += 1
    place = np.zeros((made, shards), np.int32)
    place[made - 1] = np.arange(shards)
    for node in range(made - 1, count - 1, -1):
        a, b, order_a, order_b = children[node - count]
        place[a, order_a] = place[node]
        place[b, order_b] = place[node]
    return place[:count]


def _first_parts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The part of each single group: all in part 0 before differencing."""
    totals = np.zeros((len(sizes), shards), np.int64)
    totals[:, 0] = sizes
    return difference(totals)[:, 0]


def assign_groups(groups: DataFrame, shards: int, key: str = "group", size: str = "bytes") -> DataFrame:
    """``groups`` (one row per ``key``, with its ``size``) with a ``shard`` from 0."""
    use_checkpoint_root(groups.sparkSession)
    blocks = max(1, -(-groups.count() // GROUPS_AT_ONCE))

    def within(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values([size, key], ascending=[False, True], kind="stable")
        return block.assign(part=_first_parts(block[size].to_numpy(np.int64), shards))

    dealt = groups.select(key, size).withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
    schema = f"{key} {groups.schema[key].dataType.simpleString()}, {size} bigint, block int, part int"
    parts = dealt.groupBy("block").applyInPandas(within, schema).checkpoint()

    # One row per block and part, a few numbers for each 50,000 groups.
    totals = parts.groupBy("block", "part").agg(F.sum(size).alias("total")).toPandas()
    present = np.unique(totals["block"])
    table = np.zeros((len(present), shards), np.int64)
    table[np.searchsorted(present, totals["block"]), totals["part"]] = totals["total"]
    shard_of = difference(table)
    numbered = [(int(b), part, int(shard_of[i, part])) for i, b in enumerate(present) for part in range(shards)]
    names = groups.sparkSession.createDataFrame(numbered, "block int, part int, shard int")
    return parts.join(names, ["block", "part"]).select(key, "shard")


def number_rows(df: DataFrame, within: str, key: str, slot: str = "slot") -> DataFrame:
    """``df`` with a gapless number from 0 inside each value of ``within``.

    Rows are numbered by blocks of ``key``'s hash, never a whole shard in one
    task; each block then starts where the blocks before it ended.
    """
    blocks = max(1, -(-df.count() // ROWS_AT_ONCE))
    df = df.withColumn("__block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
    counts = df.groupBy(within, "__block").agg(F.count("*").alias("__rows"))
    earlier = Window.partitionBy(within).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(within, "__block", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__start"))
    inside = F.row_number().over(Window.partitionBy(within, "__block").orderBy(key)) - 1
    numbered = df.withColumn("__row", inside).join(starts, [within, "__block"])
    return numbered.withColumn(slot, (F.col("__start") + F.col("__row")).cast("long")).drop("__block", "__row", "__start")


def shard_documents(df: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its ``shard`` and ``slot`` in it, plus ``size`` and ``text_crc32``.

    A document's size is the UTF-8 length of its text plus one for a line
    end; null and empty texts count as equal.  Documents with equal texts
    share a shard, unless they outweigh a fair share of all bytes.  Such a
    group fits no shard and is cut into the fewest parts that do, whose sizes
    differ by one document at most.  Rows that repeat a key are placed one by
    one; which of them gets which slot is open.
    """
    use_checkpoint_root(df.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(
        key,
        (F.octet_length(whole) + 1).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        F.md5(whole.cast("binary")).alias("copies"),
    ).checkpoint()
    sizes = rows.groupBy("copies").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 1
    pieces = F.ceil(F.col("bytes") * shards / total).cast("int")
    large = F.broadcast(sizes.where(F.col("bytes") * shards > total).select("copies", pieces.alias("pieces")))  # fewer than there are shards, or one
    numbered = number_rows(rows.join(large, "copies"), "copies", key, "copy")
    cut = F.concat_ws("-", "copies", F.pmod("copy", "pieces").cast("string"))
    whole_groups = rows.join(large, "copies", "left_anti").withColumn("group", F.col("copies"))
    rows = whole_groups.unionByName(numbered.withColumn("group", cut).select(*whole_groups.columns))
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    placed = rows.join(assign_groups(groups, shards), "group").select(key, "size", "text_crc32", "shard").checkpoint()
    return number_rows(placed, "shard", key)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes.

    ``law`` names what holds for the shards: near equal ``bytes``.  Adding a
    shard means a new assignment, so ``grown_shard`` is null.
    """
    placed = shard_documents(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
