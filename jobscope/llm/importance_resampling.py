"""Importance resampling: draws the documents that look most like a target.

Every n-gram of words belongs to a hashed bucket.  A bucket's gain tells how
much more common it is in the target texts than in the documents, a document's
weight is the mean gain of its n-grams, and documents are drawn without
replacement by weight plus Gumbel noise.

Inside a task, n-grams are interned batch by batch: an open-addressed table of
NumPy arrays maps each distinct one, by its 64-bit hash and its bytes, to a slot
with its bucket and count.  An n-gram's hash, bucket and gain are then looked up
once, and every occurrence picks up its gain by slot.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.llm.arrow import free_memory, map_column
from jobscope.llm.chunks import text_slices
from jobscope.session import use_checkpoint_root
from jobscope.sources.tables import read_table

#: Bytes of text whose n-grams are interned together.
BYTES_AT_ONCE = 2 << 20

# Words are runs of digits, letters and characters beyond ASCII; A-Z count as a-z.
_FOLDED = np.zeros(256, np.uint8)
for _range in (range(48, 58), range(97, 123), range(128, 256)):
    _FOLDED[list(_range)] = list(_range)
_FOLDED[65:91] = range(97, 123)


class Grams(NamedTuple):
    """Every n-gram of some texts: where it lies in ``data``, and the text it is from."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray


def find_grams(texts: pa.Array, longest: int) -> tuple[Grams, np.ndarray]:
    """The runs of 1 to ``longest`` words, joined by one space, and every text's number of words."""
    texts = texts.fill_null("").cast(pa.large_binary())
    limits = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    # A zero byte before, between and after the texts keeps their words apart.
    data = np.zeros(limits[-1] - limits[0] + len(texts) + 1, np.uint8)
    owner = np.repeat(np.arange(len(texts)), np.diff(limits))
    data[np.arange(len(owner)) + owner + 1] = _FOLDED[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[limits[0] : limits[-1]]]
    inside = data != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    words = np.searchsorted(limits[1:] - limits[0] + np.arange(1, len(texts) + 1), starts, side="left")
    counts = np.bincount(words, minlength=len(texts))
    if longest > 1:  # close the gaps between words to one space
        keep = inside.copy()
        keep[ends] = True
        data[ends] = 32
        places = np.cumsum(keep) - 1
        data, starts, ends = data[keep], places[starts], places[ends]
    found = [(starts, ends - starts, words)]
    for n in range(2, longest + 1):
        same = np.flatnonzero(words[n - 1 :] == words[: len(words) - n + 1])
        found.append((starts[same], ends[same + n - 1] - starts[same], words[same]))
    return Grams(data, *map(np.concatenate, zip(*found))), counts


class GramTable:
    """Distinct n-grams of one batch in an open-addressed hash table.

    ``slots`` has the slot of every occurrence; ``used`` lists the slots in use.
    """

    def __init__(self, grams: Grams, buckets: int, hashed=xxhash.xxh64_intdigest):
        data, raw = grams.data, grams.data.tobytes()
        spans = list(zip(grams.starts.tolist(), (grams.starts + grams.lengths).tolist()))
        hashes = np.fromiter((hashed(raw[a:b]) for a, b in spans), np.uint64, len(spans))
        size = 1 << max(4, (2 * len(spans)).bit_length())
        self.first = np.full(size, -1, np.int64)  # the occurrence that took the slot
        self.slots = (hashes & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(spans))
        while len(waiting):
            at = self.slots[waiting]
            free = self.first[at] < 0
            self.first[at[free]] = waiting[free]  # of several, one stays
            holders = self.first[at]
            same = (hashes[holders] == hashes[waiting]) & (grams.lengths[holders] == grams.lengths[waiting])
            check = np.flatnonzero(same & (holders != waiting))
            same[check] = _equal_bytes(data, grams.starts[holders[check]], grams.starts[waiting[check]], grams.lengths[waiting[check]])
            waiting = waiting[~same]
            self.slots[waiting] = (self.slots[waiting] + 1) & size - 1
        self.used = np.flatnonzero(self.first >= 0)
        self.bucket = np.zeros(size, np.int32)
        self.bucket[self.used] = [zlib.crc32(raw[slice(*spans[i])]) % buckets for i in self.first[self.used].tolist()]
        self.count = np.bincount(self.slots, minlength=size)


def _equal_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the spans from ``a`` and ``b`` on hold the same bytes, eight of them at a time."""
    same = np.ones(len(a), bool)
    words = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    rest, at = np.arange(len(a)), 0
    while len(rest):
        left = np.minimum(lengths[rest] - at, 8)
        unlike = (words[a[rest] + at] != words[b[rest] + at]) & (np.arange(8) < left[:, None])
        same[rest[unlike.any(axis=1)]] = False
        at += 8
        rest = rest[(lengths[rest] > at) & same[rest]]
    return same


def bucket_counts(df: DataFrame, text: str, longest: int, buckets: int) -> DataFrame:
    """``bucket`` and ``n``, how many n-grams of all texts fall into it; each task adds up its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0), BYTES_AT_ONCE):
                table = GramTable(find_grams(batch.column(0)[part], longest)[0], buckets)
                np.add.at(total, table.bucket[table.used], table.count[table.used])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["bucket", "n"])
        free_memory()

    return df.select(text).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """A thousand times the logarithm of how much more common each bucket is in the target."""
    s, t = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
    for counts, table in ((s, corpus), (t, target)):
        for row in table.collect():  # at most one row per bucket
            counts[row.bucket] = row.n
    all_s, all_t = float(s.sum() + buckets), float(t.sum() + buckets)
    return np.array([math.floor(1000 * math.log((b + 1) * all_s / ((a + 1) * all_t))) for a, b in zip(s.tolist(), t.tolist())], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate, rounded down, that ``seed`` and the key determine."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def number_in_order(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """``df`` with a gapless number from 1 in that order, without gathering it in one task.

    Rows are sorted by range and written out; each part goes on counting where
    the parts before it ended.
    """
    use_checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    placed = ordered.withColumns({"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))})
    sizes = sorted(placed.groupBy("__part").count().collect())  # one row per part
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    starts = df.sparkSession.createDataFrame([(part, start) for (part, _), start in zip(sizes, before)], "__part int, __start bigint")
    return placed.join(F.broadcast(starts), "__part").withColumn(name, F.col("__start") + F.col("__row") + 1).drop("__part", "__row", "__start")


def resample(
    documents: DataFrame,
    target: DataFrame,
    share: float = 0.1,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: ``key``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``target`` has its texts in ``text`` too.  Features are the runs of 1 to
    ``longest`` words.  Of the documents with at least ``least_words`` words,
    that ``share`` with the highest scores is drawn; their rank counts from 1,
    ties going to the smaller key, and is null for all others.  A text without
    words, or a null, has weight 0.  Rows that repeat a key count one by one,
    and a null key draws noise like any other.
    """
    spark = documents.sparkSession
    use_checkpoint_root(spark)
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(documents, text, longest, buckets), bucket_counts(target, text, longest, buckets), buckets))

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            grams, words = find_grams(texts, longest)
            table = GramTable(grams, buckets)
            slot_gains = gains.value[table.bucket]
            features = np.bincount(grams.owners, minlength=len(texts))
            # Sums of integers far below 2**53 are exact in doubles.
            total = np.bincount(grams.owners, slot_gains[table.slots], len(texts)).astype(np.int64)
            return [pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))]

        return compute

    fields = [T.StructField(name, T.LongType()) for name in ("__words", "n_features", "weight")]
    weighed = map_column(documents.select(F.col(key).alias("__key"), text), text, ["__key"], fields, start, cut=lambda texts: text_slices(texts, BYTES_AT_ONCE))
    noise = gumbel_noise(F.coalesce(F.col("__key").cast("string"), F.lit("")), seed)
    scored = weighed.withColumn("score", F.col("weight") + noise).checkpoint()
    fit = scored.where(F.col("__words") >= least_words)
    drawn = math.floor(round(share * fit.count(), 6))
    ranked = number_in_order(fit, F.desc("score"), F.asc("__key")).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where(F.col("__words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select(F.col("__key").alias(key), "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draws the tenth of all documents that resembles the benchmark's texts, by single words."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), longest=1, seed=2024)
