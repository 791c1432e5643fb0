"""Hard-negative mining: similar vectors with another label, for contrastive training.

For each anchor and each of its closest positives (same label), the closest
negatives are wanted whose similarity lies within a given range below the
positive's.  Anchors meet all rows block by block, and each block passes on
only rows that can still matter:

1. Every block names its best positives of each anchor; the best of all stay.
2. Every block names, for each positive, its best negatives within range.
3. What is left is shuffled by packed keys (anchor, descending score, id) that
   Spark sorts within partitions.  An iterator then reads each anchor's scores
   from the top: a positive opens a window, and negatives are handed to the
   windows they fall in.  No anchor's candidates are ever held together.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.rdd import portable_hash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.session import use_checkpoint_root

#: Rows and anchors that meet in one task.
ROWS_AT_ONCE = 8_192
ANCHORS_AT_ONCE = 1_024
#: Vector components become integers after scaling by this factor.
SCALE = 256
#: Scaled components beyond this count as this, so that inner products are exact in doubles.
LARGEST = 1 << 22

_KEY = struct.Struct(">QQ?Q")
_SIGN = 1 << 63


def pack_key(anchor: int, score: int, negative: bool, row: int) -> bytes:
    """A key that sorts by anchor, then from the highest score down, positives first, then by id."""
    return _KEY.pack(anchor + _SIGN, _SIGN - 1 - score, negative, row + _SIGN)


def unpack_key(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, negative, row = _KEY.unpack(key)
    return anchor - _SIGN, _SIGN - 1 - score, negative, row - _SIGN


def usable_rows(df: DataFrame, key: str, vector: str, label: Column) -> DataFrame:
    """``id``, ``label`` and the scaled integer ``vector`` of rows that can take part.

    Left out are rows without a key or label and vectors that are null, empty
    or hold a null, infinite or undefined component.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), label.cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where("id is not null and label is not null and size(vector) > 0")
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    most = float(LARGEST)
    scaled = F.transform("vector", lambda x: F.least(F.greatest(F.floor(x * SCALE), F.lit(-most)), F.lit(most)).cast("int"))
    return rows.withColumn("vector", scaled)


def _scores(anchors: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    """Exact inner products, one line per anchor."""
    return (np.stack(anchors["vector"]).astype(np.float64) @ np.stack(rows["vector"]).astype(np.float64).T).astype(np.int64)


def _found(anchors: pd.DataFrame, rows: pd.DataFrame, chosen: list[np.ndarray], scores: np.ndarray) -> pd.DataFrame:
    """The chosen rows of each anchor as a table."""
    lines = np.repeat(np.arange(len(chosen)), [len(c) for c in chosen])
    places = np.concatenate([*chosen, np.zeros(0, np.int64)]).astype(np.int64)
    return pd.DataFrame({"anchor": anchors["id"].to_numpy()[lines], "score": scores[lines, places], "id": rows["id"].to_numpy()[places]})


def _blockwise(rows: DataFrame, anchors: DataFrame, choose) -> DataFrame:
    """``anchor``, ``score`` and ``id`` of the rows that ``choose`` picks in each block of rows and anchors."""
    row_blocks = max(1, -(-rows.count() // ROWS_AT_ONCE))
    anchor_blocks = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = rows.withColumn("r", F.pmod(F.xxhash64("id", "vector"), F.lit(row_blocks)).cast("int")).withColumn("a", numbers(anchor_blocks))
    anchors = anchors.withColumn("a", F.pmod(F.xxhash64("id"), F.lit(anchor_blocks)).cast("int")).withColumn("r", numbers(row_blocks))

    def meet(some_rows: pd.DataFrame, some_anchors: pd.DataFrame) -> pd.DataFrame:
        if not len(some_rows) or not len(some_anchors):
            return pd.DataFrame({"anchor": [], "score": [], "id": []}, dtype=np.int64)
        some_rows = some_rows.sort_values("id", kind="stable")  # so that stable sorts by score break ties by id
        return choose(some_anchors, some_rows, _scores(some_anchors, some_rows))

    return rows.groupBy("r", "a").cogroup(anchors.groupBy("r", "a")).applyInPandas(meet, "anchor bigint, score bigint, id bigint")


def closest_positives(rows: DataFrame, anchors: DataFrame, most: int) -> DataFrame:
    """The ``most`` closest other rows of each anchor's label: ``anchor``, ``score`` and ``id``."""

    def choose(some: pd.DataFrame, others: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        labels, ids, chosen = others["label"].to_numpy(), others["id"].to_numpy(), []
        for line, own, label in zip(scores, some["id"], some["label"]):
            same = np.flatnonzero((labels == label) & (ids != own))
            chosen.append(same[np.argsort(-line[same], kind="stable")[:most]])
        return _found(some, others, chosen, scores)

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    found = _blockwise(rows, anchors, choose).withColumn("place", F.row_number().over(best))
    return found.where(F.col("place") <= most).drop("place")


def negatives_in_range(rows: DataFrame, anchors: DataFrame, most: int, least_percent: int, most_percent: int) -> DataFrame:
    """Per block, the best ``most`` rows of other labels within range of each of an anchor's ``positives``."""

    def choose(some: pd.DataFrame, others: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        labels, chosen = others["label"].to_numpy(), []
        for line, label, positives in zip(scores, some["label"], some["positives"]):
            line = 100 * line
            unlike = np.flatnonzero((labels != label) & (line <= most_percent * max(positives)))
            unlike = unlike[np.argsort(-line[unlike], kind="stable")]
            fits = [unlike[(line[unlike] >= least_percent * p) & (line[unlike] <= most_percent * p)][:most] for p in positives]
            chosen.append(np.unique(np.concatenate(fits)))
        return _found(some, others, chosen, scores)

    return _blockwise(rows, anchors, choose)


def stream_negatives(keys: Iterator[bytes], most: int, least_percent: int, most_percent: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Reads packed keys in order and yields each positive's negatives with their rank.

    Only the windows of one anchor's positives are kept at any time.
    """
    current, windows = None, []
    for key in keys:
        anchor, score, negative, row = unpack_key(key)
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([row, score, 0])
            continue
        for window in windows:
            positive, similar, taken = window
            if taken < most and least_percent * similar <= 100 * score <= most_percent * similar:
                window[2] = taken + 1
                yield anchor, positive, taken + 1, row, similar, score


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    key: str = "vec_id",
    vector: str = "embedding",
    label: Column | str = "label",
) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its closest positives.

    A score is the inner product of two vectors scaled to integers; higher
    ones come first, ties by key.  A negative's score lies between
    ``least_percent`` and ``most_percent`` of the positive's.  ``is_anchor`` is
    a condition on ``id``, the key.  All vectors must be equally long.

    Keys are meant to be unique.  Rows that repeat one are candidates each on
    their own, never partners of their own key, and the smallest of them by
    label and vector is the anchor.  See :func:`usable_rows` for what takes no part.
    """
    spark = df.sparkSession
    use_checkpoint_root(spark)
    rows = usable_rows(df, key, vector, F.col(label) if isinstance(label, str) else label)
    anchors = rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*").checkpoint()
    best = closest_positives(rows, anchors, positives).checkpoint()
    windows = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("positives"))
    candidates = negatives_in_range(rows, anchors.join(windows, "id"), negatives, least_percent, most_percent)

    keys = best.withColumn("negative", F.lit(False)).unionByName(candidates.withColumn("negative", F.lit(True)))
    packed = keys.select("anchor", "score", "negative", "id").rdd.map(lambda row: (pack_key(*row), None))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = packed.repartitionAndSortWithinPartitions(parts, lambda packed_key: portable_hash(packed_key[:8]))
    found = ordered.mapPartitions(lambda items: stream_negatives((k for k, _ in items), negatives, least_percent, most_percent))
    return spark.createDataFrame(found, "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
