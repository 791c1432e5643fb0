"""Exact quantiles per group without gathering a group in one task.

For fraction p of a group's m values, the exact quantile is the value of
rank r = ceil(p * m) in ascending order: the smallest v such that at least
p of the values are at most v.

A single aggregate (``percentile_disc``) keeps every distinct value of a
group in one buffer.  Here equal values are counted first, the counts are
sorted by range, and each range adds up its own.  The few sums per range tell
how many values lie before it, and so which range holds the wanted rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.session import use_checkpoint_root


def exact_quantiles(values: DataFrame, group: str, value: str, fractions: Sequence[float]) -> DataFrame:
    """Per ``group`` and fraction index ``i``: ``q``, the exact quantile of
    the non-null doubles in ``value``.  Groups without values give no rows.

    The sorted counts are checkpointed, so that ranges keep their bounds.
    """
    use_checkpoint_root(values.sparkSession)
    v = values.select(F.col(group).alias("g"), F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    counts = v.groupBy("g", "x").agg(F.count(F.lit(1)).alias("c"))
    ranges = counts.repartitionByRange("g", "x").withColumn("part", F.spark_partition_id()).checkpoint()

    sums = ranges.groupBy("g", "part").agg(F.sum("c").alias("c"))
    of_group = Window.partitionBy("g")
    earlier = of_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("g", "part", F.coalesce(F.sum("c").over(earlier), F.lit(0)).alias("before"), F.sum("c").over(of_group).alias("m"))

    running = Window.partitionBy("g", "part").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranges.withColumn("upto", F.sum("c").over(running)).join(starts, ["g", "part"])
    reach = F.col("before") + F.col("upto")
    wanted = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(fractions)])
    rank = F.greatest(F.ceil(F.col("p") * F.col("m")), F.lit(1))
    chosen = ranked.select("g", "x", "c", "m", reach.alias("reach"), F.inline(wanted)).where((rank <= F.col("reach")) & (rank > F.col("reach") - F.col("c")))
    return chosen.select(F.col("g").alias(group), "i", F.col("x").alias("q"))
