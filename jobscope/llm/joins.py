"""Joins with a side whose size is known only once it has been computed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.session import use_checkpoint_root

#: Rows of a few short columns that every executor can hold.
BROADCAST_ROWS = 1_000_000


def computed(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, written out once; marked for broadcast if it has at most ``most`` rows.

    A larger table is joined by a shuffle as usual.
    """
    use_checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= most else df
