"""Where streaming jobs leave the rows that a micro-batch changed.

In update mode an aggregation emits, per micro-batch, the whole current value
of every key that changed.  They are appended to a Parquet table with the
micro-batch's number, and a key's row of the latest one counts.  A micro-batch
that is run again after a failure appends equal rows, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from jobscope.files import path_exists

EPOCH = "epoch"


def append_epoch(rows: DataFrame, path: str, epoch_id: int) -> None:
    """Appends ``rows`` to the table at ``path``, marked with their micro-batch."""
    rows.withColumn(EPOCH, F.lit(epoch_id).cast("long")).write.mode("append").parquet(path)


def read_epochs(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows ever appended, with their ``epoch``; none if there is no table yet."""
    stored = StructType([*schema.fields, StructField(EPOCH, LongType())])
    return spark.read.schema(stored).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], stored)


@dataclass(frozen=True)
class UpdatedRows:
    """The table of updates at ``path``, keyed by ``keys`` (none for a global aggregate)."""

    path: str
    keys: Sequence[str]

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """foreachBatch function: stores the rows that one micro-batch updated."""
        append_epoch(batch, self.path, epoch_id)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The latest row of every key."""
        values = F.struct(*[c for c in schema.fieldNames() if c not in self.keys])
        rows = read_epochs(spark, self.path, schema).groupBy(*self.keys).agg(F.max_by(values, EPOCH).alias("latest"), F.count("*").alias("updates"))
        return rows.where("updates > 0").select(*self.keys, "latest.*").select(*schema.fieldNames())
