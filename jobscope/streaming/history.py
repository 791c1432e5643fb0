"""The history of scraped postings as a table of validity periods.

Each micro-batch is merged into two Parquet tables in one folder: ``versions``,
a row per posting and time of scraping, and ``periods``, the states that follow
from them.  For the postings in a micro-batch all periods are worked out anew
and appended, so a late row corrects those that were stored; a posting's rows
of the latest micro-batch count.  Merging one again appends equal rows.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType, LongType

from jobscope.operators.feed import posting_periods, scraped_versions
from jobscope.schema import POSTING_COLUMNS
from jobscope.streaming.sinks import EPOCH, append_epoch, read_epochs

_CELLS = [StructField(c, StringType()) for c in POSTING_COLUMNS]
_KEY = StructField("posting_id", LongType())
VERSIONS = StructType([_KEY, *[StructField(c, TimestampType()) for c in ("scraped_at", "received_at")], StructField("batch_id", LongType()), *_CELLS])
PERIODS = StructType([_KEY, *[StructField(c, TimestampType()) for c in ("valid_from", "valid_to")], *_CELLS])


@dataclass(frozen=True)
class PostingHistory:
    """The history kept in ``folder``."""

    folder: str

    def _path(self, table: str) -> str:
        return posixpath.join(self.folder, table)

    def merge(self, batch: DataFrame, epoch_id: int) -> None:
        """foreachBatch function: merges delivered feed rows."""
        spark = batch.sparkSession
        append_epoch(scraped_versions(batch), self._path("versions"), epoch_id)
        versions = read_epochs(spark, self._path("versions"), VERSIONS)
        changed = versions.where(F.col(EPOCH) == epoch_id).select("posting_id").distinct()
        known = scraped_versions(versions.join(changed, "posting_id", "left_semi"))
        append_epoch(posting_periods(known), self._path("periods"), epoch_id)

    def start(self, feed: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Merges the stream ``feed`` from where the last run stopped; ``trigger``
        as for ``DataStreamWriter.trigger`` (default: what is available now)."""
        writer = feed.writeStream.foreachBatch(self.merge).option("checkpointLocation", self._path("checkpoint"))
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def read(self, spark: SparkSession) -> DataFrame:
        """The periods of all postings."""
        periods = read_epochs(spark, self._path("periods"), PERIODS)
        latest = periods.groupBy("posting_id").agg(F.max(EPOCH).alias(EPOCH))
        return periods.join(latest, ["posting_id", EPOCH]).dropDuplicates(["posting_id", "valid_from"]).select(*PERIODS.fieldNames())
