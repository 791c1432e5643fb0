"""Shared plumbing for operators that compute on text inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows handed to a task's function at once; keeps memory flat for long texts.
ROWS_AT_ONCE = 512


_cached: dict[str, object] = {}


def cached_in_worker(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, kept by this Python worker for its next tasks."""
    if name not in _cached:
        _cached[name] = make()
    return _cached[name]


def free_memory(but: str | None = None) -> None:
    """Drops what the worker keeps under other names and returns freed memory.

    Python workers outlive their tasks and would hold on to it while other
    stages need it.
    """
    for name in [n for n in _cached if n != but]:
        del _cached[name]
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()  # what numpy and Python have freed


def row_slices(values: pa.Array) -> Iterator[slice]:
    """Slices of :data:`ROWS_AT_ONCE` rows."""
    for at in range(0, len(values), ROWS_AT_ONCE):
        yield slice(at, min(at + ROWS_AT_ONCE, len(values)))


def map_column(
    df: DataFrame,
    column: str,
    keep: Sequence[str],
    fields: Sequence[T.StructField],
    start: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
    cache: str | None = None,
    cut: Callable[[pa.Array], Iterator[slice]] = row_slices,
) -> DataFrame:
    """The ``keep`` columns of ``df`` followed by ``fields`` computed from ``column``.

    ``start`` runs once per task and returns the function that turns a slice
    of the column into one array per field.  Other columns are not read.  A
    kept column with the name of a new field is left out.  ``cache`` names what
    ``start`` keeps with :func:`cached_in_worker`, ``cut`` tells how much of the
    column is handed over at once.
    """
    new = {f.name.lower() for f in fields}
    keep = [k for k in keep if k.lower() not in new]
    schema = T.StructType([T.StructField(k, df.schema[k].dataType) for k in keep] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory(cache)
        compute = start()
        for batch in batches:
            for rows in cut(batch.column(batch.num_columns - 1)):
                part = batch.slice(rows.start, rows.stop - rows.start)
                *kept, values = part.columns
                yield pa.RecordBatch.from_arrays([*kept, *compute(values)], names=schema.names)
        free_memory(cache)

    return df.select(*keep, F.col(column).alias("__value")).mapInArrow(run, schema)
