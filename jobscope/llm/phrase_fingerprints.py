"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases at places that only nearby characters
decide, each phrase gets a name, and the row of names is cut again, level by
level.  Where to cut is found by deterministic coin tossing: every symbol is
reduced to the lowest bit in which it differs from its predecessor, three
times over, and cuts fall on local maxima of the tiny values that remain.
Equal passages therefore share the names of their inner phrases wherever they
stand.  A fingerprint keeps, for each of :data:`BINS` bins, 16 bits of the
smallest phrase name that falls into it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.llm.arrow import map_column
from jobscope.session import use_checkpoint_root
from jobscope.sources.tables import read_table

BINS = 64
#: Phrases count from this level on; those below it are a few letters long.
FIRST_LEVEL = 3
#: Characters parsed together; a longer text is parsed on its own.
CHARACTERS_AT_ONCE = 200_000

_EMPTY = np.uint64(2**64 - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _starts(owner: np.ndarray) -> np.ndarray:
    first = np.ones(len(owner), bool)
    np.not_equal(owner[1:], owner[:-1], out=first[1:])
    return first


def _toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Neighbours that differ still differ afterwards, with far fewer values."""
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[first] = symbols[first] ^ symbols.dtype.type(1)
    differing = symbols ^ before
    lowest = differing & (~differing + symbols.dtype.type(1))
    place = np.bitwise_count(lowest - symbols.dtype.type(1)).astype(np.uint8)
    return place << np.uint8(1) | ((symbols & lowest) != 0)


def _parse(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: the names of the phrases and the text each belongs to."""
    changes = _starts(owner)
    changes[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(changes)
    if len(at) < len(names):  # a run of equal names becomes one name
        run = np.diff(at, append=len(names)).astype(np.uint64)
        names, owner = names[at], owner[at]
        names = np.where(run > 1, _mix(names + run), names)
    first = _starts(owner)
    coins = _toss(_toss(_toss(names, first), first), first)
    cut = np.zeros(len(coins), bool)
    cut[1:] = coins[1:] > coins[:-1]
    cut[:-1] &= (coins[:-1] > coins[1:]) | first[1:]
    cut |= first
    at = np.flatnonzero(cut)
    length = np.diff(at, append=len(names))
    place = (np.arange(len(names)) - np.repeat(at, length)).astype(np.uint64)
    summed = np.add.reduceat(_mix(names + place * np.uint64(0x9E3779B97F4A7C15)), at)
    return _mix(summed + length.astype(np.uint64)), owner[at]


def _signatures_of_group(texts: Sequence[str]) -> np.ndarray:
    bins = np.full(len(texts) * BINS, _EMPTY)
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    names, owner = _mix(points.astype(np.uint64) + np.uint64(1)), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    level = 0
    while len(names):
        names, owner = _parse(names, owner)
        level += 1
        if level >= FIRST_LEVEL:
            np.minimum.at(bins, owner * BINS + (names % np.uint64(BINS)).astype(np.int64), names)
            more = np.bincount(owner, minlength=len(texts))[owner] > 1  # a text that is one phrase is done
            names, owner = names[more], owner[more]
    short = (bins >> np.uint64(8)).astype(np.uint16)
    short[short == 0] = 1
    short[bins == _EMPTY] = 0
    return short.reshape(len(texts), BINS)


def signatures(texts: Sequence[str]) -> np.ndarray:
    """One row of :data:`BINS` 16-bit values per text; 0 marks an empty bin."""
    out, at = [np.zeros((0, BINS), np.uint16)], 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= CHARACTERS_AT_ONCE):
            size += len(texts[end])
            end += 1
        out.append(_signatures_of_group(texts[at:end]))
        at = end
    return np.concatenate(out)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of phrases in common, 0 to 1, row by row.

    With J the share of used bins that agree, this is 2J / (1 + J): two texts
    of equal length that share half of their content get about one half.
    Two empty texts are alike.
    """
    used = ((a != 0) | (b != 0)).sum(axis=1)
    same = ((a == b) & (a != 0)).sum(axis=1)
    j = np.where(used == 0, 1.0, same / np.maximum(used, 1))
    return 2 * j / (1 + j)


def _hex(rows: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in rows]


def fingerprint_texts(df: DataFrame, text: str = "text", fingerprint: str = "fingerprint", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and the fingerprint of each whole text, in hexadecimal.

    Equal texts have equal fingerprints; that of a null or empty text is all zeros.
    """

    def start():
        return lambda texts: [pa.array(_hex(signatures([t or "" for t in texts.to_pylist()])), pa.string())]

    return map_column(df, text, keep, [T.StructField(fingerprint, T.StringType())], start)


_RESULT = [
    ("n_chars", pa.int64()),
    ("edited_sha256", pa.string()),
    ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()),
    ("near_edited", pa.float64()),
    ("near_next", pa.float64()),
]
_RESULT_DDL = "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _spliced(text: str, following: str) -> str:
    """The text with its second half replaced by the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(texts: Sequence[str], following: Sequence[str], own: np.ndarray, others: np.ndarray) -> list[pa.Array]:
    edited = [_spliced(t, f) for t, f in zip(texts, following, strict=True)]
    changed = signatures(edited)
    digests = [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]
    columns = [[len(t) for t in texts], digests, _hex(own), _hex(changed), likeness(own, changed), likeness(own, others)]
    return [pa.array(values, kind) for values, (_, kind) in zip(columns, _RESULT, strict=True)]


def edit_stability(df: DataFrame, key: str = "doc_id", text: str = "text", rows_at_once: int = 256) -> DataFrame:
    """How each text's fingerprint compares with an edited copy's and a neighbour's.

    Texts follow each other by descending ``key``, the first after the last.
    The edited copy has its second half replaced by the start of the next
    text.  Rows with a null key are left out; a null text counts as empty.

    Texts are sorted by range, so that neighbours meet within a task.  A task
    passes on its first text and its last row, and those few rows are matched
    in a second step.
    """
    use_checkpoint_root(df.sparkSession)
    kind = df.schema[key].dataType

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        head = None
        ids, texts, own = [], [], np.zeros((0, BINS), np.uint16)
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                more = batch.slice(at, rows_at_once)
                new = [t or "" for t in more.column(1).to_pylist()]
                head = new[0] if head is None else head
                ids, texts, own = ids + more.column(0).to_pylist(), texts + new, np.concatenate([own, signatures(new)])
                n = len(ids) - 1
                none = [pa.nulls(n, pa.int32()), pa.nulls(n, pa.string()), pa.nulls(n, pa.string())]
                yield pa.RecordBatch.from_arrays([pa.array(ids[:n], batch.column(0).type), *_compare(texts[:n], texts[1:], own[:n], own[1:]), *none], names=names)
                ids, texts, own = ids[n:], texts[n:], own[n:]
        if ids:
            nothing = [pa.nulls(1, kind) for _, kind in _RESULT]
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), *nothing, pa.array([part], pa.int32()), pa.array([head]), pa.array(texts)], names=names)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, following = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), *_compare(texts, following, signatures(texts), signatures(following))], names=names[:-3])

    names = [key, *(name for name, _ in _RESULT), "part", "head", "tail"]
    schema = T.StructType([T.StructField(key, kind), *T._parse_datatype_string(f"{_RESULT_DDL}, part int, head string, tail string").fields])
    by_range = df.select(key, text).where(F.col(key).isNotNull()).repartitionByRange(F.desc(key)).sortWithinPartitions(F.desc(key))
    rows = by_range.mapInArrow(within, schema).checkpoint()

    edges = rows.where("part is not null")
    parts = edges.select("part")
    order = Window.orderBy("part")  # one row per task of the step above
    following = parts.select("part", F.coalesce(F.lead("part").over(order), F.first("part").over(order)).alias("next_part"))
    heads = edges.select(F.col("part").alias("next_part"), F.col("head").alias("following"))
    matched = edges.select(key, "part", "tail").join(following, "part").join(heads, "next_part").select(key, "tail", "following")
    result = T.StructType(schema.fields[:-3])
    return rows.where("part is null").select(*result.names).unionByName(matched.mapInArrow(across, result))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints every document and an edited copy of it; see :func:`edit_stability`."""
    return edit_stability(read_table(spark, folder, "documents"))
