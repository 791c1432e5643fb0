"""Token-id files: a corpus as compressed ids in the order of its keys.

A file is a row of segments, each with a header and blocks of ids:

- ``JSID``, the header's packed size and its CRC-32 (unsigned 32-bit integers,
  little-endian like all numbers here);
- the header, packed with zlib: the numbers of ids in the file before this
  segment, ids, documents, documents without a key, different ids and blocks
  (64 bits each), then every document's key and number of ids (64 bits), the
  different ids and their shares in order-0 predictions, and every block's
  packed size and the CRC-32 of its ids (32 bits);
- the blocks, as :mod:`jobscope.llm.context_coder` writes them.

A segment can be read without those before it, and a block without the other
blocks of its segment.  Files are opened through ``pyarrow.fs``.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobscope.llm.arrow import cached_in_worker, free_memory
from jobscope.llm.chunks import ChunkEncoder, cut_chunks, text_slices
from jobscope.llm.context_coder import BLOCK_IDS, decode_blocks, encode_blocks, order_0_shares
from jobscope.session import fresh_job_folder, use_checkpoint_root
from jobscope.sources.tables import read_table

MAGIC = b"JSID"
#: Bytes of text whose ids make a segment, unless a single text has more.
SEGMENT_BYTES = 4 << 20
_COUNTS = struct.Struct("<6Q")


def _open_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/*", "file:///", path))


# ---- Segments


class Segment(NamedTuple):
    """Documents that follow each other; ``keys`` lacks the first ``keyless`` ones."""

    start: int
    keyless: int
    keys: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def pack_segment(segment: Segment) -> bytes:
    """A segment as it stands in a file; ids are numbers of a vocabulary, so small ones."""
    counts = np.bincount(segment.ids)
    different = np.flatnonzero(counts)
    shares = order_0_shares(counts[different])
    numbers = np.zeros(len(counts), np.int32)
    numbers[different] = np.arange(len(different))
    blocks = encode_blocks(numbers[segment.ids], shares)
    raw = segment.ids.astype("<u4").tobytes()
    checks = [zlib.crc32(raw[at : at + 4 * BLOCK_IDS]) for at in range(0, len(raw), 4 * BLOCK_IDS)]
    columns = [(segment.keys, "<i8"), (segment.lengths, "<i8"), (different, "<u4"), (shares, "<u4"), ([len(b) for b in blocks], "<u4"), (checks, "<u4")]
    counted = _COUNTS.pack(segment.start, len(segment.ids), len(segment.lengths), segment.keyless, len(different), len(blocks))
    header = zlib.compress(counted + b"".join(np.asarray(values).astype(kind).tobytes() for values, kind in columns), 1)
    return b"".join([MAGIC, struct.pack("<II", len(header), zlib.crc32(header)), header, *blocks])


def unpack_segment(data: bytes) -> Segment:
    """Reads a segment back; damaged headers and blocks raise a ``ValueError``."""
    size, check = struct.unpack_from("<II", data, 4)
    packed = data[12 : 12 + size]
    if data[:4] != MAGIC or zlib.crc32(packed) != check:
        raise ValueError("damaged segment header")
    header = zlib.decompress(packed)
    start, n, documents, keyless, different, blocks = _COUNTS.unpack_from(header)
    at, columns = _COUNTS.size, []
    for count, kind in ((documents - keyless, "<i8"), (documents, "<i8"), (different, "<u4"), (different, "<u4"), (blocks, "<u4"), (blocks, "<u4")):
        columns.append(np.frombuffer(header, kind, count, at))
        at += columns[-1].nbytes
    keys, lengths, names, shares, sizes, checks = columns
    ends = 12 + size + np.cumsum(sizes, dtype=np.int64)
    coded = [data[end - length : end] for end, length in zip(ends.tolist(), sizes.tolist())]
    counts = [min(BLOCK_IDS, n - first) for first in range(0, n, BLOCK_IDS)]
    ids = names[np.concatenate([*decode_blocks(coded, counts, shares.astype(np.int64)), np.zeros(0, np.int32)])]
    raw = ids.tobytes()
    for number, check in enumerate(checks.tolist()):
        if zlib.crc32(raw[4 * BLOCK_IDS * number : 4 * BLOCK_IDS * (number + 1)]) != check:
            raise ValueError(f"damaged block {number}")
    return Segment(start, keyless, keys, lengths, ids)


# ---- Encoding with a tokenizer file


class _LibraryChunks:
    """Encodes chunks with the tokenizers library."""

    def __init__(self, source: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(source)
        self.model = self.tokenizer.model.tokenize
        # The characters that stand for bytes in the vocabulary: printable ones for themselves.
        own = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in own]
        self.letters = {b: 256 + i for i, b in enumerate(others)}
        self.space = chr(self.letters[32])

    def __call__(self, chunk: bytes) -> list[int]:
        text = chunk.decode()
        if not text[text[0] == " " :].isalpha():
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        if text.isascii():  # a single word
            symbols = self.space + text[1:] if text[0] == " " else text
        else:
            symbols = chunk.decode("latin-1").translate(self.letters)
        return [t.id for t in self.model(symbols)]


def load_tokenizer(path: str) -> str:
    """A tokenizer file without truncation and padding.

    Only byte-level tokenizers can be used that leave texts as they are and
    have no special tokens that :func:`cut_chunks` would cut.
    """
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    source = tokenizer.to_str()
    parts = json.loads(source)
    cutter = parts["pre_tokenizer"] or {}
    special = [t["content"] for t in parts["added_tokens"]]
    if parts["normalizer"] or cutter.get("type") != "ByteLevel" or cutter["add_prefix_space"] or not cutter["use_regex"]:
        raise ValueError(f"{path}: not a plain byte-level tokenizer")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]) or len(cut_chunks(pa.array(special, pa.string())).index) != len(special):
        raise ValueError(f"{path}: special tokens reach beyond a word")
    return source


# ---- Files

_SEGMENTS = "part int, file string, at bigint, size bigint, n_ids bigint"


def write_id_files(df: DataFrame, tokenizer_path: str, folder: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes whole texts, each followed by ``end_id``, into files under ``folder``.

    ``key`` is an integer column.  Documents stand in its ascending order, those
    without a key first, rows with equal keys by their texts; a null text has
    no ids but the last.  Strings of special tokens in a text count as those
    tokens.  Returns one row per segment: the ``part`` that its file holds of
    the order, ``file``, where it lies, and its number of ids.  A repeated
    task writes another file; only the files that the result names count.
    """
    spark = df.sparkSession
    use_checkpoint_root(spark)
    source = spark.sparkContext.broadcast(load_tokenizer(tokenizer_path))
    name_of_cache = f"token ids {uuid.uuid4()}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory(name_of_cache)
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder = cached_in_worker(name_of_cache, lambda: ChunkEncoder(_LibraryChunks(source.value)))
        system, root = _open_system(folder)
        system.create_dir(root, recursive=True)
        name, rows, at, start = f"{uuid.uuid4().hex}.ids", [], 0, 0
        with system.open_output_stream(f"{root}/{name}") as out:
            while first is not None:
                for part in text_slices(first.column(1), SEGMENT_BYTES):
                    keys, texts = first.column(0)[part], first.column(1)[part]
                    ids, ends = encoder.ids(texts)
                    ids = np.insert(ids, ends, end_id)
                    data = pack_segment(Segment(start, keys.null_count, np.asarray(keys.drop_null()), np.diff(ends, prepend=0) + 1, ids))
                    out.write(data)
                    rows.append((len(data), len(ids)))
                    start += len(ids)
                first = next((b for b in batches if b.num_rows), None)
        sizes, counts = map(np.array, zip(*rows))
        number = np.full(len(rows), TaskContext.get().partitionId(), np.int32)
        columns = [pa.array(number), pa.array([f"{folder}/{name}"] * len(rows)), pa.array(np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "file", "at", "size", "n_ids"])
        free_memory(name_of_cache)

    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))
    return ordered.mapInArrow(write, _SEGMENTS).checkpoint()


def read_id_files(segments: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, ``start``, ``n_tokens`` and its ``token_ids``.

    ``segments`` is what :func:`write_id_files` returned.  ``start`` counts the
    ids of all documents before it; ids are little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        for batch in batches:
            for path, at, size, before in zip(*[c.to_pylist() for c in batch.columns]):
                system, name = _open_system(path)
                with system.open_input_file(name) as file:
                    segment = unpack_segment(file.read_at(size, at))
                ends = np.cumsum(segment.lengths)
                offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
                ids = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(segment.ids)])
                keys = pa.concat_arrays([pa.nulls(segment.keyless, pa.int64()), pa.array(segment.keys)])
                starts = before + segment.start + ends - segment.lengths
                yield pa.RecordBatch.from_arrays([keys, pa.array(starts), pa.array(segment.lengths), ids], names=[key, "start", "n_tokens", "token_ids"])
        free_memory()

    files = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    before = files.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = segments.join(before, "part").select("file", "at", "size", "before")
    spread = placed.repartition(max(1, segments.rdd.getNumPartitions()), "file", "at")
    return spread.mapInArrow(read, f"{key} bigint, start bigint, n_tokens bigint, token_ids binary")


def document_id_files(spark: SparkSession, folder: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes all documents as token-id files under the job folder and reads them back.

    One row per document: ``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of its ids.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    segments = write_id_files(read_table(spark, folder, "documents"), path, fresh_job_folder(spark, "token-ids"), end_id)
    return read_id_files(segments).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
