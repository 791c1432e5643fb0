"""Byte-level BPE encoding and decoding with a rank file.

Texts are cut into pre-tokens by :data:`SPLIT_PATTERN`; inside each, the
adjacent pair with the lowest merge rank is joined until none is left.  The
pairs wait in a hierarchical-bitmap rank queue: one bucket of positions per
rank, and two levels of bitmaps in which find-first-set names the lowest
non-empty bucket.  A merge pushes its two new pairs and leaves outdated
entries to be skipped when popped, so a pre-token of n bytes costs O(n log n)
however long it is.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.llm.arrow import cached_in_worker, map_column
from jobscope.llm.chunks import ChunkEncoder, text_slices
from jobscope.sources.tables import read_table

#: Splits a text into pre-tokens; published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of = len(piece), ranks.get
    ends = list(range(1, n + 1))  # of the token that starts here; also where the next one starts
    before = list(range(-1, n - 1))
    pair_rank = [rank_of(piece[at : at + 2], -1) for at in range(n - 1)]
    pair_rank.append(-1)
    buckets: dict[int, list[int]] = {}
    words: dict[int, int] = {}  # 256 ranks each
    summary = 0  # which words have a bit set
    for at, rank in enumerate(pair_rank):
        if rank in buckets:
            buckets[rank].append(at)
        elif rank >= 0:
            buckets[rank] = [at]
            high = rank >> 8
            words[high] = words.get(high, 0) | 1 << (rank & 255)
            summary |= 1 << high
    while summary:
        high = (summary & -summary).bit_length() - 1
        word = words[high]
        rank = high << 8 | (word & -word).bit_length() - 1
        bucket = buckets[rank]
        at = heappop(bucket)
        if not bucket:
            del buckets[rank]
            words[high] = word = word & (word - 1)
            if not word:
                summary &= summary - 1
        if pair_rank[at] != rank:
            continue  # one of the two tokens has been merged meanwhile
        gone = ends[at]
        ends[at] = end = ends[gone]
        pair_rank[gone] = pair_rank[at] = -1
        if end < n:
            before[end] = at
        for left in (before[at], at):
            if left < 0 or (middle := ends[left]) >= n:
                continue
            pair_rank[left] = rank = rank_of(piece[left : ends[middle]], -1)
            if rank in buckets:
                heappush(buckets[rank], left)
            elif rank >= 0:
                buckets[rank] = [left]
                high = rank >> 8
                words[high] = words.get(high, 0) | 1 << (rank & 255)
                summary |= 1 << high
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return ids


class BytePairEncoder:
    """Encodes and decodes whole arrays of texts with the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._pre_tokens = regex.compile(SPLIT_PATTERN).findall
        self._chunks = ChunkEncoder(self._encode_chunk)
        tokens = [None] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.large_binary())

    def _encode_chunk(self, chunk: bytes) -> list[int]:
        text = chunk.decode()
        if text.isalpha() or text[0] == " " and text[1:].isalpha():
            return merge_pairs(chunk, self.ranks)
        return [i for word in self._pre_tokens(text) for i in merge_pairs(word.encode(), self.ranks)]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        ids, ends = self._chunks.ids(texts)
        return _binaries(ids.astype("<u4"), 4 * ends)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each value's ids stand for."""
        ids = ids.fill_null(b"").cast(pa.large_binary())
        limits = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset : ids.offset + len(ids) + 1]
        if (limits % 4 != limits[0] % 4).any():
            raise ValueError("token ids must take four bytes each")
        whole = np.frombuffer(ids.buffers()[2] or b"", np.uint8)[limits[0] : limits[-1]].copy().view("<u4")
        tokens = self._tokens.take(pa.array(whole))
        if tokens.null_count:
            raise ValueError("token ids outside the vocabulary")
        places = np.frombuffer(tokens.buffers()[1], np.int64)[tokens.offset :]
        return _binaries(np.frombuffer(tokens.buffers()[2] or b"", np.uint8), places[(limits[1:] - limits[0]) // 4])


def _binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values that lie end to end in ``data``."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _encoder(name: str, ranks) -> BytePairEncoder:
    """One encoder per Python worker and rank file, so caches outlive tasks."""
    return cached_in_worker(name, lambda: BytePairEncoder(ranks.value))


def _shared_ranks(spark: SparkSession, path: str):
    ranks = load_ranks(path)
    name = hashlib.sha256(repr((len(ranks), sorted(ranks.items())[:: max(1, len(ranks) // 997)])).encode()).hexdigest()
    return name, spark.sparkContext.broadcast(ranks)


def encode_texts(
    df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns and the token ids of each whole text, as binary.

    Ids are little-endian unsigned 32-bit integers in one binary value.  A
    null or empty text has none.  Special tokens are ordinary text.
    """
    name, ranks = _shared_ranks(df.sparkSession, ranks_path)

    def start():
        encode = _encoder(name, ranks).encode
        return lambda texts: [encode(texts)]

    return map_column(df, text, keep, [T.StructField(ids, T.BinaryType())], start, name, text_slices)


def decode_ids(
    df: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns and the bytes that the ids stand for (null: none).

    Ids cut from a longer text can start or end inside a character, hence
    bytes and not text.  An incomplete id or one outside the vocabulary raises an error.
    """
    name, ranks = _shared_ranks(df.sparkSession, ranks_path)

    def start():
        decode = _encoder(name, ranks).decode
        return lambda values: [decode(values)]

    return map_column(df, ids, keep, [T.StructField(decoded, T.BinaryType())], start, name, text_slices)


def encoding_digests(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encodes every document and decodes it again; digests of both directions.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` and
    ``decoded_sha256`` (which equals the digest of the text itself).
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read_table(spark, folder, "documents"), path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        "token_ids",
    )
    return decode_ids(encoded, path, keep=("doc_id", "n_tokens", "ids_sha256")).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
