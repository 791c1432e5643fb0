"""Cuts texts into chunks that a byte-level tokenizer treats on their own.

Such tokenizers start a new word at every single space between two other
characters, around every single line feed, and where punctuation follows a
letter.  Most chunks of a corpus repeat, so it is enough to encode the distinct
ones of a batch and to put the results together by index.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose chunks are told apart at once.
BYTES_AT_ONCE = 2 << 20

# First bytes of the characters beyond ASCII that can be white space.
_SPACE_STARTS = np.zeros(256, bool)
_SPACE_STARTS[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True
# Not the apostrophe, which can belong to what follows, nor marks of special tokens.
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b".,;:!?$%()*+-/=@")] = True


class Chunks(NamedTuple):
    """``distinct`` chunks (binary), ``index`` of each chunk in order, and ``ends``, the number of chunks up to each text's end."""

    distinct: pa.Array
    index: np.ndarray
    ends: np.ndarray


def cut_chunks(texts: pa.Array) -> Chunks:
    """The chunks of whole texts; a null text has none."""
    texts = texts.fill_null("").cast(pa.large_binary())
    limits = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[limits[0] : limits[-1]]
    limits = limits - limits[0]
    at = np.flatnonzero((data == 32) | (data == 10))
    at = at[(at > 2) & (at < len(data) - 1)]
    before, after = data[at - 1], data[at + 1]
    unclear = (before >= 128) & ((data[at - 2] == 0xC2) | _SPACE_STARTS[data[at - 3]])
    at = at[(before > 32) & (after > 32) & ~unclear & ~_SPACE_STARTS[after]]
    starts = np.zeros(len(data) + 1, bool)
    starts[at] = True
    starts[at[data[at] == 10] + 1] = True
    marks = np.flatnonzero(_PUNCTUATION[data])
    marks = marks[marks > 1]
    before = data[marks - 1]
    accented = (data[marks - 2] == 0xC3) & (before >= 128) & (before != 0x97) & (before != 0xB7)  # all but the signs for times and divided
    starts[marks[_LETTERS[before] | accented]] = True
    starts[limits] = True
    offsets = np.flatnonzero(starts)
    chunks = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    coded = chunks.dictionary_encode()
    return Chunks(coded.dictionary, np.asarray(coded.indices), np.searchsorted(offsets, limits[1:]))


def text_slices(texts: pa.Array, most: int = BYTES_AT_ONCE) -> Iterator[slice]:
    """Slices of at most ``most`` bytes, or of one longer text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    start, total = 0, 0
    for at, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield slice(start, at)
            start, total = at, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


class ChunkEncoder:
    """Encodes texts by their distinct chunks, and keeps the chunks' ids for the next texts.

    ``encode`` turns a chunk into its token ids.  Beyond ``most`` kept
    chunks, or 32 times as many bytes of them, only those stay that came up in
    several batches since the last time.
    """

    def __init__(self, encode: Callable[[bytes], Sequence[int]], most: int = 250_000):
        self.encode, self.most = encode, most
        self.places: dict[bytes, int] = {}
        self.kept = pa.array([], pa.large_binary())  # four bytes an id; Arrow gathers them faster than NumPy
        self.batches = np.zeros(0, np.int32)  # in which each chunk came up
        self.size = 0

    def _forget(self) -> None:
        again = self.batches > 1
        if 2 * np.count_nonzero(again) > self.most or self.size > 32 * self.most:
            again[:] = False
        keep = np.flatnonzero(again)
        self.places = {w: i for i, w in enumerate(compress(self.places, again.tolist()))}
        self.kept, self.batches = self.kept.take(pa.array(keep)), np.ones(len(keep), np.int32)
        self.size = sum(map(len, self.places))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and where each text's end."""
        chunks = cut_chunks(texts)
        words = chunks.distinct.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
        if len(self.places) > self.most or self.size > 32 * self.most:
            self._forget()
        places = self.places
        before = len(places)
        known = np.fromiter((places.setdefault(w, len(places)) for w in words), np.int64, len(words))
        new = [words[at] for at in np.flatnonzero(known >= before).tolist()]
        if new:
            try:
                found = self._encoded(new)
            except BaseException:
                for word in new:
                    del places[word]
                raise
            self.kept = pa.concat_arrays([self.kept, found])
            self.batches = np.concatenate([self.batches, np.zeros(len(new), np.int32)])
            self.size += sum(map(len, new))
        self.batches[known] += 1
        ids = self.kept.take(pa.array(known)).take(pa.array(chunks.index))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[chunks.ends] // 4
        return np.frombuffer(ids.buffers()[2] or b"", np.uint32)[: ends[-1] if len(ends) else 0], ends

    def _encoded(self, chunks: list[bytes]) -> pa.Array:
        ids, ends = array("I"), [0]
        for chunk in chunks:
            ids.extend(self.encode(chunk))
            ends.append(len(ids))
        return pa.Array.from_buffers(pa.large_binary(), len(chunks), [None, pa.py_buffer(4 * np.array(ends)), pa.py_buffer(ids)])
