"""Sets of word shingles as sorted arrays of 64-bit hashes.

Words are runs of characters other than space and tab to carriage return,
with A-Z lower-cased.  A text of five words or more has the set of its
distinct five-word shingles, a shorter one its whole sequence as a single
shingle, and one without words the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE = 5
#: Bytes hashed together; a longer text is hashed on its own.
BYTES_AT_ONCE = 1 << 18

_random = np.random.default_rng(5)
_BYTES = _random.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]  # A-Z hash like a-z
_WORDS = _random.integers(1, 2**63, SHINGLE, np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _grown_powers(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, factor in enumerate((_STEP, _BACK)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash; ``data`` ends with a space."""
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(space) and not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    power, back = _grown_powers(max(len(data), BYTES_AT_ONCE))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * power[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def _sets(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    starts, words = _words(data)
    limits = np.cumsum([len(t) + 1 for t in texts])
    ends = np.searchsorted(starts, limits)
    n = max(0, len(words) - SHINGLE + 1)
    shingles = np.zeros(n, np.uint64)
    for i, factor in enumerate(_WORDS):
        shingles += words[i : i + n] * factor
    shingles = mix(shingles)
    begin = 0
    for end in ends.tolist():
        if end - begin >= SHINGLE:
            yield np.unique(shingles[begin : end - SHINGLE + 1])
        elif end > begin:
            yield mix(np.array([sum(int(w) * int(f) for w, f in zip(words[begin:end], _WORDS)) + end - begin & 2**64 - 1], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
        begin = end


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The set of each text, in ascending order of hashes."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(data) >= BYTES_AT_ONCE:
            yield from _sets(group)
            group, size = [], 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield from _sets(group)
