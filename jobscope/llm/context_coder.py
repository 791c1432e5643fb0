"""Compresses blocks of token ids by mixing the predictions of three contexts.

Before each id, the two ids before it predict one id (order 2), the last id
alone another (order 1), and the shares of all ids in the segment stand for any
id (order 0).  The code space is divided between the three by weights that
follow how often each was right lately, and a range coder narrows it down to
the id that came.

Every block starts with fresh predictions and weights, so any of them can be
decoded without the others.  Blocks of a segment are coded side by side, one
array element each, which keeps the work in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Ids in a block; a segment's last one may be shorter.
BLOCK_IDS = 1024
#: Contexts of each order that a block tells apart.
_SLOTS = 1 << 9
#: Weights follow one step in so many.
_WEIGHED = 4
# Weights are 16-bit shares: most that one prediction can get, and least.
_MOST, _LEAST = 24_000, 32
_ORDER_0_BITS = 20
_TOTAL_BITS = 26
_LOW = 1 << 32
_WINDOW = 1 << 48


class _Predictions:
    """What every block expects next."""

    def __init__(self, blocks: int):
        self.first = np.arange(blocks, dtype=np.int64) * _SLOTS
        self.states = np.arange(blocks, dtype=np.int64) * 4
        self.after_one = np.full(blocks * _SLOTS, -1, np.int32)
        self.after_two = np.full(blocks * _SLOTS, -1, np.int32)
        self.weight_one = np.full(blocks * 4, 4_000, np.int64)
        self.weight_two = np.full(blocks * 4, 8_000, np.int64)
        self.last = np.zeros(blocks, np.int64)
        self.before_last = np.zeros(blocks, np.int64)

    def next(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids predicted by the last two ids and by the last one."""
        self.one = (self.last & _SLOTS - 1) + self.first
        self.two = (self.last * 0x2F0B + self.before_last * 0x6A35 >> 4 & _SLOTS - 1) + self.first
        return self.after_two.take(self.two, mode="clip"), self.after_one.take(self.one, mode="clip")

    def learn(self, ids: np.ndarray) -> None:
        self.after_one[self.one] = self.after_two[self.two] = ids
        self.before_last, self.last = self.last, ids

    def drop_last_block(self) -> None:
        self.first, self.states, self.last, self.before_last = self.first[:-1], self.states[:-1], self.last[:-1], self.before_last[:-1]

    def follow(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What :meth:`next` predicts at each of some steps whose ids are known."""
        by_two, by_one = np.empty(steps.shape, np.int32), np.empty(steps.shape, np.int32)
        for step, ids in enumerate(steps):
            by_two[step], by_one[step] = self.next()
            self.learn(ids)
        return by_two, by_one

    def weights(self, by_two: np.ndarray, by_one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How much of the code space the two predictions get."""
        self.state = self.states + (by_one >= 0) + ((by_one == by_two) * np.int64(2))
        self.share_two, self.share_one = self.weight_two.take(self.state, mode="clip"), self.weight_one.take(self.state, mode="clip")
        return self.share_two, self.share_one

    def weigh(self, right_two: np.ndarray, right_one: np.ndarray) -> None:
        """Moves the weights used last by whether the predictions were right."""
        blocks, span = len(right_two), _MOST - _LEAST
        for weight, share, right in ((self.weight_two, self.share_two, right_two), (self.weight_one, self.share_one, right_one)):
            share = share.reshape(-1, blocks)[-1]
            weight[self.state.reshape(-1, blocks)[-1]] = share + (right * span + _LEAST - share >> 3)


def order_0_shares(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a fixed sum, each at least 1."""
    total = 1 << _ORDER_0_BITS
    if 2 * len(counts) > total:
        raise ValueError("too many different ids in one segment")
    shares = 1 + counts * (total - len(counts)) // max(1, counts.sum())
    if len(shares):
        shares[np.argmax(shares)] += total - shares.sum()
    return shares


def _active(sizes: np.ndarray, step: int) -> int:
    """Blocks that go on at ``step``; only the last can be shorter."""
    return len(sizes) - (step >= sizes[-1])


def _code_ranges(steps: np.ndarray, shares: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where the code space of each id starts and its size, for all blocks, step by step.

    Weights stay as they are for :data:`_WEIGHED` steps, so that many are worked out at once.
    """
    starts = np.concatenate([[0], np.cumsum(shares)])
    model = _Predictions(steps.shape[1])
    for begin, end in [(0, 1), *((at, at + _WEIGHED) for at in range(1, len(steps), _WEIGHED))]:
        now = steps[begin:end]
        by_two, by_one = model.follow(now)
        two, one = model.weights(by_two, by_one)
        right_two = now == by_two
        right_one = (now == by_one) & ~right_two
        if (end - 1) % _WEIGHED == 0:
            model.weigh(right_two[-1], right_one[-1])
        both = two + one
        unit = (1 << 16) - both >> _ORDER_0_BITS + 16 - _TOTAL_BITS
        start, size = (both << _TOTAL_BITS - 16) + starts.take(now, mode="clip") * unit, shares.take(now, mode="clip") * unit
        hits = (right_two | right_one).ravel().nonzero()[0]
        first, two, one = right_two.ravel()[hits], two.ravel()[hits], one.ravel()[hits]
        start.ravel()[hits] = np.where(first, 0, two) << _TOTAL_BITS - 16
        size.ravel()[hits] = np.where(first, two, one) << _TOTAL_BITS - 16
        yield from zip(start, size)


def encode_blocks(ids: np.ndarray, shares: np.ndarray) -> list[bytes]:
    """One byte string per block of ``ids``, which are numbers below ``len(shares)``."""
    if not len(ids):
        return []
    blocks = -(-len(ids) // BLOCK_IDS)
    sizes = np.full(blocks, BLOCK_IDS)
    sizes[-1] = len(ids) - (blocks - 1) * BLOCK_IDS
    steps = np.zeros((blocks, BLOCK_IDS), np.int64)
    steps.reshape(-1)[: len(ids)] = ids
    steps = np.ascontiguousarray(steps.T)
    codes = _code_ranges(steps, shares)
    most = 2 * BLOCK_IDS + 3
    out = np.zeros(blocks * most, np.int32)
    at = np.arange(blocks) * most
    low, width = np.zeros(blocks, np.int64), np.full(blocks, _WINDOW, np.int64)
    for step, (start, size) in enumerate(codes):
        n = _active(sizes, step)
        part = width[:n] >> _TOTAL_BITS
        low[:n] += part * start[:n]
        width[:n] = part * size[:n]
        todo = (width[:n] < _LOW).nonzero()[0]
        while len(todo):  # twice at most
            rest, places = low[todo], at[todo]
            out[places] = rest >> 32  # may hold a carry for the digit before
            at[todo] = places + 1
            low[todo] = (rest & _LOW - 1) << 16
            width[todo] = wider = width[todo] << 16
            todo = todo[wider < _LOW]
    for shift in (32, 16, 0):
        out[at] = low >> shift if shift == 32 else low >> shift & 0xFFFF
        at += 1
    digits = out.reshape(blocks, most)
    while (carry := digits >> 16).any():
        digits &= 0xFFFF
        digits[:, :-1] += carry[:, 1:]
    lengths = at - np.arange(blocks) * most
    return [row[:n].astype("<u2").tobytes() for row, n in zip(digits, lengths.tolist())]


def decode_blocks(coded: Sequence[bytes], sizes: Sequence[int], shares: np.ndarray) -> list[np.ndarray]:
    """The ids of each of the blocks ``coded``, which hold ``sizes`` ids; only the last may be shorter."""
    if not coded:
        return []
    blocks, sizes = len(coded), np.asarray(sizes)
    data = np.frombuffer(b"".join([*coded, bytes(8)]), "<u2").astype(np.int64)
    at = np.concatenate([[0], np.cumsum([len(c) // 2 for c in coded[:-1]])]).astype(np.int64)
    code = data[at] << 32 | data[at + 1] << 16 | data[at + 2]
    at += 3
    width = np.full(blocks, _WINDOW, np.int64)
    starts = np.concatenate([[0], np.cumsum(shares)])
    owner = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    found = np.zeros((int(sizes[0]), blocks), np.int32)
    model = _Predictions(blocks)
    for step in range(int(sizes[0])):
        if step == sizes[-1]:
            code, width, at = code[:-1], width[:-1], at[:-1]
            model.drop_last_block()
        by_two, by_one = model.next()
        two, one = model.weights(by_two, by_one)
        both = two + one
        part = width >> _TOTAL_BITS
        place = (code / part).astype(np.int64)  # exact below 2**53
        share = place >> _TOTAL_BITS - 16
        right_two = share < two
        right = share < both
        now = np.where(right_two, by_two, by_one)
        start, size = np.where(right_two, 0, two) << _TOTAL_BITS - 16, np.where(right_two, two, one) << _TOTAL_BITS - 16
        other = (~right).nonzero()[0]
        both = both[other]
        unit = (1 << 16) - both >> _ORDER_0_BITS + 16 - _TOTAL_BITS
        both <<= _TOTAL_BITS - 16
        ids = owner.take(((place[other] - both) / unit).astype(np.int64), mode="clip")
        now[other] = ids
        start[other], size[other] = both + starts[ids] * unit, shares[ids] * unit
        found[step, : len(now)] = now
        model.learn(now)
        if step % _WEIGHED == 0:
            model.weigh(right_two, right & ~right_two)

        code -= part * start
        width = part * size
        todo = (width < _LOW).nonzero()[0]
        while len(todo):
            places = at[todo]
            code[todo] = code[todo] << 16 | data.take(places, mode="clip")
            at[todo] = places + 1
            width[todo] = wider = width[todo] << 16
            todo = todo[wider < _LOW]
    return [column[:n] for column, n in zip(np.ascontiguousarray(found.T), sizes.tolist())]
