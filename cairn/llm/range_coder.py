"""Adaptive range coder for token ids, run over thousands of independent blocks side by side.

Ids are given as symbols: places in the sorted list of ids that occur at all. Three
predictions are mixed for every symbol: the one that last followed the two symbols
before it, the one that last followed the symbol before it, and how often each symbol
occurs in the whole segment. The weights of the three follow how often each was right
so far, apart for how far the first two can be trusted. Every block starts from the
same fresh state, so blocks are coded in lockstep (one array operation moves all of
them by one symbol) and any of them can be read alone.
"""

from __future__ import annotations

import numpy as np

_SLOTS = 512  # remembered contexts of a block, per order
_PLAIN = 18  # bits of the scale of the symbols' overall shares
_SCALE = 8 + _PLAIN  # bits of the shared scale: weights are 256ths
_KEPT = 4  # 256ths that always stay with the overall shares
_DIGIT = np.uint64(24)  # bits written at a time
_LEFT = np.uint64(34)  # bits of the window below the next digit
_LOW = np.uint64((1 << 34) - 1)
_FULL = 1 << 24
_REFRESH = 64
MOST_SYMBOLS = 1 << _PLAIN

# Right guesses of order 2, of order 1 alone, and neither, as assumed before anything is
# known, by how often (0 to 3 times) each guess was right in a row.
_ASSUMED = np.array([[[8 * (a + 0.1), 8 * (4 - a) * (b + 0.1) / 4, 8 * (4 - a) * (4 - b) / 4] for b in range(4)]
                     for a in range(4)]).reshape(16, 3) / 4
_TRUST = np.array([1, 2, 3, 3], np.int32)


def _take(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return values.take(at, mode="clip")  # skips the bounds check of plain indexing


def overall_shares(counts: np.ndarray) -> np.ndarray:
    """Shares of symbols on a scale of 2^18, at least 1 each, from how often each occurs."""
    if len(counts) > MOST_SYMBOLS:
        raise ValueError(f"a segment can hold {MOST_SYMBOLS} different ids, not {len(counts)}")
    shares = 1 + counts * (MOST_SYMBOLS - len(counts)) // max(int(counts.sum()), 1)
    shares[np.argmax(counts)] += MOST_SYMBOLS - shares.sum()
    return shares


class _Model:
    """Predictions and their weights for every block."""

    def __init__(self, blocks: int, shares: np.ndarray):
        self.lane = np.arange(blocks) * _SLOTS
        self.mixes = np.arange(blocks) * 16
        self.guesses = [np.zeros(blocks * _SLOTS, np.int32) for _ in range(2)]
        self.seen = np.tile(_ASSUMED, (blocks, 1))
        self.log = np.zeros((_REFRESH, blocks), np.int64)
        self.key, self.older = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
        self.shares = shares.astype(np.int64)
        self.starts = np.cumsum(self.shares) - self.shares
        self.steps = 0
        self.weigh()

    def weigh(self) -> None:
        """Turn what was right so far into the weights of the two guesses, in 256ths."""
        both = self.seen[:, 0] + self.seen[:, 1]
        room = (254 - _KEPT) / (both + self.seen[:, 2])
        first = (self.seen[:, 0] * room).astype(np.int64) + 1
        self.weights = first | (first + (self.seen[:, 1] * room).astype(np.int64) + 1) << 8

    def predict(self) -> None:
        """Guess the next symbol twice; ``two`` and ``one`` are the ends of their parts of the scale."""
        self.at = [self.lane + (self.key + self.older >> 4 & _SLOTS - 1), self.lane + (self.key >> 5 & _SLOTS - 1)]
        found = [_take(g, a) for g, a in zip(self.guesses, self.at)]
        self.sure = [f & 3 for f in found]
        self.symbols = [f >> 2 for f in found]
        self.mix = self.mixes + (self.sure[0] << 2 | self.sure[1])
        weights = _take(self.weights, self.mix)
        self.two, self.one = weights & 255, weights >> 8

    def part(self, symbols: np.ndarray, second: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of symbols on the shared scale."""
        rest = 256 - self.one
        start = (self.one << _PLAIN) + rest * _take(self.starts, symbols)
        width = rest * _take(self.shares, symbols)
        guessed = np.flatnonzero(second | first)
        if len(guessed):
            two, one, deep = self.two[guessed], self.one[guessed], second[guessed]
            start[guessed] = np.where(deep, 0, two) << _PLAIN
            width[guessed] = np.where(deep, two, one - two) << _PLAIN
        return start.view(np.uint64), width.view(np.uint64)

    def update(self, symbols: np.ndarray, second: np.ndarray, first: np.ndarray) -> None:
        """Learn the symbols; ``first`` tells where order 1 was right and order 2 was not."""
        np.subtract(self.mix * 3 + 2, second * np.int8(2) + first, out=self.log[self.steps % _REFRESH])
        marked = symbols.astype(np.int32) << 2
        self.guesses[0][self.at[0]] = marked + _take(_TRUST, self.sure[0]) * second
        self.guesses[1][self.at[1]] = marked + _take(_TRUST, self.sure[1]) * (symbols == self.symbols[1])
        self.older = self.key * 5
        self.key = symbols * 40503
        self.steps += 1
        if self.steps % _REFRESH == 0:
            self.seen += np.bincount(self.log.ravel(), minlength=self.seen.size).reshape(self.seen.shape)
            self.weigh()


def encode_blocks(symbols: np.ndarray, shares: np.ndarray) -> list[bytes]:
    """Code each row of an array of symbols on its own; ``shares`` come from ``overall_shares``."""
    blocks, size = symbols.shape
    model = _Model(blocks, shares)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, (1 << 58) - 1, np.uint64)
    digits = np.zeros((blocks, size + 1), np.uint32)
    flat, place = digits.ravel(), np.arange(blocks) * (size + 1)
    for x in np.ascontiguousarray(symbols.T):
        x = x.astype(np.int64)
        model.predict()
        second = x == model.symbols[0]
        first = (x == model.symbols[1]) > second
        start, step = model.part(x, second, first)
        width >>= np.uint64(_SCALE)
        low += width * start
        width *= step
        full = np.flatnonzero(width <= _LOW)
        base, at = low[full], place[full]
        flat[at] = base >> _LEFT
        place[full] = at + 1
        low[full] = (base & _LOW) << _DIGIT
        width[full] <<= _DIGIT
        model.update(x, second, first)
    flat[place] = (low + _LOW) >> _LEFT
    while (over := digits >> 24).any():  # a digit that ran over adds one to the digit before it
        digits &= _FULL - 1
        digits[:, :-1] += over[:, 1:]
    written = digits.astype("<u4", copy=False).view(np.uint8).reshape(blocks, size + 1, 4)[:, :, :3]
    ends = place - np.arange(blocks) * (size + 1) + 1
    return [row[:n].tobytes() for row, n in zip(written, ends.tolist())]


def decode_blocks(coded: list[bytes], size: int, shares: np.ndarray) -> np.ndarray:
    """The symbols of blocks of ``size`` symbols, one row each."""
    blocks = len(coded)
    read = np.frombuffer(b"".join(c + bytes(12) for c in coded), np.uint8).reshape(-1, 3).astype(np.uint64)
    digits = np.append(read[:, 0] | read[:, 1] << np.uint64(8) | read[:, 2] << np.uint64(16), np.uint64(0))
    # The window holds two digits and ten bits of a third, so later digits are read ten bits on.
    later = (digits[:-1] << np.uint64(10) | digits[1:] >> np.uint64(14)) & np.uint64(_FULL - 1)
    lengths = np.array([len(c) // 3 + 4 for c in coded])
    place = np.cumsum(lengths) - lengths
    code = digits[place] << _LEFT | digits[place + 1] << np.uint64(10) | digits[place + 2] >> np.uint64(14)
    ends = place + lengths - 2
    place += 2
    model = _Model(blocks, shares)
    by_share = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    width = np.full(blocks, (1 << 58) - 1, np.uint64)
    columns = np.empty((size, blocks), np.int32)
    for row in columns:
        model.predict()
        width >>= np.uint64(_SCALE)
        value = (code // width).view(np.int64)
        weight = value >> _PLAIN
        second = weight < model.two
        first = (weight < model.one) > second
        other = (value - (model.one << _PLAIN)) / (256 - model.one)
        x = _take(by_share, other.astype(np.int64))
        np.copyto(x, model.symbols[1], where=first)
        np.copyto(x, model.symbols[0], where=second)
        row[:] = x
        x = x.astype(np.int64)
        start, step = model.part(x, second, first)
        code -= width * start
        width *= step
        full = np.flatnonzero(width <= _LOW)
        at = place[full]
        code[full] = code[full] << _DIGIT | _take(later, at)
        place[full] = np.minimum(at + 1, ends[full])
        width[full] <<= _DIGIT
        model.update(x, second, first)
    return columns.T
