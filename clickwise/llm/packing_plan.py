"""How many sequences of which make-up hold a given number of pieces of each length.

This is the cutting-stock problem.  Its configuration linear program has one
variable per way to fill a sequence (a configuration) and one constraint per
length: the chosen configurations must hold at least the pieces that exist.
It is solved by multiplicative weights: every length has a weight that falls as
its pieces get covered, a knapsack dynamic program prices the configurations
under these weights, and near-best ones are added in small steps.  The
fractional answer is rounded down, and best fit decreasing places what is left.

Everything here works on the histogram of lengths (at most ``capacity``
numbers), never on pieces, so its cost does not depend on the corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Slots:
    """Where the pieces of each length go, as ranges of ranks among pieces of one length.

    Row i says: pieces of ``length[i]`` with ranks from ``rank[i]`` on fill, ``copies[i]``
    to a sequence, sequences from ``sequence[i]`` on, the first at ``offset[i]``.
    Rows are sorted by length and rank.
    """

    length: np.ndarray
    rank: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        shift = np.int64(1) << 48
        row = np.searchsorted(self.length * shift + self.rank, length * shift + rank, "right") - 1
        nth, copy = np.divmod(rank - self.rank[row], self.copies[row])
        return self.sequence[row] + nth, self.offset[row] + copy * length


def _knapsack(price: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best value for each capacity, and the length to take first (0: leave one token empty)."""
    capacity = len(price) - 1
    best, take = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = best[room - 1::-1] + price[1:room + 1]
        k = int(values.argmax())
        if values[k] > best[room - 1]:
            best[room], take[room] = values[k], k + 1
        else:
            best[room] = best[room - 1]
    return best, take


def _configurations(first: np.ndarray, take: np.ndarray, capacity: int) -> np.ndarray:
    """One row per first length: that length and the best filling of the rest, as counts by length."""
    counts = np.zeros((len(first), capacity + 1), np.int32)
    row = np.arange(len(first))
    counts[row, first] = 1
    room = capacity - first
    while (live := room > 0).any():
        item = take[room[live]]
        counts[row[live], item] += 1
        room[live] -= np.maximum(item, 1)
    counts[:, 0] = 0
    return counts


def fractional(demand: np.ndarray, rounds: int = 60, slack: float = 0.05, step: float = 0.2,
               batch: int = 256, lean: float = 0.3) -> dict[bytes, float]:
    """Configurations (counts by length, as bytes) and how often each is used, by multiplicative weights."""
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    # Lengths too rare to fill a sequence alone would dominate an unbounded knapsack: they stay for best fit.
    lengths = lengths[demand[lengths] * lengths >= capacity]
    used: dict[bytes, float] = {}
    covered = np.zeros(capacity + 1)
    for _ in range(rounds):
        open_ = lengths[covered[lengths] < 1]
        if not len(open_):
            break
        price = np.full(capacity + 1, -np.inf)
        # A token is worth about one at first, more in long pieces (they are harder to place later),
        # and less the larger the share of its length that is already covered.
        price[open_] = open_ * (1 + lean * open_ / capacity) * np.exp(-covered[open_])
        best, take = _knapsack(price)
        value = price[open_] + best[capacity - open_]
        good = open_[value >= (1 - slack) * best[capacity]]
        good = good[np.argsort(covered[good], kind="stable")][:batch]
        counts = np.unique(_configurations(good, take, capacity), axis=0)
        each = np.min(np.where(counts > 0, demand / np.maximum(counts, 1), np.inf), axis=1)
        gain = (counts * each[:, None]).sum(0)[open_] / demand[open_]
        each *= step / max(gain.max(), step)
        covered[open_] += (counts * each[:, None]).sum(0)[open_] / demand[open_]
        for c, x in zip(counts, each):
            used[c.tobytes()] = used.get(c.tobytes(), 0.0) + x
    return used


def _best_fit(left: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Best fit decreasing over a histogram: (counts by length, number of sequences) for all of ``left``."""
    capacity = len(left) - 1
    groups: list[list[tuple[np.ndarray, int]]] = [[] for _ in range(capacity + 1)]  # by free room
    room = np.zeros(capacity + 1, bool)
    for length in np.flatnonzero(left)[::-1]:
        n = int(left[length])
        while n:
            free = length + int(room[length:].argmax())
            if room[free]:
                counts, bins = groups[free].pop()
                room[free] = bool(groups[free])
            else:
                free, counts, bins = capacity, np.zeros(capacity + 1, np.int32), n
            copies = min(free // length, n)
            filled = min(bins, n // copies)
            if bins > filled and not (free == capacity and not counts.any()):
                groups[free].append((counts, bins - filled))
                room[free] = True
            more = counts.copy()
            more[length] += copies
            groups[free - copies * length].append((more, filled))
            room[free - copies * length] = True
            n -= filled * copies
    return [g for same in groups for g in same]


def plan(histogram: np.ndarray) -> tuple[Slots, int]:
    """Slots for ``histogram[length]`` pieces of each length, and the number of sequences.

    ``histogram`` has capacity + 1 entries; entry 0 is ignored.
    """
    left = np.array(histogram, np.int64)
    left[0] = 0
    capacity = len(left) - 1
    chosen: list[tuple[np.ndarray, int]] = []
    for key, x in sorted(fractional(left).items(), key=lambda kv: (-kv[1], kv[0])):
        counts = np.frombuffer(key, np.int32)
        held = counts > 0
        times = min(int(x), int((left[held] // counts[held]).min()))
        if times:
            chosen.append((counts, times))
            left -= times * counts.astype(np.int64)
    chosen += _best_fit(left)
    rows, sequence, rank = [], 0, np.zeros(capacity + 1, np.int64)
    for counts, times in chosen:
        offset = 0
        for length in np.flatnonzero(counts):
            copies = int(counts[length])
            rows.append((length, rank[length], copies, sequence, offset))
            rank[length] += copies * times
            offset += copies * int(length)
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return Slots(*table.T.copy()), sequence
