"""Words and word windows of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than ASCII white space (space, tab, line
breaks, vertical tab, form feed).  Texts arrive as Arrow string columns; their
bytes are hashed with prefix sums, so the cost is a few array operations per
byte instead of a Python step per word.  Work is done in blocks of about a
megabyte of text (one longer text makes one longer block), which bounds memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
# With these as separators too, words are plain: letters of any script, without digits and punctuation.
NO_LETTERS = np.zeros(256, bool)
NO_LETTERS[:128] = [not chr(i).isalpha() for i in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base = base
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            steps = np.full(size, self.base, np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(self.base, -1, 1 << 64)
            self.down = np.cumprod(steps, dtype=np.uint64)
        return self.up, self.down


_OF_BYTES = _Powers(0x9E3779B97F4A7C15)
_OF_WORDS = (_Powers(0xD1342543DE82EF95), _Powers(0xAF251AF3B0F025B5))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Position-independent hash of codes[start:end] for every span."""
    up, down = powers.upto(len(codes) + 1)
    prefix = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=prefix[1:])
    return (prefix[ends] - prefix[starts]) * down[starts]


@dataclass
class Block:
    """Some consecutive texts of a batch with their words."""

    first_row: int
    data: np.ndarray  # bytes of all texts
    text_at: np.ndarray  # byte offset of each text, and the end
    start: np.ndarray  # byte offset of each word
    end: np.ndarray
    word_at: np.ndarray  # index of each text's first word, and the end

    @property
    def rows(self) -> int:
        return len(self.text_at) - 1

    def hashes(self, most_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes, or of its first ``most_bytes``."""
        end = self.end if most_bytes is None else np.minimum(self.end, self.start + most_bytes)
        return mix(_spans(_BYTE_CODES[self.data], self.start, end, _OF_BYTES))

    def line_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each line that has a word, and the number of its text."""
        breaks = np.flatnonzero(self.data == 0x0A)
        start = np.unique(np.concatenate([self.text_at[:-1], breaks + 1]))
        start = start[start < len(self.data)]
        end = np.append(start[1:], len(self.data))
        end = end - (self.data[end - 1] == 0x0A)
        has_word = np.searchsorted(self.start, end) > np.searchsorted(self.start, start)
        start, end = start[has_word], end[has_word]
        return mix(_spans(_BYTE_CODES[self.data], start, end, _OF_BYTES)), np.searchsorted(self.text_at, start, "right") - 1


def byte_hashes(column: pa.Array) -> np.ndarray:
    """A 64-bit hash of each value of an Arrow binary column without nulls; an empty value has 0."""
    _, offsets, values = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8)[:at[-1]] if values is not None else np.zeros(0, np.uint8)
    return mix(_spans(_BYTE_CODES[data], at[:-1], at[1:], _OF_BYTES))


def text_bytes(column: pa.Array | pa.ChunkedArray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of an Arrow string column: first row, their bytes, and each one's offset; a null text is empty.

    A part has at most ``most`` bytes, or one longer text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    texts = pc.fill_null(column, "").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, offsets, values = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield row, data[at[row]:at[last]], at[row:last + 1] - at[row]
        row = last


def blocks(column: pa.Array | pa.ChunkedArray, lower: bool = False,
           separators: np.ndarray = _WHITE) -> Iterator[Block]:
    """Cut an Arrow string column into blocks; a null text has no words."""
    for row, data, text_at in text_bytes(column):
        yield _block(row, data, text_at, lower, separators)


def _block(row: int, data: np.ndarray, text_at: np.ndarray, lower: bool, separators: np.ndarray) -> Block:
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = text_at[:-1][np.diff(text_at) > 0]  # a word never runs on into the next text
    opens[edges] = inside[edges]
    closes[edges[1:] - 1] = inside[edges[1:] - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Block(row, data, text_at, start, end, np.searchsorted(start, text_at))


def window_starts(word_at: np.ndarray, size: int) -> np.ndarray:
    """Indexes of the words at which a window of ``size`` words of one text begins."""
    if not len(word_at) or not word_at[-1]:
        return np.zeros(0, np.int64)
    ends = np.repeat(word_at[1:], np.diff(word_at))
    starts = np.arange(word_at[-1])
    return starts[starts + size <= ends]


def window_hashes(hashes: np.ndarray, starts: np.ndarray, size: int | np.ndarray, which: int = 0) -> np.ndarray:
    """Hash of ``size`` consecutive words from each start; ``which`` picks one of two independent functions."""
    return mix(_spans(hashes, starts, starts + size, _OF_WORDS[which]))


def repeated(group: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have a value found twice or more in their group, and which of these are not the first."""
    order = np.lexsort((values, group))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (group[order][1:] == group[order][:-1]) & (values[order][1:] == values[order][:-1])
    twice, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    twice[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return twice, later


def around(start: np.ndarray, before: int, after: int, n: int) -> np.ndarray:
    """Which of n positions lie from ``before`` before to ``after`` after (exclusive) any start."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.maximum(start - before, 0), 1)
    np.add.at(change, np.minimum(start + after, n), -1)
    return np.cumsum(change)[:n] > 0
