"""Counts that describe how a text is written, for quality models and rules."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from clickwise.llm.words import Block, around, blocks, repeated, window_hashes, window_starts

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_upper", "n_digits", "n_marks")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

#: What the models see of a text: shares that do not depend on its length.
FEATURES = ("symbols", "upper", "digits", "marks", "same_words", "repeat_words", "dup_lines", "word_length", "line_words", "short")


def _bytes(*chars: int) -> np.ndarray:
    chosen = np.zeros(256, np.int64)
    chosen[list(chars)] = 1
    return chosen


_ONE_EACH = {
    "n_symbols": _bytes(*SYMBOLS),
    "n_upper": _bytes(*range(ord("A"), ord("Z") + 1)),
    "n_digits": _bytes(*range(ord("0"), ord("9") + 1)),
    "n_marks": _bytes(*b"!?"),
}
_WORD_CHARS = np.array([c >= 0xC0 or 0x21 <= c < 0x80 or c < 0x09 or 0x0E <= c < 0x20 for c in range(256)], np.int64)


def count(b: Block) -> dict[str, np.ndarray]:
    """``COUNTS`` of each text of a block."""

    def per_text(each_byte: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(each_byte)])
        return np.diff(upto[b.text_at])

    words = np.diff(b.word_at)
    text = np.repeat(np.arange(b.rows), words)
    hashes = b.hashes()
    start = window_starts(b.word_at, REPEAT_WINDOW)
    twice, _ = repeated(text[start], window_hashes(hashes, start, REPEAT_WINDOW))
    lines, line_text = b.line_hashes()
    per = lambda rows: np.bincount(rows, minlength=b.rows)
    return {
        "n_words": words,
        "word_chars": per_text(_WORD_CHARS[b.data]),
        "n_dup_lines": per(line_text[repeated(line_text, lines)[1]]),
        "n_repeat_words": per(text[around(start[twice], 0, REPEAT_WINDOW, len(text))]),
        "n_lines": per(line_text),
        "n_distinct": words - per(text[repeated(text, hashes)[1]]),
        **{name: per_text(chosen[b.data]) for name, chosen in _ONE_EACH.items()},
    }


def features(c: dict[str, np.ndarray]) -> np.ndarray:
    """One row of ``FEATURES`` per text; all zero but ``short`` for a text without words."""
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    expected = 1 - np.log1p(words) / 16  # longer texts repeat more words
    columns = (
        np.sqrt(c["n_symbols"] / chars), c["n_upper"] / chars, c["n_digits"] / chars, np.sqrt(c["n_marks"] / chars),
        np.maximum(expected - c["n_distinct"] / words, 0) * (c["n_words"] > 0), c["n_repeat_words"] / words,
        c["n_dup_lines"] / np.maximum(c["n_lines"], 1), np.minimum(chars / words, 30) / 10 * (c["n_words"] > 0),
        np.minimum(np.log1p(words / np.maximum(c["n_lines"], 1)), 8) / 8 * (c["n_words"] > 0), np.exp(-c["n_words"] / 20),
    )
    return np.stack(columns, 1).astype(np.float64)


def with_counts(columns: dict[str, pa.DataType], values: Callable[[dict[str, np.ndarray]], list[np.ndarray]]):
    """A function for ``mapInArrow``: all columns but the text, and ``columns`` computed from the counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [name for name in batch.schema.names if name != "text"]
            for b in blocks(batch.column("text")):
                own = batch.slice(b.first_row, b.rows)
                made = [pa.array(v, t) for v, t in zip(values(count(b)), columns.values())]
                yield pa.RecordBatch.from_arrays([*(own.column(n) for n in kept), *made], [*kept, *columns])

    return run
