"""Token ids of many texts, with every distinct stretch of text tokenized once per worker.

A tokenizer that splits texts by a pattern before it merges bytes gives the same
ids if a text is cut where its pattern always cuts: before white space, and
between an alphanumeric character and punctuation.  Natural text repeats the
stretches between such cuts, so looking them up is far cheaper than tokenizing
whole texts.  Arrow finds the distinct ones of a block of texts; what a worker
remembers of them is a hash and their ids, in plain arrays.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from clickwise.llm.words import byte_hashes

# Distinct stretches remembered by one worker, about 40 bytes each; beyond that it starts afresh.
MOST_KNOWN = 1_500_000
# Stretches given to the tokenizer in one call, whose results take far more memory than the ids.
AT_ONCE = 10_000

_WHITE, _JOINED, _LETTER, _PUNCTUATION, _ACCENTS, _ACCENTED = (np.uint8(1 << i) for i in range(6))


def _kinds() -> np.ndarray:
    kind = np.zeros(256, np.uint8)
    white = [0x20, *range(0x09, 0x0E)]
    kind[white] |= _WHITE
    # No cut after these: white space, and bytes that may end a white character beyond ASCII, which would belong to the same run.
    kind[[*white, *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] |= _JOINED
    kind[[i for i in range(128) if chr(i).isalnum()]] |= _LETTER
    # Special tokens such as <|endoftext|> have a bar after a letter and must stay whole.
    kind[[i for i in range(0x21, 0x7F) if not chr(i).isalnum() and chr(i) != "|"]] |= _PUNCTUATION
    # Accented Latin letters are one byte and another from its range, but for two signs.
    kind[0xC3] |= _ACCENTS
    kind[[i for i in range(0x80, 0xC0) if i not in (0x97, 0xB7)]] |= _ACCENTED
    return kind


_KINDS = _kinds()


def stretches(data: np.ndarray, text_at: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The bytes of some texts cut into stretches, an empty one after each text, and the index of each text's first."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        kind = _KINDS[data]
        after, before = kind[1:], kind[:-1]
        letter = (before & _LETTER) != 0
        letter[1:] |= ((kind[:-2] & _ACCENTS) != 0) & ((kind[1:-1] & _ACCENTED) != 0)
        cut[1:-1] = ((after & _WHITE) > (before & _JOINED)) | (((after & _PUNCTUATION) != 0) & letter)
    cut[text_at[:-1]] = True
    cut[-1] = False
    start = np.flatnonzero(cut)
    at = np.sort(np.concatenate([start, text_at[1:], [len(data)]]), kind="stable").astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
    return found, np.searchsorted(start, text_at) + np.arange(len(text_at))


class TextTokenizer:
    """A ``tokenizers`` file applied to many texts at once, with ``end_id`` after each."""

    def __init__(self, file: str, end_id: int = 0):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(1, np.uint64)  # sorted hashes; that of the empty stretch, which ends a text, is 0
        self.start, self.size = np.zeros(1, np.int64), np.ones(1, np.int64)
        self.ids = np.array([self.end_id], np.uint32)

    def _learn(self, hashes: np.ndarray, texts: pa.Array) -> None:
        if len(self.known) + len(hashes) > MOST_KNOWN:
            self._forget()
        ids, sizes = [self.ids], []
        for k in range(0, len(texts), AT_ONCE):
            part = texts[k:k + AT_ONCE].cast(pa.string()).to_pylist()
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        size = np.concatenate(sizes)
        start = len(self.ids) + np.cumsum(size) - size
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, at, hashes[order])
        self.start, self.size = np.insert(self.start, at, start[order]), np.insert(self.size, at, size[order])
        self.ids = np.concatenate(ids)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash is or would be among the known ones, and the indexes of those that are not."""
        order = np.argsort(hashes)  # looking up in order stays in the processor's cache
        at = np.empty(len(hashes), np.int64)
        at[order] = np.searchsorted(self.known, hashes[order])
        return at, np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != hashes)

    def encode(self, data: np.ndarray, text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (uint32), and the number of ids of each; ``text_at`` has the texts' offsets in ``data``."""
        found, first = stretches(data, text_at)
        coded = found.dictionary_encode()
        distinct = coded.dictionary
        hashes = byte_hashes(distinct)
        at, new = self._find(hashes)
        while len(new):  # twice if it starts afresh
            self._learn(hashes[new], distinct.take(pa.array(new)))
            at, new = self._find(hashes)
        at = at[coded.indices.to_numpy()]
        size = self.size[at]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.start[at] - ends[:-1], size) + np.arange(ends[-1])]
        return ids, np.diff(ends[first])


@lru_cache(maxsize=1)
def text_tokenizer(file: str, end_id: int = 0) -> TextTokenizer:
    """The worker's tokenizer for a file; it lives as long as the worker."""
    return TextTokenizer(file, end_id)
