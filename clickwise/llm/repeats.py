"""Remove passages that repeat an earlier document, word for word.

A passage is a window of ``min_words`` consecutive words.  Comparing every window
of the corpus would shuffle one row per word, so candidates are found by anchors
first: short windows that start at positions of a difference cover.  For any two
positions, some shift below the cover's period moves both onto the cover, so two
equal passages always share an aligned anchor.  Only windows around shared
anchors are then compared in full, each with the smallest document that has it.
No pairs of documents are formed, so a passage in very many documents costs one
row for each of them.  Whole copies of a document are set aside before the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.llm.corpus import kept, sent_if_small, table, with_ids, without_ids
from clickwise.llm.words import Block, around, blocks, window_hashes, window_starts

MIN_WORDS = 50
PERIOD = 31
# Every difference modulo 31 is the difference of two of these numbers.
COVER = (1, 5, 11, 24, 25, 27)


def _anchors(b: Block, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the anchor windows of a block."""
    on_cover = np.isin(np.arange(PERIOD), COVER)
    start = window_starts(b.word_at, size)
    text = np.searchsorted(b.word_at, start, "right") - 1
    start = start[on_cover[(start - b.word_at[text]) % PERIOD]]
    return start, window_hashes(hashes, start, size)


def _per_text(b: Block, start: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row number in the batch and the columns, without repeats within a text."""
    text = np.searchsorted(b.word_at, start, "right") - 1
    order = np.lexsort((columns[0], text))
    text, first = text[order], columns[0][order]
    new = np.ones(len(order), bool)
    new[1:] = (text[1:] != text[:-1]) | (first[1:] != first[:-1])
    return (b.first_row + text[new], *[c[order][new] for c in columns])


def _listed(column: pa.Array, b: Block) -> tuple[np.ndarray, np.ndarray]:
    """Values of the block's lists (null: none) and the number of each one's text."""
    lists = column.slice(b.first_row, b.rows)
    sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.repeat(np.arange(b.rows), sizes)


def _marked(b: Block, start: np.ndarray, hashes: np.ndarray, column: pa.Array) -> np.ndarray:
    """Which windows have a hash that is listed for their own text."""
    values, text = _listed(column, b)
    if not len(values):
        return np.zeros(len(start), bool)
    own = np.searchsorted(b.word_at, start, "right") - 1
    salt = np.uint64(0x9E3779B97F4A7C15)
    return np.isin(hashes ^ (own.astype(np.uint64) * salt), values ^ (text.astype(np.uint64) * salt))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every word of a passage that also starts in a document with a smaller doc_id.

    Passages are looked for in the texts as given, not in what is left of them.
    Returns all columns with ``text`` replaced by the words left, joined by one
    space, and with ``n_words`` and ``n_removed`` (columns of these names are
    replaced).  A null text counts as empty.  Rows with null doc_id stay whole;
    rows that share a doc_id count as one document.
    """
    size = min_words - PERIOD + 1
    if size < 1:
        raise ValueError(f"passages need at least {PERIOD} words")
    docs = docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")}).drop("n_words", "n_removed")
    texts = docs.select("doc_id", "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column("text")):
                row, h = _per_text(b, *_anchors(b, b.hashes(), size))
                yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), batch.column("doc_id").take(pa.array(row))], ["h", "doc_id"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column("text")):
                hashes = b.hashes()
                start, h = _anchors(b, hashes, size)
                near = around(start[_marked(b, start, h, batch.column("shared"))], PERIOD - 1, 1, len(hashes))
                start = window_starts(b.word_at, min_words)
                start = start[near[start]]
                row, h, g = _per_text(b, start, *(window_hashes(hashes, start, min_words, which) for which in (0, 1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h.view(np.int64)), pa.array(g.view(np.int64)), batch.column("doc_id").take(pa.array(row))], ["h", "g", "doc_id"]
                )

    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column("text")):
                start = window_starts(b.word_at, min_words)
                copy = pc.fill_null(batch.column("copy"), False).to_numpy(zero_copy_only=False)[b.first_row:b.first_row + b.rows]
                marked = _marked(b, start, window_hashes(b.hashes(), start, min_words), batch.column("repeated"))
                found = start[marked | copy[np.searchsorted(b.word_at, start, "right") - 1]]
                gone = around(found, 0, min_words, len(b.start))
                left, removed = [], []
                for i, j, p, q in zip(b.word_at[:-1], b.word_at[1:], b.text_at[:-1], b.text_at[1:]):
                    words = b.data[p:q].tobytes().split()
                    if out := int(gone[i:j].sum()):
                        words = [words[k] for k in np.flatnonzero(~gone[i:j])]
                    left.append(b" ".join(words).decode())
                    removed.append(out)
                own = batch.slice(b.first_row, b.rows)
                columns = [pa.array(left, pa.string()) if name == "text" else own.column(name) for name in names]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(np.diff(b.word_at), pa.int64()), pa.array(removed, pa.int64())], [*names, "n_words", "n_removed"]
                )

    known = texts.where(F.col("doc_id").isNotNull())
    digest = known.select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest"), F.octet_length("text").alias("size"))
    firsts = digest.groupBy("digest", "size").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = kept(digest.join(firsts, ["digest", "size"]).where("doc_id > first").select("doc_id"), "copies")
    known = without_ids(known, copies)

    found = known.mapInArrow(anchors, "h long, doc_id long")
    shared = found.groupBy("h").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    shared = sent_if_small(kept(shared.select("h"), "anchors"))
    near = kept(found.join(shared, "h", "left_semi").groupBy("doc_id").agg(F.collect_list("h").alias("shared")), "near")
    # The lists of anchors grow with the texts, so they meet them by a shuffle; only texts that have one are moved.
    compared = with_ids(known, near.select("doc_id")).join(near, "doc_id").select("text", "doc_id", "shared").mapInArrow(windows, "h long, g long, doc_id long")
    earliest = compared.groupBy("h", "g").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeated = (
        compared.join(earliest.select("h", "g", "first"), ["h", "g"]).where("doc_id > first")
        .groupBy("doc_id").agg(F.collect_list("h").alias("repeated"), F.lit(False).alias("copy"))
        .union(copies.select("doc_id", F.array().cast("array<long>"), F.lit(True)))
    )
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return docs.join(repeated, "doc_id", "left").select(*names, "repeated", "copy").mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier documents, and a digest of the rest."""
    cut = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
