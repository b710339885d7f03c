"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized once and cut into pieces of at most one sequence.  Only
the histogram of piece lengths (one number per possible length) reaches the
driver, where :mod:`clickwise.llm.packing_plan` decides how sequences are made
up.  Each piece then finds its place from its rank among the pieces of its
length; ranks are counted in hash blocks, so that a length shared by very many
pieces is spread over tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.corpus import kept, table
from clickwise.llm.packing_plan import plan
from clickwise.llm.tokens import text_tokenizer
from clickwise.llm.words import text_bytes
from clickwise.session import shuffle_partitions

SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"
# Texts tokenized at once; longer blocks have fewer distinct words to look up.
BLOCK_BYTES = 2 << 20
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def tokenizer_file(name: str = TOKENIZER) -> str:
    """The tokenizer's path in the folder that every worker finds in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_pieces(docs: DataFrame, file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Tokenize every text and cut it into pieces of at most ``capacity`` ids.

    One row per piece: doc_id, piece (from 0), start (ids of the document before
    it), length, and ids as unsigned 32-bit little-endian integers.  Every
    document ends with ``end_id``, so a null or empty text is one piece of one id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = text_tokenizer(file, end_id)
        for batch in batches:
            for first, data, text_at in text_bytes(batch.column("text"), BLOCK_BYTES):
                ids, sizes = tokenizer.encode(data, text_at)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[row] - start)
                ends = np.concatenate([[0], np.cumsum(length)]) * 4
                held = pa.Array.from_buffers(
                    pa.binary(), len(row), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(first + row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), held],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have doc_id, piece and length.

    Pieces fill each sequence from 0 without gaps.  Sequence ids run from 0.
    Without pieces the result is empty.
    """
    spark = pieces.sparkSession
    pieces = kept(pieces, "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        histogram[length] = n
    slots, _ = plan(histogram)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = slots.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shuffle_partitions(spark))).alias("_block")
    in_blocks = pieces.select("*", block)
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = in_blocks.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        "length", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    own = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    ranked = in_blocks.withColumn("_rank", F.row_number().over(own) - 1).join(offsets, ["length", "_block"])
    return ranked.select(*pieces.columns, place("length", F.col("_rank") + F.col("_before")).alias("_at")).select(
        *pieces.columns, "_at.sequence_id", "_at.offset"
    )


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and its ids (as in ``token_pieces``)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_, p: F.concat(all_, p["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))


def pack(docs: DataFrame, file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = token_pieces(docs, file, capacity)
    return place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return pack(table(spark, folder, "documents"), tokenizer_file())
