"""Files of token ids from which a single short document can be read fast.

A folder holds one file per task, a dictionary and a manifest.  Every document's
ids are compressed by themselves, with a zstandard dictionary trained on a
sample of id arrays, which makes up for what short arrays lack in context.  A
file is

    b"TOKENS01"  SHA-256 of the dictionary  compressed documents  index  length of the index (8 bytes)

where the index is an Arrow stream of each document's doc_id, n_tokens, width
(bytes of an id) and offset.  All numbers are little-endian.  The manifest lists
the files in order with their sums; it is written last, so that files left by
lost or repeated tasks belong to no table.

Spark writes and reads the folder as the data source ``token_files``.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from clickwise.llm.corpus import table
from clickwise.llm.packing import tokenizer_file
from clickwise.llm.tokens import text_tokenizer
from clickwise.llm.words import text_bytes
from clickwise.session import new_run_dir, shuffle_partitions

TOKENIZER = "byte_bpe_50k.json"
MAGIC = b"TOKENS01"
LEVEL = 3
# The dictionary learns from so many documents, and so many ids of each.
SAMPLE_DOCUMENTS, SAMPLE_IDS, DICTIONARY_BYTES = 2000, 4096, 112_640
# Text that goes to one file at most, if documents are of about equal size.
FILE_BYTES = 128 << 20
# Texts, and ids, that are worked on at once.
BLOCK_BYTES = 2 << 20

INDEX = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int8()), ("offset", pa.int64())])


def _serialized(ids: np.ndarray) -> tuple[bytes, int]:
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return ids.astype(f"<u{width}").tobytes(), width


def _encoded(batches: Iterator[pa.RecordBatch], file: str, end_id: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """doc_id and token ids of the texts of some batches; a null text is empty, and ``end_id`` follows each."""
    tokenizer = text_tokenizer(file, end_id)
    for batch in batches:
        for first, data, text_at in text_bytes(batch.column("text"), BLOCK_BYTES):
            ids, sizes = tokenizer.encode(data, text_at)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            yield batch.column("doc_id").slice(first, len(sizes)), [ids[i:j] for i, j in zip(ends[:-1], ends[1:])]


def trained_dictionary(docs: DataFrame, file: str, end_id: int = 0) -> bytes:
    """A dictionary for the ids of texts like those in ``docs``, of which at most ``SAMPLE_DOCUMENTS`` are taken."""
    import zstandard

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _encoded(batches, file, end_id):
            yield pa.RecordBatch.from_arrays([pa.array([_serialized(ids[:SAMPLE_IDS])[0] for ids in found])], ["ids"])

    held = [bytes(r.ids) for r in docs.limit(SAMPLE_DOCUMENTS).mapInArrow(samples, "ids binary").collect()]
    if sum(map(len, held)) < 10 * DICTIONARY_BYTES:  # too little to learn from: the samples themselves
        return b"".join(held)[-DICTIONARY_BYTES:]
    return zstandard.train_dictionary(DICTIONARY_BYTES, held, k=200, d=8).as_bytes()


@dataclass
class Written(WriterCommitMessage):
    """What a task tells about its file."""

    name: str
    documents: int
    tokens: int
    least: int | None
    most: int | None


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _dictionary(content: bytes):
    import zstandard

    return zstandard.ZstdCompressionDict(content) if content else None


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, dictionary: bytes, file: str, end_id: int):
        self.path, self.dictionary, self.file, self.end_id = path.rstrip("/"), dictionary, file, end_id

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        import zstandard
        from pyspark import TaskContext

        store, folder = _place(self.path)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(self.dictionary), write_content_size=True)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.tokens"
        store.create_dir(folder)
        index, at = [], len(MAGIC) + 32
        with store.open_output_stream(f"{folder}/{name}") as out:
            out.write(MAGIC + hashlib.sha256(self.dictionary).digest())
            for doc_id, documents in _encoded(iterator, self.file, self.end_id):
                sizes, widths, offsets = [], [], []
                for ids in documents:
                    content, width = _serialized(ids)
                    offsets.append(at)
                    at += out.write(compressor.compress(content))
                    sizes.append(len(ids))
                    widths.append(width)
                index.append(pa.RecordBatch.from_arrays([doc_id, *map(pa.array, (sizes, widths, offsets))], ["doc_id", "n_tokens", "width", "offset"]).cast(INDEX))
            found = pa.Table.from_batches(index, INDEX)
            held = pa.BufferOutputStream()
            with pa.ipc.new_stream(held, INDEX, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(found)
            content = held.getvalue()
            out.write(content)
            out.write(struct.pack("<Q", len(content)))
        ends = pa.compute.min_max(found["doc_id"])
        return Written(name, len(found), pa.compute.sum(found["n_tokens"], min_count=0).as_py(), ends["min"].as_py(), ends["max"].as_py())

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = _place(self.path)
        store.create_dir(folder)
        files = [vars(m) for m in sorted((m for m in messages if m and m.documents), key=lambda m: m.name)]
        for name, content in (("dictionary", self.dictionary), ("manifest.json", json.dumps(files).encode())):
            with store.open_output_stream(f"{folder}/{name}") as out:
                out.write(content)

    def abort(self, messages: list[Written | None]) -> None:
        store, folder = _place(self.path)
        for m in messages:
            if m:
                store.delete_file(f"{folder}/{m.name}")


class _TokenFile:
    """One file of a table, open for reading."""

    def __init__(self, path: str, name: str):
        import zstandard

        dictionary = _held(path, "dictionary")
        store, folder = _place(path)
        self.file = store.open_input_file(f"{folder}/{name}")
        head = self.file.read_at(len(MAGIC) + 32, 0)
        if head != MAGIC + hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} is no token file of this folder's dictionary")
        size = self.file.size()
        length, = struct.unpack("<Q", self.file.read_at(8, size - 8))
        self.end = size - 8 - length
        self.index = pa.ipc.open_stream(self.file.read_at(length, self.end)).read_all().combine_chunks()
        self.offsets = np.append(self.index["offset"].to_numpy(), self.end)
        self.decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def documents(self, first: int, last: int) -> list[bytes]:
        """The ids of some documents in a row, as unsigned 32-bit integers."""
        at = self.offsets[first:last + 1]
        held = self.file.read_at(int(at[-1] - at[0]), int(at[0]))
        found = []
        for i, j, width in zip(at[:-1] - at[0], at[1:] - at[0], self.index["width"][first:last].to_numpy()):
            content = self.decompressor.decompress(held[i:j])
            found.append(content if width == 4 else np.frombuffer(content, "<u2").astype("<u4").tobytes())
        return found


def _held(path: str, name: str) -> bytes:
    store, folder = _place(path)
    with store.open_input_stream(f"{folder}/{name}") as f:
        return f.read()


def _files(path: str) -> list[dict]:
    return json.loads(_held(path, "manifest.json"))


class _Reader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def partitions(self) -> list[InputPartition]:
        files = _files(self.path)
        starts = np.cumsum([0, *(f["tokens"] for f in files)]).tolist()
        return [InputPartition((f["name"], start)) for f, start in zip(files, starts)] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        name, start = partition.value
        file = _TokenFile(self.path, name)
        sizes = file.index["n_tokens"].to_numpy()
        ends = np.cumsum(sizes)
        row = 0
        while row < len(sizes):
            before = int(ends[row] - sizes[row])
            last = max(row + 1, int(np.searchsorted(ends, before + BLOCK_BYTES // 4, "right")))
            yield pa.RecordBatch.from_arrays(
                [file.index["doc_id"][row:last].combine_chunks(), pa.array(start + ends[row:last] - sizes[row:last]),
                 pa.array(sizes[row:last]), pa.array(file.documents(row, last), pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])
            row = last


class TokenFiles(DataSource):
    """Read and write folders of token files: ``spark.read.format("token_files").load(path)``.

    What is written has doc_id and text, and comes in the order that the files shall have.
    Options are the ``tokenizer`` file, the ``end_id`` after each text and a ``dictionary`` (base64).
    """

    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return "doc_id long, start long, n_tokens long, ids binary"

    def writer(self, schema, overwrite: bool) -> _Writer:
        dictionary = base64.b64decode(self.options.get("dictionary", ""))
        return _Writer(self.options["path"], dictionary, self.options["tokenizer"], int(self.options.get("end_id", 0)))

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder: doc_id, ``start`` (ids of all documents before it), n_tokens and ids."""
    spark.dataSource.register(TokenFiles)
    return spark.read.format("token_files").load(path)


def write_token_files(docs: DataFrame, path: str, file: str, end_id: int = 0) -> DataFrame:
    """Tokenize all ``docs`` and write their ids to the new folder ``path`` in ascending order of doc_id.

    Null ids come first, rows with equal doc_id are all kept, a null text is empty,
    and other columns are ignored.  Returns the table as read back.
    """
    spark = docs.sparkSession
    spark.dataSource.register(TokenFiles)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    some = docs.sample(min(1.0, 1.2 * SAMPLE_DOCUMENTS / max(rows, 1)), seed=0)
    dictionary = trained_dictionary(some, file, end_id)
    files = max(shuffle_partitions(spark), -(-size // FILE_BYTES))
    ordered = docs.repartitionByRange(files, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.write.format("token_files").mode("append").option("tokenizer", file).option("end_id", end_id) \
        .option("dictionary", base64.b64encode(dictionary).decode()).save(path)
    return read_token_files(spark, path)


def document_ids(path: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, from the one place where they are; null if the folder has no such document."""
    path = path.rstrip("/")
    for f in _files(path):
        if f["least"] is not None and f["least"] <= doc_id <= f["most"]:
            found = _TokenFile(path, f["name"])
            row = pa.compute.index(found.index["doc_id"], doc_id).as_py()
            if row >= 0:
                return np.frombuffer(found.documents(row, row + 1)[0], "<u4")
    return None


def documents_as_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back, with a checksum of each one's ids."""
    written = write_token_files(table(spark, folder, "documents"), new_run_dir(spark, "tokens"), tokenizer_file(TOKENIZER))
    return written.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
