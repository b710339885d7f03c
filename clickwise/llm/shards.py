"""Shuffle a corpus that does not fit in memory and cut it into equal shards.

The first pass scatters rows uniformly into memory-sized buckets by a seeded
hash of the document id.  The second shuffles each bucket by Fisher-Yates with
a seed of its own.  Buckets laid end to end are one random permutation of the
corpus, of which each shard gets an equal stretch.  The same seed gives the same
order, also after a lost task is run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.llm.corpus import table
from clickwise.session import new_run_dir

BUCKET_BYTES = 32 << 20


def text_size() -> F.Column:
    """Bytes of the text in UTF-8 (null: none) and one for its end."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` in random order to ``path``, one folder per shard, and return the written table.

    ``slot`` is a row's place in its shard, from 0 without gaps; shards differ by
    at most one row.  Input columns named shard or slot are replaced.  Rows with
    equal or null doc_id are kept.  An empty input gives an empty table.
    """
    docs = docs.drop("shard", "slot")
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(text_size()), F.lit(0))).first()
    buckets = max(1, -(-size // bucket_bytes))
    scattered = docs.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(buckets)))
    counts = np.zeros(buckets + 1, np.int64)
    for bucket, n in scattered.groupBy("_bucket").count().collect():
        counts[bucket + 1] = n
    first = np.cumsum(counts)
    names = docs.columns

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = pa.Table.from_batches(held) if (held := list(batches)) else None
        if not bucket:
            return
        number = bucket["_bucket"][0].as_py()
        order = pa.table({"doc_id": bucket["doc_id"], "row": np.arange(len(bucket))}).sort_by("doc_id")["row"].to_numpy()
        order = np.random.default_rng([seed, number]).permutation(order)
        place = first[number] + np.arange(len(bucket))
        shard = place * shards // rows
        slot = place - -(-shard * rows // shards)
        for i in range(0, len(order), 1000):
            part = bucket.select(names).take(pa.array(order[i:i + 1000]))
            part = part.append_column("slot", pa.array(slot[i:i + 1000], pa.int64()))
            yield from part.append_column("shard", pa.array(shard[i:i + 1000], pa.int32())).combine_chunks().to_batches()

    schema = T.StructType([*docs.schema.fields, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    scattered.repartitionById(buckets, F.col("_bucket").cast("int")).mapInArrow(shuffle, schema).write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts, with each row's place and checksum."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    written = write_shards(docs, new_run_dir(spark, "shards"))
    return written.select(
        "doc_id", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
