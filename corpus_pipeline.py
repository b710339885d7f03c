"""Make training sequences from a raw corpus: filter, merge near copies, remove leaks and secrets, pack.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables that a
stage needs besides the documents, and works on all that the stage before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.corpus import kept, table, without_ids
from clickwise.llm.leaks import find_leaks
from clickwise.llm.near_copies import near_copies
from clickwise.llm.packing import pack, tokenizer_file
from clickwise.llm.quality_ranking import KEEP, score_quality, train
from clickwise.llm.secrets import redacted


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality ranking puts above its cut."""
    scores = score_quality(docs, train(table(spark, folder, "documents"), table(spark, folder, "labels")))
    return without_ids(docs, kept(scores.where(F.col("score") < KEEP).select("doc_id"), "rejected"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = near_copies(docs)
    return without_ids(docs, kept(groups.where("component_id <> doc_id").select("doc_id"), "copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(docs, table(spark, folder, "benchmark"))
    return without_ids(docs, kept(leaks.select("doc_id").distinct(), "leaks"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all pieces of all documents in sequences of 2048 tokens."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality", drop_low_quality),
    ("near copies", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each stage's result is written before the next begins."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
