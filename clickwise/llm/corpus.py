"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.session import written as kept

__all__ = ["kept", "sent_if_small", "table", "with_ids", "without_ids"]

# Small tables are sent to every task up to this number of rows, else joined by a shuffle.
MOST_SENT_ROWS = 2_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sent_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if its counted rows are few; it should have a few numbers a row."""
    return F.broadcast(df) if df.count() <= MOST_SENT_ROWS else df


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``ids``, without moving texts if the ids are few."""
    return docs.join(sent_if_small(ids), "doc_id", "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is null or not in ``ids``."""
    return docs.join(sent_if_small(ids), "doc_id", "left_anti")
