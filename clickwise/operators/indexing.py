"""Category vocabularies: learn value -> frequency rank, and look indexes up.

A vocabulary ranks each value of a column by its row count, most frequent
first, equal counts by the value's text in code-point order (Spark compares
strings byte-wise in UTF-8, which is code-point order).  Counting is a grouped
aggregation with map-side combining; ranking uses the distributed running
total, so even a column with millions of distinct values is ranked in
parallel.  Lookups are joins that send the frequent values to the rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.operators.running import running_total

# Vocabularies up to this many entries become a literal map inside the expression.
INLINE_VOCABULARY_ROWS = 64
# So many values of a column, the most frequent ones, are sent to every task to look up their indexes.
MOST_SENT_VALUES = 50_000


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, rows) for every value of every column, one scan."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    long = df.select(F.inline(pairs))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def rank_by_frequency(counts: DataFrame, group: str = "column_name", value: str = "value",
                      rows: str = "rows", text: Column | None = None) -> DataFrame:
    """Add ``idx``: 0-based rank by ``rows`` descending, then ``text`` (default the value) ascending."""
    tie = text if text is not None else F.col(value)
    ranked = running_total(
        counts.withColumn("_one", F.lit(1)),
        "_one",
        [F.col(rows).desc(), tie.asc()],
        group_by=[group],
        out="_pos",
    )
    return ranked.withColumn("idx", (F.col("_pos") - 1).cast("int")).drop("_one", "_pos")


def fit_vocabularies(cleaned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, rows, idx) for the given cleaned columns."""
    return rank_by_frequency(value_counts(cleaned, columns)).select(
        "column_name", "value", "rows", "idx"
    )


def vocabulary_sizes(vocab: DataFrame, key: str = "column_name") -> dict[str, int]:
    """Number of entries per vocabulary: one small row per column reaches the driver."""
    return {r[key]: r["n"] for r in vocab.groupBy(key).agg(F.count(F.lit(1)).alias("n")).collect()}


def map_literal(mapping: dict[str, int]) -> Column:
    """A literal string -> double map, passed as one JSON text and folded by the optimizer."""
    text = json.dumps({k: float(v) for k, v in mapping.items()}, ensure_ascii=False)
    return F.from_json(F.lit(text), "map<string,double>")


def attach_indexes(
    df: DataFrame,
    vocab: DataFrame,
    columns: dict[str, str],
    sizes: dict[str, int],
    key: str = "column_name",
) -> DataFrame:
    """Add an index column per ``{input column: output column}`` by joining the vocabulary.

    A value missing from the vocabulary gets the vocabulary's size (the unseen
    slot).  The most frequent values are sent to every task, so no task gathers the
    rows of a frequent value; only rows with rarer ones are dealt out by value.
    """
    out = df
    for col_name, out_name in columns.items():
        size = sizes.get(col_name, 0)
        side = vocab.where(F.col(key) == F.lit(col_name)).select(
            F.col("value").alias("_vk"), F.col("idx").cast("double").alias("_vi")
        )
        sent = side.where(F.col("_vi") < MOST_SENT_VALUES) if size > MOST_SENT_VALUES else side
        out = out.join(F.broadcast(sent), out[col_name] == sent["_vk"], "left").drop("_vk")
        if size > MOST_SENT_VALUES:
            rare = side.where(F.col("_vi") >= MOST_SENT_VALUES).select("_vk", F.col("_vi").alias("_ri"), F.lit(0).cast("long").alias("_rs"))
            # Rows that have their index already match nothing here and are spread by their content.
            out = out.withColumn("_spread", F.when(F.col("_vi").isNull(), 0).otherwise(F.xxhash64(*df.columns).bitwiseOR(F.lit(1).cast("long"))))
            out = out.join(rare, (out[col_name] == rare["_vk"]) & (out["_spread"] == rare["_rs"]), "left")
            out = out.withColumn("_vi", F.coalesce("_vi", "_ri")).drop("_vk", "_ri", "_rs", "_spread")
        out = out.withColumn(out_name, F.coalesce(F.col("_vi"), F.lit(float(size)))).drop("_vi")
    return out
