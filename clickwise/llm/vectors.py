"""Embedding columns as numpy matrices, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_numbers(vector: str | Column, scale: int) -> Column:
    """An embedding in steps of 1 / ``scale``, rounded down, as longs; entries that are no finite number become null."""
    def whole(entry: Column) -> Column:
        entry = entry.cast("double")
        return F.when(~F.isnan(entry) & (F.abs(entry) < float("inf")), F.floor(entry * scale).cast("long"))

    return F.transform(vector, whole)


def usable(rows: DataFrame, vector: str = "vector") -> tuple[DataFrame, int]:
    """Rows whose vector is complete, and its length.

    A vector that is null, empty, shorter than the longest or has an entry that is
    null or no finite number leaves its row out.
    """
    size = rows.agg(F.coalesce(F.max(F.size(vector)), F.lit(0))).first()[0]
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    return rows.where((F.size(vector) == size) & F.lit(size > 0) & finite), max(size, 0)


def matrix(column: pa.Array, size: int, dtype: type = np.float64) -> np.ndarray:
    """One row for each vector of an Arrow list column without nulls."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(-1, size)


def summed(rows: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray], vector: str = "vector") -> np.ndarray:
    """The sum over all rows of what ``of`` gives for a matrix of vectors, an array of any shape but one shape.

    Each task adds up its own; the tasks' arrays are then added number by number in
    Spark, so only one array reaches the driver.
    """
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = of(matrix(batch.column(0), size)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    found = rows.select(F.col(vector).cast("array<double>")).mapInArrow(added, "place long, value double")
    found = found.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")
    return found["value"].to_numpy()
