"""Whiten embeddings: project them on the leading components of their covariance, each scaled to variance one.

Sums and the covariance are taken over all rows, centred before multiplying, so
that a large common offset costs no digits.  Only the covariance, whose size does
not depend on the number of rows, reaches the driver, where
:mod:`clickwise.llm.spectrum` finds its leading eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.llm.spectrum import leading
from clickwise.llm.vectors import matrix, summed, usable


@dataclass
class Whitening:
    """A fitted whitening: rows and sums of the fit list, and per component its variance, direction and share."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray  # one column for each component
    explained: np.ndarray

    def apply(self, rows: DataFrame, vector: str = "vector", out: str = "whitened") -> DataFrame:
        """``rows`` with the whitened vector in column ``out``, which replaces a column of that name."""
        rows = rows.drop(out)
        size, names = len(self.sums), rows.columns
        mean = self.sums / max(self.rows, 1)
        scaled = self.directions / np.sqrt(self.variances)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = (matrix(batch.column(vector), size) - mean) @ scaled
                ends = np.arange(len(batch) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, found.ravel())], [*names, out])

        return rows.mapInArrow(project, T.StructType([*rows.schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))]))


def fit(rows: DataFrame, components: int = 8, vector: str = "vector") -> Whitening:
    """Fit a whitening on all ``rows``, whose vectors must be complete (see ``usable``).

    There are fewer components if the vectors vary in fewer directions, and none
    without rows or if all vectors are equal.
    """
    count = rows.count()
    size = len(rows.select(vector).first()[0]) if count else 0
    if not count:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    sums = summed(rows, size, lambda x: x.sum(0), vector)
    mean = sums / count
    covariance = summed(rows, size, lambda x: (x - mean).T @ (x - mean), vector).reshape(size, size) / count
    rounding = 1e-12 * np.abs(mean).max()  # equal vectors may differ so much from their mean
    values, vectors = leading((covariance + covariance.T) / 2, components, rounding**2)
    return Whitening(count, sums, values, vectors, values / np.trace(covariance) if len(values) else values)


def identity_error(whitened: DataFrame, components: int, column: str = "whitened") -> float:
    """Largest difference between the covariance of whitened vectors and the identity; 0 without components."""
    at = [F.col(column)[i] for i in range(components)]
    pairs = [F.abs(F.covar_pop(at[i], at[j]) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return float(whitened.agg(F.array_max(F.array(*pairs))).first()[0] or 0.0) if pairs else 0.0


def whiten(rows: DataFrame, components: int = 8, vector: str = "vector") -> tuple[DataFrame, Whitening]:
    """Rows with a complete vector and their ``whitened`` vector, and the fitted whitening.

    Rows are left out as ``usable`` says; repeated rows count each time.
    """
    rows, _ = usable(rows, vector)
    fitted = fit(rows, components, vector)
    return fitted.apply(rows, vector), fitted
