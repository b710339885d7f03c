"""Exact and approximate quantiles of a numeric column.

Exact quantiles use the nearest-rank rule: the value at rank ceil(p * n) of the
ascending list of the n non-null, non-NaN values, repeats counted.  Spark's
zero-error ``approxQuantile`` gathers every value in one place; here values are
first counted per distinct value (map-side combined, so a value held by a third
of the rows is one row), then ranked with a distributed running total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.running import running_total

QUARTILES = (0.25, 0.5, 0.75)


def _valid(df: DataFrame, column: str) -> DataFrame:
    v = F.col(column)
    return df.select(v.cast("double").alias("_v")).where(v.isNotNull() & ~F.isnan(v))


def exact_quantiles(
    df: DataFrame, column: str, probs: Sequence[float] = QUARTILES, names: Sequence[str] | None = None
) -> DataFrame:
    """One row: ``n`` and one column per probability (``q1``, ``q2``, ...)."""
    names = list(names or [f"q{i + 1}" for i in range(len(probs))])
    counts = _valid(df, column).groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_total(counts, "_c", [F.col("_v").asc()], out="_cum", total="_n")
    picks = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.lit(float(p)) * F.col("_n")), F.col("_v"))).alias(name)
        for p, name in zip(probs, names)
    ]
    return ranked.agg(F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias("n"), *picks)


def approx_quantiles(
    df: DataFrame,
    column: str,
    probs: Sequence[float] = QUARTILES,
    accuracy: int = 10000,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row: exact ``n`` and quantiles with rank error at most n / accuracy.

    ``percentile_approx`` keeps a bounded summary per partition and merges them,
    so it costs one pass and constant memory however large the input is.
    """
    names = list(names or [f"q{i + 1}" for i in range(len(probs))])
    v = _valid(df, column)
    qs = F.percentile_approx("_v", [float(p) for p in probs], accuracy)
    row = v.agg(F.count(F.lit(1)).alias("n"), qs.alias("_qs"))
    return row.select(
        F.col("n").cast("long").alias("n"),
        *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)],
    )


def cut_points(df: DataFrame, column: str = "bidfloor") -> tuple[float | None, float | None, float | None]:
    """The three exact quartiles of ``column`` as driver-side numbers (None when empty).

    Only three numbers reach the driver; they parameterize the bucket expression.
    """
    row = exact_quantiles(df, column).first()
    return (row["q1"], row["q2"], row["q3"])
