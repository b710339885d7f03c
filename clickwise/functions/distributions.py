"""Probabilities that Spark has no function for."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def gamma_tail(a: float, x: float) -> float:
    """The regularized upper incomplete gamma function Q(a, x), for a > 0 and x >= 0.

    Below a + 1 the series for its complement converges fast, above it the continued
    fraction does; both take a number of steps that grows with the square root of a.
    """
    if x <= 0:
        return 1.0
    if math.isinf(x):
        return 0.0
    front = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1:
        term = total = 1 / a
        n = a
        while term > total * 1e-16:
            n += 1
            term *= x / n
            total += term
        return min(1.0, max(0.0, 1 - total * front))
    # Lentz's method for 1 / (x + 1 - a - 1 (1 - a) / (x + 3 - a - ...))
    b, c = x + 1 - a, math.inf
    d = 1 / b
    value = d
    for i in range(1, 1_000_000):
        step = -i * (i - a)
        b += 2
        d = 1 / (step * d + b)
        c = b + step / c
        value *= c * d
        if abs(c * d - 1) < 1e-15:
            break
    return min(1.0, front * value)


def chi_squared_tail(value: str, degrees: str) -> Column:
    """Probability that a chi-squared variable with so many degrees of freedom is at least ``value``; 1 without any."""
    @F.pandas_udf("double")
    def tail(value: pd.Series, degrees: pd.Series) -> pd.Series:
        return pd.Series([gamma_tail(k / 2, x / 2) if k > 0 else 1.0 for x, k in zip(value, degrees)], dtype="float64")

    return tail(value, degrees)
