"""Cleaning rules for impressions, as built-in column expressions.

Each rule is a function returning a ``Column`` so that a whole cleaning pass
plans as one projection inside whole-stage code generation; no Python runs per
row.  All rules are defined for every input value, so ANSI mode never raises.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# Parts of the day by UTC hour: [4, 12) morning, [12, 20) afternoon, else night.
MORNING_START, AFTERNOON_START, NIGHT_START = 4, 12, 20

# Whole-value operating-system aliases, applied after lower-casing: spelling -> name.
# The typo 'windosphoneos' is a real spelling in the logs and is kept on purpose.
OS_ALIASES = {
    "black berry": "blackberry",
    "i os": "ios",
    "windowsmobile": "windows mobile",
    "windowsphone": "windows phone",
    "windows phone os": "windows phone",
    "windosphoneos": "windows phone",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_hour(ts: str | Column) -> Column:
    """UTC hour (0-23) of epoch seconds; defined for every bigint, null stays null.

    Uses modular arithmetic on the number, not a timestamp conversion, so the
    session time zone has no effect and absurd values cannot overflow.
    """
    return (F.pmod(_col(ts), F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


def epoch_day(ts: str | Column) -> Column:
    """UTC day number since 1970-01-01 of epoch seconds: floor(ts / 86400), exact for every bigint."""
    return whole_steps(ts, SECONDS_PER_DAY)


def whole_steps(number: str | Column, step: int) -> Column:
    """floor(number / step) in whole numbers, exact and without overflow for every bigint."""
    n = _col(number).cast("long")
    towards_zero = F.call_function("div", n, F.lit(step).cast("long"))
    return F.when((n < 0) & (n % step != 0), towards_zero - 1).otherwise(towards_zero)


def daypart(ts: str | Column) -> Column:
    """'morning', 'afternoon' or 'night' from epoch seconds; null stays null."""
    h = epoch_hour(ts)
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when((h >= MORNING_START) & (h < AFTERNOON_START), F.lit("morning"))
        .when((h >= AFTERNOON_START) & (h < NIGHT_START), F.lit("afternoon"))
        .otherwise(F.lit("night"))
    )


def normalize_os(os: str | Column) -> Column:
    """Full Unicode lower-casing, no trimming, then whole-value aliases."""
    low = F.lower(_col(os))
    expr = None
    by_target: dict[str, list[str]] = {}
    for spelling, target in OS_ALIASES.items():
        by_target.setdefault(target, []).append(spelling)
    for target, spellings in by_target.items():
        cond = low.isin(spellings)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(low)


def quartile_bucket(bidfloor: str | Column, q1, q2, q3) -> Column:
    """Bucket a bid floor by cut points: low, medium, high, very high.

    NaN gives 'undefined' and null gives null.  A value equal to a cut point goes
    to the upper bucket.  With no cut points (all None) only NaN gets a bucket.
    """
    b = _col(bidfloor)

    def cut(q):
        return F.lit(q).cast("double")

    return (
        F.when(F.isnan(b), F.lit("undefined"))
        .when(b < cut(q1), F.lit("low"))
        .when(b < cut(q2), F.lit("medium"))
        .when(b < cut(q3), F.lit("high"))
        .when(b >= cut(q3), F.lit("very high"))
    )


def label_to_int(label: str | Column) -> Column:
    """true -> 1, false -> 0, null -> null."""
    return _col(label).cast("int")


def stringify_size(size: str | Column) -> Column:
    """An integer array as '[a, b]'; null elements as 'null'; null array stays null."""
    s = _col(size)
    return F.when(
        s.isNotNull(),
        F.concat(F.lit("["), F.array_join(s.cast("array<string>"), ", ", "null"), F.lit("]")),
    )


def placeholder(name: str) -> str:
    """The fill value for a missing text value: 'no' + name with its first letter upper-cased."""
    return "no" + name[:1].upper() + name[1:]


def fill_missing(c: str | Column, name: str) -> Column:
    """Replace null with the column's placeholder; empty strings stay."""
    return F.coalesce(_col(c), F.lit(placeholder(name)))


def clean_columns(cuts: Iterable[float | None]) -> list[Column]:
    """Select list turning raw impression columns into the 16 cleaned columns.

    ``cuts`` are the three bid-floor cut points (q1, q2, q3).  Order of the
    output: impid, label, timestamp, bidfloor, os, size, interests, appOrSite,
    exchange, media, type, publisher, network, city, user, timestamp_disc.
    """
    q1, q2, q3 = list(cuts)
    derived = {
        "impid": F.col("impid"),
        "bidfloor": quartile_bucket("bidfloor", q1, q2, q3),
        "os": normalize_os("os"),
        "size": stringify_size("size"),
        "interests": F.col("interests").cast("string"),
        "timestamp_disc": daypart("timestamp"),
    }
    out = []
    for name in [
        "impid", "label", "timestamp", "bidfloor", "os", "size", "interests", "appOrSite",
        "exchange", "media", "type", "publisher", "network", "city", "user", "timestamp_disc",
    ]:
        if name == "label":
            out.append(label_to_int("label").alias("label"))
        elif name == "timestamp":
            out.append(F.col("timestamp").cast("long").alias("timestamp"))
        else:
            expr = derived.get(name, F.col(name))
            out.append(fill_missing(expr, name).alias(name))
    return out
