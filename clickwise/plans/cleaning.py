"""Cleaning queries: the rules one at a time, the full cleaning pass, and
quartiles of the bid floor.

Cleaning takes two passes over impressions: one to find the exact bid-floor
quartiles (three numbers) and one projection applying every rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions import cleaning as C
from clickwise.operators.quantiles import approx_quantiles, cut_points, exact_quantiles
from clickwise.plans import sql as Q
from clickwise.sources.tables import read_table


def clean(df: DataFrame, cuts: tuple | None = None) -> DataFrame:
    """Clean raw impressions into the 16 cleaned columns.

    ``cuts`` are the bid-floor cut points; by default the exact quartiles of
    ``df`` itself (a saved model passes its own).
    """
    if cuts is None:
        cuts = cut_points(df)
    return df.select(*C.clean_columns(cuts))


def _impressions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "impressions")


def clean_impressions(spark: SparkSession, root: str) -> DataFrame:
    """All cleaning rules over the whole impressions table."""
    return clean(_impressions(spark, root))


CLEAN_IMPRESSIONS_SQL = Q.clean_sql()


def epoch_hour(spark: SparkSession, root: str) -> DataFrame:
    """UTC hour of each impression's epoch-second timestamp."""
    df = _impressions(spark, root)
    return df.select("impid", "timestamp", C.epoch_hour("timestamp").alias("hour"))


EPOCH_HOUR_SQL = (
    "SELECT impid, timestamp, CAST(" + Q.HOUR_SQL.format(c="timestamp")
    + " AS INTEGER) AS hour FROM impressions"
)


def daypart(spark: SparkSession, root: str) -> DataFrame:
    """Part of day (morning, afternoon, night) of each impression."""
    df = _impressions(spark, root)
    return df.select("impid", "timestamp", C.daypart("timestamp").alias("timestamp_disc"))


DAYPART_SQL = (
    "SELECT impid, timestamp, " + Q.daypart_sql("timestamp") + " AS timestamp_disc FROM impressions"
)


def normalize_os(spark: SparkSession, root: str) -> DataFrame:
    """Every raw operating-system spelling with its normalized name and row count."""
    df = _impressions(spark, root)
    counts = df.groupBy(F.col("os").alias("os_raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("os_raw", C.normalize_os("os_raw").alias("os"), "rows")


NORMALIZE_OS_SQL = (
    "SELECT os AS os_raw, " + Q.os_sql("os") + " AS os, count(*) AS rows FROM impressions GROUP BY os"
)


def os_spelling_report(spark: SparkSession, root: str) -> DataFrame:
    """Per normalized operating system: distinct raw spellings and impressions."""
    df = _impressions(spark, root)
    per_spelling = df.groupBy("os").agg(F.count(F.lit(1)).alias("rows"))
    return per_spelling.groupBy(C.normalize_os("os").alias("os")).agg(
        F.count("os").alias("spellings"), F.sum("rows").cast("long").alias("rows")
    )


OS_SPELLING_REPORT_SQL = (
    "SELECT " + Q.os_sql("os") + " AS os, count(DISTINCT os) AS spellings, count(*) AS rows "
    "FROM impressions GROUP BY 1"
)


def exact_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank quartiles of the bid floor."""
    return exact_quantiles(_impressions(spark, root), "bidfloor")


EXACT_QUARTILES_SQL = Q.QUARTILES_SQL.format(src="impressions")


def approx_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Bid-floor quartiles with rank error far below 1% of n, in one bounded-memory pass."""
    return approx_quantiles(_impressions(spark, root), "bidfloor")


def quartile_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Each bid floor with its quartile bucket, cut points from the whole table."""
    df = _impressions(spark, root)
    q1, q2, q3 = cut_points(df)
    return df.select("impid", "bidfloor", C.quartile_bucket("bidfloor", q1, q2, q3).alias("bucket"))


QUARTILE_BUCKET_SQL = (
    "SELECT t.impid, t.bidfloor, " + Q.bucket_sql("t.bidfloor") + " AS bucket FROM impressions t "
    "CROSS JOIN (" + Q.QUARTILES_SQL.format(src="impressions") + ") q"
)


def label_to_int(spark: SparkSession, root: str) -> DataFrame:
    """The click label as 1, 0 or null."""
    df = _impressions(spark, root)
    return df.select("impid", C.label_to_int("label").alias("label_int"))


LABEL_TO_INT_SQL = "SELECT impid, CAST(label AS INTEGER) AS label_int FROM impressions"


def stringify(spark: SparkSession, root: str) -> DataFrame:
    """Ad sizes and interest lists as single text values."""
    df = _impressions(spark, root)
    return df.select(
        "impid",
        C.stringify_size("size").alias("size_text"),
        F.col("interests").cast("string").alias("interests_text"),
    )


STRINGIFY_SQL = (
    "SELECT impid, " + Q.size_sql("size") + " AS size_text, interests AS interests_text FROM impressions"
)

_FILL_COLUMNS = [
    "impid", "os", "interests", "appOrSite", "exchange", "media", "type", "publisher",
    "network", "city", "user",
]


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """Missing text values replaced by a placeholder named after the column."""
    df = _impressions(spark, root)
    return df.select(*[C.fill_missing(c, c).alias(c) for c in _FILL_COLUMNS])


FILL_MISSING_SQL = "SELECT " + ", ".join(
    f"coalesce(\"{c}\", '{C.placeholder(c)}') AS \"{c}\"" for c in _FILL_COLUMNS
) + " FROM impressions"
