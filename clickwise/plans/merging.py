"""Merge delivered lines into an impressions table that keeps one row per impression id.

The merged table is a folder with a log of its versions (see ``clickwise.models.folders``).
A merge writes a new version beside the old one and records it at the end, so a merge
that stops in between leaves the old table whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.models.folders import folder_in_use, model_in_use, new_version, put_in_use
from clickwise.plans.lines import PARSED_LINES_CTE
from clickwise.schema import IMPRESSION_COLUMNS
from clickwise.session import new_run_dir, written
from clickwise.sources.lines import lines_without_impid, parse_lines, quarantine_lines
from clickwise.sources.tables import read_lines, read_table, table_path

# Decides between rows of one id: the latest, then a click before no click before no label, then any fixed order.
_ORDER = ["timestamp", "label", *[c for c in IMPRESSION_COLUMNS if c not in ("impid", "timestamp", "label")]]


def latest_versions(impressions: DataFrame) -> DataFrame:
    """One row per impid, its latest, taken whole; rows are combined before the shuffle, so a frequent id is no burden."""
    row = F.max(F.struct(*_ORDER)).alias("_row")
    return impressions.groupBy("impid").agg(row).select("impid", "_row.*").select(*IMPRESSION_COLUMNS)


def merged_impressions(spark: SparkSession, table: str) -> DataFrame:
    """The current version of the merged table ``table``."""
    return read_table(spark, folder_in_use(spark, table), "impressions")


def merge_lines(lines: DataFrame, table: str, start: DataFrame | None = None) -> DataFrame:
    """Merge raw lines into the merged table ``table`` and return its new version.

    ``start`` has the impressions to begin with if there is no version yet.  Malformed lines
    and parsed lines without an impid are kept beside the version that they came with, in
    ``quarantine.parquet`` and ``without_impid.parquet``.  Neither the order of merges
    nor merging the same lines again changes a label or timestamp.
    """
    spark = lines.sparkSession
    old = merged_impressions(spark, table) if model_in_use(spark, table) else start
    folder = new_version(spark, table)
    # Only the few lines to set aside are copied; the others are parsed on their way into the merge.
    aside = written(lines_without_impid(lines), "set-aside")
    quarantine_lines(aside).write.parquet(table_path(folder, "quarantine"))
    parse_lines(aside).write.parquet(table_path(folder, "without_impid"))
    new = parse_lines(lines).where(F.col("impid").isNotNull()).select(*IMPRESSION_COLUMNS)
    latest_versions(new if old is None else old.select(*IMPRESSION_COLUMNS).unionByName(new)).write.parquet(table_path(folder, "impressions"))
    put_in_use(spark, table, folder, "impressions")
    return merged_impressions(spark, table)


def merge_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the delivered lines with the impressions table into one row per impression id."""
    return merge_lines(read_lines(spark, root), new_run_dir(spark, "merged"), read_table(spark, root, "impressions"))


_COLUMNS_SQL = ", ".join(f'"{c}"' for c in IMPRESSION_COLUMNS)
_ORDER_SQL = ", ".join(f'"{c}" DESC NULLS LAST' for c in _ORDER)
MERGE_LINES_JOB_SQL = f"""WITH {PARSED_LINES_CTE},
a AS (SELECT {_COLUMNS_SQL} FROM impressions UNION ALL SELECT {_COLUMNS_SQL} FROM parsed WHERE impid IS NOT NULL)
SELECT {_COLUMNS_SQL} FROM a QUALIFY row_number() OVER (PARTITION BY impid ORDER BY {_ORDER_SQL}) = 1"""
