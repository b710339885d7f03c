"""CSV export of scored impressions.

The writer keeps values exactly: no trimming of leading or trailing spaces,
quotes doubled inside quoted fields, null written as nothing and the empty
string as ``""``, so a reader with the same options gets every value back and
can still tell null from empty.  The caller chooses the folder and whether an
existing folder is an error or is replaced; nothing is ever appended silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.schema import EXPORT_COLUMNS
from clickwise.session import written

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header to folder ``path``.

    ``mode`` is 'errorifexists' (default) or 'overwrite'.  ``single_file``
    funnels the rows through one task to get one part file; leave it off for
    large outputs.
    """
    if mode not in ("errorifexists", "error", "overwrite"):
        raise ValueError("mode must be 'errorifexists' or 'overwrite'")
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def _odd_quotes() -> Column:
    """1 if the line has an odd number of quotes, else 0."""
    return (F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2


def _records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of CSV files as one text, headers left out, also where values hold line breaks.

    A line with an odd number of quotes opens or closes such a value.  The blocks of a
    file are read apart, so each starts from the number of these lines in earlier blocks.
    """
    at = F.col("_metadata")
    lines = written(spark.read.text(path, lineSep="\n").select(
        at["file_path"].alias("file"), at["file_block_start"].alias("block"), F.monotonically_increasing_id().alias("n"),
        "value", _odd_quotes().alias("odd")), "csv-lines")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lines.groupBy("file", "block").agg(F.sum("odd").alias("_odd")).select(
        "file", "block", F.coalesce(F.sum("_odd").over(earlier), F.lit(0)).alias("before"))
    in_block = Window.partitionBy("file", "block").orderBy("n")
    placed = lines.join(before, ["file", "block"]).select(
        "*", F.row_number().over(in_block).alias("row"),
        (F.col("before") + F.sum("odd").over(in_block.rowsBetween(Window.unboundedPreceding, 0))).alias("upto"),
    ).where("block > 0 or row > 1")
    part = (F.col("odd") == 1) | (F.col("upto") % 2 == 1)
    parts = F.sort_array(F.collect_list(F.struct("block", "n", "value")))
    joined = placed.where(part).groupBy("file", F.ceil(F.col("upto") / 2)).agg(F.array_join(parts["value"], "\n").alias("value"))
    return placed.where(~part & (F.col("value") != "")).select("value").union(joined.select("value"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType = EXPORT_SCHEMA) -> DataFrame:
    """Read an exported CSV folder back with the export schema, large files by several tasks."""
    # An unquoted empty field is null and a quoted one ("") the empty string;
    # a null marker that cannot occur in the text keeps the two apart.
    opts = CSV_OPTIONS | {"nullValue": "\u0000", "emptyValue": "", "lineSep": "\n"}
    if spark.read.text(path, lineSep="\n").where(_odd_quotes() == 1).isEmpty():  # no value holds a line break
        return spark.read.schema(schema).options(**opts).csv(path)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    record = F.from_csv("value", fields, opts | {"header": "false", "multiLine": "true"})
    return _records(spark, path).select(record.alias("_record")).select("_record.*")
