"""Queries over raw JSON lines: parsing, quarantine, delivery and lateness reports.

Raw lines carry their provenance (file, line number, arrival time).  Parsing is
a narrow projection (see ``clickwise.sources.lines``); the reports aggregate
with map-side combining.  Outputs that the project keeps (quarantine, cleaned
tables) are written under the cluster's shared folder and read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions import cleaning as C
from clickwise.operators.quantiles import cut_points
from clickwise.plans import sql as Q
from clickwise.schema import CLEAN_COLUMNS, LINE_SCHEMA
from clickwise.session import new_run_dir
from clickwise.sources.lines import parse_lines, quarantine_lines
from clickwise.sources.tables import read_lines


def parse_impression_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed impressions with provenance from every line that is one JSON object."""
    return parse_lines(read_lines(spark, root))


def write_quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Write malformed lines to their own Parquet table at ``path`` and return it."""
    q = quarantine_lines(lines)
    q.write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.schema(LINE_SCHEMA).parquet(path)


def quarantine_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line that is not exactly one JSON object, written to a quarantine table."""
    return write_quarantine(read_lines(spark, root), new_run_dir(spark, "quarantine"))


def infer_line_schema(spark: SparkSession, root: str) -> DataFrame:
    """Read raw lines with Spark's JSON reader, letting it infer the schema by a scan.

    The lines are written as a text dataset first, the form collectors deliver,
    and read with default options: malformed lines are kept in ``_corrupt_record``.
    """
    path = new_run_dir(spark, "raw-lines-text")
    read_lines(spark, root).select("line").write.mode("overwrite").text(path)
    return spark.read.json(path)


def redelivered_impids(spark: SparkSession, root: str) -> DataFrame:
    """Impression ids delivered more than once, with delivery count, files and arrival span."""
    parsed = parse_impression_lines(spark, root).where(F.col("impid").isNotNull())
    per_file = parsed.groupBy("impid", "file_name").agg(
        F.count(F.lit(1)).alias("_n"), F.min("arrived_at").alias("_first"), F.max("arrived_at").alias("_last")
    )
    per_id = per_file.groupBy("impid").agg(
        F.sum("_n").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("files"),
        F.min("_first").alias("first_arrived_at"),
        F.max("_last").alias("last_arrived_at"),
    )
    return per_id.where(F.col("deliveries") > 1)


def _arrival_seconds(c: str = "arrived_at") -> Column:
    return F.unix_seconds(F.col(c))


def late_lines_report(spark: SparkSession, root: str, late_after: int = 7200) -> DataFrame:
    """Per UTC arrival day: parsed lines, lines with a timestamp, late lines and late share."""
    parsed = parse_impression_lines(spark, root)
    day = F.date_from_unix_date(F.floor(_arrival_seconds() / F.lit(86400)).cast("int"))
    gap = F.try_subtract(_arrival_seconds(), F.col("timestamp"))
    fraction = F.unix_micros(F.col("arrived_at")) % F.lit(1_000_000)
    late = (gap > late_after) | ((gap == late_after) & (fraction > 0))
    g = parsed.groupBy(day.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("timestamp").alias("timed"),
        F.count_if(late).alias("late"),
    )
    return g.withColumn("late_share", F.try_divide(F.col("late"), F.col("timed")))


def arrival_lag_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of arrival lag per collector."""
    parsed = parse_impression_lines(spark, root).where(F.col("timestamp").isNotNull())
    lag = F.try_subtract(_arrival_seconds(), F.col("timestamp"))
    collector = F.substring_index(F.col("file_name"), "/", 1)
    g = parsed.groupBy(collector.alias("collector")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy).alias("_p"),
    )
    return g.select("collector", "lines", *[F.col("_p")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def clean_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines cleaned as impressions, cut points from the parsed rows themselves."""
    cuts = cut_points(parsed)
    return parsed.select("file_name", "line_no", *C.clean_columns(cuts))


def clean_lines_table(spark: SparkSession, root: str) -> DataFrame:
    """Parse, quarantine, clean and write raw lines as a table partitioned by part of day."""
    lines = read_lines(spark, root)
    out = new_run_dir(spark, "clean-lines")
    write_quarantine(lines, out + "/quarantine")
    cleaned = clean_lines(parse_lines(lines))
    cleaned.write.mode("overwrite").partitionBy("timestamp_disc").parquet(out + "/impressions")
    back = spark.read.schema(cleaned.schema).parquet(out + "/impressions")
    return back.select("file_name", "line_no", *CLEAN_COLUMNS)



# --- reference SQL ----------------------------------------------------------------
# The parsing rules stated with DuckDB's JSON functions: json_valid rejects any text
# after the object, json_type gives each field's JSON type.

def _text_field(name: str) -> str:
    t = f"json_type(line, '$.\"{name}\"')"
    v = f"json_extract_string(line, '$.\"{name}\"')"
    return f"CASE WHEN {t} IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN {v} END AS \"{name}\""


_INT_TYPES = "('BIGINT', 'UBIGINT')"
# DuckDB's parser also accepts a comma before a closing brace or bracket, which is not JSON.
IS_OBJECT_SQL = """CASE WHEN json_valid(line) AND NOT regexp_matches(line, ',\\s*[}\\]]')
    THEN json_type(line) = 'OBJECT' ELSE false END"""

PARSED_LINES_CTE = f"""ok AS (SELECT * FROM impression_lines WHERE {IS_OBJECT_SQL}),
parsed AS (SELECT file_name, line_no, arrived_at,
    {_text_field('impid')},
    CASE WHEN json_type(line, '$.label') = 'BOOLEAN' THEN json_extract_string(line, '$.label') = 'true'
         WHEN json_type(line, '$.label') = 'VARCHAR'
              AND lower(json_extract_string(line, '$.label')) IN ('true', 'false')
         THEN lower(json_extract_string(line, '$.label')) = 'true' END AS label,
    CASE WHEN json_type(line, '$.timestamp') IN {_INT_TYPES}
         THEN TRY_CAST(json_extract_string(line, '$.timestamp') AS BIGINT)
         WHEN json_type(line, '$.timestamp') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(line, '$.timestamp'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(line, '$.timestamp') AS BIGINT) END AS timestamp,
    CASE WHEN json_type(line, '$.bidfloor') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(line, '$.bidfloor') AS DOUBLE)
         WHEN json_type(line, '$.bidfloor') = 'VARCHAR' AND regexp_full_match(
              json_extract_string(line, '$.bidfloor'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(json_extract_string(line, '$.bidfloor') AS DOUBLE) END AS bidfloor,
    {_text_field('os')},
    CASE WHEN json_type(line, '$.size') = 'ARRAY' AND len(list_filter(json_type(line, '$.size[*]'),
              lambda t: t NOT IN ('BIGINT', 'UBIGINT', 'NULL'))) = 0
         THEN CAST(json_extract(line, '$.size') AS BIGINT[]) END AS size,
    CASE WHEN json_type(line, '$.interests') = 'VARCHAR' THEN json_extract_string(line, '$.interests')
         WHEN json_type(line, '$.interests') = 'ARRAY' AND len(list_filter(json_type(line, '$.interests[*]'),
              lambda t: t <> 'VARCHAR')) = 0
         THEN array_to_string(CAST(json_extract(line, '$.interests') AS VARCHAR[]), ',') END AS interests,
    {', '.join(_text_field(c) for c in ['appOrSite', 'exchange', 'media', 'type', 'publisher', 'network', 'city', 'user'])}
  FROM ok)"""

PARSE_IMPRESSION_LINES_SQL = "WITH " + PARSED_LINES_CTE + "\nSELECT * FROM parsed"

QUARANTINE_MALFORMED_LINES_SQL = (
    "SELECT file_name, line_no, arrived_at, line FROM impression_lines WHERE NOT (" + IS_OBJECT_SQL + ")"
)

REDELIVERED_IMPIDS_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT impid, count(*) AS deliveries, count(DISTINCT file_name) AS files,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
  FROM parsed WHERE impid IS NOT NULL GROUP BY impid HAVING count(*) > 1"""

LATE_LINES_REPORT_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_day, count(*) AS lines,
    count(timestamp) AS timed, count(*) FILTER (WHERE epoch(arrived_at) - timestamp > 7200) AS late,
    CASE WHEN count(timestamp) = 0 THEN NULL
         ELSE (count(*) FILTER (WHERE epoch(arrived_at) - timestamp > 7200))::DOUBLE / count(timestamp) END
      AS late_share
  FROM parsed GROUP BY 1"""

CLEAN_LINES_TABLE_SQL = "WITH " + PARSED_LINES_CTE + ", cl AS (" + Q.clean_sql(
    "parsed", extra="t.file_name AS file_name, t.line_no AS line_no,") + ")\nSELECT * FROM cl"
