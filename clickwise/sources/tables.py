"""Read the project's tables from a folder, always with a fixed schema.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.  Fixed
schemas mean no inference pass and a stable plan; column pruning and filter
pushdown still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise import schema as S
from clickwise.sources.lines import parse_lines, quarantine_lines, text_lines

_SCHEMAS = {
    "impressions": S.IMPRESSION_SCHEMA,
    "impression_lines": S.LINE_SCHEMA,
    "models": S.MODELS_SCHEMA,
    "vocabularies": S.VOCABULARY_SCHEMA,
    "logistic_terms": S.TERMS_SCHEMA,
    "forest_nodes": S.NODES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its fixed schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def is_json(path: str) -> bool:
    return path.rstrip("/").endswith((".json", ".jsonl", ".ndjson"))


def malformed_lines(spark: SparkSession, path: str) -> DataFrame | None:
    """Lines of a JSON Lines input that are no JSON object (file_name, line), or nothing for other inputs."""
    return quarantine_lines(text_lines(spark, path)).select("file_name", "line") if is_json(path) else None


def read_impressions(spark: SparkSession, path: str) -> DataFrame:
    """Impressions with the fixed 15-column schema.

    ``path`` is a folder of tables (its ``impressions.parquet`` is read), a
    Parquet dataset, or JSON Lines (``.json``/``.jsonl``), which the collectors
    deliver.  Lines that are no JSON object are no impressions: ``malformed_lines``
    has them.
    """
    p = path.rstrip("/")
    if is_json(p):
        return parse_lines(text_lines(spark, p)).select(*S.IMPRESSION_COLUMNS)
    if p.endswith(".parquet"):
        return spark.read.schema(S.IMPRESSION_SCHEMA).parquet(p)
    return read_table(spark, p, "impressions")


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "impression_lines")
