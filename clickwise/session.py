"""Helpers around the caller's SparkSession: shared work folders and limits."""

from __future__ import annotations

import json
import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory).  The library never invents a machine-local folder: on a cluster
    such a folder would not be visible to the executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make reliable ``DataFrame.checkpoint()`` usable in this session."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _json_value(v):
    if isinstance(v, datetime):
        return v.isoformat()
    return v


def small_table(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """A DataFrame of a few driver-side rows (model parameters, one-row reports), built JVM-side.

    The rows travel as one JSON literal expanded with ``inline(from_json(...))``,
    so reading them runs no Python tasks.  ``schema`` may be a DDL string.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    names = [f.name for f in schema.fields]
    records = [{n: _json_value(v) for n, v in zip(names, r)} for r in rows]
    text = json.dumps(records, ensure_ascii=False, allow_nan=True)
    parsed = F.from_json(F.lit(text), T.ArrayType(schema), {"allowNonNumericNumbers": "true"})
    return spark.range(1).select(F.inline(parsed)).select(*names)


def read_if_there(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or nothing if there is none."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and written as Parquet under the cluster's shared folder.

    Later steps read the written table, so they all see the same rows, read only
    the columns they need, and survive the loss of an executor.  Spark knows the
    table's size in bytes and chooses joins by it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
