"""Model folders that keep every version, and a record of the one in use.

A model folder has a log, ``in_use.parquet``, with one row for each time that a
model was put into use: where its tables are, its id, and since when.  The last
row counts.  Saving a model into a folder again writes its tables to a new place
first and adds a row afterwards, so a save that stops in between leaves the
earlier model in use, and nothing that a running job reads is overwritten.

Folders that hold model tables directly, such as a shared set of saved models,
have no log and are read as they are.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.session import read_if_there, small_table

LOG_SCHEMA = "folder string, model_id string, since timestamp"


def models_in_use(spark: SparkSession, root: str) -> DataFrame | None:
    """The log of a model folder, or nothing if it has none."""
    return read_if_there(spark, f"{root.rstrip('/')}/in_use.parquet", LOG_SCHEMA)


def new_version(spark: SparkSession, root: str) -> str:
    """A new place for a model's tables in the model folder ``root``; a folder that holds tables directly is refused."""
    root = root.rstrip("/")
    if read_if_there(spark, f"{root}/models.parquet") is not None:
        raise ValueError(f"{root} holds model tables of its own; save to a folder for one model")
    return f"{root}/version-{uuid.uuid4().hex}"


def put_in_use(spark: SparkSession, root: str, folder: str, model_id: str) -> None:
    """From now on the model folder ``root`` stands for model ``model_id``, whose tables are in ``folder``."""
    row = small_table(spark, [(folder, model_id, datetime.now(timezone.utc))], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/in_use.parquet")


def model_in_use(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """(folder, model_id) of the model that ``root`` stands for, or nothing if it has no log."""
    log = models_in_use(spark, root)
    last = log.orderBy(F.desc("since"), "folder").first() if log is not None else None
    return (last["folder"], last["model_id"]) if last else None


def folder_in_use(spark: SparkSession, root: str) -> str:
    """Where the tables of the model in ``root`` are: ``root`` itself if it has no log."""
    last = model_in_use(spark, root)
    return last[0] if last else root
