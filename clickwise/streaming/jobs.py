"""Streaming and incremental jobs over raw lines.

All jobs take a streaming DataFrame of raw lines (see ``line_stream``), an
output folder and a checkpoint folder, and return the started
``StreamingQuery``.  ``trigger`` is passed to ``DataStreamWriter.trigger``:
``{"availableNow": True}`` runs an incremental job over what has arrived and
stops; ``{"processingTime": "1 minute"}`` keeps running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions import cleaning as C
from clickwise.models.saved import SavedModel, score_wide
from clickwise.schema import IMPRESSION_COLUMNS, LINE_SCHEMA
from clickwise.session import read_if_there
from clickwise.sources.lines import PROVENANCE, parse_lines, quarantine_lines

BATCH = "batch_id"


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Raw lines arriving as Parquet files in ``landing``, oldest file first.

    A batch takes at most so many files or about so many bytes.  Every batch has a
    fixed cost, so bytes suit a backlog of many small files.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.parquet(landing)


def spread(lines: DataFrame) -> DataFrame:
    """The lines dealt evenly over all cores by their places.

    A Parquet file is read by as few tasks as it has row groups, often by one, and to
    parse its lines takes many times as long as to read them.
    """
    return lines.repartition(lines.sparkSession.sparkContext.defaultParallelism, "file_name", "line_no")


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def _start(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict,
           mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode).foreachBatch(fn)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Everything written by a per-batch job under ``root`` (the batch id column dropped)."""
    reader = spark.read if schema is None else spark.read.schema(schema.add(BATCH, "long"))
    return reader.parquet(root).drop(BATCH)


# --- each file once ------------------------------------------------------------------

FILES_SCHEMA = "file_name string, lines long, last_arrived_at timestamp, batch_id long"


def each_once(lines: DataFrame) -> DataFrame:
    """The lines without repeats of a file's line number.

    Repeats are looked for by their places alone, and only repeated lines are moved:
    to shuffle and sort all texts takes as long as to parse them.
    """
    place = ["file_name", "line_no"]
    twice = lines.groupBy(*place).count().where("count > 1").select(*[F.col(c).alias(f"_{c}") for c in place])
    if twice.isEmpty():
        return lines
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in place]
    return lines.join(twice, same, "left_anti").union(lines.join(twice, same, "left_semi").dropDuplicates(place))


def _new_lines(batch: DataFrame, batch_id: int, out: str, tables: list[str]) -> DataFrame:
    """The lines of a batch that no earlier batch has taken, each once.

    A file is known by its name, wherever it lands.  Its name is looked up in the
    record of files; only if it was there before, with all or some of its lines, are
    the line numbers in ``tables`` compared.
    """
    spark = batch.sparkSession
    batch = each_once(batch)
    files = read_if_there(spark, f"{out}/loaded_files", FILES_SCHEMA)
    if files is None:
        return batch
    again = files.where(F.col(BATCH) < batch_id).join(batch.select("file_name").distinct(), "file_name", "left_semi").select("file_name").distinct()
    if again.isEmpty():
        return batch
    taken = [
        t.where(F.col(BATCH) < batch_id).select("file_name", "line_no")
        for name in tables if (t := read_if_there(spark, f"{out}/{name}", "file_name string, line_no long, batch_id long")) is not None
    ]
    for t in taken:
        batch = batch.join(t.join(again, "file_name", "left_semi"), ["file_name", "line_no"], "left_anti")
    return batch.select(*[f.name for f in LINE_SCHEMA])


def _start_files(lines: DataFrame, out: str, checkpoint: str, trigger: dict, tables: dict[str, Callable[[DataFrame], DataFrame]]) -> StreamingQuery:
    """Write what each of ``tables`` makes of new lines below ``out``, and record the files they came from.

    Each batch writes to folders of its own, so a batch that is run again after a stop replaces them.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        # Dealt by place, the lines need no further shuffle to look for repeats.
        arrived = new = spread(batch).persist()
        try:
            new = _new_lines(arrived, batch_id, out, list(tables))
            if new is not arrived:
                new = new.persist()
            for name, of in tables.items():
                of(new).write.mode("overwrite").parquet(_batch_path(f"{out}/{name}", batch_id))
            new.groupBy("file_name").agg(
                F.count(F.lit(1)).alias("lines"), F.max("arrived_at").alias("last_arrived_at")
            ).write.mode("overwrite").parquet(_batch_path(out + "/loaded_files", batch_id))
        finally:
            new.unpersist()
            arrived.unpersist()

    return _start(lines, write, checkpoint, trigger)


# --- ingest ------------------------------------------------------------------------


def start_ingest(lines: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Parse arriving lines into ``out/impressions``, malformed ones into ``out/quarantine``,
    and record each batch's files in ``out/loaded_files``.  Each file is loaded once."""
    return _start_files(lines, out, checkpoint, trigger, {"impressions": parse_lines, "quarantine": quarantine_lines})


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The typed impressions table built by ``start_ingest``."""
    return read_batches(spark, out + "/impressions").select(*PROVENANCE, *IMPRESSION_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out + "/quarantine").select(*PROVENANCE, "line")


# --- scoring -----------------------------------------------------------------------


def scored_lines(lines: DataFrame, model: SavedModel) -> DataFrame:
    """Each parsed line scored alone with the model's own cut points and vocabularies."""
    wide = score_wide(parse_lines(lines), [model], keep=["file_name", "line_no"])
    return wide.select(
        "file_name", "line_no", "impid",
        F.col("m0_probability").alias("probability"), F.col("m0_prediction").alias("prediction"),
    )


def start_scoring(lines: DataFrame, model: SavedModel, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append scores of arriving lines to ``out/scores``; each file is scored once and recorded in ``out/loaded_files``."""
    return _start_files(lines, out, checkpoint, trigger, {"scores": lambda new: scored_lines(new, model)})


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out + "/scores")


# --- running aggregates ---------------------------------------------------------------


def _start_updates(agg: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Write each batch's changed groups (update mode) to a per-batch folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out, batch_id))

    return _start(agg, write, checkpoint, trigger, mode="update")


def read_latest(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The current value of every group: its row from the latest batch that changed it."""
    df = spark.read.parquet(out)
    latest = df.groupBy(*keys).agg(F.max(BATCH).alias(BATCH))
    return df.join(latest, [*[df[k].eqNullSafe(latest[k]) for k in keys], df[BATCH] == latest[BATCH]], "left_semi").drop(BATCH)


def _hour_lines(lines: DataFrame, allowed_lateness_hours: int) -> DataFrame:
    """Parsed lines with their event hour and whether they arrived on time."""
    parsed = parse_lines(spread(lines)).where(F.col("timestamp").isNotNull())
    hour_start = F.col("timestamp") - F.pmod("timestamp", F.lit(3600))
    deadline = F.try_add(hour_start, F.lit(3600 + allowed_lateness_hours * 3600))
    seconds = F.unix_seconds("arrived_at")
    on_the_dot = (seconds == deadline) & (F.unix_micros("arrived_at") % 1_000_000 == 0)
    on_time = F.coalesce((seconds < deadline) | on_the_dot, F.lit(False))
    return parsed.select(
        hour_start.alias("hour_start"), "arrived_at", on_time.alias("on_time"),
        (on_time & F.coalesce(F.col("label"), F.lit(False))).alias("click"),
    )


def hourly_clicks(lines: DataFrame, allowed_lateness_hours: int = 6) -> DataFrame:
    """Running totals per event hour: on-time impressions and clicks, and late (dropped) lines.

    A line is on time when it arrives at most ``allowed_lateness_hours`` after its
    hour ends, decided from its own arrival time, so neither the cut into batches nor
    lines slightly out of order change a total.
    """
    rows = _hour_lines(lines, allowed_lateness_hours)
    return rows.groupBy("hour_start").agg(
        F.count_if("on_time").alias("impressions"), F.count_if("click").alias("clicks"),
        F.count_if(~F.col("on_time")).alias("dropped"), F.max("arrived_at").alias("last_arrived_at"))


def start_hourly_clicks(lines: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep the totals of every hour in ``out``: each batch writes the hours that it changed."""
    return _start_updates(hourly_clicks(lines), out, checkpoint, trigger)


def read_hourly_clicks(spark: SparkSession, out: str, allowed_lateness_hours: int = 6) -> DataFrame:
    """Every hour's counts, and ``final`` once its impressions and clicks can no longer change.

    Lines arrive in order of time but for small delays, so an hour is final when the
    latest arrival is past its deadline.  Late lines still add to ``dropped``.
    """
    latest = read_latest(spark, out, ["hour_start"])
    end = latest.agg(F.unix_seconds(F.max("last_arrived_at"))).first()[0]
    final = F.try_add(F.col("hour_start"), F.lit(3600 * (1 + allowed_lateness_hours))) < F.lit(end)
    return latest.select("hour_start", "impressions", "clicks", "dropped", F.coalesce(final, F.lit(False)).alias("final"))


def daypart_click_rate(lines: DataFrame) -> DataFrame:
    """Running click counts by part of day and normalized operating system."""
    parsed = parse_lines(spread(lines)).select(
        C.fill_missing(C.daypart("timestamp"), "timestamp_disc").alias("timestamp_disc"),
        C.fill_missing(C.normalize_os("os"), "os").alias("os"),
        "label",
    )
    return parsed.groupBy("timestamp_disc", "os").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count("label").alias("labelled"),
        F.count_if(F.col("label")).alias("clicks"),
    )


def start_daypart_click_rate(lines: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return _start_updates(daypart_click_rate(lines), out, checkpoint, trigger)


def with_click_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("click_rate", F.try_divide(F.col("clicks"), F.col("labelled")))


# --- deduplication -----------------------------------------------------------------


def _first(cols: list[str]) -> Column:
    order = F.struct("arrived_at", "file_name", "line_no")
    return F.min_by(F.struct(*cols), order)


DEDUP_COLUMNS = ["impid", "file_name", "line_no", "arrived_at", "label", "timestamp", "bidfloor"]


def start_dedup(lines: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep the first delivery of each impid (smallest arrival, then file, then line).

    The first delivery of every impid ever seen stays in the query's state, however
    late a redelivery comes.  Each batch writes the first deliveries of its impids,
    so a redelivered impid writes the same row again and a replayed batch too.
    """
    parsed = parse_lines(spread(lines)).where(F.col("impid").isNotNull())
    first = parsed.groupBy("impid").agg(_first(DEDUP_COLUMNS[1:]).alias("_r")).select("impid", "_r.*")
    return _start_updates(first, out, checkpoint, trigger)


def read_dedup(spark: SparkSession, out: str) -> DataFrame:
    """One row per impid: its first delivery."""
    rows = read_batches(spark, out)
    return rows.groupBy("impid").agg(_first(DEDUP_COLUMNS[1:]).alias("_r")).select("impid", "_r.*").select(*DEDUP_COLUMNS)
