"""Streams give the same result however their lines are cut into batches, and take each file once."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from clickwise.schema import LINE_SCHEMA
from clickwise.streaming import jobs as J

NOON = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)


def _line(file, n, arrived, **fields):
    # Made-up deliveries.
    body = ", ".join(f'"{k}": {v}' for k, v in fields.items())
    return (file, n, arrived, "{" + body + "}")


def _run(spark, batches, tmp_path, start):
    """Land each batch as a file and run over it before the next one lands."""
    landing, out, checkpoint = (f"{tmp_path}/{d}" for d in ("landing", "out", "checkpoint"))
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{landing}/{k}")
        q = start(J.line_stream(spark, landing + "/*/*.parquet"), out, checkpoint, {"availableNow": True})
        q.awaitTermination()
    return out


@pytest.mark.parametrize("size", [12, 4, 5])
def test_hourly_clicks_do_not_depend_on_batches(spark, tmp_path, size):
    second = int(NOON.timestamp())
    late = timedelta(hours=7, microseconds=1)
    arrivals = [NOON] * 7 + [NOON - timedelta(seconds=5), NOON + timedelta(hours=7), NOON + late, NOON, NOON + late * 2]
    rows = [_line("a", i, t, timestamp=second + i, label="true" if i % 2 else "false") for i, t in enumerate(arrivals)]
    out = _run(spark, [rows[i:i + size] for i in range(0, 12, size)], tmp_path, J.start_hourly_clicks)
    assert [tuple(r) for r in J.read_hourly_clicks(spark, out).collect()] == [(second, 10, 4, 2, True)]


def test_each_file_is_loaded_once(spark, tmp_path):
    one = [_line("a", i, NOON, impid=f'"{i}"') for i in range(3)] + [("a", 3, NOON, "<html>")]
    two = [_line("b", 0, NOON, impid='"b0"')]
    more = [_line("a", 9, NOON, impid='"a9"')]
    out = _run(spark, [one + one, two + one, more + one[:2] + two], tmp_path, J.start_ingest)
    assert sorted(r.impid for r in J.read_ingested(spark, out).collect()) == ["0", "1", "2", "a9", "b0"]
    assert [(r.file_name, r.line_no) for r in J.read_quarantine(spark, out).collect()] == [("a", 3)]


def test_only_repeated_lines_are_moved(spark):
    lines = spark.createDataFrame([_line("a", 0, NOON), _line("a", 1, NOON), _line(None, None, NOON)], LINE_SCHEMA)
    assert J.each_once(lines) is lines
    again = lines.union(lines.where("line_no is distinct from 1"))
    assert sorted(map(str, J.each_once(again).collect())) == sorted(map(str, lines.collect()))


def test_each_file_is_scored_once(spark, data_dir, tmp_path):
    from clickwise.models.saved import load_model

    model = load_model(spark, data_dir + "/sf0.001", "ctr-logistic-v1")
    one, two = [_line("a", i, NOON, os='"ios"') for i in range(3)], [_line("b", 0, NOON)]
    out = _run(spark, [one, two + one], tmp_path, lambda s, o, c, t: J.start_scoring(s, model, o, c, t))
    assert sorted((r.file_name, r.line_no) for r in J.read_scores(spark, out).collect()) == [("a", 0), ("a", 1), ("a", 2), ("b", 0)]


def test_a_backlog_of_small_files_is_few_batches(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    for k in range(6):
        spark.createDataFrame([_line(f"f{k}", 0, NOON, impid=f'"{k}"')], LINE_SCHEMA).coalesce(1).write.parquet(f"{landing}/{k}")
    lines = J.line_stream(spark, landing + "/*/*.parquet", max_bytes_per_trigger=1 << 30)
    q = J.start_ingest(lines, f"{tmp_path}/out", f"{tmp_path}/checkpoint", {"availableNow": True})
    q.awaitTermination()
    assert len([p for p in q.recentProgress if p["numInputRows"]]) == 1
    assert J.read_ingested(spark, f"{tmp_path}/out").count() == 6


@pytest.fixture
def one_file(spark, tmp_path):
    """A stream of one Parquet file that Spark cuts into many splits, of which one holds all lines."""
    rows = [_line("a", i, NOON, impid=f'"{i}"') for i in range(200)]
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/landing")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200b")
    yield J.line_stream(spark, f"{tmp_path}/landing/*.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_of_one_file_are_deduplicated_by_all_tasks(spark, tmp_path, one_file, capsys):
    q = J.start_dedup(one_file, f"{tmp_path}/out", f"{tmp_path}/checkpoint", {"availableNow": True})
    q.awaitTermination()
    q.explain()
    tasks = spark.sparkContext.defaultParallelism
    assert "hashpartitioning(file_name#" in (plan := capsys.readouterr().out) and f", {tasks}), REPARTITION_BY_NUM" in plan
    assert J.read_dedup(spark, f"{tmp_path}/out").count() == 200


def test_lines_of_one_file_are_loaded_by_all_tasks(spark, tmp_path, one_file):
    q = J.start_ingest(one_file, f"{tmp_path}/out", f"{tmp_path}/checkpoint", {"availableNow": True})
    q.awaitTermination()
    written = J.read_ingested(spark, f"{tmp_path}/out")
    assert written.count() == 200
    assert written.select(F.input_file_name()).distinct().count() == spark.sparkContext.defaultParallelism
