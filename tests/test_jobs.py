"""Predict jobs, CSV round trip and the dispatcher."""

import glob
import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.models.training import LogisticParams, train
from clickwise.models.saved import load_model
from clickwise.plans.jobs import dispatch, job_dispatch, model_metrics, predict_job, predict_lines
from clickwise.plans.training import model_save_reload, pipeline_auc, training_auc
from clickwise.session import written
from clickwise.sources.csv_export import read_csv, write_csv
from clickwise.sources.lines import parse_lines
from clickwise.sources.tables import read_lines


def test_csv_round_trip_keeps_values(spark, tmp_path):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("a", "b")])
    # Made-up awkward values: commas, quotes, spaces, empty and null.
    rows = [("[300, 250]", ' ios '), ('say "hi"', ""), (None, "x,y"), ("back\\slash", "  ")]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    write_csv(df, path, single_file=True)
    back = read_csv(spark, path, schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    with pytest.raises(Exception):
        write_csv(df, path)
    write_csv(df, path, mode="overwrite")
    with pytest.raises(ValueError):
        write_csv(df, path, mode="append")


def test_predict_job_writes_rows_and_metrics(spark, data_dir, tmp_path):
    folder = data_dir + "/sf0.001"
    out = str(tmp_path / "pred")
    result = predict_job(spark, folder, folder, "ctr-logistic-v1", out, kind="logistic")
    n = spark.read.parquet(folder + "/impressions.parquet").count()
    rows = result.rows.collect()
    assert len(rows) == n
    assert rows[0].__fields__[0] == "Label" and {r.Label for r in rows} <= {"0.0", "1.0"}
    m = result.metrics.first()
    assert m.tp + m.tn + m.fp + m.fn > 0 and 0 <= m.auc <= 1


def test_metrics_read_the_scored_rows_once(spark):
    rows = [("m", 1, 0.5, 1.0), ("m", 0, 0.5, 1.0), ("m", 0, -1.0, 0.0), ("m", None, 2.0, 1.0), ("m", 1, None, 0.0), ("n", None, 0.1, 0.0)]
    scored = written(spark.createDataFrame(rows, "model_id string, label int, score double, prediction double"), "scored")
    metrics = model_metrics(scored)
    assert not set(metrics.inputFiles()) & set(scored.inputFiles())  # only their counts are read again
    assert [(r.model_id, r.tp, r.tn, r.fp, r.fn) for r in metrics.collect()] == [("m", 1, 1, 1, 1)]


def test_dispatch_rejects_unknown_choices(spark, data_dir):
    with pytest.raises(ValueError):
        dispatch(spark, data_dir + "/sf0.001", "svm", "predict", data_dir + "/sf0.001")
    with pytest.raises(ValueError):
        dispatch(spark, data_dir + "/sf0.001", "randomForest", "evaluate", data_dir + "/sf0.001")
    with pytest.raises(ValueError):
        predict_job(spark, data_dir + "/sf0.001", data_dir + "/sf0.001", "ctr-logistic-v1", "/nonexistent/x",
                    kind="forest")


def test_json_train_then_predict_end_to_end(spark, data_dir, tmp_path):
    from clickwise.plans.jobs import Prediction, run_task

    raw_json = str(tmp_path / "impressions.jsonl")
    spark.read.parquet(data_dir + "/sf0.001/impressions.parquet").write.json(raw_json)
    model_dir = str(tmp_path / "model")
    report = run_task(spark, raw_json, "randomForest", "train", model_dir, model_id="rf-e2e").first()
    assert report.trees == 10 and report.auc > 0.6
    out = str(tmp_path / "res-random-forest")
    result = run_task(spark, raw_json, "forest", "predict", model_dir, model_id="rf-e2e", output=out)
    assert isinstance(result, Prediction)
    assert result.rows.count() == spark.read.json(raw_json).count()
    m = result.metrics.first()
    assert m.model_id == "rf-e2e" and m.accuracy is not None and abs(m.auc - report.auc) < 1e-12


def test_training_leaves_saved_models_alone(spark, data_dir, tmp_path):
    folder = str(tmp_path / "tables")
    shutil.copytree(data_dir + "/sf0.001", folder)
    before = {p: os.path.getmtime(p) for p in glob.glob(folder + "/**", recursive=True)}
    assert job_dispatch(spark, folder, "logistic", "train").first()["rows_used"] > 0
    assert {p: os.path.getmtime(p) for p in glob.glob(folder + "/**", recursive=True)} == before
    with pytest.raises(ValueError, match="holds model tables of its own"):
        dispatch(spark, folder, "logistic", "train", folder)
    assert spark.read.parquet(folder + "/models.parquet").count() == 4


def test_saved_models_score_the_same_in_a_new_process(spark, data_dir):
    rows = model_save_reload(spark, data_dir + "/sf0.001").collect()
    assert [(r.kind, r.changed) for r in rows] == [("logistic", 0), ("forest", 0)]


def test_one_hot_model_predicts_after_saving(spark, data_dir):
    raw = spark.read.parquet(data_dir + "/sf0.001/impressions.parquet")
    model = train(raw, "logistic", LogisticParams(one_hot=True))
    auc = training_auc(raw, model)
    assert auc > 0.55 and auc == pytest.approx(pipeline_auc(raw, model), abs=1e-6)


def test_lines_become_one_csv_file(spark, data_dir, tmp_path):
    folder, out = data_dir + "/sf0.001", str(tmp_path / "lines")
    lines, model = read_lines(spark, folder), load_model(spark, folder, "ctr-forest-v1")
    done = predict_lines(lines, model, out)
    assert len(glob.glob(out + "/*.csv")) == 1
    parsed = parse_lines(lines)
    assert done.rows.count() == parsed.count() and spark.read.parquet(out + "-malformed").count() == lines.count() - parsed.count()
    m = done.metrics.first()
    assert m.tp + m.tn + m.fp + m.fn == parsed.where("label is not null").count()
    with pytest.raises(AnalysisException):
        predict_lines(lines, model, out)


@pytest.mark.parametrize("texts", [["a", 'b "c"', "", None, " d\\", "e\rf", ","], ["a", "b\nc", '"\n\n"', "", None, "\r\n", "\n,\n", "d"]])
def test_one_csv_file_is_read_by_several_tasks(spark, tmp_path, texts):
    rows = [(str(i), texts[i % len(texts)], "x" * 50) for i in range(400)]
    schema = "id string, text string, more string"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, f"{tmp_path}/out", single_file=True)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        back = read_csv(spark, f"{tmp_path}/out", df.schema)
        assert sorted(map(tuple, back.collect())) == sorted(rows)
        tasks = read_csv(spark, f"{tmp_path}/out", df.schema).select(F.spark_partition_id()).distinct().count()
        assert tasks > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
