"""Promotion and tuning: nothing is lost, and the winner is what later predictions use."""

import pytest
from pyspark.sql import functions as F

from clickwise.models.folders import model_in_use
from clickwise.models.saved import load_models
from clickwise.models.training import ForestParams, LogisticParams, train
from clickwise.plans.jobs import predict_job
from clickwise.plans.selection import promote_best, tune
from clickwise.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_table(spark, data_dir + "/sf0.001", "impressions")


def test_the_promoted_model_makes_the_next_predictions(spark, data_dir, raw, tmp_path):
    folder, models = data_dir + "/sf0.001", str(tmp_path / "models")
    done = promote_best(raw, folder, models, test_start=1773705600)
    rows = {r.model_id: r for r in done.report.collect()}
    assert len(rows) == 6 and sum(r.promoted for r in rows.values()) == 1
    best = max(rows.values(), key=lambda r: r.auc)
    assert best.promoted and model_in_use(spark, models) == done.promoted and done.promoted[1] == best.model_id
    assert predict_job(spark, folder, models, None, str(tmp_path / "out")).metrics.first().model_id == best.model_id


def test_no_model_is_promoted_without_test_rows(spark, data_dir, raw, tmp_path):
    done = promote_best(raw, data_dir + "/sf0.001", str(tmp_path / "models"), test_start=4_000_000_000)
    assert done.promoted is None and not any(r.promoted for r in done.report.collect())
    assert all(r.auc is None and r.test_rows == 0 for r in done.report.collect())


def test_tuning_trains_the_best_setting_on_all_rows(spark, raw, tmp_path):
    settings = [("logistic", LogisticParams(max_iter=3)), ("logistic", LogisticParams(max_iter=3, weighted=True)), ("forest", ForestParams(num_trees=3))]
    rows = tune(raw, str(tmp_path / "tuned"), settings).collect()
    assert {r.train_rows + r.test_rows for r in rows} == {raw.where(F.col("label").isNotNull()).count()}
    chosen, = [r for r in rows if r.chosen]
    assert chosen.auc == max(r.auc for r in rows) and rows[1].recall >= rows[0].recall
    assert load_models(spark, str(tmp_path / "tuned"))[0].kind == chosen.kind


def test_saving_again_replaces_the_model_only_when_complete(spark, raw, tmp_path, monkeypatch):
    path = str(tmp_path / "model")
    train(raw, "logistic", LogisticParams(max_iter=2), "first").save(spark, path)
    second = train(raw, "logistic", LogisticParams(max_iter=2), "second")
    with monkeypatch.context() as m:
        m.setattr("clickwise.models.training.put_in_use", lambda *a: 1 / 0)  # a stop before the end
        with pytest.raises(ZeroDivisionError):
            second.save(spark, path)
    assert [m.model_id for m in load_models(spark, path)] == ["first"]
    second.save(spark, path)
    assert [m.model_id for m in load_models(spark, path)] == ["second"]
