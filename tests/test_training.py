"""Training laws: the saved form scores like the fitted MLlib pipeline, quality bounds."""

import subprocess
from dataclasses import replace

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from clickwise.functions.cleaning import clean_columns
from clickwise.models.saved import load_model, score_wide
from clickwise.models.training import LogisticParams, train
from clickwise.operators import metrics as M
from clickwise.plans.training import changed_scores, holdout_split, model_save_reload, pipeline_auc, training_auc
from clickwise.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_table(spark, data_dir + "/sf0.001", "impressions")


def _mllib_vs_saved(raw, model, col):
    """Probabilities of the MLlib pipeline and of the saved form, paired by row."""
    keyed = raw.withColumn("rid", F.monotonically_increasing_id())
    cleaned = keyed.select(*clean_columns(model.cuts), "rid")
    mllib = {r.rid: r.p for r in model.pipeline.transform(cleaned).select(
        "rid", vector_to_array(col)[1].alias("p")).collect()}
    mine = {r.rid: r.p for r in score_wide(keyed, [model.as_saved()], keep=["rid"]).select(
        "rid", F.col("m0_probability").alias("p")).collect()}
    assert set(mllib) == set(mine)
    keys = sorted(mllib)
    return [mllib[k] for k in keys], [mine[k] for k in keys]


def test_logistic_terms_reproduce_mllib(raw):
    model = train(raw, "logistic")
    assert len(model.terms) == 8
    mllib, mine = _mllib_vs_saved(raw, model, "probability")
    assert max(abs(a - b) for a, b in zip(mllib, mine)) < 1e-9
    assert training_auc(raw, model) > 0.55


def test_more_iterations_do_not_raise_loss(raw):
    def loss(model):
        s = score_wide(raw, [model.as_saved()]).where(F.col("label").isNotNull())
        p = F.least(F.greatest(F.col("m0_probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
        return s.agg(F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))).first()[0]

    assert loss(train(raw, "logistic", LogisticParams(max_iter=30))) <= loss(train(raw, "logistic")) + 1e-12


def test_weighted_recall_not_lower(raw):
    def recall(model):
        s = score_wide(raw, [model.as_saved()])
        return M.ratios(M.confusion_counts(s, [], prediction="m0_prediction")).first().recall

    assert recall(train(raw, "logistic", LogisticParams(weighted=True))) >= recall(train(raw, "logistic"))


def test_forest_nodes_reproduce_mllib(raw):
    model = train(raw, "forest")
    mllib, mine = _mllib_vs_saved(raw, model, "probability")
    assert max(abs(a - b) for a, b in zip(mllib, mine)) < 1e-9
    saved = model.as_saved()
    assert len(saved.trees) == 10

    def depth(nodes, n):
        feat, _, left, right, _ = nodes[n]
        return 0 if feat is None else 1 + max(depth(nodes, left), depth(nodes, right))

    assert all(depth(t, 0) <= 5 for t in saved.trees.values())
    assert training_auc(raw, model) > 0.6


def test_one_hot_terms(raw):
    model = train(raw, "logistic", LogisticParams(one_hot=True))
    assert len(model.terms) == 1 + sum(len(v) for v in model.vocab.values())
    assert pipeline_auc(raw, model) > 0.55


def test_saved_model_round_trip(spark, raw, tmp_path):
    model = train(raw, "logistic", model_id="m-test")
    model.save(spark, str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model"), "m-test")
    a = score_wide(raw, [model.as_saved()]).select("m0_probability").collect()
    b = score_wide(raw, [loaded]).select("m0_probability").collect()
    assert a == b


def test_holdout_split_is_fixed_and_by_impid(raw):
    train_a, test_a = holdout_split(raw)
    train_b, test_b = holdout_split(raw)
    assert sorted(r.impid for r in test_a.collect()) == sorted(r.impid for r in test_b.collect())
    both = train_a.select("impid").intersect(test_a.select("impid"))
    assert both.count() == 0
    share = test_a.count() / raw.count()
    assert 0.15 <= share <= 0.25


def test_reloaded_models_are_compared_without_more_executors(spark, data_dir, monkeypatch):
    started = []
    run = subprocess.run

    def note(cmd, **kw):
        started.append(cmd)
        return run(cmd, **kw)

    monkeypatch.setattr(subprocess, "run", note)
    rows = model_save_reload(spark, data_dir + "/sf0.001").collect()
    assert [(r.kind, r.changed) for r in rows] == [("logistic", 0), ("forest", 0)] and rows[0].rows_scored == rows[1].rows_scored > 0
    assert len(started) == 1 and started[0][started[0].index("--master") + 1] == "local[1]"


def test_changed_scores_are_found(raw, spark, data_dir):
    model = load_model(spark, data_dir + "/sf0.001", "ctr-logistic-v1")
    other = replace(model, terms=model.terms | {"intercept": model.terms["intercept"] + 1e-9})
    everything = raw.count()
    assert changed_scores(raw, [model, model], [model, other]) == [(everything, 0), (everything, everything)]
