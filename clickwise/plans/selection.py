"""Choose among click models: retrain and promote the best one, and tune settings.

Both jobs judge every candidate on rows that no new model was trained on, score
all candidates in one pass over these rows, and record the winner in a model
folder, from which later predictions take it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.models.folders import put_in_use
from clickwise.models.saved import SavedModel, load_models, score_long
from clickwise.models.training import ForestParams, LogisticParams, TrainedModel, fit, train, training_side
from clickwise.operators import metrics as M
from clickwise.operators.running import materialize
from clickwise.plans.training import holdout_split
from clickwise.session import new_run_dir, small_table
from clickwise.sources.tables import read_table

SECONDS_OF_TEST = 7 * 86400
TEST_START = 1774224000  # 2026-03-23 UTC


def quality(rows: DataFrame, models: list[SavedModel], keep: Sequence[str] = ()) -> dict[str, tuple[float | None, float | None]]:
    """(AUC, recall) of each model on labelled rows, null where undefined; ``keep`` names further columns that models use."""
    scored = score_long(rows, models, keep).where(F.col("label").isNotNull())
    counts = materialize(scored.groupBy("model_id", "score", "prediction").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))
    by_score = counts.groupBy("model_id", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    hits = counts.groupBy("model_id").agg(F.sum(F.when(F.col("prediction") == 1.0, F.col("pos")).otherwise(0)).alias("hits"))
    found = M.auc_from_counts(by_score, ["model_id"]).join(hits, "model_id")
    known = {r["model_id"]: (r["auc"], r["hits"] / r["positives"] if r["positives"] else None) for r in found.collect()}
    return {m.model_id: known.get(m.model_id, (None, None)) for m in models}


def _saved(spark: SparkSession, root: str, model: TrainedModel) -> tuple[str, str]:
    """Save a model to a folder of its own in ``root``; returns (folder, model id)."""
    return model.save(spark, f"{root.rstrip('/')}/{model.model_id}"), model.model_id


@dataclass
class Promotion:
    """The comparison, and which model was promoted: (folder of its tables, model id), or nothing."""

    report: DataFrame
    promoted: tuple[str, str] | None


def promote_best(impressions: DataFrame, saved_root: str, models_out: str, test_start: int = TEST_START) -> Promotion:
    """Train both kinds of model on rows before ``test_start``, compare them with all saved ones
    on the seven days from then on, and put the best into use in the model folder ``models_out``.

    Only rows with a label and a timestamp count.  The saved models stay as they are.
    With equal AUC saved models win, then the smaller id; if the test days lack clicks
    or other rows, no model is promoted.  ``predict_job`` then takes ``models_out`` as
    its model folder.
    """
    spark = impressions.sparkSession
    usable = impressions.where(F.col("label").isNotNull() & F.col("timestamp").isNotNull())
    test = usable.where((F.col("timestamp") >= test_start) & (F.col("timestamp") < test_start + SECONDS_OF_TEST))
    side = training_side(usable.where(F.col("timestamp") < test_start)).kept()
    new = [fit(side, kind, model_id=f"new-{kind}") for kind in ("logistic", "forest")]
    folders = {m.model_id: _saved(spark, models_out, m)[0] for m in new}
    saved = load_models(spark, saved_root)
    models = saved + [m.as_saved() for m in new]
    aucs = {model_id: auc for model_id, (auc, _) in quality(test, models).items()}
    rows, clicks = test.agg(F.count(F.lit(1)), F.count_if("label")).first()
    ranked = sorted((-aucs[m.model_id], m.model_id in folders, m.model_id) for m in models if aucs[m.model_id] is not None)
    best = ranked[0][2] if ranked else None
    if best:
        put_in_use(spark, models_out, folders.get(best, saved_root), best)
    report = small_table(spark, [(m.model_id, m.kind, rows, clicks, aucs[m.model_id], m.model_id == best) for m in models],
                         "model_id string, kind string, test_rows bigint, clicks bigint, auc double, promoted boolean")
    return Promotion(report, (folders.get(best, saved_root), best) if best else None)


def promote_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Retrain on older impressions, compare with every saved model on the newest week, promote the best."""
    return promote_best(read_table(spark, root, "impressions"), root, new_run_dir(spark, "models")).report


SETTINGS = [
    *[("logistic", LogisticParams(max_iter=n, weighted=w)) for n in (10, 100_000) for w in (False, True)],
    *[("forest", ForestParams(num_trees=n)) for n in (10, 20)],
]


def tune(impressions: DataFrame, models_out: str, settings: list[tuple[str, LogisticParams | ForestParams]] = SETTINGS) -> DataFrame:
    """Fit every setting on about 80 % of the labelled impressions and compare them on the rest.

    All fits share one cleaned and indexed training side.  The setting with the highest
    AUC (the first of equal ones) is trained again on all labelled rows and put into use in
    the model folder ``models_out``.
    """
    spark = impressions.sparkSession
    labelled = impressions.where(F.col("label").isNotNull())
    train_rows, test_rows = holdout_split(labelled)
    side = training_side(train_rows).kept()
    found = quality(test_rows, [fit(side, kind, p, model_id=str(i)).as_saved() for i, (kind, p) in enumerate(settings)])
    best = max(range(len(settings)), key=lambda i: (-1.0 if found[str(i)][0] is None else found[str(i)][0], -i))
    train(labelled, *settings[best]).save(spark, models_out)
    tested = test_rows.count()
    rows = [(kind, getattr(p, "max_iter", None), getattr(p, "num_trees", None), getattr(p, "weighted", False), side.rows_used, tested,
             *found[str(i)], i == best) for i, (kind, p) in enumerate(settings)]
    return small_table(spark, rows, "kind string, max_iter int, num_trees int, weighted boolean, train_rows bigint, "
                                    "test_rows bigint, auc double, recall double, chosen boolean")


def tune_training_job(spark: SparkSession, root: str) -> DataFrame:
    """Compare iterations, trees and class weights on held-out impressions; save the best setting's model."""
    return tune(read_table(spark, root, "impressions"), new_run_dir(spark, "tuned-model"))
