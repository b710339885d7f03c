"""Training queries and jobs: fit, report and save click models.

Each train job reads impressions with the fixed schema, cleans them with the
table's own exact quartiles, fits vocabularies and the classifier (see
``clickwise.models.training``), saves cut points, vocabularies and classifier
as one model folder, and reports the model's AUC on its training rows.
"""

from __future__ import annotations

import os
import pickle
import subprocess
import sys
import tempfile
from functools import reduce
from operator import and_

import clickwise

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.models.saved import SavedModel, score_wide
from clickwise.models.training import (
    LogisticParams,
    TrainedModel,
    fit,
    node_table,
    term_table,
    train,
    training_side,
)
from clickwise.operators import metrics as M
from clickwise.session import new_run_dir, small_table
from clickwise.sources.tables import malformed_lines, read_impressions, read_table


def _impressions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "impressions")


def training_auc(raw: DataFrame, model: TrainedModel) -> float | None:
    """Exact AUC of the model (in its saved form) on its labelled training rows."""
    scored = score_wide(raw, [model.as_saved()]).where(F.col("label").isNotNull())
    row = M.auc(scored, [], score="m0_score").first()
    return None if row is None else row["auc"]


def pipeline_auc(raw: DataFrame, model: TrainedModel) -> float | None:
    """Exact AUC on labelled rows using the fitted pyspark.ml pipeline's own scores."""
    from clickwise.functions.cleaning import clean_columns

    cleaned = raw.select(*clean_columns(model.cuts)).where(F.col("label").isNotNull())
    out = model.pipeline.transform(cleaned)
    col = "rawPrediction" if model.kind == "forest" else "probability"
    scored = out.select("label", vector_to_array(col)[1].alias("score"))
    row = M.auc(scored, []).first()
    return None if row is None else row["auc"]


def train_job(spark: SparkSession, input_path: str, kind: str, model_dir: str, params=None,
              model_id: str | None = None) -> DataFrame:
    """Train a model from impressions at ``input_path`` and save it to ``model_dir``.

    The model folder may hold an earlier model, which the new one replaces.  Lines of a
    JSON Lines input that are no impressions are kept beside the model's tables.
    Returns one row: rows_used, the cut points, (trees,) and the saved model's
    AUC on its training rows.
    """
    raw = read_impressions(spark, input_path)
    model = train(raw, kind, params, model_id=model_id)
    folder = model.save(spark, model_dir)
    if (malformed := malformed_lines(spark, input_path)) is not None:
        malformed.write.parquet(f"{folder}/malformed_lines.parquet")
    auc = training_auc(raw, model)
    q1, q2, q3 = model.cuts
    cols = "rows_used bigint, bidfloor_q1 double, bidfloor_q2 double, bidfloor_q3 double"
    values = [model.rows_used, q1, q2, q3]
    if kind == "forest":
        cols += ", trees int"
        values.append(len({n[0] for n in model.nodes}))
    cols += ", auc double"
    values.append(auc)
    return small_table(spark, [tuple(values)], cols)


def train_logistic_job(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the logistic click model; report rows, cut points and training AUC."""
    return train_job(spark, root, "logistic", new_run_dir(spark, "model-logistic"))


def train_forest_job(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the random-forest click model; report rows, cut points, trees and AUC."""
    return train_job(spark, root, "forest", new_run_dir(spark, "model-forest"))


def logistic_train(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of an unregularized logistic regression on the seven indexes."""
    return term_table(spark, train(_impressions(spark, root), "logistic"))


def logistic_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """A trained logistic model's intercept and per-slot coefficients as a table."""
    return logistic_train(spark, root)


def logistic_train_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the logistic model fitted with balancing class weights."""
    return term_table(spark, train(_impressions(spark, root), "logistic", LogisticParams(weighted=True)))


def logistic_train_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the logistic model on one-hot encoded categories."""
    return term_table(spark, train(_impressions(spark, root), "logistic", LogisticParams(one_hot=True)))


def forest_node_table(spark: SparkSession, root: str) -> DataFrame:
    """Every split and leaf of a freshly trained forest, in the saved forest_nodes form."""
    return node_table(spark, train(_impressions(spark, root), "forest"))


def forest_train(spark: SparkSession, root: str) -> DataFrame:
    """Node count and depth of each tree of a freshly trained forest."""
    model = train(_impressions(spark, root), "forest")
    saved = model.as_saved()
    rows = []
    for t in sorted(saved.trees):
        nodes = saved.trees[t]

        def depth(n: int) -> int:
            feat, _, left, right, _ = nodes[n]
            return 0 if feat is None else 1 + max(depth(left), depth(right))

        rows.append((t, len(nodes), depth(0)))
    return small_table(spark, rows, "tree int, nodes int, depth int")


def holdout_split(labelled: DataFrame, test_percent: int = 20) -> tuple[DataFrame, DataFrame]:
    """Split by a hash of impid: every row of one impid on one side, fixed across runs."""
    bucket = F.pmod(F.xxhash64("impid"), F.lit(100))
    return labelled.where(bucket >= test_percent), labelled.where(bucket < test_percent)


def holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Train both models on ~80% of labelled impressions; AUC and accuracy on the rest."""
    labelled = _impressions(spark, root).where(F.col("label").isNotNull())
    train_side, test_side = holdout_split(labelled)
    out = []
    for kind in ("logistic", "forest"):
        model = train(train_side, kind)
        scored = score_wide(test_side, [model.as_saved()])
        lab = F.col("label")
        row = M.auc(scored, [], score="m0_score").crossJoin(
            scored.agg(
                F.count(F.lit(1)).alias("test_rows"),
                F.avg((lab.cast("double") == F.col("m0_prediction")).cast("double")).alias("accuracy"),
            )
        ).first()
        out.append((kind, model.rows_used, row["test_rows"], row["auc"], row["accuracy"]))
    return small_table(spark, out, "kind string, train_rows bigint, test_rows bigint, auc double, accuracy double")


def model_save_reload(spark: SparkSession, root: str) -> DataFrame:
    """Train and save both models, load them in a new process and count rows whose score changed.

    Both are fitted on one training side, and all rows are scored before and after in one pass.
    """
    raw = _impressions(spark, root)
    side = training_side(raw).kept()
    models = [fit(side, kind) for kind in ("logistic", "forest")]
    places = []
    for model in models:
        places.append((new_run_dir(spark, f"model-{model.kind}"), model.model_id))
        model.save(spark, places[-1][0])
    found = changed_scores(raw, [m.as_saved() for m in models], loaded_in_new_process(spark, places))
    return small_table(spark, [(m.kind, *f) for m, f in zip(models, found)], "kind string, rows_scored bigint, changed bigint")


def changed_scores(raw: DataFrame, before: list[SavedModel], after: list[SavedModel]) -> list[tuple[int, int]]:
    """For each model and its later form: (rows, those whose probability or prediction differs)."""
    scored = score_wide(raw, [*before, *after])
    n = len(before)
    same = [reduce(and_, [F.col(f"m{i}_{c}").eqNullSafe(F.col(f"m{i + n}_{c}")) for c in ("probability", "prediction")]) for i in range(n)]
    rows, *changed = scored.agg(F.count(F.lit(1)), *[F.count_if(~s) for s in same]).first()
    return [(rows, c) for c in changed]


def loaded_in_new_process(spark: SparkSession, places: list[tuple[str, str]]) -> list[SavedModel]:
    """The saved models (folder, model id) as a fresh Python process with its own Spark session loads them.

    That session only reads model tables, so it runs beside the caller's driver and
    asks the cluster for no executors, which the caller may hold all.
    """
    # The parent's settings, but for what belongs to one application, sizes it or opens a port.
    own = ("spark.app.", "spark.ui.", "spark.eventLog.", "spark.driver.extraJavaOptions", "spark.driver.memory", "spark.executor.",
           "spark.dynamicAllocation.", "spark.sql.warehouse.dir", "spark.submit.", "spark.repl.")
    conf = {k: v for k, v in spark.sparkContext.getConf().getAll() if not k.startswith(own) and not k.endswith((".port", ".id", ".master"))}
    conf |= {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "1"}
    # The child must import this package wherever it is installed or checked out.
    package_parent = os.path.dirname(os.path.dirname(os.path.abspath(clickwise.__file__)))
    # Without the parent's gateway the child starts a JVM of its own.
    env = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "_PYSPARK", "SPARK_ENV_LOADED"))}
    env["PYTHONPATH"] = os.pathsep.join(p for p in (package_parent, env.get("PYTHONPATH")) if p)
    with tempfile.TemporaryDirectory(prefix="loaded-models-") as folder:
        output = os.path.join(folder, "models")
        cmd = [sys.executable, "-m", "clickwise.cli", "load-models", "--master", "local[1]", "--output", output]
        for model_dir, model_id in places:
            cmd += ["--model", model_dir, model_id]
        for k, v in conf.items():
            if v:
                cmd += ["--conf", f"{k}={v}"]
        done = subprocess.run(cmd, capture_output=True, text=True, timeout=3600, env=env)
        if done.returncode != 0:
            raise RuntimeError(f"loading in a new process failed:\n{done.stderr[-4000:]}")
        with open(output, "rb") as f:
            return pickle.load(f)
