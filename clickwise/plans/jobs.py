"""End-to-end jobs: predict with a saved model, export CSV, and the dispatcher
that picks a train or predict job by model name and task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.models.folders import model_in_use
from clickwise.models.saved import SavedModel, load_model, score_long
from clickwise.models.training import ForestParams, LogisticParams
from clickwise.operators import metrics as M
from clickwise.plans.lines import PARSED_LINES_CTE
from clickwise.plans.scoring import DEFAULT_FOREST, DEFAULT_LOGISTIC, export_columns, export_sql, scored_sql_from
from clickwise.schema import IMPRESSION_COLUMNS
from clickwise.session import new_run_dir, written
from clickwise.sources.csv_export import read_csv, write_csv
from clickwise.sources.lines import parse_lines, quarantine_lines
from clickwise.sources.tables import malformed_lines, read_impressions, read_lines

# Accepted model names: the short kinds and the original command-line spellings.
MODEL_NAMES = {
    "logistic": "logistic",
    "logisticRegression": "logistic",
    "forest": "forest",
    "randomForest": "forest",
}
TASKS = ("train", "predict")


@dataclass
class Prediction:
    rows: DataFrame  # the exported rows, read back from the CSV folder
    metrics: DataFrame  # one row of prediction metrics for the model, read back from its table
    path: str
    metrics_path: str


def model_metrics(scored_long: DataFrame) -> DataFrame:
    """prediction_metrics' row(s) for scored rows in long form."""
    lab = F.col("label")
    reduced = scored_long.where(lab.isNotNull()).groupBy("model_id", "score", "prediction").agg(
        F.count_if(lab == 1).alias("pos"), F.count_if(lab == 0).alias("neg")
    )
    reduced = written(reduced, "score-counts")  # both the confusion counts and the AUC read it
    pred1 = F.col("prediction") == 1.0
    cm = reduced.groupBy("model_id").agg(
        F.sum(F.when(pred1, F.col("pos")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(~pred1, F.col("neg")).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when(pred1, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~pred1, F.col("pos")).otherwise(0)).cast("long").alias("fn"),
    )
    counts = reduced.groupBy("model_id", "score").agg(
        F.sum("pos").cast("long").alias("pos"), F.sum("neg").cast("long").alias("neg"))
    auc = M.auc_from_counts(counts, ["model_id"]).select("model_id", "auc")
    return M.ratios(cm).join(auc, "model_id", "left")


def predict_job(
    spark: SparkSession,
    input_path: str,
    model_root: str,
    model_id: str | None,
    output: str,
    kind: str | None = None,
    mode: str = "errorifexists",
    single_file: bool = False,
) -> Prediction:
    """Score impressions with a saved model, write its metrics and the CSV export.

    Cut points, vocabularies and the classifier come from the saved model; nothing
    is refitted on the scored data, and no label is needed to score.  The metrics
    row is written as a Parquet table next to the CSV folder (``<output>-metrics``), and
    so are the lines of a JSON Lines input that are no impressions (``<output>-malformed``).
    Without ``model_id`` the model in use in the model folder is taken.
    """
    if model_id is None:
        in_use = model_in_use(spark, model_root)
        if in_use is None:
            raise ValueError(f"{model_root} has no model in use; name one")
        model_id = in_use[1]
    model = load_model(spark, model_root, model_id)
    if kind is not None and model.kind != kind:
        raise ValueError(f"model {model_id} is a {model.kind} model, not {kind}")
    return predict(read_impressions(spark, input_path), model, output, malformed_lines(spark, input_path), mode, single_file)


def predict(raw: DataFrame, model: SavedModel, output: str, malformed: DataFrame | None = None,
            mode: str = "errorifexists", single_file: bool = False) -> Prediction:
    """Score ``raw`` impressions and write the CSV export, the metrics and the ``malformed`` lines, see ``predict_job``."""
    spark = raw.sparkSession
    metrics_path = output.rstrip("/") + "-metrics"
    tables_mode = "overwrite" if mode == "overwrite" else "errorifexists"
    if malformed is not None:
        malformed.write.mode(tables_mode).parquet(output.rstrip("/") + "-malformed")
    scored = written(score_long(raw, [model]), "scored")
    write_csv(export_columns(scored), output, mode=mode, single_file=single_file)
    model_metrics(scored).coalesce(1).write.mode(tables_mode).parquet(metrics_path)
    return Prediction(rows=read_csv(spark, output), metrics=spark.read.parquet(metrics_path),
                      path=output, metrics_path=metrics_path)


def predict_lines(lines: DataFrame, model: SavedModel, output: str, mode: str = "errorifexists") -> Prediction:
    """Parse raw lines and predict them into one CSV file; a line is scored alike whatever comes with it."""
    return predict(parse_lines(lines).select(*IMPRESSION_COLUMNS), model, output, quarantine_lines(lines), mode, single_file=True)


def predict_lines_to_csv(spark: SparkSession, root: str, model_id: str = DEFAULT_FOREST) -> DataFrame:
    """Score the delivered lines with a saved forest and export them as one CSV file."""
    return predict_lines(read_lines(spark, root), load_model(spark, root, model_id), new_run_dir(spark, "res-lines")).rows


PREDICT_LINES_TO_CSV_SQL = scored_sql_from("parsed", PARSED_LINES_CTE, export_sql(DEFAULT_FOREST))


def predict_logistic_job(spark: SparkSession, root: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Score every impression with a saved logistic model and export the predictions as CSV."""
    out = new_run_dir(spark, "res-logistic-regression")
    return predict_job(spark, root, root, model_id, out, kind="logistic").rows


def predict_forest_job(spark: SparkSession, root: str, model_id: str = DEFAULT_FOREST) -> DataFrame:
    """Score every impression with a saved forest model and export the predictions as CSV."""
    out = new_run_dir(spark, "res-random-forest")
    return predict_job(spark, root, root, model_id, out, kind="forest").rows


def export_predictions_csv(spark: SparkSession, root: str, model_id: str = "ctr-logistic-v2") -> DataFrame:
    """Write a saved logistic model's predictions as CSV and read the folder back."""
    out = new_run_dir(spark, "export")
    return predict_job(spark, root, root, model_id, out, kind="logistic").rows


def run_task(spark: SparkSession, input_path: str, model: str, task: str, model_root: str,
             model_id: str | None = None, output: str | None = None, single_file: bool = False,
             mode: str = "errorifexists", **settings) -> DataFrame | Prediction:
    """Run the train job (returns its report) or the predict job (returns a Prediction).

    ``settings`` are those of ``LogisticParams`` or ``ForestParams``.  Prediction takes the
    model that is in use in the model folder, else the default one of its kind.
    """
    from clickwise.plans.training import train_job

    if model not in MODEL_NAMES:
        raise ValueError(f"unknown model {model!r}; choose one of {sorted(MODEL_NAMES)}")
    if task not in TASKS:
        raise ValueError(f"unknown task {task!r}; choose one of {list(TASKS)}")
    kind = MODEL_NAMES[model]
    if task == "train":
        params = (LogisticParams if kind == "logistic" else ForestParams)(**settings)
        return train_job(spark, input_path, kind, model_root, params, model_id=model_id)
    if settings:
        raise ValueError(f"{', '.join(settings)} can only be set for training")
    default = DEFAULT_LOGISTIC if kind == "logistic" else DEFAULT_FOREST
    name = "res-logistic-regression" if kind == "logistic" else "res-random-forest"
    out = output or new_run_dir(spark, name)
    if model_id is None and model_in_use(spark, model_root) is None:
        model_id = default
    return predict_job(spark, input_path, model_root, model_id, out, kind=kind, mode=mode, single_file=single_file)


def dispatch(spark: SparkSession, input_path: str, model: str, task: str, model_root: str,
             model_id: str | None = None, output: str | None = None) -> DataFrame:
    """Run the train or predict job for a model name and task; unknown choices raise.

    Returns the train report, or the exported prediction rows.
    """
    result = run_task(spark, input_path, model, task, model_root, model_id, output)
    return result.rows if isinstance(result, Prediction) else result


def job_dispatch(spark: SparkSession, root: str, model: str = "randomForest", task: str = "predict") -> DataFrame:
    """The default command: forest prediction of the folder's impressions with its saved models.

    A training task saves its model to a new folder, next to none of the saved ones.
    """
    return dispatch(spark, root, model, task, new_run_dir(spark, "model") if task == "train" else root)
