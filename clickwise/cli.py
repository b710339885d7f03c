"""Command line: ``python -m clickwise.cli <command> ...``.

Commands:
  run PATH MODEL TASK   train or predict (MODEL: logisticRegression/randomForest
                        or logistic/forest; TASK: train/predict)
  load-models           load saved models and write what was loaded to a local
                        file, as a list of pickled ``SavedModel``
"""

from __future__ import annotations

import argparse
import pickle

from pyspark.sql import SparkSession


def _session(master: str | None, conf: list[str]) -> SparkSession:
    b = SparkSession.builder.appName("clickwise")
    if master:
        b = b.master(master)
    for kv in conf or []:
        k, v = kv.split("=", 1)
        b = b.config(k, v)
    return b.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="clickwise")
    p.add_argument("--master")
    p.add_argument("--conf", action="append", default=[])
    sub = p.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="train or predict")
    run.add_argument("path", help="impressions: a table folder, Parquet or JSON Lines")
    run.add_argument("model")
    run.add_argument("task")
    run.add_argument("--model-root", required=True, help="folder of the model tables")
    run.add_argument("--model-id")
    run.add_argument("--output")
    run.add_argument("--single-file", action="store_true", help="predict: write one CSV file")
    run.add_argument("--overwrite", action="store_true", help="predict: replace an earlier output")
    run.add_argument("--iterations", type=int, dest="max_iter", help="train: iterations of the logistic model")
    run.add_argument("--weighted", action="store_true", default=None, help="train: give both classes of the logistic model equal weight")
    run.add_argument("--trees", type=int, dest="num_trees", help="train: trees of the forest")

    load = sub.add_parser("load-models")
    load.add_argument("--model", nargs=2, action="append", required=True, metavar=("FOLDER", "ID"))
    load.add_argument("--output", required=True)
    for sp in (run, load):
        sp.add_argument("--master", dest="sub_master")
        sp.add_argument("--conf", dest="sub_conf", action="append", default=[])

    a = p.parse_args(argv)
    spark = _session(a.sub_master or a.master, a.conf + a.sub_conf)
    try:
        if a.command == "run":
            from clickwise.plans.jobs import Prediction, run_task

            settings = {k: v for k in ("max_iter", "weighted", "num_trees") if (v := getattr(a, k)) is not None}
            result = run_task(spark, a.path, a.model, a.task, a.model_root, a.model_id, a.output, a.single_file,
                              "overwrite" if a.overwrite else "errorifexists", **settings)
            if isinstance(result, Prediction):
                result.metrics.show(truncate=False)
                print(f"predictions written to {result.path}")
            else:
                result.show(truncate=False)
        else:
            from clickwise.models.saved import load_model

            models = [load_model(spark, folder, model_id) for folder, model_id in a.model]
            with open(a.output, "wb") as f:
                pickle.dump(models, f)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
