"""Metrics on small made-up score tables with known answers."""

from pyspark.sql import functions as F

from clickwise.operators import metrics as M

PAIRS = [(1, .9), (1, .8), (0, .8), (1, .5), (0, .4), (1, .3), (0, .2), (0, .1)]


def _scored(spark, pairs=PAIRS, group="m"):
    rows = [(group, lab, s, 1.0 if s > .5 else 0.0) for lab, s in pairs]
    return spark.createDataFrame(rows, "model_id string, label int, score double, prediction double")


def test_confusion_precision_recall_accuracy(spark):
    r = M.ratios(M.confusion_counts(_scored(spark), ["model_id"])).first()
    assert (r.tp, r.tn, r.fp, r.fn) == (2, 3, 1, 2)
    assert abs(r.precision - 2 / 3) < 1e-12 and r.recall == 0.5 and r.accuracy == 0.625


def test_auc_pairs_and_brute_force(spark):
    assert abs(M.auc(_scored(spark), ["model_id"]).first().auc - 0.78125) < 1e-12
    import random

    rnd = random.Random(11)
    pairs = [(rnd.randint(0, 1), float(rnd.randint(0, 20))) for _ in range(400)]
    pos = [s for lab, s in pairs if lab == 1]
    neg = [s for lab, s in pairs if lab == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    got = M.auc(_scored(spark, pairs), ["model_id"]).first().auc
    assert abs(got - brute) < 1e-12
    # Increasing maps of the score leave AUC unchanged.
    mapped = _scored(spark, pairs).withColumn("score", F.exp(F.col("score") / 3))
    assert abs(M.auc(mapped, ["model_id"]).first().auc - brute) < 1e-12


def test_roc_trapezoid_equals_auc(spark):
    counts = M.score_counts(_scored(spark), ["model_id"])
    pts = sorted((r.fpr, r.tpr) for r in M.roc_from_counts(counts, ["model_id"]).collect())
    pts = [(0.0, 0.0)] + pts
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert abs(area - 0.78125) < 1e-12


def test_single_class_and_zero_divisors_are_null(spark):
    one = _scored(spark, [(1, .2), (1, .4)])
    assert M.auc(one, ["model_id"]).first().auc is None
    r = M.ratios(M.confusion_counts(one, ["model_id"])).first()
    assert r.precision is None and r.recall == 0.0


def test_binned_auc_close_to_exact(spark):
    import random

    rnd = random.Random(5)
    pairs = [(int(rnd.random() < 0.3 + 0.4 * x), x) for x in (rnd.random() for _ in range(5000))]
    df = _scored(spark, pairs)
    exact = M.auc(df, ["model_id"]).first().auc
    binned = M.binned_auc_from_counts(M.score_counts(df, ["model_id"]), ["model_id"], bins=1000).first().auc
    assert abs(exact - binned) < 0.002
