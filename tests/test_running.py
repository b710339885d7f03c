"""Distributed running totals against a plain Python running sum."""

import random

import pytest
from pyspark.sql import functions as F

from clickwise.operators import metrics
from clickwise.operators.running import running_total


def test_running_total_matches_python(spark):
    rnd = random.Random(3)
    rows = [(g, i, rnd.randint(0, 9)) for g in ("a", "b", None) for i in range(300)]
    rows += [("hot", i, 1) for i in range(2000)]  # one group with most rows
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(5)
    out = running_total(df, ["v", "k"], [F.col("k").asc()], group_by=["g"], out=["rv", "rk"], total=["tv", "tk"])
    got = {(r.g, r.k): (r.rv, r.rk, r.tv) for r in out.collect()}
    expect = {}
    for g in {r[0] for r in rows}:
        run = runk = 0
        part = sorted([r for r in rows if r[0] == g], key=lambda r: r[1])
        total = sum(r[2] for r in part)
        for _, k, v in part:
            run += v
            runk += k
            expect[(g, k)] = (run, runk, total)
    assert got == expect


def test_running_total_descending_ties_broken(spark):
    df = spark.createDataFrame([("x", 5, "b"), ("x", 5, "a"), ("x", 9, "z")], "g string, n int, s string")
    out = running_total(df.withColumn("one", F.lit(1)), "one", [F.col("n").desc(), F.col("s").asc()], ["g"], out="pos")
    assert {r.s: r.pos for r in out.collect()} == {"z": 1, "a": 2, "b": 3}


def test_metrics_over_many_distinct_scores(spark):
    # Enough distinct scores for many range partitions; neighbours share none of their columns' widths.
    n = 200_000
    df = spark.range(n, numPartitions=7).select(
        (F.xxhash64("id") / F.lit(2.0**40)).alias("score"), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(10)) < 3).alias("label"),
    ).withColumn("score", F.when(F.col("label"), F.col("score") + 1e6).otherwise(F.col("score")))
    rows = df.toPandas().sort_values("score")
    negatives_below = (~rows["label"]).cumsum()
    positives, negatives = int(rows["label"].sum()), int((~rows["label"]).sum())
    expect = negatives_below[rows["label"]].sum() / positives / negatives
    counts = metrics.score_counts(df, []).checkpoint()
    assert metrics.auc_from_counts(counts, []).first()["auc"] == pytest.approx(expect, abs=1e-12)
    assert metrics.binned_auc_from_counts(counts, []).first()["auc"] == pytest.approx(expect, abs=1e-3)
    roc = metrics.roc_from_counts(counts, []).toPandas().sort_values("score")
    assert roc["fpr"].to_numpy() == pytest.approx(1 - (negatives_below - ~rows["label"]).to_numpy() / negatives)
