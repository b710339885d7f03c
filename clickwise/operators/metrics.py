"""Model-quality metrics over scored rows, as grouped aggregations.

Inputs are long tables of (group..., label, score / prediction) rows.  Every
metric first reduces rows to counts per (group, score) -- map-side combined --
and only then orders scores, with the distributed running total, so no metric
ever sorts or collects raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.operators.running import running_total


def _label(label: str) -> Column:
    return F.col(label).cast("int")


def confusion_counts(df: DataFrame, group_by: Sequence[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """tp, tn, fp, fn per group (positive class 1) over rows with a label."""
    lab, pred = _label(label), F.col(prediction)
    return df.where(lab.isNotNull()).groupBy(*group_by).agg(
        F.count_if((lab == 1) & (pred == 1.0)).alias("tp"),
        F.count_if((lab == 0) & (pred == 0.0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1.0)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0.0)).alias("fn"),
    )


def ratios(df: DataFrame) -> DataFrame:
    """Add precision, recall, accuracy and error to confusion counts (null on zero divisors)."""
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    accuracy = F.try_divide(tp + tn, tp + tn + fp + fn)
    return df.select(
        "*",
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        accuracy.alias("accuracy"),
        (F.lit(1.0) - accuracy).alias("error"),
    )


def score_counts(df: DataFrame, group_by: Sequence[str], score: str = "score",
                 label: str = "label") -> DataFrame:
    """(group..., score, pos, neg): labelled rows counted per distinct score."""
    lab = _label(label)
    return df.where(lab.isNotNull()).groupBy(*group_by, score).agg(
        F.count_if(lab == 1).alias("pos"), F.count_if(lab == 0).alias("neg")
    )


def auc_from_counts(counts: DataFrame, group_by: Sequence[str], score: str = "score") -> DataFrame:
    """Exact ROC AUC per group from per-score counts.

    With c = negatives scoring at or below a score, the positives at that score
    beat c - neg negatives and tie with neg: AUC = sum(pos * (c - neg / 2)) / (P * N).
    Null when a class is absent.
    """
    run = running_total(counts, "neg", [F.col(score).asc()], group_by=group_by, out="_cneg")
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    agg = run.groupBy(*group_by).agg(
        F.sum(pos * (F.col("_cneg") - neg / 2.0)).alias("_num"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    return agg.select(
        *group_by,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_num") / (F.col("_p") * F.col("_n"))).alias("auc"),
        F.col("_p").alias("positives"),
        F.col("_n").alias("negatives"),
    )


def auc(df: DataFrame, group_by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC AUC per group over rows (equal scores count one half)."""
    return auc_from_counts(score_counts(df, group_by, score, label), group_by, score)


def roc_from_counts(counts: DataFrame, group_by: Sequence[str], score: str = "score") -> DataFrame:
    """Per group and distinct score s: fpr and tpr of the rule 'score >= s'."""
    run = running_total(
        counts, ["neg", "pos"], [F.col(score).asc()], group_by=group_by,
        out=["_cneg", "_cpos"], total=["_n", "_p"],
    )
    fpr = F.try_divide((F.col("_n") - F.col("_cneg") + F.col("neg")).cast("double"), F.col("_n"))
    tpr = F.try_divide((F.col("_p") - F.col("_cpos") + F.col("pos")).cast("double"), F.col("_p"))
    return run.select(*group_by, F.col(score), fpr.alias("fpr"), tpr.alias("tpr"))


def binned_auc_from_counts(counts: DataFrame, group_by: Sequence[str], score: str = "score",
                           bins: int = 1000) -> DataFrame:
    """ROC AUC with scores grouped into at most ``bins`` ordered, equal-frequency bins.

    A score's bin is its share of rows scoring strictly lower, times ``bins``;
    pairs inside one bin count one half, as ties do.
    """
    c = counts.withColumn("_all", F.col("pos") + F.col("neg"))
    run = running_total(c, "_all", [F.col(score).asc()], group_by=group_by, out="_call", total="_tall")
    b = F.floor((F.col("_call") - F.col("_all")) * F.lit(bins) / F.col("_tall")).cast("long")
    binned = run.groupBy(*group_by, b.alias("_bin")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return auc_from_counts(binned, group_by, "_bin").select(*group_by, "auc")
