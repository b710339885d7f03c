"""Saved models judged on the feature vectors that occur, each counted and scored once.

A model's score depends on its feature vector alone, and impressions have far fewer
distinct vectors than rows.  One pass over the impressions counts them for all models;
everything else works on these counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.cleaning import placeholder
from clickwise.models.saved import SavedModel, load_models, score_features, vector_counts
from clickwise.operators import metrics as M
from clickwise.plans.scoring import scored_sql
from clickwise.session import small_table, written
from clickwise.sources.tables import read_table


def lookup_table(impressions: DataFrame, models: list[SavedModel]) -> DataFrame:
    """Per model and feature vector: how many impressions have it, and their click probability and class.

    Values that a vocabulary lacks share its unseen slot, so an impression's vector (see
    ``with_features``) always finds its own score here, if the vector occurred before.
    """
    counts = written(vector_counts(impressions, models), "vectors")
    parts = [score_features(counts.where(F.col("model_id") == m.model_id), m) for m in models]
    return reduce(DataFrame.unionByName, parts).select("model_id", "features", "impressions", "probability", "prediction")


def score_lookup_table(spark: SparkSession, root: str) -> DataFrame:
    """Write every saved model's click probability for each feature vector that occurs, and return the written table."""
    return written(lookup_table(read_table(spark, root, "impressions"), load_models(spark, root)), "score-lookup")


SCORE_LOOKUP_TABLE_SQL = scored_sql(
    """, v AS (SELECT rid, model_id, list(x ORDER BY slot) AS features FROM x GROUP BY rid, model_id)
SELECT s.model_id, v.features, count(*) AS impressions, min(s.probability) AS probability, min(s.prediction) AS prediction
  FROM scored s JOIN v ON v.rid = s.rid AND v.model_id = s.model_id GROUP BY s.model_id, v.features""")


def _missing_slot(model: SavedModel, feature: str) -> float:
    """The index that a missing value of ``feature`` gets: that of its placeholder, or the unseen slot."""
    vocabulary = model.vocab.get(feature, {})
    return float(vocabulary.get(placeholder(feature), len(vocabulary)))


def _without_each(vectors: DataFrame, model: SavedModel) -> DataFrame:
    """Each vector as it is (feature '') and once for each feature with that one missing, scored."""
    own = score_features(vectors, model).withColumnRenamed("prediction", "before").drop("score", "probability")
    slots = [F.col("features")[i] for i in range(len(model.features))]
    cases = [F.struct(F.lit("").alias("feature"), F.col("features").alias("features"))]
    for i, f in enumerate(model.features):
        changed = F.array(*slots[:i], F.lit(_missing_slot(model, f)), *slots[i + 1:])
        cases.append(F.struct(F.lit(f).alias("feature"), changed.alias("features")))
    return score_features(own.select("model_id", "pos", "neg", "before", F.inline(F.array(*cases))), model)


def outage_impact(impressions: DataFrame, models: list[SavedModel]) -> DataFrame:
    """Per model and feature: the AUC with all features and without this one, and how many predictions change.

    A missing value is cleaned to its placeholder and looked up as usual; no model is fitted
    again.  Only labelled rows count.  Both AUC are null if clicks or other rows are absent.
    """
    vectors = written(vector_counts(impressions.where(F.col("label").isNotNull()), models), "vectors")
    scored = reduce(DataFrame.unionByName, [_without_each(vectors.where(F.col("model_id") == m.model_id), m) for m in models])
    counts = written(scored.groupBy("model_id", "feature", "score").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
        F.sum(F.when(F.col("prediction") != F.col("before"), F.col("pos") + F.col("neg")).otherwise(0)).alias("changed")), "scores")
    auc = M.auc_from_counts(counts.drop("changed"), ["model_id", "feature"]).select("model_id", "feature", "auc")
    whole = auc.where("feature = ''").select("model_id", "auc")
    without = auc.select("model_id", "feature", F.col("auc").alias("auc_without"))
    changed = counts.groupBy("model_id", "feature").agg(F.sum("changed").alias("changed_predictions"))
    pairs = small_table(impressions.sparkSession, [(m.model_id, f) for m in models for f in m.features], "model_id string, feature string")
    return (pairs.join(whole, "model_id", "left").join(without, ["model_id", "feature"], "left")
            .join(changed, ["model_id", "feature"], "left").fillna(0, ["changed_predictions"])
            .select("model_id", "feature", "auc", "auc_without", "changed_predictions"))


def feature_outage_impact(spark: SparkSession, root: str) -> DataFrame:
    """How much each saved model's predictions suffer if one of its features is no longer sent."""
    return outage_impact(read_table(spark, root, "impressions"), load_models(spark, root))
