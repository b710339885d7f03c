"""The counted feature vectors give what scoring every impression gives."""

import pytest
from pyspark.sql import functions as F

from clickwise.models.saved import load_models, score_long, score_wide
from clickwise.operators import metrics as M
from clickwise.plans.combinations import lookup_table, outage_impact
from clickwise.sources.tables import read_table


@pytest.fixture(scope="module")
def given(spark, data_dir):
    return read_table(spark, data_dir + "/odd", "impressions"), load_models(spark, data_dir + "/odd")


@pytest.fixture(scope="module")
def impact(given):
    return outage_impact(*given).collect()


def test_each_impression_finds_its_own_score(given):
    raw, models = given
    found = lookup_table(raw, models).cache()
    assert {r.model_id: r.n for r in found.groupBy("model_id").agg(F.sum("impressions").alias("n")).collect()} == {m.model_id: raw.count() for m in models}
    for m in models:
        own = score_wide(raw, [m]).select(F.array(*[f"m0_x{i}" for i in range(len(m.features))]).alias("features"), "m0_probability", "m0_prediction")
        both = own.join(found.where(F.col("model_id") == m.model_id), "features", "left")
        assert both.where("not (m0_probability <=> probability and m0_prediction <=> prediction)").isEmpty()


@pytest.mark.parametrize("feature", ["bidfloor", "size"])
def test_an_outage_is_like_scoring_without_the_column(given, impact, feature):
    raw, models = given
    got = {r.model_id: r for r in impact if r.feature == feature}
    rows = raw.where("label is not null").withColumn("_n", F.monotonically_increasing_id()).cache()
    empty = rows.withColumn(feature, F.lit(None).cast(rows.schema[feature].dataType))
    before, after = (score_long(r.withColumnRenamed("_n", "row_number"), models, ["row_number"]) for r in (rows, empty))
    changed = before.alias("a").join(after.alias("b"), ["model_id", "row_number"]).groupBy("model_id").agg(F.count_if(F.col("a.prediction") != F.col("b.prediction")).alias("n"))
    aucs = [{r.model_id: r.auc for r in M.auc(s, ["model_id"]).collect()} for s in (before, after)]
    for r in changed.collect():
        assert got[r.model_id].changed_predictions == r.n
        assert (got[r.model_id].auc, got[r.model_id].auc_without) == pytest.approx((aucs[0][r.model_id], aucs[1][r.model_id]))


def test_an_outage_without_labels_changes_nothing(given):
    raw, models = given
    rows = outage_impact(raw.withColumn("label", F.lit(None).cast("boolean")), models).collect()
    assert len(rows) == sum(len(m.features) for m in models)
    assert {(r.auc, r.auc_without, r.changed_predictions) for r in rows} == {(None, None, 0)}
