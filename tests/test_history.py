"""Click histories in training: no look into the future, and later rows are scored from saved counts."""

import pytest
from pyspark.sql import functions as F

from clickwise.plans import history
from clickwise.plans.history import HISTORY_COLUMNS, MODEL_ID, click_counts, score_with_history, train_history
from clickwise.models.saved import load_models, score_long
from clickwise.plans.selection import SECONDS_OF_TEST
from clickwise.plans.users import with_click_history
from clickwise.schema import FEATURES
from clickwise.session import written
from clickwise.sources.tables import read_table

START = 1773705600


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    raw = read_table(spark, data_dir + "/sf0.001", "impressions")
    out = str(tmp_path_factory.mktemp("history") / "model")
    return raw, out, train_history(raw, out, START).collect()


def test_both_models_use_the_same_rows(trained):
    raw, _, rows = trained
    used = raw.distinct().where("label is not null and timestamp is not null")
    assert [r.with_history for r in rows] == [False, True]
    assert {r.train_rows for r in rows} == {used.where(F.col("timestamp") < START).count()}
    assert {r.test_rows for r in rows} == {used.where(F.col("timestamp").between(START, START + SECONDS_OF_TEST - 1)).count()}
    assert all(0.4 < r.auc < 1 for r in rows)


def test_later_rows_are_scored_from_the_saved_counts(spark, trained):
    raw, out, _ = trained
    end = START + SECONDS_OF_TEST
    model, = load_models(spark, out)
    assert model.model_id == MODEL_ID and set(HISTORY_COLUMNS) < set(model.terms)
    old = raw.distinct().where((F.col("timestamp") < end) & F.col("label").isNotNull())
    later = old.limit(50).withColumns({"impid": F.concat(F.lit("later-"), "impid"), "timestamp": F.lit(end), "label": F.lit(None).cast("boolean")}).cache()
    full = with_click_history(old.unionByName(later)).where("impid like 'later-%'")
    expected = {r.impid: r.probability for r in score_long(full, [model], HISTORY_COLUMNS).collect()}
    got = {r.impid: r.probability for r in score_with_history(later, out).collect()}
    assert len(got) == later.select("impid").distinct().count() and got == pytest.approx(expected)


def test_counts_leave_out_missing_values_and_labels(spark):
    rows = spark.createDataFrame([("a", None, True), ("a", "u", False), ("a", "u", None), (None, "", True)], "publisher string, user string, label boolean")
    assert sorted(map(tuple, click_counts(rows).collect())) == [("publisher", "a", 2, 1), ("user", "", 1, 1), ("user", "u", 1, 0)]


def test_columns_that_no_model_reads_do_not_travel(spark, data_dir, tmp_path, monkeypatch):
    kept = {}
    monkeypatch.setattr(history, "written", lambda df, name: kept.setdefault(name, written(df, name)))
    train_history(read_table(spark, data_dir + "/sf0.001", "impressions"), str(tmp_path / "model"), START)
    assert all(not set(history.UNREAD) & set(df.columns) for df in kept.values()) and len(kept) == 2
    assert not set(history.UNREAD) & {*FEATURES, *history.BY, "label", "timestamp"}
