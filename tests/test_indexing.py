"""Vocabularies: frequency ranks, tie order, unseen values."""

from pyspark.sql import functions as F

from clickwise.operators import indexing
from clickwise.operators.indexing import attach_indexes, fit_vocabularies, rank_by_frequency, vocabulary_sizes
from clickwise.session import written


def test_rank_and_unseen(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "x string")
    vocab = fit_vocabularies(df, ["x"])
    assert {r.value: r.idx for r in vocab.collect()} == {"c": 0, "a": 1, "b": 2}
    new = spark.createDataFrame([("a",), ("zz",), ("",)], "x string")
    out = attach_indexes(new, vocab, {"x": "xIndex"}, vocabulary_sizes(vocab))
    assert sorted((r.x, r.xIndex) for r in out.collect()) == [("", 3.0), ("a", 1.0), ("zz", 3.0)]


def test_ties_in_code_point_order(spark):
    # Made-up values whose code-point order differs from a case-insensitive order.
    vals = ["b", "B", "é", "e", "Z"]
    df = spark.createDataFrame([(v,) for v in vals], "x string")
    got = sorted(((r.idx, r.value) for r in fit_vocabularies(df, ["x"]).collect()))
    assert [v for _, v in got] == sorted(vals)


def test_numeric_text_ties(spark):
    counts = spark.createDataFrame([("c", 2.0, 5), ("c", 10.0, 5), ("c", 3.0, 9)], "column_name string, value double, rows long")
    ranked = rank_by_frequency(counts, text=F.col("value").cast("string"))
    assert {r.value: r.idx for r in ranked.collect()} == {3.0: 0, 10.0: 1, 2.0: 2}


def test_frequent_values_are_looked_up_without_dealing_rows_by_value(spark, monkeypatch):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(["a"] * 5 + ["b"] * 3 + ["c", "d", None])], "x string, n int")
    vocab = written(fit_vocabularies(df, ["x"]), "vocabulary")
    expected = sorted((r.n, {"a": 0.0, "b": 1.0, "c": 3.0, "d": 4.0, None: 5.0}[r.x]) for r in df.collect())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = attach_indexes(df, vocab, {"x": "xIndex"}, vocabulary_sizes(vocab))
        assert "Exchange hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(indexing, "MOST_SENT_VALUES", 2)
        rest = attach_indexes(df, vocab, {"x": "xIndex"}, vocabulary_sizes(vocab))
        assert sorted((r.n, r.xIndex) for r in out.collect()) == sorted((r.n, r.xIndex) for r in rest.collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
