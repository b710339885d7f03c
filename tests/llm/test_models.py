"""Classifiers on held-out documents, leaks, preferences and the corpus pipeline."""

import collections
import re

import pytest
from pyspark.sql import functions as F

from clickwise.llm import boosted_rules, leaks, preferences, quality_ranking, statistics, toxicity
from clickwise.llm.corpus import table


@pytest.mark.parametrize("scores, label, least", [(quality_ranking.quality_scores, "quality", 0.98), (toxicity.toxicity_scores, "toxic", 0.96)])
def test_held_out_accuracy(spark, data_dir, scores, label, least):
    folder = data_dir + "/sf0.1"
    rows = scores(spark, folder).join(table(spark, folder, "labels"), "doc_id").where("held_out").select("predicted", label, "score").toPandas()
    assert (rows["predicted"] == rows[label]).mean() > least
    assert rows.groupby(label)["score"].mean().is_monotonic_increasing and rows["score"].between(0, 1).all()


def test_quality_is_learned_from_all_pairs(spark):
    import numpy as np

    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, len(statistics.FEATURES)))
    label = (x[:, 0] - x[:, 1] + rng.normal(size=300) > -1).astype(int)
    rows = spark.createDataFrame([(int(y), v.tolist()) for y, v in zip(label, x)], "label int, x array<double>")
    found = quality_ranking.fit(rows)
    pairs = (x[label == 1][:, None] - x[label == 0][None]).reshape(-1, x.shape[1])
    gradient = -(pairs / (1 + np.exp(pairs @ found.weights))[:, None]).mean(0)
    assert np.abs(gradient).max() < 2e-3 and found.weights[0] > 0 > found.weights[1]
    assert abs((x @ found.weights < found.cut).mean() / (label == 0).mean() - 1) <= 0.16


def test_models_score_odd_texts_and_learn_from_nothing(spark, documents, odd_texts):
    docs = documents(odd_texts)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_ranking.score_quality(docs, quality_ranking.train(docs, labels)).count() == len(odd_texts)
    assert toxicity.score_toxicity(docs, toxicity.train(docs, labels)).where("score between 0 and 1").count() == len(odd_texts)
    assert boosted_rules.apply_rules(docs, boosted_rules.train(docs, labels)).where("base_failed").count() >= 5


def test_counts_match_brute_force(documents, odd_texts):
    texts = [*odd_texts, "same line\nother | line\n\nsame line\n \nsame line ", "a b c d e f g h i a b c d e f g h # $"]
    model = boosted_rules.Trees(start=5.0)
    for row in boosted_rules.apply_rules(documents(texts), model).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        twice = {p for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for p in range(k, k + 8)}
        expect = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice))
        assert tuple(row[name] for name in boosted_rules.REPORTED) == expect
        assert row.base_failed == (len(words) < 20 or 100 * len(twice) > 30 * len(words)) and row.kept == (not row.base_failed)


def test_trees_are_monotonic():
    import numpy as np

    rng = np.random.default_rng(2)
    x = rng.random((2000, len(statistics.FEATURES)))
    f = statistics.FEATURES.index("symbols")
    model = boosted_rules.fit(x, ((x[:, f] < 0.5) ^ (rng.random(2000) < 0.2)).astype(int))
    moved = np.repeat(x[:50], 20, 0)
    moved[:, f] = np.tile(np.linspace(0, 1, 20), 50)
    assert (np.diff(model.margin(moved).reshape(50, 20), axis=1) <= 1e-9).all()


def test_leaks_with_other_slot_values(spark, documents):
    # Made-up question; the second document changes names and numbers, the third fills one slot in two ways.
    item = "when Anna walks 3 miles and then Bert walks 5 miles how far did Anna walk more than the others on that day"
    texts = [
        "before " + item + " after", item.replace("Anna", "Clara").replace("3", "17"), item.replace("Anna", "Clara", 1), "nothing of the kind here " * 9, None, "", item[:30],
    ]
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    found = {r.doc_id: r for r in leaks.find_leaks(documents(texts), items).collect()}
    assert set(found) == {0, 1} and (found[0].at, found[0].changed, found[1].at) == (1, 0, 0) and found[1].changed == 2


def test_leaks_in_another_case(spark, documents):
    # Made-up question.
    item = "When Anna walks 3 miles and then Bert walks 5 miles, how far did Anna walk more than the others on that day"
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    texts = ["BEFORE " + item.upper(), item.lower(), item.title(), item.upper().replace("3", "17"), "NOTHING OF THE KIND HERE " * 9]
    found = {r.doc_id: (r.at, r.shared, r.changed) for r in leaks.find_leaks(documents(texts), items).collect()}
    assert found == {0: (1, 23, 0), 1: (0, 23, 0), 2: (0, 23, 0), 3: (0, 23, 1)}


def test_leaks_with_words_put_in_or_left_out(spark, documents):
    # Made-up question; the last document fills one slot in two ways.
    item = "when Anna walks over the hill and then down to the river how far did Anna walk"
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    texts = [
        "so " + item.replace("then", "then slowly"), item.replace("and then", "then"), item.replace("Anna", "Mary Ann"),
        item.replace("down", "right back down").replace("Anna", "Clara"), item.replace("then", "then slowly").replace("Anna", "Clara", 1),
    ]
    found = {r.doc_id: r for r in leaks.find_leaks(documents(texts), items).collect()}
    assert set(found) == {0, 1, 2, 3} and found[0].at == 1 and found[3].changed == 1


def test_preferences_share_one_prompt(spark):
    # Made-up chat turns.
    schema = "conv_id long, turn int, role string, text string"
    start = [(1, 0, "user", "hi"), (1, 1, "assistant", None)]
    chosen = spark.createDataFrame([*start, (1, 2, "user", "more"), (1, 3, "assistant", "good"), (2, 0, "user", "x"), (2, 0, "user", "x"), (None, 0, "user", "y")], schema)
    rejected = spark.createDataFrame([*start, (1, 2, "user", "more"), (1, 3, "assistant", "bad"), (1, 4, "user", "more"), (2, 0, "user", "x")], schema)
    turns = preferences.format_preferences(chosen, rejected)
    got = {(r.conv_id, r.part, r.turn): (r.text, r.learn) for r in turns.collect()}
    assert sorted(got) == [(1, "chosen", 3), (1, "prompt", 0), (1, "prompt", 1), (1, "prompt", 2), (1, "rejected", 3), (1, "rejected", 4), (2, "prompt", 0)]
    assert got[1, "chosen", 3] == ("<|im_start|>assistant\ngood<|im_end|>\n", True) and not got[1, "rejected", 4][1] and not got[1, "prompt", 1][1]
    assert {r.text[r.learn_from:] for r in turns.where("learn").collect()} == {"good<|im_end|>\n", "bad<|im_end|>\n"}
    assert turns.where("learn <> (learn_from is not null)").isEmpty()
    row = preferences.examples(turns).where(F.col("conv_id") == 1).first()
    assert [len(row.prompt), len(row.chosen), len(row.rejected)] == [3, 1, 2]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_dir):
    import corpus_pipeline

    folder = data_dir + "/sf0.001"
    docs = table(spark, folder, "documents")
    everything = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema.names == docs.schema.names
        out = out.checkpoint()
        assert 0.75 * docs.count() <= out.count() <= docs.count()
        docs = out
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count() < everything
