"""Saved-model scoring against a brute-force scorer on made-up models and rows."""

import math

import pytest
from pyspark.sql import functions as F

from clickwise.models.saved import SavedModel, load_model, score_wide
from clickwise.schema import FEATURES
from tests.helpers import impressions


def _vocab():
    return {
        "appOrSite": {"app": 0, "site": 1},
        "os": {"android": 0, "ios": 1, "noOs": 2},
        "exchange": {"x1": 0},
        "media": {"m1": 0, "m2": 1},
        "type": {"1": 0, "noType": 1},
        "size": {"[300, 250]": 0, "noSize": 1},
        "bidfloor": {"low": 0, "medium": 1, "high": 2, "very high": 3, "noBidfloor": 4},
    }


def _logistic():
    m = SavedModel("lr", "logistic", (1.0, 2.0, 3.0), 0.5, list(FEATURES), vocab=_vocab())
    m.terms = {"intercept": -0.3, **{f + "Index": 0.1 * (i + 1) for i, f in enumerate(FEATURES)}}
    return m


def _forest():
    m = SavedModel("rf", "forest", (1.0, 2.0, 3.0), 0.5, list(FEATURES), vocab=_vocab())
    # tree 0: split on os (slot 1): {0} left; left leaf, right splits on bidfloor (slot 6) {3, 4} left
    m.trees[0] = {
        0: (1, [0.0], 1, 2, None),
        1: (None, None, None, None, [0.9, 0.1]),
        2: (6, [3.0, 4.0], 3, 4, None),
        3: (None, None, None, None, [0.2, 0.8]),
        4: (None, None, None, None, [0.6, 0.4]),
    }
    m.trees[1] = {0: (None, None, None, None, [0.3, 0.7])}
    return m


# Made-up raw rows: known, unseen and missing values.
ROWS = [
    {"impid": "a", "appOrSite": "app", "os": "Android", "exchange": "x1", "media": "m2", "type": "1",
     "size": [300, 250], "bidfloor": 2.5, "label": True},
    {"impid": "b", "appOrSite": "site", "os": "iOS", "exchange": "x9", "media": "m7", "bidfloor": 9.0},
    {"impid": "c", "appOrSite": "app", "bidfloor": float("nan"), "label": False},
    {"impid": "d", "os": "ios", "bidfloor": 0.5, "label": False},
]


def _x(row, model):
    from clickwise.functions.cleaning import OS_ALIASES

    def clean(f):
        v = row.get(f)
        if f == "bidfloor":
            if v is None:
                return "noBidfloor"
            if isinstance(v, float) and math.isnan(v):
                return "undefined"
            q1, q2, q3 = model.cuts
            return "low" if v < q1 else "medium" if v < q2 else "high" if v < q3 else "very high"
        if f == "os" and v is not None:
            v = OS_ALIASES.get(v.lower(), v.lower())
        if f == "size" and v is not None:
            v = "[" + ", ".join(str(e) for e in v) + "]"
        return v if v is not None else "no" + f[0].upper() + f[1:]

    return [float(model.vocab[f].get(clean(f), len(model.vocab[f]))) for f in model.features]


def test_logistic_and_forest_match_brute_force(spark):
    lr, rf = _logistic(), _forest()
    wide = score_wide(impressions(spark, ROWS), [lr, rf]).collect()
    for out in wide:
        row = [r for r in ROWS if r["impid"] == out.impid][0]
        x = _x(row, lr)
        margin = sum(lr.terms[f + "Index"] * v for f, v in zip(FEATURES, x)) + lr.terms["intercept"]
        assert abs(out.m0_margin - margin) < 1e-12
        assert abs(out.m0_probability - 1 / (1 + math.exp(-margin))) < 1e-12
        raw1 = 0.0
        for t in sorted(rf.trees):
            n = 0
            while rf.trees[t][n][0] is not None:
                feat, cats, left, right, _ = rf.trees[t][n]
                n = left if x[feat] in cats else right
            raw1 += rf.trees[t][n][4][1]
        assert abs(out.m1_raw1 - raw1) < 1e-12
        assert abs(out.m1_probability - raw1 / 2) < 1e-12
        assert out.m1_prediction == (1.0 if raw1 > 2 - raw1 else 0.0)


def test_row_scores_same_alone_as_in_batch(spark):
    lr = _logistic()
    batch = {r.impid: r.m0_probability for r in score_wide(impressions(spark, ROWS), [lr]).collect()}
    for row in ROWS:
        alone = score_wide(impressions(spark, [row]), [lr]).first().m0_probability
        assert alone == batch[row["impid"]]


def test_scoring_needs_no_label(spark):
    rows = [{k: v for k, v in r.items() if k != "label"} for r in ROWS]
    out = score_wide(impressions(spark, rows), [_forest()])
    assert out.where(F.col("m0_prediction").isNull()).count() == 0


def test_unknown_model_id_raises(spark, data_dir):
    with pytest.raises(ValueError):
        load_model(spark, data_dir + "/sf0.001", "no-such-model")
