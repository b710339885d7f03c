"""Cleaning rules on small hand-made rows, including odd values."""

from pyspark.sql import functions as F

from clickwise.functions import cleaning as C
from clickwise.operators.quantiles import approx_quantiles, exact_quantiles
from clickwise.plans.cleaning import clean
from tests.helpers import impressions

# Made-up impressions covering day-part boundaries, OS aliases and missing values.
EDGE_ROWS = [
    {"impid": "e1", "timestamp": 1704081599, "os": "Android", "bidfloor": 1.0, "size": [300, 250], "label": True},
    {"impid": "e2", "timestamp": 1704081600, "os": "I OS", "bidfloor": 2.0, "size": [320, 50], "label": False},
    {"impid": "e3", "timestamp": 1704110399, "os": "Black Berry", "bidfloor": 3.0, "size": [300, 250], "label": False},
    {"impid": "e4", "timestamp": 1704110400, "os": "WindowsMobile", "bidfloor": 4.0, "size": [], "label": False},
    {"impid": "e5", "timestamp": 1704139199, "os": "WindosPhoneOS", "bidfloor": 5.0, "label": True},
    {"impid": "e6", "timestamp": 1704139200, "os": "WindowsPhoneOS", "bidfloor": 6.0, "label": False},
    {"impid": "e7", "timestamp": 0, "os": " iOS", "bidfloor": 7.0, "label": False},
    {"impid": "e8", "timestamp": -1, "os": "", "bidfloor": 8.0, "label": False},
    {"impid": "e9"},
]

EXPECTED = {
    "e1": ("night", "android", "low", "[300, 250]", 1),
    "e2": ("morning", "ios", "medium", "[320, 50]", 0),
    "e3": ("morning", "blackberry", "medium", "[300, 250]", 0),
    "e4": ("afternoon", "windows mobile", "high", "[]", 0),
    "e5": ("afternoon", "windows phone", "high", "noSize", 1),
    "e6": ("night", "windowsphoneos", "very high", "noSize", 0),
    "e7": ("night", " ios", "very high", "noSize", 0),
    "e8": ("night", "", "very high", "noSize", 0),
    "e9": ("noTimestamp_disc", "noOs", "noBidfloor", "noSize", None),
}


def test_clean_edge_rows(spark):
    out = clean(impressions(spark, EDGE_ROWS)).collect()
    got = {r.impid: (r.timestamp_disc, r.os, r.bidfloor, r.size, r.label) for r in out}
    assert got == EXPECTED
    e9 = [r for r in out if r.impid == "e9"][0]
    assert e9.interests == "noInterests" and e9.appOrSite == "noAppOrSite" and e9.user == "noUser"


def test_cleaning_plan_has_no_python(spark):
    plan = clean(impressions(spark, EDGE_ROWS), (2.0, 4.0, 6.0))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_hour_is_zone_independent_and_total(spark):
    df = spark.createDataFrame([(0,), (-1,), (3599,), (86399,), (1774524681000,), (None,)], "timestamp bigint")
    got = [r.h for r in df.select(C.epoch_hour("timestamp").alias("h")).collect()]
    expect = [((t % 86400) + 86400) % 86400 // 3600 if t is not None else None
              for t in [0, -1, 3599, 86399, 1774524681000, None]]
    assert got == expect


def test_normalize_os_full_lower_case_and_idempotent(spark):
    # Made-up spellings: dotted capital I, full-width letters, spaces and aliases.
    raw = ["İOS", "ｉＯＳ", "Windows Phone OS", "windowsphone", " Android", "Symbia", None, "BLACK BERRY"]
    df = spark.createDataFrame([(x,) for x in raw], "os string")
    once = df.select(C.normalize_os("os").alias("o"))
    twice = once.select(C.normalize_os("o").alias("o"))
    got = [r.o for r in once.collect()]
    assert got == ["i̇os", "ｉｏｓ", "windows phone", "windows phone", " android", "symbia", None, "blackberry"]
    assert [r.o for r in twice.collect()] == got


def test_quartile_bucket_nan_null_and_equal_cuts(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),), (float("nan"),), (None,)], "bidfloor double")
    q = exact_quantiles(df, "bidfloor").first()
    assert (q.n, q.q1, q.q2, q.q3) == (2, 1.0, 1.0, 2.0)
    got = [r.b for r in df.select(C.quartile_bucket("bidfloor", q.q1, q.q2, q.q3).alias("b")).collect()]
    assert got == ["high", "very high", "undefined", "undefined", None]
    fives = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "bidfloor double")
    q5 = exact_quantiles(fives, "bidfloor").first()
    assert (q5.q1, q5.q2, q5.q3) == (5.0, 5.0, 5.0)
    assert {r.b for r in fives.select(C.quartile_bucket("bidfloor", 5.0, 5.0, 5.0).alias("b")).collect()} == {"very high"}


def test_no_cut_points_only_nan_bucketed(spark):
    df = spark.createDataFrame([(float("nan"),), (None,)], "bidfloor double")
    q = exact_quantiles(df, "bidfloor").first()
    assert q.n == 0 and q.q1 is None
    got = [r.b for r in df.select(C.quartile_bucket("bidfloor", q.q1, q.q2, q.q3).alias("b")).collect()]
    assert got == ["undefined", None]


def test_exact_quantiles_match_nearest_rank(spark):
    import math
    import random

    rnd = random.Random(7)
    values = [float(rnd.randint(0, 50)) for _ in range(997)] + [0.0] * 400
    df = spark.createDataFrame([(v,) for v in values], "bidfloor double").repartition(7)
    q = exact_quantiles(df, "bidfloor").first()
    s = sorted(values)
    for p, got in zip((0.25, 0.5, 0.75), (q.q1, q.q2, q.q3)):
        assert got == s[math.ceil(p * len(s)) - 1]
    a = approx_quantiles(df, "bidfloor").first()
    for p, got in zip((0.25, 0.5, 0.75), (a.q1, a.q2, a.q3)):
        lo, hi = s.index(got), len(s) - 1 - s[::-1].index(got)
        target = math.ceil(p * len(s)) - 1
        assert lo - 0.01 * len(s) <= target <= hi + 0.01 * len(s)


def test_stringify_and_fill(spark):
    df = spark.createDataFrame([([300, None],), ([],), (None,)], "size array<bigint>")
    got = [r.s for r in df.select(C.fill_missing(C.stringify_size("size"), "size").alias("s")).collect()]
    assert got == ["[300, null]", "[]", "noSize"]
    assert C.placeholder("timestamp_disc") == "noTimestamp_disc"
    assert C.placeholder("appOrSite") == "noAppOrSite"


def test_label_to_int(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "label boolean")
    assert [r.x for r in df.select(C.label_to_int("label").alias("x")).collect()] == [1, 0, None]
    assert df.select(F.lit(1)).count() == 3
