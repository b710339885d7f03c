"""Click histories: exact counts for rare, frequent and missing values, and few shuffles."""

import random
import re

from clickwise.plans.users import with_click_history
from tests.helpers import impressions

MIN, MAX = -2**63, 2**63 - 1


def test_every_row_gets_the_counts_of_earlier_seconds(spark):
    # Made-up rows: one publisher and one user have most of them, others are missing, empty or differ only in case.
    draw = random.Random(5)
    times = [None, MIN, MIN + 1, -1, 0, 3599, 3600, 3601, MAX, *range(7000, 30000, 500)]
    rows = [dict(impid=str(i % 350), label=draw.choice([True, False, None]), timestamp=draw.choice(times),
                 publisher=draw.choice(["p"] * 6 + ["P", "", " p", None]), user=draw.choice(["u"] * 20 + [None] * 3 + [f"u{k}" for k in range(30)])) for i in range(400)]

    def before(row, c):
        if row[c] is None or row["timestamp"] is None:
            return 0, 0
        past = [r["label"] for r in rows if r[c] == row[c] and r["label"] is not None and r["timestamp"] is not None and r["timestamp"] < row["timestamp"]]
        return len(past), sum(past)

    keep = ["impid", "label", "timestamp", "publisher", "user"]
    found = with_click_history(impressions(spark, rows).select(*keep))
    assert found.columns == [*keep, "publisher_labelled", "publisher_clicks", "user_labelled", "user_clicks"]
    expected = [(*[r[k] for k in keep], *before(r, "publisher"), *before(r, "user")) for r in rows]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_no_rows_have_no_history(spark):
    assert with_click_history(impressions(spark, [])).isEmpty()


def test_rows_are_dealt_once_per_column(spark):
    rows = impressions(spark, [dict(impid=str(i), publisher=f"p{i}", user=f"u{i}", timestamp=i, label=True) for i in range(50)])
    plan = with_click_history(rows)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\((publisher|user)#\d+, (\w+)#", plan)
    assert sorted(dealt) == [("publisher", "_hour"), ("user", "_hour")]
