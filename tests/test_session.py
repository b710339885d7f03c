"""Driver-side parameter tables built JVM-side keep every value."""

import math
from datetime import datetime, timezone

from clickwise.schema import MODELS_SCHEMA, NODES_SCHEMA
from clickwise.session import small_table


def test_small_table_round_trip(spark):
    when = datetime(2026, 3, 1, 18, 0, 1, tzinfo=timezone.utc)
    # Made-up model rows: null cut points, a NaN threshold and non-ASCII text.
    rows = [("m-é", "forest", when, None, 1.5, float("nan"), None, 10, 5, 207336481, 0.5, ["os", "size"])]
    got = small_table(spark, rows, MODELS_SCHEMA).first()
    assert got.model_id == "m-é" and got.bidfloor_q1 is None and got.bidfloor_q2 == 1.5
    assert math.isnan(got.bidfloor_q3) and got.features == ["os", "size"] and got.seed == 207336481
    assert got.trained_at.replace(tzinfo=None) == when.astimezone().replace(tzinfo=None)
    nodes = [("m", 0, 0, 1, [0.0, 2.0], 1, 2, None, None), ("m", 0, 1, None, None, None, None, [0.25, 0.75], 1.0)]
    back = small_table(spark, nodes, NODES_SCHEMA).orderBy("node").collect()
    assert [tuple(r) for r in back] == nodes


def test_small_table_ddl_and_empty(spark):
    df = small_table(spark, [], "term string, coefficient double")
    assert df.count() == 0 and df.columns == ["term", "coefficient"]
