"""Approximate queries checked against exact brute-force answers on the given tables."""

import math

import pytest
from pyspark.sql import functions as F

from clickwise.plans import cleaning, lines, reports, scoring
from clickwise.sources.lines import parse_lines
from clickwise.sources.tables import read_lines, read_table


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _rank_ok(values, got, p, tolerance):
    s = sorted(values)
    target = math.ceil(p * len(s)) - 1
    positions = [i for i, v in enumerate(s) if v == got]
    return positions and min(abs(i - target) for i in positions) <= tolerance * len(s)


def test_approx_distinct_users(spark, folder):
    raw = read_table(spark, folder, "impressions").where(F.col("publisher").isNotNull() & F.col("user").isNotNull())
    exact = {r.publisher: (r.n, r.u) for r in raw.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("user").alias("u")).collect()}
    got = {r.publisher: (r.impressions, r.users) for r in reports.approx_distinct_users(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (n, u) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - u) <= (0.05 * u if u >= 100 else 5)


def test_approx_quartiles_rank_error(spark, folder):
    vals = [r.b for r in read_table(spark, folder, "impressions").select(F.col("bidfloor").alias("b")).collect()
            if r.b is not None and not math.isnan(r.b)]
    q = cleaning.approx_quartiles(spark, folder).first()
    assert q.n == len(vals) and q.q1 <= q.q2 <= q.q3
    for p, got in zip((0.25, 0.5, 0.75), (q.q1, q.q2, q.q3)):
        assert _rank_ok(vals, got, p, 0.01)


def test_arrival_lag_percentiles(spark, folder):
    parsed = parse_lines(read_lines(spark, folder)).where(F.col("timestamp").isNotNull())
    rows = parsed.select(F.substring_index("file_name", "/", 1).alias("c"),
                         (F.unix_seconds("arrived_at") - F.col("timestamp")).alias("lag")).collect()
    by = {}
    for r in rows:
        by.setdefault(r.c, []).append(r.lag)
    got = {r.collector: r for r in lines.arrival_lag_percentiles(spark, folder).collect()}
    assert set(got) == set(by)
    for c, lags in by.items():
        assert got[c].lines == len(lags)
        for p, v in ((0.5, got[c].p50), (0.95, got[c].p95), (0.99, got[c].p99)):
            assert _rank_ok(lags, v, p, 0.01)


def test_binned_auc_close_to_exact(spark, folder):
    exact = {r.model_id: r.auc for r in scoring.roc_auc(spark, folder).collect()}
    for r in scoring.approx_auc_binned(spark, folder).collect():
        assert (r.auc is None) == (exact[r.model_id] is None)
        if r.auc is not None:
            assert abs(r.auc - exact[r.model_id]) <= 0.002
