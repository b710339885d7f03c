"""Whitening and hard negatives against plain numpy versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.llm import negatives, whitening
from clickwise.llm.spectrum import above, leading
from clickwise.llm.vectors import whole_numbers


@pytest.fixture
def embeddings(spark):
    """Made-up embeddings with null, short and incomplete vectors, equal rows and a null label or id."""
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((4, 6))
    rows = [(i, int(i % 4), (centres[i % 4] + rng.standard_normal(6) / 2).tolist()) for i in range(400)]
    rows += [(400 + i, 1, rows[9][2]) for i in range(30)]
    rows += [(500, 1, None), (501, 1, []), (502, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (503, 1, [float("nan")] * 6),
             (504, 1, [float("inf")] * 6), (505, 1, [1.0]), (506, None, rows[0][2]), (None, 2, rows[1][2])]
    return spark.createDataFrame(rows, "vec_id long, label int, vector array<double>").withColumn("whitened", F.lit("other")).repartition(3)


def test_whitening_equals_numpy(embeddings):
    rows, fitted = whitening.whiten(embeddings, 4)
    found = rows.toPandas()
    x = np.stack(found["vector"])
    assert len(found) == fitted.rows == 432
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    expect = (centred @ vectors[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    assert np.allclose(np.abs(np.stack(found["whitened"])), np.abs(expect), atol=1e-9)
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum())
    assert whitening.identity_error(rows, 4) < 1e-9


def test_whitening_without_spread(embeddings):
    for some in (embeddings.where("false"), embeddings.where("vec_id >= 400 and vec_id < 430"), embeddings.where("vec_id = 5")):
        rows, fitted = whitening.whiten(some)
        assert len(fitted.variances) == 0 and {len(r.whitened) for r in rows.collect()} <= {0}
        assert whitening.identity_error(rows, 0) == 0


@pytest.mark.parametrize("values", [[5, 3, 3, 3, 1, 0, 0], [1e9, 1e9 - 1e-2, 2, 1e-3], list(range(150)), [7.0] * 70, [0.0] * 3])
def test_leading_eigenvalues(values):
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    m = (q * np.array(values, float)) @ q.T
    m = (m + m.T) / 2
    expect = [v for v in sorted(values, reverse=True) if v > 1e-11 * max(values)][:8]
    found, vectors = leading(m, 8)
    assert np.allclose(found, expect, rtol=1e-9, atol=1e-9 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(expect)), atol=1e-7)
    assert np.allclose(m @ vectors, vectors * found, atol=1e-7 * max(1, *values))
    assert above(m, 2.5) == sum(v > 2.5 for v in values)


@pytest.mark.parametrize("most", [100, 10**6, 2**27])
def test_inner_products_are_exact(most):
    rng = np.random.default_rng(2)
    x, y = rng.integers(-most, most, (9, 150)), rng.integers(-most, most, (11, 150))
    primes = negatives.primes_for(int(150 * most**2))
    found = negatives.inner_products(negatives.residues(x, primes), negatives.residues(y, primes), primes)
    assert (found == x @ y.T).all()


@pytest.mark.parametrize("block", [10_000, 50])
def test_negatives_equal_a_full_search(embeddings, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block // 10)
    rows = embeddings.withColumn("vector", whole_numbers("vector", 256))
    found = negatives.mine_negatives(rows, F.col("vec_id") % 5 == 0, positives=3, negatives=4)
    data = rows.where("vec_id < 500").toPandas()
    x, ids, labels = np.stack(data["vector"]).astype(np.int64), data["vec_id"].to_numpy(np.int64), data["label"].to_numpy()
    expect = []
    for i in np.flatnonzero(ids % 5 == 0):
        scores = x @ x[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:3]:
            near = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            expect += [(ids[i], ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(near[:4])]
    assert sorted(map(tuple, found.collect())) == sorted(expect)
    assert negatives.mine_negatives(rows.where("false"), F.lit(True)).count() == 0
