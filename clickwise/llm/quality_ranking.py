"""Score documents by quality, learned from preferences between pairs.

In a Bradley-Terry model each document has a worth, and the better of two wins
with a probability that depends on the difference.  The worth is linear in the
text's statistics, so learning is logistic regression on the feature differences of
all (good, bad) pairs.  Their number grows with the square of the documents, but
documents of nearly equal worth count alike, so sums over them replace the pairs.
A quantile of the scores decides which documents stay.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.corpus import kept, table
from clickwise.llm.labelled import held_out
from clickwise.llm.statistics import FEATURES, features, with_counts

KEEP = 0.3
PENALTY = 1e-4
STEPS = 40
# Documents whose worth is in the same of so many cells are taken together while learning.
CELLS = 2000


@dataclass
class Ranking:
    """Weights of the statistics, and the worth at which a document is kept."""

    weights: np.ndarray
    cut: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1, higher for better texts; ``KEEP`` at the cut."""
        worth = np.clip(x @ self.weights - self.cut, -30, 30)
        return 1 / (1 + np.exp(-worth) * (1 - KEEP) / KEEP)


def _pair_step(cells: pd.DataFrame, w: np.ndarray) -> tuple[float, np.ndarray]:
    """Loss over all (good, bad) pairs at the weights ``w``, and the Newton step from there.

    Every cell stands for the documents of one class with nearly the same worth, by
    their number, feature sums and sums of products.
    """
    k = len(w)
    upper = np.triu_indices(k)

    def side(label: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = cells[cells["label"] == label].drop(columns=["label", "cell"]).to_numpy(float)
        products = np.zeros((len(rows), k, k))
        products[:, upper[0], upper[1]] = products[:, upper[1], upper[0]] = rows[:, 1 + k:]
        return rows[:, 0], rows[:, 1:1 + k], products

    (n, good, good2), (m, bad, bad2) = side(1), side(0)
    ahead = (good @ w / n)[:, None] - (bad @ w / m)[None, :]
    lost = 1 / (1 + np.exp(np.clip(ahead, -500, 500)))
    bend = lost * (1 - lost)
    pairs = n.sum() * m.sum()
    loss = float(n @ np.logaddexp(0, -ahead) @ m / pairs + PENALTY / 2 * w @ w)
    gradient = ((n @ lost) @ bad - (lost @ m) @ good) / pairs + PENALTY * w
    mixed = good.T @ bend @ bad
    curve = (np.tensordot(bend @ m, good2, 1) + np.tensordot(n @ bend, bad2, 1) - mixed - mixed.T) / pairs
    return loss, -np.linalg.solve(curve + PENALTY * np.eye(k), gradient)


def _cells(rows: DataFrame, weights: np.ndarray, limits: np.ndarray, cells: int, *sums: Column) -> pd.DataFrame:
    """``sums`` of the rows in each of at most so many cells of equal width along their worth, by label.

    ``limits`` are the least and greatest value of each feature, which bound every worth.
    """
    ends = limits * weights
    low, width = ends.min(0).sum(), max(np.ptp(ends, 0).sum() / cells, 1e-12)
    # As one array the numbers are data to the compiled plan, so it serves every step.
    scaled = F.array(*map(F.lit, [*(weights / width).tolist(), float(-low / width)]))
    products = F.zip_with(F.concat("x", F.array(F.lit(1.0))), scaled, lambda x, w: x * w)
    place = F.aggregate(products, F.lit(0.0), lambda a, b: a + b)
    found = rows.withColumn("place", place).groupBy("label", F.floor("place").alias("cell")).agg(*sums).toPandas()
    return found.assign(low=found["low"] * width + low, high=found["high"] * width + low) if "low" in found else found


def _cut(rows: DataFrame, weights: np.ndarray, limits: np.ndarray) -> float:
    """The worth below which as many documents fall as are labelled bad, midway in the widest gap near that quantile."""
    found = _cells(rows, weights, limits, 20_000, F.count(F.lit(1)).alias("n"), F.min("place").alias("low"), F.max("place").alias("high"))
    share = found.loc[found["label"] == 0, "n"].sum() / found["n"].sum()
    cells = found.groupby("cell").agg({"n": "sum", "low": "min", "high": "max"}).sort_index()
    below = cells["n"].cumsum().to_numpy()[:-1] / cells["n"].sum()
    gaps = cells["low"].to_numpy()[1:] - cells["high"].to_numpy()[:-1]
    if not len(gaps):
        return float(cells["low"].iloc[0]) - 1e-9
    near = (below >= 0.85 * share) & (below <= 1.15 * share)
    k = int(np.where(near, gaps, -1).argmax()) if near.any() else int(np.abs(below - share).argmin())
    return float(cells["high"].iloc[k] + cells["low"].iloc[k + 1]) / 2


def fit(rows: DataFrame) -> Ranking:
    """Learn from all pairs of documents with label 1 (good) and 0 (bad), whose features are in the array ``x``.

    Without either class every document is kept alike.  Each step reads all rows once and
    brings only sums over cells of equal worth to the driver.
    """
    k = len(FEATURES)
    about = rows.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0), *[f(F.col("x")[i]) for f in (F.stddev_pop, F.min, F.max) for i in range(k)]).first()
    if not about[0] or not about[1]:
        return Ranking(np.zeros(k), -1.0 if about[0] or not about[1] else 1.0)
    spread, *limits = np.array(about[2:], float).reshape(3, k)
    scale, limits = spread + 1e-6, np.array(limits)
    x = [F.col("x")[i] / float(scale[i]) for i in range(k)]
    sums = [F.count(F.lit(1)), *map(F.sum, x), *[F.sum(x[i] * x[j]) for i, j in zip(*np.triu_indices(k))]]
    sums = [c.alias(f"s{i}") for i, c in enumerate(sums)]
    w, step, best = np.zeros(k), np.zeros(k), np.inf
    for _ in range(STEPS):
        loss, following = _pair_step(_cells(rows, (w + step) / scale, limits, CELLS, *sums), w + step)
        if loss > best + 1e-9:  # too far
            step = step / 4
            continue
        w, step, gained, best = w + step, following, best - loss, loss
        if gained < 1e-6:
            break
    return Ranking(w / scale, _cut(rows, w / scale, limits))


def train(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from every labelled document that is not held out."""
    run = with_counts({"x": pa.list_(pa.float64())}, lambda c: [list(features(c))])
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, x array<double>")
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    return fit(kept(found.join(known.select("doc_id", F.col("quality").cast("int").alias("label")), "doc_id").select("label", "x"), "labelled"))


def score_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """doc_id and ``score`` of every row; a null or empty text is scored as one without words."""
    run = with_counts({"score": pa.float64()}, lambda c: [ranking.score(features(c))])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough to keep."""
    docs = table(spark, folder, "documents")
    scores = score_quality(docs, train(docs, table(spark, folder, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP).cast("int").alias("predicted"))
