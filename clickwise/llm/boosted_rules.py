"""Quality rules: fixed limits first, then gradient-boosted trees over the same statistics.

The trees are small and monotonic where common sense is: more symbols or more
repetition can never make a text better.  For scoring they are flattened into
arrays, which move all texts of a block down one level of a tree at a time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.corpus import table
from clickwise.llm.labelled import training_sample
from clickwise.llm.statistics import FEATURES, features, with_counts

TRAINING_ROWS = 20_000
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# A text cannot get better when one of these grows.
WORSE = ("symbols", "marks", "same_words", "repeat_words", "dup_lines", "short")


@dataclass
class Trees:
    """All trees in one set of node arrays; a leaf is its own child."""

    feature: list[int] = field(default_factory=list)
    limit: list[float] = field(default_factory=list)
    child: list[list[int]] = field(default_factory=list)  # up to the limit, above it
    value: list[float] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)
    depth: int = 3
    start: float = 0.0

    def add(self, value: float) -> int:
        node = len(self.value)
        for column, v in ((self.feature, 0), (self.limit, 0.0), (self.child, [node, node]), (self.value, value)):
            column.append(v)
        return node

    def margin(self, x: np.ndarray, roots: list[int] | None = None) -> np.ndarray:
        """Log odds that each row is good, from the given trees (default: all)."""
        feature, limit, child, value = map(np.array, (self.feature, self.limit, self.child, self.value))
        total = np.full(len(x), self.start if roots is None else 0.0)
        rows = np.arange(len(x))
        for root in self.roots if roots is None else roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = child[node, (x[rows, feature[node]] > limit[node]).astype(int)]
            total += value[node]
        return total


def fit(x: np.ndarray, label: np.ndarray, trees: int = 40, rate: float = 0.3, bins: int = 64, least: float = 1.0) -> Trees:
    """Boost trees on logistic loss; without both classes the answer is the same for all."""
    share = (label.sum() + 1) / (len(label) + 1) if len(label) else 0.9
    model = Trees(start=float(np.log(share / max(1 - share, 1e-3))))
    if not len(label) or label.min() == label.max():
        return model
    down = np.isin(FEATURES, WORSE)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], 1)  # bin k: up to edge k
    margin = np.full(len(x), model.start)

    def grow(rows: np.ndarray, depth: int, low: float, high: float) -> int:
        g, h = gradient[rows].sum(), weight[rows].sum()
        node = model.add(rate * float(np.clip(g / (h + 1), low, high)))
        best = (1e-6, None)
        for f in range(x.shape[1]) if depth else ():
            if not len(edges[f]):
                continue
            gl = np.cumsum(np.bincount(binned[rows, f], gradient[rows], len(edges[f]) + 1))[:-1]
            hl = np.cumsum(np.bincount(binned[rows, f], weight[rows], len(edges[f]) + 1))[:-1]
            left, right = gl / (hl + 1), (g - gl) / (h - hl + 1)
            gain = gl * left + (g - gl) * right - g * g / (h + 1)
            gain[(hl < least) | (h - hl < least) | (down[f] & (left < right))] = 0
            if gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (f, k, float(np.clip(left[k], low, high)), float(np.clip(right[k], low, high))))
        if best[1]:
            f, k, left, right = best[1]
            middle = (left + right) / 2
            inside = binned[rows, f] <= k
            # What lies below a monotonic split stays on its side of the middle.
            bounds = ((middle, high), (low, middle)) if down[f] else ((low, high), (low, high))
            model.feature[node], model.limit[node] = f, float(edges[f][k])
            model.child[node] = [grow(rows[inside], depth - 1, *bounds[0]), grow(rows[~inside], depth - 1, *bounds[1])]
        return node

    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = label - p, p * (1 - p)
        model.roots.append(grow(np.arange(len(x)), model.depth, -8.0, 8.0))
        margin += model.margin(x, model.roots[-1:])
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Learn from at most ``rows`` labelled documents; only their statistics reach the driver."""
    columns = dict.fromkeys(FEATURES, pa.float64())
    schema = ", ".join(["label int", *(f"{name} double" for name in FEATURES)])
    sample = training_sample(docs, labels, "quality", rows).select("label", "text")
    found = sample.mapInArrow(with_counts(columns, lambda c: list(features(c).T)), schema).toPandas()
    return fit(found[list(FEATURES)].to_numpy(float).reshape(-1, len(FEATURES)), found["label"].to_numpy())


def apply_rules(docs: DataFrame, model: Trees) -> DataFrame:
    """Per row: the reported counts, ``base_failed``, the model's ``score`` and ``kept``.

    A text fails the fixed limits with fewer than 20 words or with more than 30
    percent of its words in repeated windows; null and empty texts fail.
    """

    def judge(c: dict[str, np.ndarray]) -> list[np.ndarray]:
        failed = (c["n_words"] < LEAST_WORDS) | (100 * c["n_repeat_words"] > MOST_REPEATED * c["n_words"])
        score = 1 / (1 + np.exp(-np.clip(model.margin(features(c)), -30, 30)))
        return [*(c[name] for name in REPORTED), failed, score, ~failed & (score >= 0.5)]

    columns = {**dict.fromkeys(REPORTED, pa.int64()), "base_failed": pa.bool_(), "score": pa.float64(), "kept": pa.bool_()}
    schema = "doc_id long, " + ", ".join(f"{n} long" for n in REPORTED) + ", base_failed boolean, score double, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(with_counts(columns, judge), schema)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    docs = table(spark, folder, "documents")
    return apply_rules(docs, train(docs, table(spark, folder, "labels")))
