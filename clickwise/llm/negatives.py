"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of whole numbers and exact.  They come from fast
matrix products in single precision: each is taken modulo several small primes,
small enough for sums without rounding, and the Chinese remainder theorem puts the
signed score together again.

Anchors and rows are dealt into blocks, and each pair of blocks is scored by one
task, so memory is bounded whatever the number of rows, labels or equal vectors.
A first pass over all rows finds each anchor's positives, a second one the
negatives in the window below each positive's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.corpus import kept
from clickwise.llm.vectors import matrix, usable
from clickwise.session import shuffle_partitions

# Products of two remainders of at most 510 stay exact in single precision when 64 are added up.
PRIMES = [1021, 1019, 1013, 1009, 997, 991, 983]
ADDED = 64
# Most rows, and most anchors, in a block.
BLOCK_ROWS, BLOCK_ANCHORS = 32_768, 8_192
# Anchors scored at once within a task.
SLICE = 64


def _remainder(x: np.ndarray, prime: int) -> np.ndarray:
    """The remainder nearest to zero, for whole numbers in single precision."""
    return x - np.float32(prime) * np.rint(x * np.float32(1 / prime))


def primes_for(bound: int) -> list[int]:
    """As few primes as tell scores from -bound to bound apart."""
    for n in range(1, len(PRIMES) + 1):
        if prod(PRIMES[:n]) > 4 * bound:
            return PRIMES[:n]
    raise ValueError("the vectors' inner products do not fit in 64 bits")


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """Whole-number vectors modulo each prime, in single precision."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def inner_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows of two matrices, given their residues."""
    digits: list[np.ndarray] = []
    for k, p in enumerate(primes):
        x, y = left[k], right[k]
        r = np.zeros((len(x), len(y)), np.float32)
        for at in range(0, x.shape[1], ADDED):
            r = _remainder(r + _remainder(x[:, at:at + ADDED] @ y[:, at:at + ADDED].T, p), p)
        for q, digit in zip(primes, digits):  # mixed-radix digits, each from -p/2 to p/2
            r = _remainder(_remainder(r - digit, p) * np.float32(pow(q, -1, p)), p)
        digits.append(r)
    score = np.zeros(digits[0].shape, np.int64)
    for p, digit in zip(reversed(primes), reversed(digits)):
        score = score * p + digit.astype(np.int64)
    return score


def _best(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, most: int) -> np.ndarray:
    """Indexes of the highest scores ``among`` the given ones, equal scores by smaller id."""
    if len(among) > most:
        s = scores[among]
        among = among[s >= np.partition(s, len(s) - most)[len(s) - most]]
    return among[np.lexsort((ids[among], -scores[among]))][:most]


def mine_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """For each anchor and each of its positives, the ``negatives`` hardest rows of other labels.

    ``rows`` have vec_id, label and ``vector`` (whole numbers); ``anchor`` says which rows
    are anchors.  An anchor's positives are the ``positives`` rows of its label with the
    highest scores; negatives score between ``low`` and ``high`` percent of a positive's
    score.  Equal scores go by smaller vec_id.  Rows with a null id or label or an
    incomplete vector (see ``usable``) take no part, rows that share an anchor's
    vec_id are neither its positives nor its negatives, other columns are ignored.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; positives without negatives have no row.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"), anchor.alias("anchor"))
    rows, size = usable(rows.where("vec_id is not null and label is not null"))
    rows = kept(rows, "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, anchors, norm = rows.agg(F.count(F.lit(1)), F.count_if("anchor"), F.coalesce(F.max(squares), F.lit(0.0))).first()
    primes = primes_for(int(norm * 1.001) + 1)
    blocks = max(shuffle_partitions(spark), -(-count // BLOCK_ROWS))
    parts = max(1, -(-anchors // BLOCK_ANCHORS))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        place = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
        return df.select("*", place.alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    right = dealt(rows.drop("anchor"), "block", blocks, "part", parts).groupBy("block", "part")

    def scored(a: pa.Table, b: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Row number of each anchor, and its scores with all rows."""
        x = matrix(a["vector"].combine_chunks(), size, np.int64)
        y = residues(matrix(b["vector"].combine_chunks(), size, np.int64), primes)
        for at in range(0, len(x), SLICE):
            for k, scores in enumerate(inner_products(residues(x[at:at + SLICE], primes), y, primes)):
                yield at + k, scores

    def own_label(a: pa.Table, b: pa.Table) -> pa.Table:
        found = []
        if len(a) and len(b):
            b = b.sort_by("label")
            labels, anchor_labels = b["label"].to_numpy(), a["label"].to_numpy()
            for label in np.unique(anchor_labels):
                i, j = np.searchsorted(labels, [label, label + 1])
                some, near = a.filter(pa.array(anchor_labels == label)), b.slice(i, j - i)
                if j > i:
                    own, ids = some["vec_id"].to_numpy(), near["vec_id"].to_numpy()
                    for k, scores in scored(some, near):
                        best = _best(scores, ids, np.flatnonzero(ids != own[k]), positives)
                        found.append((np.full(len(best), own[k]), ids[best], scores[best]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    def window(a: pa.Table, b: pa.Table) -> pa.Table:
        found = []
        if len(a) and len(b):
            ids, labels = b["vec_id"].to_numpy(), b["label"].to_numpy()
            own, own_labels, above = a["vec_id"].to_numpy(), a["label"].to_numpy(), a["positives"].to_pylist()
            for k, scores in scored(a, b):
                least = min(-(-low * p["positive_score"] // high) for p in above[k])
                near = np.flatnonzero((scores >= least) & (scores <= above[k][0]["positive_score"]) & (labels != own_labels[k]) & (ids != own[k]))
                for p in above[k]:
                    top = p["positive_score"]
                    best = _best(scores, ids, near[(high * scores[near] <= high * top) & (high * scores[near] >= low * top)], negatives)
                    found.append((np.full(len(best), own[k]), np.full(len(best), p["positive_id"]), np.full(len(best), top), ids[best], scores[best]))
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def ranked(found: DataFrame, by: list[str], what: str, most: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(f"{what}_score"), f"{what}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    left = rows.where("anchor").drop("anchor")
    found = dealt(left, "part", parts, "block", blocks).groupBy("block", "part").cogroup(right) \
        .applyInArrow(own_label, "anchor_id long, positive_id long, positive_score long")
    best = ranked(found, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_score", "positive_id")), asc=False).alias("positives"))
    left = kept(left.join(best, "vec_id"), "anchors")
    found = dealt(left, "part", parts, "block", blocks).groupBy("block", "part").cogroup(right).applyInArrow(
        window, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return ranked(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * len(names)
    return pa.table({n: c.astype(np.int64) for n, c in zip(names, columns)})
