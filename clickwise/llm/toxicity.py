"""A small convolutional text classifier for toxic documents, trained in numpy.

Words are hashed into a table of embeddings, once as a whole and once for each of
a few lengths of their beginning, so that other forms of a known word are known too.  Filters of several widths slide
over them, the strongest response of each filter anywhere in the text is kept
(max pooling), and a logistic unit weighs these responses.  Scores are calibrated
by the language that a text's own function words show, so that 0.5 is the best
threshold in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.corpus import table
from clickwise.llm.labelled import held_out, training_sample
from clickwise.llm.words import NO_LETTERS, Block, blocks

# Labelled documents to learn from; the hashed words of these reach the driver.
TRAINING_ROWS = 4000
BUCKETS = 1 << 18
# Bytes of the beginnings that have embeddings of their own.
STEMS = (5, 6, 7)
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
# Frequent words that tell languages apart.
FUNCTION_WORDS = {
    "en": "the and of to is that was with for",
    "de": "der die und das ist nicht von mit den ein",
    "fr": "le les et des une dans est pour qui",
    "es": "el los las que por para con una del",
}


def codes(b: Block) -> np.ndarray:
    """Rows in the embedding table for each word and its beginnings; row 0 stands for nothing."""
    found = np.zeros((len(b.start), 1 + len(STEMS)), np.int32)
    found[:, 0] = b.hashes() % np.uint64(BUCKETS)
    for k, size in enumerate(STEMS, 1):
        longer = b.end - b.start >= size
        found[longer, k] = (b.hashes(size)[longer] + np.uint64(size)) % np.uint64(BUCKETS)
    return found


def _language_table() -> np.ndarray:
    """Which language each bucket speaks for (0: none)."""
    speaks = np.zeros(BUCKETS, np.int64)
    for k, words in enumerate(FUNCTION_WORDS.values(), 1):
        speaks[codes(next(blocks(pa.array([words]))))[:, 0]] = k
    return speaks


def languages(words: np.ndarray, word_at: np.ndarray, speaks: np.ndarray) -> np.ndarray:
    """The language with most function words in each text; 0 for texts without any."""
    rows = len(word_at) - 1
    text = np.repeat(np.arange(rows), np.diff(word_at))
    n = len(FUNCTION_WORDS) + 1
    counts = np.bincount(text * n + speaks[words[:, 0]], minlength=rows * n).reshape(rows, n)
    counts[:, 0] = 0
    return counts.argmax(1)


@dataclass
class Network:
    """Parameters of the classifier, and what to take off the log odds by language."""

    embedding: np.ndarray  # BUCKETS x SIZE
    filters: list[np.ndarray]  # per width: (width * SIZE) x FILTERS
    bias: list[np.ndarray]
    weights: np.ndarray
    offset: float
    cuts: np.ndarray

    def pool(self, words: np.ndarray, word_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter per text (0 if none is positive), and where it starts."""
        rows, n = len(word_at) - 1, len(words)
        best, at = np.zeros((rows, len(WIDTHS) * FILTERS), np.float32), np.full((rows, len(WIDTHS) * FILTERS), -1)
        vectors = self.embedding[words[:, 0]]
        for k in range(1, words.shape[1]):
            vectors += self.embedding[words[:, k]]
        ends = np.repeat(word_at[1:], np.diff(word_at))
        full = np.flatnonzero(np.diff(word_at))
        for k, width in enumerate(WIDTHS):
            response = np.zeros((n, FILTERS), np.float32)
            for j in range(width):
                response[:n - j] += vectors[j:] @ self.filters[k][j * SIZE:(j + 1) * SIZE]
            response += self.bias[k]
            response[np.arange(n) + width > ends] = 0
            if len(full):
                columns = slice(k * FILTERS, (k + 1) * FILTERS)
                best[full, columns] = np.maximum(np.maximum.reduceat(response, word_at[full]), 0)
                if self.cuts is None:  # training needs the places
                    strongest = response == np.repeat(best[:, columns], np.diff(word_at), axis=0)
                    at[full, columns] = np.minimum.reduceat(np.where(strongest, np.arange(n)[:, None], n - width), word_at[full])
        return best, at

    def odds(self, words: np.ndarray, word_at: np.ndarray) -> np.ndarray:
        return self.pool(words, word_at)[0] @ self.weights + self.offset

    def score(self, words: np.ndarray, word_at: np.ndarray, speaks: np.ndarray) -> np.ndarray:
        odds = self.odds(words, word_at) - self.cuts[languages(words, word_at, speaks)]
        return 1 / (1 + np.exp(-np.clip(odds.astype(float), -30, 30)))


def _threshold(odds: np.ndarray, label: np.ndarray) -> float:
    """Middle of the gap in the log odds that leaves the fewest errors."""
    order = np.argsort(odds)
    odds, label = odds[order], label[order]
    errors = np.concatenate([[0], np.cumsum(label)]) + np.concatenate([np.cumsum((1 - label)[::-1])[::-1], [0]])
    edges = np.concatenate([[odds[0] - 2], odds, [odds[-1] + 2]])
    gaps = np.diff(edges)
    best = np.flatnonzero(errors == errors.min())
    k = best[gaps[best].argmax()]
    return float(edges[k] + edges[k + 1]) / 2


def _shortened(words: np.ndarray, neutral: np.ndarray) -> np.ndarray:
    """The text with long runs of neutral words cut to the widest filter, which changes no maximum."""
    run = np.zeros(len(words), np.int64)
    plain = np.flatnonzero(~neutral[words].all(1))
    run[plain] = np.diff(plain, prepend=-1)
    since = np.arange(len(words)) + 1 - np.cumsum(run)
    return words[since <= max(WIDTHS)]


def fit(texts: list[np.ndarray], label: np.ndarray, seed: int = 0, epochs: int = 8, batch: int = 64, rate: float = 0.05) -> Network:
    """Train on texts given as word codes.  Without both classes every text gets the same score."""
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.01, (BUCKETS, SIZE)).astype(np.float32),
        [rng.normal(0, 0.3, (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
        [np.full(FILTERS, 0.01, np.float32) for _ in WIDTHS],
        rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32), -1.0, None,
    )
    if not len(label) or label.min() == label.max():
        net.weights[:], net.offset = 0, 2.0 if len(label) and label[0] else -2.0
        net.cuts = np.zeros(len(FUNCTION_WORDS) + 1)
        return net
    # A part is kept for calibration: on texts it has learned from, the network is too sure of itself.
    all_texts, all_label = texts, label
    aside = np.zeros(len(texts), bool)
    for side in (0, 1):
        own = rng.permutation(np.flatnonzero(label == side))
        aside[own[:len(own) // 4]] = True
    texts, label = [t for t, a in zip(texts, aside) if not a], label[~aside]
    # Words of very few texts teach nothing general; they are read as a neutral word, as unseen ones are.
    seen = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=BUCKETS)
    neutral = seen < (2 if len(texts) < 1000 else 4)
    neutral[0] = True
    net.embedding[neutral] = 0
    texts = [_shortened(t, neutral) for t in texts]
    # Both classes weigh the same however rare one is.
    share = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    parameters = [net.embedding, *net.filters, *net.bias, net.weights]
    squares = [np.full_like(p, 1e-6) for p in parameters]
    offset_square = 1e-6
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for rows in np.split(order, range(batch, len(order), batch)):
            words = np.concatenate([texts[i] for i in rows])
            word_at = np.cumsum([0, *(len(texts[i]) for i in rows)])
            pooled, at = net.pool(words, word_at)
            p = 1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.offset, -30, 30)))
            error = (share[rows] * (p - label[rows]) / len(rows)).astype(np.float32)
            back = np.where(pooled > 0, error[:, None] * net.weights, 0)
            slopes = [np.zeros_like(q) for q in parameters[1:]]
            slopes[-1][:] = pooled.T @ error + 1e-4 * net.weights
            touched, pulls = [], []
            for k, width in enumerate(WIDTHS):
                for f in range(FILTERS):
                    c = k * FILTERS + f
                    live = np.flatnonzero(back[:, c])
                    g = back[live, c]
                    slopes[len(WIDTHS) + k][f] = g.sum()
                    for j in range(width):
                        code = words[at[live, c] + j]
                        part = slice(j * SIZE, (j + 1) * SIZE)
                        slopes[k][part, f] = g @ net.embedding[code].sum(1)
                        touched.append(code.ravel())
                        pulls.append(np.repeat(g[:, None] * net.filters[k][part, f], code.shape[1], axis=0))
            for q, s, g in zip(parameters[1:], squares[1:], slopes):
                s += g * g
                q -= rate * g / np.sqrt(s)
            code, place = np.unique(np.concatenate(touched), return_inverse=True)
            g = np.zeros((len(code), SIZE), np.float32)
            np.add.at(g, place, np.concatenate(pulls))
            g[neutral[code]] = 0
            squares[0][code] += g * g
            net.embedding[code] -= 2 * rate * g / np.sqrt(squares[0][code])
            offset_square += float(error.sum()) ** 2
            net.offset -= rate * float(error.sum()) / offset_square**0.5
    if len(set(all_label[aside])) == 2:
        texts, label = [t for t, a in zip(all_texts, aside) if a], all_label[aside]
    odds = np.concatenate([net.odds(t, np.array([0, len(t)])) for t in texts])
    spoken = languages(np.concatenate(texts), np.cumsum([0, *map(len, texts)]), _language_table())
    net.cuts = np.full(len(FUNCTION_WORDS) + 1, _threshold(odds, label))
    for k in range(1, len(net.cuts)):
        own = spoken == k
        if label[own].sum() >= 20 and (1 - label[own]).sum() >= 20:  # else the common threshold is the safer one
            net.cuts[k] = _threshold(odds[own], label[own])
    return net


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column("text"), lower=True, separators=NO_LETTERS):
                words = codes(b)
                found = [words[i:j].tobytes() for i, j in zip(b.word_at[:-1], b.word_at[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(b.first_row, b.rows), pa.array(found, pa.binary())], ["label", "words"])

    sample = training_sample(docs, labels, "toxic", rows).select("label", "text").mapInArrow(coded, "label int, words binary").toPandas()
    texts = [np.frombuffer(w, np.int32).reshape(-1, 1 + len(STEMS)) for w in sample["words"]]
    filled = [i for i, t in enumerate(texts) if len(t)]
    return fit([texts[i] for i in filled], sample["label"].to_numpy()[filled].astype(np.int64))


def score_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """doc_id and ``score`` of every row; texts that are null or have no words get the score of a text that says nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speaks = _language_table()
        for batch in batches:
            for b in blocks(batch.column("text"), lower=True, separators=NO_LETTERS):
                score = network.score(codes(b), b.word_at, speaks)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(b.first_row, b.rows), pa.array(score, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and verdict."""
    docs = table(spark, folder, "documents")
    scores = score_toxicity(docs, train(docs, table(spark, folder, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
