"""Find near copies: documents whose sets of word shingles have a high Jaccard similarity.

Similar sets must share a token among the first few of each in any common order,
so indexing these prefixes finds every similar pair.  The order used here puts
frequent tokens last: a prefix is extended past them until it holds enough rare
ones, which are indexed alone.  Documents made up of frequent tokens cannot be told
apart by single ones.  They index combinations instead: the set is dealt into more
classes than two similar sets can differ in, so some class is the same in both.

Documents with equal sets are merged first.  Under each key, every document is
compared with the smallest one, its hub; whatever is then connected needs no more
comparing, and only documents under one key that are still apart are compared
with each other.  Where these are many, they resemble their hub without being
similar to it.  Two of them can only be similar if they differ from the hub in
the same tokens, so they are indexed by the tokens in which they differ from it.
All candidates are verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.components import components
from clickwise.llm.corpus import kept, sent_if_small, table, with_ids
from clickwise.llm.words import blocks, mix, window_hashes, window_starts

# A token in more prefixes than this is frequent.
FREQUENT = 32
# At most so many frequent tokens (8 bytes each) are sent to the tasks, the most frequent ones.
# Any choice finds all similar pairs; a good one keeps the number of candidates low.
MOST_FREQUENT = 1_000_000


def _shingles(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text of a batch."""
    for b in blocks(batch.column("text"), lower=True):
        hashes = b.hashes()
        start = window_starts(b.word_at, words)
        full = window_hashes(hashes, start, words)
        at = np.searchsorted(start, b.word_at)
        for k in range(b.rows):
            if b.word_at[k + 1] - b.word_at[k] >= words:
                yield b.first_row + k, np.unique(full[at[k]:at[k + 1]])
            else:  # fewer words: the whole sequence is one shingle
                n = b.word_at[k + 1] - b.word_at[k]
                yield b.first_row + k, window_hashes(hashes, b.word_at[k:k + 1], n) + np.uint64(n) if n else hashes[:0]


def _needed(size: int, percent: int) -> int:
    """Tokens of a set among which any similar set has at least one."""
    return size - -(-percent * size // 100) + 1


def _unshared(smaller: int, percent: int) -> int:
    """Most tokens that a set of this size and a similar set of at least its size can differ in."""
    # |A ^ B| <= (1 - t) / t * |A| for |A| <= |B| and similarity t
    return (100 - percent) * smaller // percent


def _level_ends(percent: int, upto: int) -> list[int]:
    """Largest sizes of consecutive size levels; similar sets are in the same or in neighbouring levels."""
    ends = [1]
    while ends[-1] < upto:
        ends.append(max(ends[-1] + 1, (ends[-1] + 1) * 100 // percent))
    return ends


def _combinations(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's token classes, for its own size level and the one below."""
    ends = _level_ends(percent, len(tokens))
    keys = []
    for level in {len(ends) - 1, max(len(ends) - 2, 0)}:
        spare = 2 + _unshared(ends[level], percent) // 16
        classes = _unshared(ends[level], percent) + 1 + spare
        of = (mix(tokens) % np.uint64(classes)).astype(np.int64)
        order = np.argsort(of, kind="stable")
        present, first = np.unique(of[order], return_index=True)
        sums = np.add.reduceat(mix(tokens[order] + np.uint64(level + 1)), first)
        # Similar sets agree in more classes than `spare`; only with more empty ones may all of these be empty.
        if classes - len(present) > spare:
            empty = np.setdiff1d(np.arange(classes), present)
            present, sums = np.concatenate([present, empty]), np.concatenate([sums, np.zeros(len(empty), np.uint64)])
        keys.append(mix(sums ^ mix(present.astype(np.uint64) + np.uint64(level << 32))))
    return np.concatenate(keys)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    sizes = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate([*rows, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(sizes), pa.array(values))


def _most_frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The keys with the highest n, sorted, and n of each; they come as arrays, since a Python object for each takes ten times the memory."""
    top = counts.select("key", "n").orderBy(F.desc("n"), "key").limit(MOST_FREQUENT).toArrow()
    keys, n = top["key"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def _frequent(keys: DataFrame) -> np.ndarray:
    """The most frequent tokens, sorted."""
    return _most_frequent(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > FREQUENT))[0]


def shingle_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set (x, y), and its first tokens by hash, twice as many as a prefix needs."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, x, y, prefix = [], [], [], []
            for _, tokens in _shingles(batch, words):
                n.append(len(tokens))
                x.append(int(mix(tokens).sum(dtype=np.uint64).view(np.int64)))
                y.append(int(mix(tokens + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)))
                prefix.append(tokens[:2 * _needed(len(tokens), percent)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(x, pa.int64()), pa.array(y, pa.int64()), _lists(prefix)],
                ["doc_id", "n_shingles", "x", "y", "prefix"],
            )

    return docs.mapInArrow(sets, "doc_id long, n_shingles long, x long, y long, prefix array<long>")


def possible(pairs: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that may be similar by their first tokens, which costs a fraction of whole sets.

    Up to the smaller of the two last hashes both lists are complete, so whatever one
    lacks there is a difference of the sets; similar sets cannot have many.
    """

    @F.pandas_udf("boolean")
    def may_be(left: pd.Series, n: pd.Series, right: pd.Series, m: pd.Series) -> pd.Series:
        def one(x: np.ndarray, n: int, y: np.ndarray, m: int) -> bool:
            a, b = np.asarray(x, np.int64).view(np.uint64), np.asarray(y, np.int64).view(np.uint64)
            a, b = a[a <= b[-1]], b[b <= a[-1]]
            both = len(np.intersect1d(a, b, assume_unique=True))
            shared = -(-percent * (n + m) // (100 + percent))
            return len(a) - both <= n - shared and len(b) - both <= m - shared

        return pd.Series([one(*row) for row in zip(left, n, right, m)], dtype=bool)

    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    found = with_ids(firsts, ids)
    both = pairs.join(found.toDF("a", "n", "x"), "a").join(found.toDF("b", "m", "y"), "b")
    return both.where(may_be("x", "n", "y", "m")).select("a", "b")


def whole_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """doc_id and sorted shingle hashes (binary) of the documents in ``ids``.

    Hashing these texts again is cheaper than keeping their sets on disk.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([t.tobytes() for _, t in _shingles(batch, words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "tokens"])

    return with_ids(docs, ids).mapInArrow(sets, "doc_id long, tokens binary")


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which tokens of the sorted set ``a`` are in the sorted set ``b``."""
    return b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = int(_shared(a, b).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def verified(pairs: DataFrame, docs: DataFrame, firsts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole shingle sets are similar."""
    pairs = kept(pairs.select("a", "b").distinct(), "pairs")
    pairs = kept(possible(pairs, firsts, percent), "possible")

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent) for x, y in zip(left, right)], dtype=bool)

    ids = kept(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "compared")
    found = whole_sets(docs, ids, words)
    both = pairs.join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b")
    return both.where(similar("x", "y")).select("a", "b")


def _differences(own: np.ndarray, hub: np.ndarray, percent: int) -> tuple[bool, int, int, np.ndarray]:
    """Whether a set is similar to its hub, and the tokens in which they differ.

    In any common order, others under this hub find it by the first of these tokens.

    Let x and y be the numbers of tokens in which sets of n and m tokens differ from a
    hub of s.  Similar sets differ from each other in at most c (n + m) tokens, with
    c = (100 - percent) / (100 + percent), so they share at least half of x + y - c (n + m)
    of these differences.  The first number of tokens is for partners that are not
    similar to the hub, where y > c (m + s); the second one for those that are, where
    only y >= abs(m - s) is known.
    """
    tokens = np.concatenate([own[~_shared(own, hub)], hub[~_shared(hub, own)]])
    x, n, s = len(tokens), len(own), len(hub)
    with_far = ((100 + percent) * x + (100 - percent) * (s - n)) // (2 * (100 + percent)) + 1
    with_near = -(-((100 + percent) * x - (100 - percent) * (s + n)) // (2 * (100 + percent)))
    return _similar(own, hub, percent), x - max(with_far, 1) + 1, x - max(with_near, 1) + 1, tokens


def under_hubs(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of members of one hub that may be similar and are in different parts.

    ``members`` have doc_id, n (size of the set), part and hub.
    """
    ids = kept(members.select("doc_id").union(members.select("hub")).distinct(), "members")
    found = whole_sets(docs, ids, words)

    @F.pandas_udf("near boolean, for_far long, for_near long, tokens array<long>")
    def differences(own: pd.Series, hub: pd.Series) -> pd.DataFrame:
        rows = [_differences(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent) for x, y in zip(own, hub)]
        return pd.DataFrame({"near": [r[0] for r in rows], "for_far": [r[1] for r in rows], "for_near": [r[2] for r in rows],
                             "tokens": [r[3].view(np.int64) for r in rows]})

    both = members.join(found, "doc_id").join(found.toDF("hub", "hub_tokens"), "hub")
    differ = kept(both.select("doc_id", "n", "part", "hub", differences("tokens", "hub_tokens").alias("d")).select("doc_id", "n", "part", "hub", "d.*"), "differences")

    def keys_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """A key for each difference from a hub, and where those of each row begin, and the end."""
        tokens, at = batch.column("tokens"), np.cumsum([0, *pc.list_value_length(batch.column("tokens")).to_pylist()])
        hubs = np.repeat(batch.column("hub").to_numpy().view(np.uint64), np.diff(at))
        return mix(tokens.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ mix(hubs)), at

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = np.unique(keys_of(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    counts = differ.select("hub", "tokens").mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    common, members = _most_frequent(counts.where("n > 1"))
    all_known = len(common) < MOST_FREQUENT

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first differences of each row, those in which few members differ from the hub first."""
        for batch in batches:
            keys, at = keys_of(batch)
            n = np.ones(len(keys), np.int64)
            if len(common):
                place = np.minimum(np.searchsorted(common, keys), len(common) - 1)
                n = np.where(common[place] == keys, members[place], n)
            row = np.repeat(np.arange(len(batch)), np.diff(at))
            order = np.lexsort((keys, n, row))
            rank = np.arange(len(keys)) - at[row] + 1
            used = rank <= np.maximum(batch.column("for_far").to_numpy(), batch.column("for_near").to_numpy())[row]
            if all_known:  # a difference of a single member leads to no other
                used &= n[order] > 1
            rows = batch.select(["doc_id", "n", "part", "near", "for_far", "for_near"]).take(pa.array(row[used]))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(np.diff(at)[row[used]]), pa.array(keys[order][used].view(np.int64)), pa.array(rank[used])],
                [*rows.schema.names, "x", "key", "rank"])

    ranked = kept(differ.mapInArrow(indexed, "doc_id long, n long, part long, near boolean, for_far long, for_near long, x long, key long, rank long"), "ranked")
    names = ["n", "part", "x", "rank"]
    one = lambda rows: ranked.where(rows).select("key", F.col("doc_id").alias("a"), *names)
    two = lambda rows: ranked.where(rows).select("key", F.col("doc_id").alias("b"), *[F.col(c).alias(f"{c}_b") for c in names])

    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        """Pairs with a common token that leaves enough others after it for the number that they must share."""
        shared = (F.col("x") + F.col("x_b")) * (100 + percent) - (F.col("n") + F.col("n_b")) * (100 - percent)  # times 2 (100 + percent)
        room = F.least(F.col("x") - F.col("rank"), F.col("x_b") - F.col("rank_b")) + 1
        return left.join(right, "key").where("part <> part_b").where(_close("n", "n_b", percent)).where(shared <= room * 2 * (100 + percent))

    far = "not near and rank <= for_far"
    apart = meet(one(far), two(far)).where("a < b")
    mixed = meet(one("not near and rank <= for_near"), two("near and rank <= for_far"))
    return apart.union(mixed).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _close(a: str, b: str, percent: int) -> F.Column:
    """Sets of these sizes may be similar."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest doc_id it is linked with, itself included.

    Two documents are linked when their sets of ``words``-word shingles (A-Z in
    lower case) have a Jaccard similarity of at least ``percent`` percent, and all
    links count, also through other documents.  A shorter text is one shingle; an
    empty or null one has none and is linked with nothing.  Rows with null doc_id
    are left out, rows that share a doc_id should be merged before.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(F.col("doc_id").isNotNull())
    sets = kept(shingle_sets(docs, words, percent), "sets")
    same = ["n_shingles", "x", "y"]
    groups = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    groups = kept(groups, "groups")
    firsts = with_ids(sets, groups.select(F.col("first").alias("doc_id"))).select("doc_id", "n_shingles", "prefix")
    frequent = _frequent(firsts.select(F.explode("prefix").alias("key")))

    def rare(tokens: np.ndarray) -> np.ndarray:
        if not len(frequent):
            return tokens
        return tokens[frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] != tokens]

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents with too few rare tokens among the first."""
        for batch in batches:
            rows = zip(batch.column("prefix"), batch.column("n_shingles").to_pylist())
            few = [len(rare(x.values.to_numpy(zero_copy_only=False).view(np.uint64))) < _needed(n, percent) for x, n in rows]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").filter(pa.array(few, pa.bool_()))], ["doc_id"])

    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens in _shingles(batch, words):
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64))], ["key"])

    # These take keys from their whole sets, so frequent tokens must be known there too.
    # One order of tokens must hold for all documents, hence the keys of all are chosen afterwards.
    crowded = with_ids(docs, kept(firsts.mapInArrow(short, "doc_id long"), "crowded"))
    frequent = np.union1d(frequent, _frequent(crowded.mapInArrow(tokens_of, "key long")))

    def keyed(doc_id: list, sizes: list, keys: list[np.ndarray]) -> pa.RecordBatch:
        n = [len(k) for k in keys]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(doc_id, np.int64), n)), pa.array(np.repeat(np.array(sizes, np.int64), n)),
             pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64))], columns)

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keys of documents with enough rare tokens among the first; the others get one null key."""
        for batch in batches:
            lists = batch.column("prefix")
            values, at = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.cumsum([0, *lists.value_lengths().to_pylist()])
            sizes = batch.column("n_shingles").to_pylist()
            found = [rare(values[i:j])[:_needed(n, percent)] for i, j, n in zip(at[:-1], at[1:], sizes)]
            enough = [len(k) == _needed(n, percent) for k, n in zip(found, sizes)]
            yield keyed(batch.column("doc_id").to_pylist(), sizes, [k if e else k[:0] for k, e in zip(found, enough)])
            poor = batch.filter(pa.array(np.logical_not(enough)))
            yield pa.RecordBatch.from_arrays([poor.column("doc_id"), poor.column("n_shingles"), pa.nulls(len(poor), pa.int64())], columns)

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keys of whole sets: rare tokens alone, and combinations if there are too few of them."""
        for batch in batches:
            doc_id, rows, sizes, keys = batch.column("doc_id").to_pylist(), [], [], []
            for row, tokens in _shingles(batch, words):
                single = rare(tokens)[:_needed(len(tokens), percent)]
                more = _combinations(tokens, percent) if len(single) < _needed(len(tokens), percent) else tokens[:0]
                rows.append(doc_id[row])
                sizes.append(len(tokens))
                keys.append(np.concatenate([single, more]))
            yield keyed(rows, sizes, keys)

    columns = ["doc_id", "n_shingles", "key"]
    schema = "doc_id long, n_shingles long, key long"
    first = kept(firsts.mapInArrow(alone, schema), "singles")
    whole = with_ids(docs, first.where("key is null").select("doc_id")).mapInArrow(combined, schema)
    keys = first.where("key is not null").union(kept(whole, "combinations"))
    hubs = keys.groupBy("key").agg(F.min(F.struct("doc_id", "n_shingles")).alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    index = kept(keys.join(kept(hubs, "hubs"), "key"), "index")

    stars = index.where("doc_id > hub.doc_id").where(_close("n_shingles", "hub.n_shingles", percent))
    stars = kept(stars.select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct(), "stars")
    links = kept(verified(stars, docs, firsts, words, percent), "links")
    joined = kept(components(links), "components")

    placed = index.join(joined, index["doc_id"] == joined["id"], "left").select(
        *columns, F.col("hub.doc_id").alias("hub"), F.col("n") > FREQUENT, F.coalesce("component", "doc_id")).toDF("doc_id", "n", "key", "hub", "many", "part")
    apart = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    left = kept(placed.join(sent_if_small(kept(apart, "parted")), "key", "left_semi"), "apart")
    few = left.where("not many").select("doc_id", "n", "key", "part")
    one, two = few.toDF("a", "n", "key", "p"), few.toDF("b", "m", "key", "q")
    rest = one.join(two, "key").where("a < b and p <> q").where(_close("n", "m", percent)).select("a", "b")
    many = kept(left.where("many and doc_id <> hub").select("doc_id", "n", "part", "hub").distinct(), "many")
    rest = rest.union(under_hubs(many, docs, words, percent)).distinct()
    more = verified(rest.join(stars, ["a", "b"], "left_anti"), docs, firsts, words, percent)

    linked = components(links.union(more))
    firsts = groups.join(linked, groups["first"] == linked["id"], "left").select(*same, F.coalesce("component", "first").alias("part"))
    return sets.join(firsts, same, "left").select("doc_id", "n_shingles", F.coalesce("part", "doc_id").alias("component_id"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents: four-word shingles, similarity of 85 percent."""
    return near_copies(table(spark, folder, "documents"), words=4, percent=85)
