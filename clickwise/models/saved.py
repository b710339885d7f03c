"""Score impressions with saved click models.

A saved model is four small tables: ``models`` (kind, bid-floor cut points,
threshold, feature slots), ``vocabularies`` (value -> index per feature),
``logistic_terms`` (intercept and one coefficient per feature) and
``forest_nodes`` (every split and leaf of every tree).  They are model
parameters, loaded for the requested models only, so they are held on the
driver -- as pyspark.ml models are -- and compiled into built-in column
expressions:

* bid-floor buckets use the model's own cut points (no statistic of the scored
  data is needed, so a single row scores the same alone as in a batch);
* each vocabulary becomes a literal map lookup; a value not in it gets the
  vocabulary's size (the unseen slot);
* a logistic model becomes ``1 / (1 + exp(-margin))``;
* a forest is walked by a vectorized pandas UDF: numpy arrays of the trees,
  one array step per tree level for a whole Arrow batch.  (Compiled into
  expressions, tens of trees overflow the JVM's 64 KB method limit for
  generated code and fall back to interpreted evaluation.)

Scoring is therefore a narrow transformation: no join and no shuffle, and
several models are scored in the same pass over the data.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.functions import cleaning as C
from clickwise.operators.indexing import INLINE_VOCABULARY_ROWS, map_literal
from clickwise.models.folders import folder_in_use
from clickwise.schema import CLEAN_COLUMNS, FEATURES, HISTORY_COLUMNS
from clickwise.session import small_table
from clickwise.sources.tables import read_table


@dataclass
class SavedModel:
    model_id: str
    kind: str
    cuts: tuple[float | None, float | None, float | None]
    threshold: float
    features: list[str]
    vocab: dict[str, dict[str, int]] = field(default_factory=dict)
    terms: dict[str, float] = field(default_factory=dict)
    # tree -> node -> (feature, left_categories, left_child, right_child, class_shares)
    trees: dict[int, dict[int, tuple]] = field(default_factory=dict)

    def vocab_size(self, feature: str) -> int:
        return len(self.vocab.get(feature, {}))


def _header(row: Row) -> SavedModel:
    """A model of the models table, without vocabularies and classifier."""
    return SavedModel(
        model_id=row["model_id"], kind=row["kind"], cuts=(row["bidfloor_q1"], row["bidfloor_q2"], row["bidfloor_q3"]),
        threshold=0.5 if row["threshold"] is None else float(row["threshold"]), features=list(row["features"] or FEATURES),
    )


def model_headers(spark: SparkSession, root: str) -> list[SavedModel]:
    """All models of a folder with their cut points and features only."""
    return [_header(r) for r in read_table(spark, root, "models").collect()]


def load_models(
    spark: SparkSession,
    root: str,
    model_ids: Sequence[str] | None = None,
    tables: dict[str, DataFrame] | None = None,
) -> list[SavedModel]:
    """Load saved models from the model tables in folder ``root`` (or given DataFrames)."""

    def table(name: str) -> DataFrame:
        if tables and name in tables:
            return tables[name]
        return read_table(spark, root, name)

    root = root if tables else folder_in_use(spark, root)
    models_df = table("models")
    if model_ids is not None:
        models_df = models_df.where(F.col("model_id").isin(list(model_ids)))
    rows = models_df.collect()
    ids = [r["model_id"] for r in rows]
    if model_ids is not None:
        missing = sorted(set(model_ids) - set(ids))
        if missing:
            raise ValueError(f"unknown model id(s): {', '.join(missing)}")

    def for_models(name: str, cols: list[str]) -> DataFrame:
        return table(name).where(F.col("model_id").isin(ids)).select(*cols).distinct()

    vocab_rows = for_models("vocabularies", ["model_id", "feature", "value", "idx"]).collect()
    term_rows = for_models("logistic_terms", ["model_id", "term", "coefficient"]).collect()
    node_rows = for_models("forest_nodes", ["model_id", "tree", "node", "feature", "left_categories", "left_child",
                                            "right_child", "class_shares"]).collect()

    out = {}
    for r in rows:
        out[r["model_id"]] = _header(r)
    for v in vocab_rows:
        out[v["model_id"]].vocab.setdefault(v["feature"], {})[v["value"]] = int(v["idx"])
    for t in term_rows:
        out[t["model_id"]].terms[t["term"]] = float(t["coefficient"])
    for n in node_rows:
        out[n["model_id"]].trees.setdefault(int(n["tree"]), {})[int(n["node"])] = (
            n["feature"], n["left_categories"], n["left_child"], n["right_child"], n["class_shares"],
        )
    for m in out.values():
        if m.kind not in ("logistic", "forest"):
            raise ValueError(f"model {m.model_id}: unknown kind {m.kind!r}")
    return [out[i] for i in ids]


def load_model(spark: SparkSession, root: str, model_id: str, **kw) -> SavedModel:
    return load_models(spark, root, [model_id], **kw)[0]


# --- expressions --------------------------------------------------------------

RAW_BIDFLOOR = "_bidfloor_raw"


def base_columns(extra: Sequence[str] = ()) -> list[Column]:
    """Cleaned columns shared by all models; the raw bid floor is kept for per-model buckets."""
    names = [n for n in CLEAN_COLUMNS if n != "bidfloor"]
    cols = dict(zip(CLEAN_COLUMNS, C.clean_columns((None, None, None))))
    return [cols[n] for n in names] + [F.col("bidfloor").alias(RAW_BIDFLOOR)] + [F.col(e) for e in extra]


def bucket(model: SavedModel) -> Column:
    """The cleaned bid-floor bucket under the model's cut points."""
    return C.fill_missing(C.quartile_bucket(RAW_BIDFLOOR, *model.cuts), "bidfloor")


def cleaned_value(model: SavedModel, feature: str) -> Column:
    return bucket(model) if feature == "bidfloor" else F.col(feature)


def index_expr(model: SavedModel, feature: str, joined: str | None = None) -> Column:
    """x_f: the vocabulary index of the cleaned value, the vocabulary size if unseen.

    Small vocabularies are a literal map lookup; for a larger one ``joined``
    names the column a broadcast join has already filled (see ``join_vocabularies``).
    """
    vocab = model.vocab.get(feature, {})
    unseen = F.lit(float(len(vocab)))
    if not vocab:
        return unseen
    if joined is not None:
        return F.coalesce(F.col(joined), unseen)
    return F.coalesce(F.try_element_at(map_literal(vocab), cleaned_value(model, feature)), unseen)


def _joined_name(i: int, feature: str) -> str:
    return f"_m{i}_{feature}_idx"


def join_vocabularies(df: DataFrame, models: Sequence[SavedModel]) -> tuple[DataFrame, set]:
    """Look up vocabularies too large for a literal map with broadcast hash joins.

    A literal map is searched entry by entry, so it is used only up to
    ``INLINE_VOCABULARY_ROWS`` entries; larger ones are broadcast as (value, index) tables.  Returns the joined frame and
    the (model position, feature) pairs that were joined.
    """
    spark = df.sparkSession
    done = set()
    for i, m in enumerate(models):
        for f in m.features:
            vocab = m.vocab.get(f, {})
            if len(vocab) <= INLINE_VOCABULARY_ROWS:
                continue
            key, out = f"_m{i}_{f}_key", _joined_name(i, f)
            side = small_table(spark, [(k, float(v)) for k, v in vocab.items()],
                               T.StructType([T.StructField(key, T.StringType()), T.StructField(out, T.DoubleType())]))
            df = df.join(F.broadcast(side), cleaned_value(m, f) == side[key], "left").drop(key)
            done.add((i, f))
    return df, done


def index_columns(model: SavedModel, prefix: str, position: int = 0, joined: set | None = None) -> list[Column]:
    joined = joined or set()
    return [
        index_expr(model, f, _joined_name(position, f) if (position, f) in joined else None).alias(f"{prefix}x{i}")
        for i, f in enumerate(model.features)
    ]


def with_features(raw: DataFrame, model: SavedModel) -> DataFrame:
    """Cleaned impressions with the model's feature vector as the array ``features``."""
    base, joined = join_vocabularies(raw.select(*base_columns()), [model])
    slots = [index_expr(model, f, _joined_name(0, f) if (0, f) in joined else None) for f in model.features]
    return base.withColumn("features", F.array(*slots))


def vector_counts(raw: DataFrame, models: Sequence[SavedModel]) -> DataFrame:
    """Per model and distinct feature vector: its impressions, and how many are clicks (pos) and labelled others (neg)."""
    base, joined = join_vocabularies(raw.select(*base_columns()), models)
    vectors = [
        F.struct(F.lit(m.model_id).alias("model_id"), F.array(*[
            index_expr(m, f, _joined_name(i, f) if (i, f) in joined else None) for f in m.features]).alias("features"))
        for i, m in enumerate(models)
    ]
    return base.select("label", F.inline(F.array(*vectors))).groupBy("model_id", "features").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))


def cleaned_value_counts(raw: DataFrame, models: Sequence[SavedModel], by: dict[str, Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """How many rows have each cleaned value of each feature, in one pass for all models.

    Models share a feature's values, except for the bid floor, whose buckets depend on
    a model's cut points.  Returns the counts (variant, the columns of ``by``, value,
    rows), and which variant each model and feature uses (model_id, feature, variant).
    """
    by = by or {}
    variants: dict[tuple, tuple[int, Column]] = {}
    uses = []
    for m in models:
        for f in m.features:
            number, _ = variants.setdefault((f, m.cuts if f == "bidfloor" else None), (len(variants), cleaned_value(m, f)))
            uses.append((m.model_id, f, number))
    keyed = raw.select("*", *[c.alias(n) for n, c in by.items()])
    values = F.array(*[F.struct(F.lit(n).alias("variant"), value.alias("value")) for n, value in variants.values()])
    long = keyed.select(*base_columns([n for n in by])).select(*by, F.inline(values))
    counts = long.groupBy("variant", *by, "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts, small_table(raw.sparkSession, uses, "model_id string, feature string, variant int")


def logistic_exprs(model: SavedModel, prefix: str) -> dict[str, Column]:
    """margin, probability and prediction over the model's index columns.

    A model trained with click histories also needs their columns, see ``clickwise.plans.history``.
    """
    dot = None
    one_hot = [t for t in model.terms if "=" in t]
    for i, f in enumerate(model.features):
        index = F.col(f"{prefix}x{i}")
        if one_hot:
            # One coefficient per value, looked up by its index; the unseen slot has none.
            values = sorted(model.vocab.get(f, {}), key=model.vocab.get(f, {}).get)
            own = F.from_json(F.lit(json.dumps([model.terms[f"{f}={v}"] for v in values])), "array<double>")
            term = F.coalesce(F.get(own, index.cast("int")), F.lit(0.0))
        elif f + "Index" in model.terms:
            term = F.lit(model.terms[f + "Index"]) * index
        else:
            raise ValueError(f"model {model.model_id} has no coefficient for {f}")
        dot = term if dot is None else dot + term
    for c in HISTORY_COLUMNS:
        if c in model.terms:
            dot = dot + F.lit(model.terms[c]) * F.log1p(F.col(c))
    margin = dot + F.lit(model.terms.get("intercept", 0.0))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return {
        "margin": margin,
        "probability": prob,
        "prediction": F.when(prob > F.lit(model.threshold), 1.0).otherwise(0.0),
    }


def _tree_arrays(model: SavedModel, tree: int, width: int) -> dict:
    """A tree as parallel numpy arrays indexed by node id.

    A node with class shares is a leaf.  A node with a split goes left when the
    feature index is among its left categories, else right.  A walk that
    cannot go on (no split and no shares, a missing child or node) ends in an
    extra dead-end node whose shares are zero.  ``goes_left[node, category]``
    covers every category index the features can take (``width``).
    """
    nodes = model.trees[tree]
    size = max(nodes) + 2  # the last slot is the dead end
    dead = size - 1
    feat = np.full(size, -1, dtype=np.int64)
    left = np.full(size, dead, dtype=np.int64)
    right = np.full(size, dead, dtype=np.int64)
    s0 = np.zeros(size)
    s1 = np.zeros(size)
    goes_left = np.zeros((size, width), dtype=bool)

    def child(c) -> int:
        return int(c) if c is not None and int(c) in nodes else dead

    for n, (feature, left_cats, lc, rc, shares) in nodes.items():
        if shares is not None:
            sh = list(shares) + [None, None]
            s0[n], s1[n] = float(sh[0] or 0.0), float(sh[1] or 0.0)
        elif feature is not None:
            feat[n], left[n], right[n] = int(feature), child(lc), child(rc)
            for c in left_cats or []:
                if c is not None and 0 <= int(c) < width and float(c) == int(c):
                    goes_left[n, int(c)] = True
    if 0 not in nodes:
        feat[0], left[0], right[0] = -1, dead, dead

    def depth(n: int, d: int) -> int:
        if d > 64:
            raise ValueError(f"model {model.model_id}: tree {tree} is deeper than 64 levels or has a cycle")
        return d if feat[n] < 0 else max(depth(int(left[n]), d + 1), depth(int(right[n]), d + 1))

    return {"feat": feat, "left": left, "right": right, "s0": s0, "s1": s1,
            "goes_left": goes_left, "depth": depth(0, 0)}


def forest_function(model: SavedModel):
    """A vectorized function (feature-index columns) -> (raw0, raw1) for the forest.

    Every tree is walked for a whole Arrow batch at once: one numpy step per
    tree level.  Shares are summed in tree order.
    """
    cats = [int(c) for t in model.trees.values() for node in t.values() for c in (node[1] or []) if c is not None]
    width = max([model.vocab_size(f) + 1 for f in model.features] + [c + 1 for c in cats] + [1])
    trees = [_tree_arrays(model, t, width) for t in sorted(model.trees)]

    def walk(xs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        n = len(xs[0]) if xs else 0
        x = np.column_stack(xs).astype(np.int64) if xs else np.zeros((0, 0), dtype=np.int64)
        rows = np.arange(n)
        raw0, raw1 = np.zeros(n), np.zeros(n)
        for a in trees:
            node = np.zeros(n, dtype=np.int64)
            for _ in range(a["depth"]):
                f = a["feat"][node]
                inner = f >= 0
                v = x[rows, np.where(inner, f, 0)]
                ok = (v >= 0) & (v < width)
                gl = a["goes_left"][node, np.where(ok, v, 0)] & ok
                node = np.where(inner, np.where(gl, a["left"][node], a["right"][node]), node)
            raw0 = raw0 + a["s0"][node]
            raw1 = raw1 + a["s1"][node]
        return raw0, raw1

    return walk


def forest_udf(model: SavedModel):
    walk = forest_function(model)

    @F.pandas_udf("raw0 double, raw1 double")
    def forest_raw(*xs: pd.Series) -> pd.DataFrame:
        raw0, raw1 = walk([x.to_numpy(dtype=np.float64) for x in xs])
        return pd.DataFrame({"raw0": raw0, "raw1": raw1})

    return forest_raw


def forest_exprs(model: SavedModel, prefix: str) -> dict[str, Column]:
    """raw0, raw1 (summed leaf class shares), probability and prediction over the walk result."""
    raw0, raw1 = F.col(f"{prefix}raw").getField("raw0"), F.col(f"{prefix}raw").getField("raw1")
    n = max(len(model.trees), 1)
    return {
        "raw0": raw0,
        "raw1": raw1,
        "probability": raw1 / F.lit(float(n)),
        "prediction": F.when(raw1 > raw0, 1.0).otherwise(0.0),
    }


def score_features(df: DataFrame, model: SavedModel) -> DataFrame:
    """Add the model's score, probability and prediction for the vectors in column ``features``."""
    slots = df.select("*", *[F.col("features")[i].alias(f"_x{i}") for i in range(len(model.features))])
    if model.kind == "forest":
        slots = slots.withColumn("_raw", forest_udf(model)(*[F.col(f"_x{i}") for i in range(len(model.features))]))
    exprs = logistic_exprs(model, "_") if model.kind == "logistic" else forest_exprs(model, "_")
    return slots.select(*df.columns, exprs["margin" if model.kind == "logistic" else "raw1"].alias("score"),
                        exprs["probability"].alias("probability"), exprs["prediction"].alias("prediction"))


def score_wide(raw: DataFrame, models: Sequence[SavedModel], keep: Sequence[str] = ()) -> DataFrame:
    """Clean raw impressions once and add, per model i, columns ``m{i}_*``.

    Logistic models get margin, probability, prediction and score (= margin);
    forests get raw0, raw1, probability, prediction and score (= raw1).
    ``keep`` names raw columns to carry along unchanged.
    """
    base = raw.select(*base_columns(keep))
    passthrough = [F.col(c) for c in base.columns]
    # Step 1: feature indexes (a map lookup or a broadcast join per model and feature).
    base, joined = join_vocabularies(base, models)
    idx_cols = []
    for i, m in enumerate(models):
        idx_cols += index_columns(m, f"m{i}_", i, joined)
        idx_cols.append(bucket(m).alias(f"m{i}_bidfloor"))
    indexed = base.select(*passthrough, *idx_cols)
    # Step 2: tree walks (forests only), vectorized over Arrow batches.
    walks = []
    for i, m in enumerate(models):
        if m.kind == "forest":
            xs = [F.col(f"m{i}_x{j}") for j in range(len(m.features))]
            walks.append(forest_udf(m)(*xs).alias(f"m{i}_raw"))
    treed = indexed.select("*", *walks) if walks else indexed
    # Step 3: scores.
    out_cols = []
    for i, m in enumerate(models):
        p = f"m{i}_"
        exprs = logistic_exprs(m, p) if m.kind == "logistic" else forest_exprs(m, p)
        exprs["score"] = exprs["margin"] if m.kind == "logistic" else exprs["raw1"]
        out_cols += [e.alias(p + k) for k, e in exprs.items()]
    return treed.select("*", *out_cols)


def score_long(raw: DataFrame, models: Sequence[SavedModel], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (model, impression): model_id, kind, the cleaned and kept
    columns, bidfloor bucket under that model, score, probability, prediction."""
    wide = score_wide(raw, models, keep)
    base = [c for c in wide.columns if not re.match(r"m\d+_", c) and not c.startswith("_")]
    structs = []
    for i, m in enumerate(models):
        p = f"m{i}_"
        structs.append(
            F.struct(
                F.lit(m.model_id).alias("model_id"),
                F.lit(m.kind).alias("kind"),
                F.col(p + "bidfloor").alias("bidfloor"),
                F.col(p + "score").alias("score"),
                F.col(p + "probability").alias("probability"),
                F.col(p + "prediction").alias("prediction"),
            )
        )
    return wide.select(*base, F.inline(F.array(*structs)))
