"""Train click models with pyspark.ml and keep them in the project's model format.

Training = clean with the data's own exact bid-floor quartiles, fit one
frequency-ranked vocabulary per feature (distributed, see
``clickwise.operators.indexing``), index the seven features with a
``StringIndexerModel`` built from those vocabularies (unseen values get the
extra slot, and the nominal metadata tells the forest the features are
categorical), assemble them, and fit a ``LogisticRegression`` or
``RandomForestClassifier``.  MLlib caches its own training instances.

A trained model is kept as the four model tables (models, vocabularies,
logistic_terms, forest_nodes): cut points, vocabularies and the classifier in
one folder, the same format as the saved models the scorer reads.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwise.functions import cleaning as C
from clickwise.models.folders import new_version, put_in_use
from clickwise.models.saved import SavedModel
from clickwise.operators.indexing import rank_by_frequency, value_counts
from clickwise.operators.running import materialize
from clickwise.operators.quantiles import cut_points
from clickwise.schema import (
    FEATURES,
    HISTORY_COLUMNS,
    MODELS_SCHEMA,
    NODES_SCHEMA,
    TERMS_SCHEMA,
    VOCABULARY_SCHEMA,
)
from clickwise.session import new_run_dir, small_table, written

FOREST_SEED = 207336481


@dataclass
class LogisticParams:
    max_iter: int = 10
    tol: float = 1e-6
    weighted: bool = False
    one_hot: bool = False
    threshold: float = 0.5


@dataclass
class ForestParams:
    num_trees: int = 10
    max_depth: int = 5
    seed: int = FOREST_SEED
    impurity: str = "gini"
    feature_subset: str = "auto"
    subsampling_rate: float = 1.0
    min_instances: int = 1
    threshold: float = 0.5


@dataclass
class TrainedModel:
    """A fitted click model: cut points, vocabularies and the fitted classifier."""

    model_id: str
    kind: str
    cuts: tuple
    vocab: dict[str, list[str]]
    pipeline: PipelineModel
    rows_used: int
    params: object
    terms: dict[str, float] = field(default_factory=dict)
    nodes: list[tuple] = field(default_factory=list)

    def as_saved(self) -> SavedModel:
        """The in-memory model in the scorer's form."""
        m = SavedModel(
            model_id=self.model_id, kind=self.kind, cuts=self.cuts,
            threshold=float(self.params.threshold), features=list(FEATURES),
        )
        m.vocab = {f: {v: i for i, v in enumerate(vals)} for f, vals in self.vocab.items()}
        m.terms = dict(self.terms)
        for (tree, node, feat, cats, left, right, shares, _pred) in self.nodes:
            m.trees.setdefault(tree, {})[node] = (feat, cats, left, right, shares)
        return m

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The model as the four model tables (one model's rows each)."""
        p = self.params
        is_forest = self.kind == "forest"
        models = small_table(
            spark,
            [(
                self.model_id, self.kind, datetime.now(timezone.utc), *[None if c is None else float(c) for c in self.cuts],
                None if is_forest else int(p.max_iter),
                int(p.num_trees) if is_forest else None,
                int(p.max_depth) if is_forest else None,
                int(p.seed) if is_forest else None,
                float(p.threshold), list(FEATURES),
            )],
            MODELS_SCHEMA,
        )
        vocab = small_table(
            spark,
            [(self.model_id, f, v, i) for f, vals in self.vocab.items() for i, v in enumerate(vals)],
            VOCABULARY_SCHEMA,
        )
        terms = small_table(spark, [(self.model_id, t, c) for t, c in self.terms.items()], TERMS_SCHEMA)
        nodes = small_table(spark, [(self.model_id, *n) for n in self.nodes], NODES_SCHEMA)
        return {"models": models, "vocabularies": vocab, "logistic_terms": terms, "forest_nodes": nodes}

    def save(self, spark: SparkSession, path: str, more: dict[str, DataFrame] | None = None) -> str:
        """Save to the model folder ``path``, where it replaces an earlier model once it is complete.

        ``more`` has further tables to save with it, of any size.

        A folder that holds model tables of its own is refused (see
        ``clickwise.models.folders``).  Returns where the model's tables are.
        """
        folder = new_version(spark, path)
        for name, table in self.tables(spark).items():
            table.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
        for name, table in (more or {}).items():
            table.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
        put_in_use(spark, path, folder, self.model_id)
        return folder


class Unnamed(Transformer):
    """Index columns told only how many values they can have, as the one-hot encoder refuses an empty name."""

    def __init__(self, sizes: dict[str, int]):
        super().__init__()
        self.sizes = sizes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({
            c: F.col(c).alias(c, metadata={"ml_attr": {"type": "nominal", "num_vals": n}}) for c, n in self.sizes.items()})


def indexer_stages(vocab: dict[str, list[str]], one_hot: bool = False, numbers: Sequence[str] = ()) -> list:
    """StringIndexerModel (+ optional one-hot) and VectorAssembler for the seven features and the columns ``numbers``."""
    # One single-column model per feature: the multi-column form pads shorter
    # label arrays with nulls in the column metadata, which misstates category counts.
    stages = [
        StringIndexerModel.from_labels(vocab[f], inputCol=f, outputCol=f + "Index", handleInvalid="keep")
        for f in FEATURES
    ]
    inputs = [f + "Index" for f in FEATURES]
    if one_hot:
        # One indicator per vocabulary value in a sparse vector; the unseen slot is the dropped last one.
        stages.append(Unnamed({f + "Index": len(vocab[f]) + 1 for f in FEATURES}))
        stages.append(OneHotEncoder(inputCols=inputs, outputCols=[f + "Hot" for f in FEATURES], dropLast=True))
        inputs = [f + "Hot" for f in FEATURES]
    stages.append(VectorAssembler(inputCols=[*inputs, *numbers], outputCol="features"))
    return stages


def fit_vocabulary_lists(cleaned: DataFrame) -> tuple[dict[str, list[str]], tuple[int, int]]:
    """Feature vocabularies as value lists ordered by index, and the number of rows with label 0 and 1.

    The label is counted in the same scan as the feature values.
    """
    counts = materialize(value_counts(cleaned, [*FEATURES, "label"]))
    labels = {r["value"]: r["rows"] for r in counts.where(F.col("column_name") == "label").collect()}
    vocab = rank_by_frequency(counts.where(F.col("column_name") != "label"))
    rows = vocab.select("column_name", "value", "idx").collect()
    out: dict[str, list[str]] = {f: [] for f in FEATURES}
    for r in sorted(rows, key=lambda r: (r["column_name"], r["idx"])):
        out[r["column_name"]].append(r["value"])
    return out, (labels.get("0", 0), labels.get("1", 0))


def _forest_nodes(spark: SparkSession, rf_model) -> list[tuple]:
    """The fitted forest's nodes in the forest_nodes form, via MLlib's own saved format."""
    path = new_run_dir(spark, "forest-stage")
    rf_model.write().overwrite().save(path)
    data = spark.read.parquet(path + "/data")
    n = F.col("nodeData")
    stats = n.getField("impurityStats")
    total = F.aggregate(stats, F.lit(0.0), lambda acc, x: acc + x)
    inner = n.getField("leftChild") >= 0
    split = n.getField("split")
    nodes = data.select(
        F.col("treeID").cast("int").alias("tree"),
        n.getField("id").cast("int").alias("node"),
        F.when(inner, split.getField("featureIndex")).cast("int").alias("feature"),
        F.when(inner, split.getField("leftCategoriesOrThreshold")).alias("left_categories"),
        F.when(inner, n.getField("leftChild")).cast("int").alias("left_child"),
        F.when(inner, n.getField("rightChild")).cast("int").alias("right_child"),
        F.when(~inner, F.transform(stats, lambda x: x / total)).alias("class_shares"),
        F.when(~inner, n.getField("prediction")).alias("prediction"),
        F.when(inner, split.getField("numCategories")).alias("_ncat"),
    )
    rows = nodes.collect()
    if any(r["feature"] is not None and r["_ncat"] is not None and r["_ncat"] < 0 for r in rows):
        raise ValueError("forest has a continuous split; every feature must be categorical")
    return [tuple(r)[:8] for r in sorted(rows, key=lambda r: (r["tree"], r["node"]))]


@dataclass
class TrainingSide:
    """Indexed training rows and what they were indexed with, for one fit or several."""

    cuts: tuple
    vocab: dict[str, list[str]]
    rows_used: int
    stages: list  # fitted; they turn cleaned rows into feature vectors
    rows: DataFrame  # label, weight (for balanced classes) and features
    one_hot: bool
    numbers: Sequence[str] = ()  # columns used as they are, besides the seven features

    def kept(self) -> TrainingSide:
        """The same with its rows written once, to be read by several fits."""
        return replace(self, rows=written(self.rows, "training-side"))


def training_side(raw: DataFrame, one_hot: bool = False, history: bool = False) -> TrainingSide:
    """Clean and index raw impressions; rows with a null label count for vocabularies only.

    With ``history`` the earlier clicks that ``raw`` has in ``HISTORY_COLUMNS`` are used too, as ln(1 + count).
    """
    cuts = cut_points(raw)
    numbers = HISTORY_COLUMNS if history else []
    cleaned = raw.select(*C.clean_columns(cuts), *[F.log1p(F.col(c)).alias(c) for c in numbers])
    vocab, (negatives, clicks) = fit_vocabulary_lists(cleaned)
    rows_used = negatives + clicks
    ratio = clicks / max(rows_used, 1)
    labelled = cleaned.where(F.col("label").isNotNull()) \
        .withColumn("weight", F.when(F.col("label") == 0, ratio).otherwise(1.0 - ratio)).withColumn("label", F.col("label").cast("double"))
    stages = indexer_stages(vocab, one_hot, numbers)
    stages = Pipeline(stages=stages).fit(labelled).stages if one_hot else stages
    rows = PipelineModel(stages).transform(labelled).select("label", "weight", "features")
    return TrainingSide(cuts, vocab, rows_used, stages, rows, one_hot, numbers)


def fit(side: TrainingSide, kind: str, params: LogisticParams | ForestParams | None = None,
        model_id: str | None = None) -> TrainedModel:
    """Fit one click model on a training side."""
    if kind not in ("logistic", "forest"):
        raise ValueError(f"unknown model kind {kind!r}; use 'logistic' or 'forest'")
    params = params or (LogisticParams() if kind == "logistic" else ForestParams())
    if kind == "logistic":
        est = LogisticRegression(
            featuresCol="features", labelCol="label", maxIter=params.max_iter, tol=params.tol,
            regParam=0.0, elasticNetParam=0.0, standardization=True, fitIntercept=True,
            family="binomial", threshold=params.threshold,
        )
        if params.weighted:
            est.setWeightCol("weight")
    else:
        bins = max([32] + [len(v) + 1 for v in side.vocab.values()])
        est = RandomForestClassifier(
            featuresCol="features", labelCol="label", numTrees=params.num_trees, maxDepth=params.max_depth,
            maxBins=bins, impurity=params.impurity, featureSubsetStrategy=params.feature_subset,
            subsamplingRate=params.subsampling_rate, minInstancesPerNode=params.min_instances,
            seed=params.seed,
        )
    fitted = est.fit(side.rows)
    model = TrainedModel(
        model_id=model_id or f"ctr-{kind}-{datetime.now(timezone.utc):%Y%m%d%H%M%S}",
        kind=kind, cuts=side.cuts, vocab=side.vocab, pipeline=PipelineModel([*side.stages, fitted]),
        rows_used=side.rows_used, params=params,
    )
    if kind == "logistic":
        coefs = fitted.coefficients.toArray().tolist()
        names = [f"{f}={v}" for f in FEATURES for v in side.vocab[f]] if side.one_hot else [f + "Index" for f in FEATURES]
        names += side.numbers
        model.terms = {"intercept": float(fitted.intercept)} | {n: float(c) for n, c in zip(names, coefs)}
    else:
        model.nodes = _forest_nodes(side.rows.sparkSession, fitted)
    return model


def train(
    raw: DataFrame,
    kind: str,
    params: LogisticParams | ForestParams | None = None,
    model_id: str | None = None,
) -> TrainedModel:
    """Fit a click model on raw impressions (rows with a null label are not trained on)."""
    if kind not in ("logistic", "forest"):
        raise ValueError(f"unknown model kind {kind!r}; use 'logistic' or 'forest'")
    return fit(training_side(raw, kind == "logistic" and bool(params and params.one_hot)), kind, params, model_id)


def term_table(spark: SparkSession, model: TrainedModel) -> DataFrame:
    """(term, coefficient) rows of a logistic model."""
    return small_table(spark, list(model.terms.items()), TERMS_SCHEMA_NO_MODEL)


def node_table(spark: SparkSession, model: TrainedModel) -> DataFrame:
    """The forest's nodes without the model id."""
    return small_table(spark, model.nodes, StructType(NODES_SCHEMA.fields[1:]))


TERMS_SCHEMA_NO_MODEL = StructType(TERMS_SCHEMA.fields[1:])
