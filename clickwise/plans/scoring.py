"""Scoring with saved models and model-quality reports.

Every report scores impressions with all requested models in one pass (see
``clickwise.models.saved``), reduces the scored rows to counts per (model,
score, ...) and derives its metric from those counts.  Plans that need both
confusion counts and AUC read the same reduced table, materialized once, so
impressions are scanned and scored once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions import cleaning as C
from clickwise.models.saved import SavedModel, load_model, load_models, score_long, score_wide
from clickwise.operators import metrics as M
from clickwise.operators.running import materialize, running_total
from clickwise.plans import sql as Q
from clickwise.schema import EXPORT_COLUMNS
from clickwise.sources.tables import read_table

DEFAULT_LOGISTIC = "ctr-logistic-v1"
DEFAULT_FOREST = "ctr-forest-v1"


def _impressions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "impressions")


def _model_ids(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "models").select("model_id")


def scored_rows(spark: SparkSession, root: str, model_ids: Sequence[str] | None = None) -> DataFrame:
    """Long table: one row per (model, impression) with cleaned columns and scores."""
    models = load_models(spark, root, model_ids)
    return score_long(_impressions(spark, root), models)


def score_one(raw: DataFrame, model: SavedModel) -> DataFrame:
    """Cleaned columns plus the model's score columns without prefix."""
    wide = score_wide(raw, [model])
    names = ["margin", "probability", "prediction"] if model.kind == "logistic" else [
        "raw0", "raw1", "probability", "prediction"]
    base = [c for c in wide.columns if not c.startswith("m0_") and not c.startswith("_")]
    return wide.select(*base, F.col("m0_bidfloor").alias("bidfloor"), *[F.col("m0_" + n).alias(n) for n in names])


def logistic_score(spark: SparkSession, root: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Margin, click probability and predicted class of every impression."""
    model = load_model(spark, root, model_id)
    scored = score_one(_impressions(spark, root), model)
    return scored.select("impid", "label", "margin", "probability", "prediction")


def forest_score(spark: SparkSession, root: str, model_id: str = DEFAULT_FOREST) -> DataFrame:
    """Summed leaf class shares, click probability and predicted class of every impression."""
    model = load_model(spark, root, model_id)
    scored = score_one(_impressions(spark, root), model)
    return scored.select("impid", "label", "raw0", "raw1", "probability", "prediction")


def user_click_propensity(spark: SparkSession, root: str, model_id: str = DEFAULT_FOREST) -> DataFrame:
    """Per user: impressions, mean click probability, expected clicks, and observed ones, for choosing audiences."""
    raw = _impressions(spark, root).where(F.col("user").isNotNull()).withColumn("_user", F.col("user"))
    scored = score_wide(raw, [load_model(spark, root, model_id)], keep=["_user"])
    return scored.groupBy(F.col("_user").alias("user")).agg(
        F.count(F.lit(1)).alias("impressions"), F.avg("m0_probability").alias("click_probability"),
        F.sum("m0_probability").alias("expected_clicks"), F.count("label").alias("labelled"),
        F.count_if(F.col("label") == 1).alias("clicks"))


def outcome_filter(spark: SparkSession, root: str, model_id: str = DEFAULT_LOGISTIC,
                   outcome: str = "fp") -> DataFrame:
    """Scored impressions of one outcome: tp, tn, fp or fn."""
    wanted = {"tp": (1, 1.0), "tn": (0, 0.0), "fp": (0, 1.0), "fn": (1, 0.0)}
    if outcome not in wanted:
        raise ValueError(f"outcome must be one of {sorted(wanted)}, not {outcome!r}")
    label, pred = wanted[outcome]
    model = load_model(spark, root, model_id)
    scored = score_one(_impressions(spark, root), model)
    return scored.where((F.col("label") == label) & (F.col("prediction") == pred)).select(
        "impid", "label", "prediction", F.lit(outcome).alias("outcome")
    )


def _reduced(spark: SparkSession, root: str, extra: Sequence[str] = ()) -> DataFrame:
    """Labelled scored rows reduced to (model_id, extra..., score, prediction, pos, neg).

    Impressions are scanned and scored once; the reduced table (one row per
    model and distinct score) is materialized for everything derived from it.
    """
    scored = scored_rows(spark, root)
    lab = F.col("label")
    reduced = materialize(scored.where(lab.isNotNull()).groupBy("model_id", *extra, "score", "prediction").agg(
        F.count_if(lab == 1).alias("pos"), F.count_if(lab == 0).alias("neg")
    ))
    return reduced


def _confusion(reduced: DataFrame, group_by: Sequence[str]) -> DataFrame:
    pred1 = F.col("prediction") == 1.0
    return reduced.groupBy(*group_by).agg(
        F.sum(F.when(pred1, F.col("pos")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(~pred1, F.col("neg")).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when(pred1, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~pred1, F.col("pos")).otherwise(0)).cast("long").alias("fn"),
    )


def _auc(reduced: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return M.auc_from_counts(_score_counts(reduced, group_by), group_by)


def prediction_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision, recall, accuracy, error and AUC of every saved model."""
    reduced = _reduced(spark, root)
    cm = M.ratios(_confusion(reduced, ["model_id"]))
    a = _auc(reduced, ["model_id"]).select("model_id", "auc")
    out = _model_ids(spark, root).join(cm, "model_id", "left").join(a, "model_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "model_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("tp", "tn", "fp", "fn")],
        "precision", "recall", "accuracy", "error", "auc",
    )


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Row count per (model, label, prediction) over labelled impressions."""
    scored = scored_rows(spark, root).where(F.col("label").isNotNull())
    return scored.groupBy("model_id", "label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def _prediction_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and their ratios for every saved model, null for one without labelled rows."""
    counts = M.confusion_counts(scored_rows(spark, root), ["model_id"])
    return _model_ids(spark, root).join(M.ratios(counts), "model_id", "left")


def precision_recall(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of every saved model."""
    return _prediction_ratios(spark, root).select("model_id", "precision", "recall")


def accuracy_error(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows, accuracy and error rate of every saved model."""
    rows = F.coalesce(F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn"), F.lit(0).cast("long"))
    return _prediction_ratios(spark, root).select("model_id", rows.alias("rows"), "accuracy", "error")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of every saved model."""
    a = _auc(_reduced(spark, root), ["model_id"]).select("model_id", "auc")
    return _model_ids(spark, root).join(a, "model_id", "left")


def _score_counts(reduced: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return reduced.groupBy(*group_by, "score").agg(
        F.sum("pos").cast("long").alias("pos"), F.sum("neg").cast("long").alias("neg")
    )


def approx_auc_binned(spark: SparkSession, root: str, bins: int = 1000) -> DataFrame:
    """ROC AUC of every saved model from at most ``bins`` equal-frequency score bins."""
    reduced = _reduced(spark, root)
    a = M.binned_auc_from_counts(_score_counts(reduced, ["model_id"]), ["model_id"], bins=bins)
    return _model_ids(spark, root).join(a, "model_id", "left")


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points (fpr, tpr) of every saved model, one per distinct score."""
    reduced = _reduced(spark, root)
    return M.roc_from_counts(_score_counts(reduced, ["model_id"]), ["model_id"])


def auc_by_exchange(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of every saved model within each cleaned ad exchange."""
    reduced = _reduced(spark, root, ["exchange"])
    a = _auc(reduced, ["model_id", "exchange"])
    return a.select(
        "model_id", "exchange", (F.col("positives") + F.col("negatives")).cast("long").alias("rows"),
        F.col("positives").cast("long").alias("positives"), "auc",
    )


def daily_model_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per saved model and UTC event day: labelled rows, click rate and AUC."""
    scored = scored_rows(spark, root).where(F.col("label").isNotNull() & F.col("timestamp").isNotNull())
    lab = F.col("label")
    reduced = scored.groupBy("model_id", C.epoch_day("timestamp").alias("day"), "score").agg(
        F.count_if(lab == 1).alias("pos"), F.count_if(lab == 0).alias("neg")
    )
    a = M.auc_from_counts(reduced, ["model_id", "day"])
    rows = F.col("positives") + F.col("negatives")
    return a.select(
        "model_id", "day", rows.cast("long").alias("rows"),
        (F.col("positives") / rows).alias("click_rate"), "auc",
    )


def lift_by_decile(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Click rate and lift per score decile of every saved model, highest scores in decile 0.

    Labelled rows are ordered by score, highest first; a row's decile is the share
    of labelled rows scoring strictly higher, times ten (rows with equal scores
    share a decile).  lift = decile click rate / the model's overall click rate.
    """
    reduced = _reduced(spark, root)
    counts = _score_counts(reduced, ["model_id"]).withColumn("_all", F.col("pos") + F.col("neg"))
    run = running_total(counts, ["_all", "pos"], [F.col("score").desc()], group_by=["model_id"],
                        out=["_call", "_cpos"], total=["_tall", "_tpos"])
    decile = F.floor((F.col("_call") - F.col("_all")) * F.lit(bins) / F.col("_tall")).cast("int")
    g = run.groupBy("model_id", decile.alias("decile")).agg(
        F.sum("_all").cast("long").alias("rows"),
        F.sum("pos").cast("long").alias("clicks"),
        F.first("_tpos").alias("_tpos"),
        F.first("_tall").alias("_tall"),
    )
    rate = F.col("clicks") / F.col("rows")
    overall = F.col("_tpos") / F.col("_tall")
    return g.select("model_id", "decile", "rows", "clicks", rate.alias("click_rate"),
                    F.try_divide(rate, overall).alias("lift"))


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted probability against observed click rate in ten probability bands."""
    scored = scored_rows(spark, root).where(F.col("label").isNotNull())
    band = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    return scored.groupBy("model_id", band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg((F.col("label") == 1).cast("double")).alias("click_rate"),
    )


THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """tp, fp, fn, precision and recall of every saved model at 19 probability thresholds."""
    scored = scored_rows(spark, root).where(F.col("label").isNotNull())
    lab = F.col("label")
    # Reduce to counts per distinct probability first, then sweep the thresholds.
    per_prob = scored.groupBy("model_id", "probability").agg(
        F.count_if(lab == 1).alias("pos"), F.count_if(lab == 0).alias("neg")
    )
    swept = per_prob.select(
        "*", F.explode(F.array(*[F.lit(t) for t in THRESHOLDS])).alias("threshold")
    )
    above = F.col("probability") > F.col("threshold")
    g = swept.groupBy("model_id", "threshold").agg(
        F.sum(F.when(above, F.col("pos")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(above, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~above, F.col("pos")).otherwise(0)).cast("long").alias("fn"),
    )
    # Models without labelled rows have no scores to count, but still a row per threshold.
    every = _model_ids(spark, root).select("model_id", F.explode(F.array(*[F.lit(t) for t in THRESHOLDS])).alias("threshold"))
    g = every.join(g, ["model_id", "threshold"], "left").fillna(0, ["tp", "fp", "fn"])
    return g.select(
        "model_id", "threshold", "tp", "fp", "fn",
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def model_agreement(spark: SparkSession, root: str, model_a: str = DEFAULT_LOGISTIC,
                    model_b: str = DEFAULT_FOREST) -> DataFrame:
    """How often two models predict the same class, with clicks per combination."""
    models = load_models(spark, root, [model_a, model_b])
    by_id = {m.model_id: m for m in models}
    wide = score_wide(_impressions(spark, root), [by_id[model_a], by_id[model_b]])
    return wide.groupBy(
        F.col("m0_prediction").alias("prediction_a"), F.col("m1_prediction").alias("prediction_b")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("clicks"))


def export_projection(spark: SparkSession, root: str, model_id: str = "ctr-forest-v2") -> DataFrame:
    """Scored impressions as the fifteen export text columns, prediction as Label."""
    model = load_model(spark, root, model_id)
    return export_columns(score_one(_impressions(spark, root), model))


def export_columns(scored: DataFrame) -> DataFrame:
    """The export layout: Label (prediction as '1.0'/'0.0') then cleaned columns as text."""
    cols = [F.col("prediction").cast("string").alias("Label")]
    cols += [F.col(c).cast("string").alias(c) for c in EXPORT_COLUMNS[1:]]
    return scored.select(*cols)


# --- reference SQL ----------------------------------------------------------------
# Scored rows stated independently of the compiled expressions: vocabulary
# lookups are joins and every tree is walked node by node with a recursive query.

_SCORED_CTE = """WITH RECURSIVE
r AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM impressions),
c AS MATERIALIZED (SELECT r.rid, m.model_id, m.kind, m.threshold, r.impid,
    CAST(r.label AS INTEGER) AS label, r.timestamp,
    coalesce(CASE WHEN isnan(r.bidfloor) THEN 'undefined' WHEN r.bidfloor < m.bidfloor_q1 THEN 'low'
      WHEN r.bidfloor < m.bidfloor_q2 THEN 'medium' WHEN r.bidfloor < m.bidfloor_q3 THEN 'high'
      WHEN r.bidfloor >= m.bidfloor_q3 THEN 'very high' END, 'noBidfloor') AS bidfloor,
    coalesce({os}, 'noOs') AS os, coalesce({size}, 'noSize') AS size,
    coalesce(r.interests, 'noInterests') AS interests, coalesce(r.appOrSite, 'noAppOrSite') AS appOrSite,
    coalesce(r.exchange, 'noExchange') AS exchange, coalesce(r.media, 'noMedia') AS media,
    coalesce(r.type, 'noType') AS type, coalesce(r.publisher, 'noPublisher') AS publisher,
    coalesce(r.network, 'noNetwork') AS network, coalesce(r.city, 'noCity') AS city,
    coalesce(r."user", 'noUser') AS "user"
  FROM r CROSS JOIN models m),
slots AS (SELECT model_id, unnest(features) AS feature,
    unnest(generate_series(0, len(features) - 1)) AS slot FROM models),
vals AS (SELECT c.rid, c.model_id, s.slot, s.feature,
    CASE s.feature WHEN 'appOrSite' THEN c.appOrSite WHEN 'os' THEN c.os WHEN 'exchange' THEN c.exchange
      WHEN 'media' THEN c.media WHEN 'type' THEN c.type WHEN 'size' THEN c.size
      WHEN 'bidfloor' THEN c.bidfloor END AS value
  FROM c JOIN slots s ON s.model_id = c.model_id),
vsize AS (SELECT model_id, feature, count(*) AS n FROM vocabularies GROUP BY ALL),
x AS MATERIALIZED (SELECT v.rid, v.model_id, v.slot, v.feature,
    CAST(coalesce(voc.idx, vs.n, 0) AS DOUBLE) AS x
  FROM vals v
  LEFT JOIN vocabularies voc ON voc.model_id = v.model_id AND voc.feature = v.feature AND voc.value = v.value
  LEFT JOIN vsize vs ON vs.model_id = v.model_id AND vs.feature = v.feature),
lg AS (SELECT x.rid, x.model_id,
    list_reduce(list(coalesce(t.coefficient, 0) * x.x ORDER BY x.slot), lambda a, b: a + b)
      + any_value(i.coefficient) AS margin
  FROM x JOIN models m ON m.model_id = x.model_id AND m.kind = 'logistic'
  LEFT JOIN logistic_terms t ON t.model_id = x.model_id AND t.term = x.feature || 'Index'
  JOIN logistic_terms i ON i.model_id = x.model_id AND i.term = 'intercept'
  GROUP BY x.rid, x.model_id),
walk(rid, model_id, tree, node) AS (
  SELECT c.rid, c.model_id, t.tree, 0 FROM c
    JOIN (SELECT DISTINCT model_id, tree FROM forest_nodes) t ON t.model_id = c.model_id
  UNION ALL
  SELECT w.rid, w.model_id, w.tree,
    CASE WHEN list_contains(n.left_categories, xx.x) THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN forest_nodes n ON n.model_id = w.model_id AND n.tree = w.tree AND n.node = w.node
  JOIN x xx ON xx.rid = w.rid AND xx.model_id = w.model_id AND xx.slot = n.feature
  WHERE n.class_shares IS NULL AND n.feature IS NOT NULL),
ntrees AS (SELECT model_id, count(DISTINCT tree) AS trees FROM forest_nodes GROUP BY model_id),
fo AS (SELECT w.rid, w.model_id,
    list_reduce(list(coalesce(n.class_shares[1], 0) ORDER BY w.tree), lambda a, b: a + b) AS raw0,
    list_reduce(list(coalesce(n.class_shares[2], 0) ORDER BY w.tree), lambda a, b: a + b) AS raw1
  FROM walk w JOIN forest_nodes n ON n.model_id = w.model_id AND n.tree = w.tree AND n.node = w.node
  WHERE n.class_shares IS NOT NULL GROUP BY w.rid, w.model_id),
fo2 AS (SELECT c.rid, c.model_id, coalesce(fo.raw0, 0.0) AS raw0, coalesce(fo.raw1, 0.0) AS raw1,
    greatest(nt.trees, 1) AS trees
  FROM c JOIN ntrees nt ON nt.model_id = c.model_id
  LEFT JOIN fo ON fo.rid = c.rid AND fo.model_id = c.model_id WHERE c.kind = 'forest'),
scored AS MATERIALIZED (SELECT c.*, lg.margin, fo.raw0, fo.raw1,
    CASE WHEN c.kind = 'logistic' THEN lg.margin ELSE fo.raw1 END AS score,
    CASE WHEN c.kind = 'logistic' THEN 1 / (1 + exp(-lg.margin)) ELSE fo.raw1 / fo.trees END AS probability,
    CASE WHEN c.kind = 'logistic'
      THEN (CASE WHEN 1 / (1 + exp(-lg.margin)) > c.threshold THEN 1.0 ELSE 0.0 END)
      ELSE (CASE WHEN fo.raw1 > fo.raw0 THEN 1.0 ELSE 0.0 END) END AS prediction
  FROM c LEFT JOIN lg ON lg.rid = c.rid AND lg.model_id = c.model_id
  LEFT JOIN fo2 fo ON fo.rid = c.rid AND fo.model_id = c.model_id),
sc AS (SELECT model_id, score, count(*) FILTER (WHERE label = 1) AS pos,
    count(*) FILTER (WHERE label = 0) AS neg FROM scored WHERE label IS NOT NULL GROUP BY ALL),
au AS (SELECT model_id, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
      THEN sum(pos * (cneg - neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
  FROM (SELECT *, sum(neg) OVER (PARTITION BY model_id ORDER BY score) AS cneg FROM sc) GROUP BY model_id),
cm AS (SELECT m.model_id,
    count(s.label) FILTER (WHERE s.label = 1 AND s.prediction = 1) AS tp,
    count(s.label) FILTER (WHERE s.label = 0 AND s.prediction = 0) AS tn,
    count(s.label) FILTER (WHERE s.label = 0 AND s.prediction = 1) AS fp,
    count(s.label) FILTER (WHERE s.label = 1 AND s.prediction = 0) AS fn
  FROM models m LEFT JOIN scored s ON s.model_id = m.model_id AND s.label IS NOT NULL GROUP BY m.model_id)
"""

_SCORED_CTE = _SCORED_CTE.replace("{os}", Q.os_sql("r.os")).replace("{size}", Q.size_sql("r.size"))


def scored_sql(final: str) -> str:
    """Reference SQL: the scored-rows common table expressions followed by ``final``."""
    return _SCORED_CTE + final


def scored_sql_from(source: str, ctes: str, final: str) -> str:
    """Reference SQL scoring the rows of relation ``source``, defined in ``ctes``, not impressions."""
    body = _SCORED_CTE.replace("FROM impressions)", f"FROM {source})", 1)
    return body.replace("WITH RECURSIVE\n", "WITH RECURSIVE\n" + ctes + ",\n", 1) + final


LOGISTIC_SCORE_SQL = scored_sql(
    "SELECT impid, label, margin, probability, prediction FROM scored WHERE model_id = 'ctr-logistic-v1'"
)
FOREST_SCORE_SQL = scored_sql(
    "SELECT impid, label, raw0, raw1, probability, prediction FROM scored WHERE model_id = 'ctr-forest-v1'"
)
OUTCOME_FILTER_SQL = scored_sql(
    "SELECT impid, label, prediction, 'fp' AS outcome FROM scored "
    "WHERE model_id = 'ctr-logistic-v1' AND label = 0 AND prediction = 1"
)
CONFUSION_MATRIX_SQL = scored_sql(
    "SELECT model_id, label, prediction, count(*) AS rows FROM scored WHERE label IS NOT NULL GROUP BY ALL"
)
PREDICTION_METRICS_SQL = scored_sql(
    """SELECT cm.model_id, tp, tn, fp, fn,
    CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
    CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall,
    CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn)::DOUBLE / (tp + tn + fp + fn) END AS accuracy,
    CASE WHEN tp + tn + fp + fn > 0 THEN 1 - (tp + tn)::DOUBLE / (tp + tn + fp + fn) END AS error,
    au.auc
  FROM cm LEFT JOIN au ON au.model_id = cm.model_id"""
)
PRECISION_RECALL_SQL = scored_sql(
    """SELECT model_id, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
    CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall FROM cm"""
)
ACCURACY_ERROR_SQL = scored_sql(
    """SELECT model_id, tp + tn + fp + fn AS rows,
    CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn)::DOUBLE / (tp + tn + fp + fn) END AS accuracy,
    CASE WHEN tp + tn + fp + fn > 0 THEN 1 - (tp + tn)::DOUBLE / (tp + tn + fp + fn) END AS error FROM cm"""
)
ROC_AUC_SQL = scored_sql(
    "SELECT m.model_id, au.auc FROM models m LEFT JOIN au ON au.model_id = m.model_id"
)
ROC_CURVE_SQL = scored_sql(
    """SELECT model_id, score,
    CASE WHEN sum(neg) OVER w > 0 THEN (sum(neg) OVER w - sum(neg) OVER (PARTITION BY model_id ORDER BY score)
      + neg)::DOUBLE / sum(neg) OVER w END AS fpr,
    CASE WHEN sum(pos) OVER w > 0 THEN (sum(pos) OVER w - sum(pos) OVER (PARTITION BY model_id ORDER BY score)
      + pos)::DOUBLE / sum(pos) OVER w END AS tpr
  FROM sc WINDOW w AS (PARTITION BY model_id)"""
)
AUC_BY_EXCHANGE_SQL = scored_sql(
    """, e AS (SELECT model_id, exchange, score, count(*) FILTER (WHERE label = 1) AS pos,
    count(*) FILTER (WHERE label = 0) AS neg FROM scored WHERE label IS NOT NULL GROUP BY ALL)
SELECT model_id, exchange, sum(pos + neg) AS rows, sum(pos) AS positives,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0
      THEN sum(pos * (cneg - neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
  FROM (SELECT *, sum(neg) OVER (PARTITION BY model_id, exchange ORDER BY score) AS cneg FROM e)
  GROUP BY model_id, exchange"""
)
DAILY_MODEL_AUC_SQL = scored_sql(
    """, d AS (SELECT model_id, CAST(floor(timestamp / 86400) AS BIGINT) AS day, score,
    count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored WHERE label IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL)
SELECT model_id, day, sum(pos + neg) AS rows, sum(pos)::DOUBLE / sum(pos + neg) AS click_rate,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0
      THEN sum(pos * (cneg - neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
  FROM (SELECT *, sum(neg) OVER (PARTITION BY model_id, day ORDER BY score) AS cneg FROM d)
  GROUP BY model_id, day"""
)
SCORE_CALIBRATION_SQL = scored_sql(
    """SELECT model_id, CAST(least(floor(probability * 10), 9) AS INTEGER) AS band, count(*) AS rows,
    avg(probability) AS mean_probability, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS click_rate
  FROM scored WHERE label IS NOT NULL GROUP BY ALL"""
)
THRESHOLD_SWEEP_SQL = scored_sql(
    """, t AS (SELECT CAST(round(0.05 * i, 2) AS DOUBLE) AS threshold FROM range(1, 20) r(i)),
g AS (SELECT s.model_id, t.threshold,
    count(*) FILTER (WHERE s.probability > t.threshold AND s.label = 1) AS tp,
    count(*) FILTER (WHERE s.probability > t.threshold AND s.label = 0) AS fp,
    count(*) FILTER (WHERE NOT (s.probability > t.threshold) AND s.label = 1) AS fn
  FROM scored s CROSS JOIN t WHERE s.label IS NOT NULL GROUP BY ALL)
SELECT model_id, threshold, tp, fp, fn,
    CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
    CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall FROM g"""
)
MODEL_AGREEMENT_SQL = scored_sql(
    """SELECT a.prediction AS prediction_a, b.prediction AS prediction_b, count(*) AS rows,
    count(*) FILTER (WHERE a.label = 1) AS clicks
  FROM scored a JOIN scored b ON a.rid = b.rid
  WHERE a.model_id = 'ctr-logistic-v1' AND b.model_id = 'ctr-forest-v1' GROUP BY ALL"""
)
LIFT_BY_DECILE_SQL = scored_sql(
    """, w AS (SELECT model_id, score, pos + neg AS n, pos,
    sum(pos + neg) OVER (PARTITION BY model_id ORDER BY score DESC) - (pos + neg) AS above,
    sum(pos + neg) OVER (PARTITION BY model_id) AS total,
    sum(pos) OVER (PARTITION BY model_id) AS total_pos FROM sc)
SELECT model_id, CAST(floor(above * 10 / total) AS INTEGER) AS decile, sum(n) AS rows, sum(pos) AS clicks,
    sum(pos)::DOUBLE / sum(n) AS click_rate,
    CASE WHEN any_value(total_pos) = 0 THEN NULL
         ELSE (sum(pos)::DOUBLE / sum(n)) / (any_value(total_pos)::DOUBLE / any_value(total)) END AS lift
  FROM w GROUP BY 1, 2"""
)


def export_sql(model_id: str) -> str:
    """The end of reference SQL for the exported columns of one model's scored rows."""
    return f"""SELECT CASE WHEN prediction = 1 THEN '1.0' ELSE '0.0' END AS Label, network, appOrSite,
    CAST(timestamp AS VARCHAR) AS timestamp, size, os, exchange, bidfloor, publisher, media, "user",
    interests, type, city, impid
  FROM scored WHERE model_id = '{model_id}'"""


EXPORT_PROJECTION_SQL = scored_sql(export_sql("ctr-forest-v2"))
