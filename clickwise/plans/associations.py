"""Which columns tell about clicks, and how their values change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.cleaning import epoch_day
from clickwise.functions.distributions import chi_squared_tail
from clickwise.models.saved import cleaned_value_counts, model_headers
from clickwise.operators.running import materialize, running_total
from clickwise.plans import sql as Q
from clickwise.plans.cleaning import clean
from clickwise.sources.tables import read_table

CATEGORICAL = ["network", "appOrSite", "timestamp_disc", "type", "size", "city", "os", "exchange", "publisher", "media", "bidfloor", "interests"]


def associations(cleaned: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """Chi-squared test of independence between the label and each column of cleaned, labelled rows.

    Rows are counted per value in one pass; the test works on these counts, in
    parallel also for columns with very many values.  Without two values and two
    labels there is nothing to test: 0 degrees of freedom and a p-value of 1.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    rows = cleaned.where(F.col("label").isNotNull()).select("label", F.inline(values))
    counts = materialize(rows.groupBy("column_name", "value").agg(
        F.count_if(F.col("label") == 1).cast("double").alias("pos"), F.count_if(F.col("label") == 0).cast("double").alias("neg")))
    totals = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    own, every = F.col("pos") + F.col("neg"), F.col("p") + F.col("n")
    # Both labels deviate by the same number from what is expected of them.
    apart = F.col("pos") - own * F.col("p") / every
    part = F.try_divide(apart * apart * every * every, own * F.col("p") * F.col("n"))
    tested = counts.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        F.first("distinct_values").alias("distinct_values"), F.coalesce(F.sum(part), F.lit(0.0)).alias("sum"),
        F.first((F.col("p") > 0) & (F.col("n") > 0) & (F.col("distinct_values") > 1)).alias("testable"))
    tested = tested.select(
        "column_name", "distinct_values", F.when(F.col("testable"), F.col("sum")).otherwise(0.0).alias("chi_squared"),
        F.when(F.col("testable"), F.col("distinct_values") - 1).otherwise(0).cast("long").alias("degrees_of_freedom"))
    return tested.withColumn("p_value", chi_squared_tail("chi_squared", "degrees_of_freedom"))


def feature_click_association(spark: SparkSession, root: str) -> DataFrame:
    """Chi-squared association of each categorical column of cleaned impressions with clicks."""
    return associations(clean(read_table(spark, root, "impressions")))


# All but the p-value, for which the dialect has no function.
FEATURE_CLICK_ASSOCIATION_SQL = f"""WITH c AS ({Q.clean_sql()}),
v AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value, label FROM c WHERE label IS NOT NULL" for c in CATEGORICAL)}),
g AS (SELECT column_name, value, count(*)::DOUBLE AS r, sum(label)::DOUBLE AS pos FROM v GROUP BY ALL),
t AS (SELECT column_name, count(*) AS k, sum(r) AS n, sum(pos) AS p FROM g GROUP BY ALL)
SELECT column_name, k AS distinct_values,
    CASE WHEN k > 1 AND any_value(p) BETWEEN 1 AND any_value(n) - 1
      THEN sum((pos - r * p / n) ** 2 / (r * p / n) + (r - pos - r * (n - p) / n) ** 2 / (r * (n - p) / n)) ELSE 0 END AS chi_squared,
    CASE WHEN k > 1 AND any_value(p) BETWEEN 1 AND any_value(n) - 1 THEN k - 1 ELSE 0 END AS degrees_of_freedom
  FROM g JOIN t USING (column_name) GROUP BY column_name, k"""


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per saved model, feature and event day: each cleaned value's rows, share and rank, and its place in the vocabulary.

    Values are counted and ranked once for all models that see them alike.
    """
    raw = read_table(spark, root, "impressions").where(F.col("timestamp").isNotNull())
    counts, uses = cleaned_value_counts(raw, model_headers(spark, root), {"day": epoch_day("timestamp")})
    ranked = running_total(counts.withColumn("one", F.lit(1)), ["one", "rows"], [F.desc("rows"), F.asc("value")], group_by=["variant", "day"],
                           out=["place", "so_far"], total=["values", "all_rows"])
    known = read_table(spark, root, "vocabularies").select("model_id", "feature", "value", F.col("idx").alias("trained_idx"))
    return ranked.join(F.broadcast(uses), "variant").join(known, ["model_id", "feature", "value"], "left").select(
        "model_id", "feature", "day", "value", "rows", (F.col("rows") / F.col("all_rows")).alias("share"),
        (F.col("place") - 1).cast("int").alias("day_idx"), "trained_idx")


FEATURE_DRIFT_SQL = f"""WITH m AS (SELECT model_id, features, bidfloor_q1 AS q1, bidfloor_q2 AS q2, bidfloor_q3 AS q3 FROM models),
c AS (SELECT *, floor(timestamp / 86400)::BIGINT AS day FROM ({Q.clean_sql(quartiles='m', extra='q.model_id AS model_id,')}) WHERE timestamp IS NOT NULL),
v AS ({' UNION ALL '.join(f"SELECT model_id, '{f}' AS feature, day, {f} AS value FROM c" for f in ("appOrSite", "os", "exchange", "media", "type", "size", "bidfloor"))}),
g AS (SELECT model_id, feature, day, value, count(*) AS rows FROM v GROUP BY ALL)
SELECT g.model_id, g.feature, g.day, g.value, g.rows, g.rows / sum(g.rows) OVER d AS share,
    CAST(row_number() OVER (d ORDER BY g.rows DESC, g.value) - 1 AS INTEGER) AS day_idx, k.idx AS trained_idx
  FROM g LEFT JOIN vocabularies k ON k.model_id = g.model_id AND k.feature = g.feature AND k.value = g.value
  WINDOW d AS (PARTITION BY g.model_id, g.feature, g.day)"""
