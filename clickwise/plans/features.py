"""Feature queries: category vocabularies, index columns, feature vectors, and
reports on saved models' vocabularies and trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.cleaning import clean_columns
from clickwise.models.saved import cleaned_value_counts, load_model, model_headers, with_features
from clickwise.operators.indexing import attach_indexes, fit_vocabularies, rank_by_frequency, vocabulary_sizes
from clickwise.plans import sql as Q
from clickwise.plans.scoring import scored_sql
from clickwise.plans.cleaning import clean
from clickwise.schema import FEATURES, IMPRESSION_SCHEMA, INDEXED_COLUMNS
from clickwise.session import new_run_dir, written
from clickwise.sources.tables import read_table


def _impressions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "impressions")


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary of every indexed column of cleaned impressions: value, row count, rank."""
    return fit_vocabularies(clean(_impressions(spark, root)), INDEXED_COLUMNS)


_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS value FROM c" for c in INDEXED_COLUMNS
)
CATEGORY_INDEX_SQL = f"""WITH c AS ({Q.clean_sql()}),
v AS ({_VALUES_SQL}),
g AS (SELECT column_name, value, count(*) AS rows FROM v GROUP BY ALL)
SELECT column_name, value, rows,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS INTEGER) AS idx
  FROM g"""


def indexed_impressions(cleaned: DataFrame, columns=INDEXED_COLUMNS) -> DataFrame:
    """Cleaned impressions with ``<column>Index`` for each column, vocabularies fitted on them."""
    vocab = written(fit_vocabularies(cleaned, columns), "vocabulary")
    sizes = vocabulary_sizes(vocab)
    return attach_indexes(cleaned, vocab, {c: c + "Index" for c in columns}, sizes)


def feature_stages(spark: SparkSession, root: str) -> DataFrame:
    """Nine category indexes and the seven-slot feature vector of every impression."""
    indexed = indexed_impressions(clean(_impressions(spark, root)))
    idx = [c + "Index" for c in INDEXED_COLUMNS]
    return indexed.select(
        "impid", *idx, F.array(*[F.col(f + "Index") for f in FEATURES]).alias("features")
    )


_LOOKUPS_SQL = "\n".join(
    f"LEFT JOIN (SELECT value, idx FROM voc WHERE column_name = '{c}') j{i} ON j{i}.value = c.\"{c}\""
    for i, c in enumerate(INDEXED_COLUMNS)
)
FEATURE_STAGES_SQL = f"""WITH voc AS ({CATEGORY_INDEX_SQL}),
c AS ({Q.clean_sql()})
SELECT c.impid, {', '.join(f'CAST(j{i}.idx AS DOUBLE) AS {c}Index' for i, c in enumerate(INDEXED_COLUMNS))},
    [{', '.join(f'CAST(j{INDEXED_COLUMNS.index(f)}.idx AS DOUBLE)' for f in FEATURES)}] AS features
  FROM c {_LOOKUPS_SQL}"""


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """The interests category as a one-hot position, last (least frequent) category dropped."""
    cleaned = _impressions(spark, root).select(*clean_columns((None, None, None)))  # no bid-floor buckets needed
    vocab = written(fit_vocabularies(cleaned, ["interests"]), "vocabulary")
    size = vocabulary_sizes(vocab).get("interests", 0)
    indexed = attach_indexes(cleaned, vocab, {"interests": "_idx"}, {"interests": size})
    return indexed.select(
        "impid",
        "interests",
        F.lit(size - 1).cast("int").alias("vector_size"),
        F.when(F.col("_idx") < size - 1, F.col("_idx").cast("int")).alias("hot"),
    )


ONE_HOT_SQL = f"""WITH c AS ({Q.clean_sql()}),
g AS (SELECT interests AS value, count(*) AS rows FROM c GROUP BY 1),
r AS (SELECT value, row_number() OVER (ORDER BY rows DESC, value) - 1 AS idx, count(*) OVER () AS v FROM g)
SELECT c.impid, c.interests, CAST(r.v - 1 AS INTEGER) AS vector_size,
    CASE WHEN r.idx < r.v - 1 THEN CAST(r.idx AS INTEGER) END AS hot
  FROM c JOIN r ON r.value = c.interests"""


def reindex(spark: SparkSession, root: str) -> DataFrame:
    """Index the bid-floor bucket index again: by row count, ties by the number's text."""
    vocab = fit_vocabularies(clean(_impressions(spark, root)), ["bidfloor"])
    counts = vocab.select(
        F.lit("bidfloorIndex").alias("column_name"),
        F.col("idx").cast("double").alias("value"),
        "rows",
    )
    ranked = rank_by_frequency(counts, text=F.col("value").cast("string"))
    return ranked.select("value", "rows", "idx")


REINDEX_SQL = f"""WITH c AS ({Q.clean_sql()}),
g AS (SELECT bidfloor, count(*) AS rows FROM c GROUP BY 1),
b AS (SELECT CAST(row_number() OVER (ORDER BY rows DESC, bidfloor) - 1 AS DOUBLE) AS value, rows FROM g)
SELECT value, rows, CAST(row_number() OVER (ORDER BY rows DESC, CAST(value AS VARCHAR)) - 1 AS INTEGER) AS idx
  FROM b"""


def assemble_features(spark: SparkSession, root: str, model_id: str = "ctr-forest-v2") -> DataFrame:
    """Seven-slot feature vectors from a saved model's vocabularies and cut points."""
    model = load_model(spark, root, model_id)
    return with_features(_impressions(spark, root), model).select("impid", "features")


def unseen_category_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per saved model and feature: rows whose cleaned value is missing from the vocabulary.

    Values are counted first, so vocabularies of any size are looked up once per distinct value.
    """
    counts, uses = cleaned_value_counts(_impressions(spark, root), model_headers(spark, root))
    known = read_table(spark, root, "vocabularies").select("model_id", "feature", "value", "idx")
    looked_up = counts.join(F.broadcast(uses), "variant").join(known, ["model_id", "feature", "value"], "left")
    unseen = F.col("idx").isNull()
    g = looked_up.groupBy("model_id", "feature").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(unseen, F.col("rows"))), F.lit(0)).cast("long").alias("unseen"),
        F.count_if(unseen).alias("distinct_unseen"),
    )
    return g.select("model_id", "feature", "rows", "unseen", (F.col("unseen") / F.col("rows")).alias("unseen_share"),
                    "distinct_unseen")


def forest_feature_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per forest model and feature slot: split count and number of trees using it."""
    models = read_table(spark, root, "models").where(F.col("kind") == "forest")
    slots = models.select("model_id", F.posexplode("features").alias("slot", "feature"))
    nodes = read_table(spark, root, "forest_nodes").where(F.col("feature").isNotNull())
    usage = nodes.groupBy("model_id", F.col("feature").alias("slot")).agg(
        F.count(F.lit(1)).alias("splits"), F.countDistinct("tree").alias("trees_using")
    )
    out = slots.join(usage, ["model_id", "slot"], "left")
    return out.select(
        "model_id", F.col("slot").cast("int").alias("slot"), "feature",
        F.coalesce("splits", F.lit(0)).cast("long").alias("splits"),
        F.coalesce("trees_using", F.lit(0)).cast("long").alias("trees_using"),
    )


FOREST_FEATURE_USAGE_SQL = """WITH s AS (SELECT model_id, unnest(features) AS feature,
    unnest(generate_series(0, len(features) - 1)) AS slot FROM models WHERE kind = 'forest')
SELECT s.model_id, CAST(s.slot AS INTEGER) AS slot, s.feature,
    count(n.node) AS splits, count(DISTINCT n.tree) AS trees_using
  FROM s LEFT JOIN forest_nodes n ON n.model_id = s.model_id AND n.feature = s.slot
  GROUP BY s.model_id, s.slot, s.feature"""


NODE_DEPTHS_QUERY = """WITH RECURSIVE edges AS (
    SELECT model_id, tree, node AS parent, child
    FROM {nodes} LATERAL VIEW explode(array(left_child, right_child)) e AS child
    WHERE child IS NOT NULL),
  d(model_id, tree, node, depth) AS (
    SELECT model_id, tree, node, 0 FROM {nodes} WHERE node = 0
    UNION ALL
    SELECT e.model_id, e.tree, e.child, d.depth + 1
    FROM d JOIN edges e ON e.model_id = d.model_id AND e.tree = d.tree AND e.parent = d.node)
SELECT model_id, tree, node, depth FROM d"""


def node_depths(nodes: DataFrame) -> DataFrame:
    """(model_id, tree, node, depth): edges from node 0, by a recursive query over the node table."""
    return nodes.sparkSession.sql(NODE_DEPTHS_QUERY, nodes=nodes)


def forest_tree_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Per saved tree: nodes, leaves, depth, and the range of leaves' class-1 shares."""
    nodes = read_table(spark, root, "forest_nodes").dropDuplicates(["model_id", "tree", "node"])
    depth = node_depths(nodes).groupBy("model_id", "tree").agg(F.max("depth").cast("int").alias("depth"))
    g = nodes.groupBy("model_id", "tree").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count("class_shares").alias("leaves"),
        F.min(F.col("class_shares")[1]).alias("min_share1"),
        F.max(F.col("class_shares")[1]).alias("max_share1"),
    )
    return g.join(depth, ["model_id", "tree"], "left").select(
        "model_id", "tree", "nodes", "leaves", "depth", "min_share1", "max_share1"
    )


FOREST_TREE_SHAPES_SQL = """WITH RECURSIVE d(model_id, tree, node, depth) AS (
    SELECT model_id, tree, node, 0 FROM forest_nodes WHERE node = 0
    UNION ALL
    SELECT n.model_id, n.tree, c.child, d.depth + 1 FROM d
      JOIN forest_nodes n ON n.model_id = d.model_id AND n.tree = d.tree AND n.node = d.node
      CROSS JOIN LATERAL (SELECT unnest([n.left_child, n.right_child]) AS child) c
      WHERE c.child IS NOT NULL)
SELECT f.model_id, f.tree, count(*) AS nodes, count(f.class_shares) AS leaves,
    (SELECT CAST(max(depth) AS INTEGER) FROM d WHERE d.model_id = f.model_id AND d.tree = f.tree) AS depth,
    min(f.class_shares[2]) AS min_share1, max(f.class_shares[2]) AS max_share1
  FROM forest_nodes f GROUP BY f.model_id, f.tree"""


def dedup(df: DataFrame) -> DataFrame:
    """Distinct rows: every column equal, null = null, NaN = NaN, arrays element-wise."""
    return df.dropDuplicates()


def dedup_impressions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write impressions without exact repeated rows and return the written table."""
    path = out or new_run_dir(spark, "impressions-dedup")
    dedup(_impressions(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.schema(IMPRESSION_SCHEMA).parquet(path)


DEDUP_IMPRESSIONS_SQL = "SELECT DISTINCT * FROM impressions"


def impid_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Impression ids occurring with different row contents: rows and distinct versions."""
    df = _impressions(spark, root)
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("impid").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("versions") > 1)


IMPID_CONFLICTS_SQL = """WITH v AS (SELECT *, count(*) AS n FROM impressions GROUP BY ALL)
SELECT impid, sum(n) AS rows, count(*) AS versions FROM v GROUP BY impid HAVING count(*) > 1"""


# Reference SQL built on the scoring reference's cleaned rows (c), values (vals) and indexes (x).
ASSEMBLE_FEATURES_SQL = scored_sql(
    """SELECT c.impid, list(x.x ORDER BY x.slot) AS features
  FROM c JOIN x ON x.rid = c.rid AND x.model_id = c.model_id
  WHERE c.model_id = 'ctr-forest-v2' GROUP BY c.rid, c.impid"""
)
UNSEEN_CATEGORY_RATE_SQL = scored_sql(
    """SELECT v.model_id, v.feature, count(*) AS rows,
    count(*) FILTER (WHERE voc.value IS NULL) AS unseen,
    (count(*) FILTER (WHERE voc.value IS NULL))::DOUBLE / count(*) AS unseen_share,
    count(DISTINCT v.value) FILTER (WHERE voc.value IS NULL) AS distinct_unseen
  FROM vals v LEFT JOIN vocabularies voc
    ON voc.model_id = v.model_id AND voc.feature = v.feature AND voc.value = v.value
  GROUP BY v.model_id, v.feature"""
)
