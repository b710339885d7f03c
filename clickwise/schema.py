"""Fixed schemas of the project's tables and the export layout."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen impression fields, in table order.
IMPRESSION_SCHEMA = T.StructType(
    [
        T.StructField("impid", T.StringType()),
        T.StructField("label", T.BooleanType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("bidfloor", T.DoubleType()),
        T.StructField("os", T.StringType()),
        T.StructField("size", T.ArrayType(T.LongType())),
        T.StructField("interests", T.StringType()),
        T.StructField("appOrSite", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("media", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("user", T.StringType()),
    ]
)
IMPRESSION_COLUMNS = [f.name for f in IMPRESSION_SCHEMA.fields]

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Columns of cleaned impressions, in output order.
CLEAN_COLUMNS = [
    "impid", "label", "timestamp", "bidfloor", "os", "size", "interests", "appOrSite",
    "exchange", "media", "type", "publisher", "network", "city", "user", "timestamp_disc",
]

# The seven model features, in feature-vector slot order.
FEATURES = ["appOrSite", "os", "exchange", "media", "type", "size", "bidfloor"]

# The nine indexed category columns (the seven features plus two indexed extras).
INDEXED_COLUMNS = ["appOrSite", "os", "exchange", "media", "type", "size", "bidfloor",
                   "publisher", "interests"]

# Earlier labelled rows and clicks of an impression's publisher and user, which a model can take besides its features.
HISTORY_COLUMNS = ["publisher_labelled", "publisher_clicks", "user_labelled", "user_clicks"]

# Export layout: the prediction as Label, then the cleaned columns as text.
EXPORT_COLUMNS = [
    "Label", "network", "appOrSite", "timestamp", "size", "os", "exchange", "bidfloor",
    "publisher", "media", "user", "interests", "type", "city", "impid",
]

MODEL_TABLES = ["models", "vocabularies", "logistic_terms", "forest_nodes"]

MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("bidfloor_q1", T.DoubleType()),
        T.StructField("bidfloor_q2", T.DoubleType()),
        T.StructField("bidfloor_q3", T.DoubleType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("features", T.ArrayType(T.StringType())),
    ]
)
VOCABULARY_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("idx", T.IntegerType()),
    ]
)
TERMS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
    ]
)
NODES_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("left_categories", T.ArrayType(T.DoubleType())),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("class_shares", T.ArrayType(T.DoubleType())),
        T.StructField("prediction", T.DoubleType()),
    ]
)
