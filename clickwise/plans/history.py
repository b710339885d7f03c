"""A click model that also knows what its publisher and user did before.

Besides the seven features it takes four counts: the labelled impressions and the
clicks that an impression's publisher and user had at earlier timestamps.  The model
is saved with the counts of every publisher and user at the end of the data, so later
impressions can be scored without the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.models.folders import folder_in_use
from clickwise.models.saved import load_models, score_long
from clickwise.models.training import fit, training_side
from clickwise.plans.selection import SECONDS_OF_TEST, TEST_START, quality
from clickwise.plans.users import with_click_history
from clickwise.schema import HISTORY_COLUMNS, IMPRESSION_COLUMNS
from clickwise.session import new_run_dir, small_table, written
from clickwise.sources.tables import read_table

BY = ("publisher", "user")
UNREAD = ("impid", "interests", "network", "city")
MODEL_ID = "logistic-with-history"


def click_counts(impressions: DataFrame) -> DataFrame:
    """Labelled rows and clicks of each publisher and user: (column_name, value, labelled, clicks)."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in BY])
    long = impressions.where(F.col("label").isNotNull()).select("label", F.inline(values)).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("labelled"), F.count_if("label").alias("clicks"))


def train_history(impressions: DataFrame, out: str, test_start: int = TEST_START) -> DataFrame:
    """Train one logistic model with click histories and one without, and compare them on the next seven days.

    Repeated rows count once, and only rows with label and timestamp are used.  Both models
    are fitted on rows before ``test_start``.  A row's history ends before its own timestamp, so
    no score depends on a later label.  The model with histories is saved to the model folder
    ``out``, with the click counts at the end of the seven days; see ``score_with_history``.
    """
    spark = impressions.sparkSession
    end = test_start + SECONDS_OF_TEST
    usable = impressions.where(F.col("label").isNotNull() & (F.col("timestamp") < end)).select(*IMPRESSION_COLUMNS)
    # Neither model reads these, and they are most of a row, so they do not travel once repeated rows are gone.
    unread = {c: F.lit(None).cast(usable.schema[c].dataType) for c in UNREAD}
    rows = written(with_click_history(written(usable.distinct().drop(*UNREAD), "distinct"), BY), "with-history").withColumns(unread)
    past, test = rows.where(F.col("timestamp") < test_start), rows.where(F.col("timestamp") >= test_start)
    models = {h: fit(training_side(past, history=h), "logistic", model_id=MODEL_ID if h else "logistic") for h in (False, True)}
    models[True].save(spark, out, {"click_counts": click_counts(rows)})
    found = quality(test, [m.as_saved() for m in models.values()], keep=HISTORY_COLUMNS)
    tested = test.count()
    return small_table(spark, [(h, m.rows_used, tested, found[m.model_id][0]) for h, m in models.items()],
                       "with_history boolean, train_rows bigint, test_rows bigint, auc double")


def score_with_history(impressions: DataFrame, model_folder: str) -> DataFrame:
    """Score impressions that are later than a saved model's click counts; unknown publishers and users have none."""
    spark = impressions.sparkSession
    counts = spark.read.parquet(f"{folder_in_use(spark, model_folder)}/click_counts.parquet")
    for c in BY:
        own = counts.where(F.col("column_name") == c).select(
            F.col("value").alias("_value"), F.col("labelled").alias(f"{c}_labelled"), F.col("clicks").alias(f"{c}_clicks"))
        impressions = impressions.join(own, F.col(c) == F.col("_value"), "left").drop("_value")
    return score_long(impressions.fillna(0, HISTORY_COLUMNS), load_models(spark, model_folder), keep=HISTORY_COLUMNS)


def train_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Test whether past clicks of publisher and user make the click model better, and save that model."""
    return train_history(read_table(spark, root, "impressions"), new_run_dir(spark, "history-model"))
