"""Traffic and click-rate reports over impressions.

All are grouped aggregations with map-side partial aggregation, so a hot key
(one publisher with a tenth of the rows, robot users) is combined inside each
task before the shuffle.  Distinct counts are computed as two-level
aggregations, never by collecting values per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.functions import cleaning as C
from clickwise.plans import sql as Q
from clickwise.plans.cleaning import clean
from clickwise.sources.tables import read_table


def click_counts(label: str | Column = "label") -> list[Column]:
    """impressions, labelled, clicks and click_rate over an integer or boolean label."""
    lab = F.col(label) if isinstance(label, str) else label
    lab = lab.cast("int")
    return [
        F.count(F.lit(1)).alias("impressions"),
        F.count(lab).alias("labelled"),
        F.count_if(lab == 1).alias("clicks"),
        F.try_divide(F.count_if(lab == 1), F.count(lab)).alias("click_rate"),
    ]


def _impressions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "impressions")


CLICK_COUNTS_SQL = """count(*) AS impressions, count(label) AS labelled,
    count(*) FILTER (WHERE label = 1) AS clicks,
    CASE WHEN count(label) = 0 THEN NULL
         ELSE (count(*) FILTER (WHERE label = 1))::DOUBLE / count(label) END AS click_rate"""


def daypart_click_rate(spark: SparkSession, root: str) -> DataFrame:
    """Click rate by part of day, operating system and bid-floor bucket."""
    cleaned = clean(_impressions(spark, root))
    return cleaned.groupBy("timestamp_disc", "os", "bidfloor").agg(*click_counts())


DAYPART_CLICK_RATE_SQL = (
    "SELECT timestamp_disc, os, bidfloor, " + CLICK_COUNTS_SQL
    + " FROM (" + Q.clean_sql() + ") c GROUP BY timestamp_disc, os, bidfloor"
)


def click_rate_cube(spark: SparkSession, root: str) -> DataFrame:
    """Click rates for every subset of (part of day, OS, bid-floor bucket), subtotals included."""
    cleaned = clean(_impressions(spark, root))
    return cleaned.cube("timestamp_disc", "os", "bidfloor").agg(*click_counts())


CLICK_RATE_CUBE_SQL = (
    "SELECT timestamp_disc, os, bidfloor, " + CLICK_COUNTS_SQL
    + " FROM (" + Q.clean_sql() + ") c GROUP BY CUBE (timestamp_disc, os, bidfloor)"
)


def _without_buckets(raw: DataFrame) -> DataFrame:
    """Cleaned rows for reports that need no bid-floor buckets, hence no pass for the cut points."""
    return raw.select(*C.clean_columns((None, None, None)))


def publisher_click_rate(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, clicks, click rate and distinct users per cleaned publisher."""
    cleaned = _without_buckets(_impressions(spark, root)).select("publisher", "user", "label")
    # Users per publisher as a second aggregation over (publisher, user) pairs.
    pairs = cleaned.groupBy("publisher", "user").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("label").alias("_labelled"),
        F.count_if(F.col("label") == 1).alias("_clicks"),
    )
    return pairs.groupBy("publisher").agg(
        F.sum("_n").cast("long").alias("impressions"),
        F.sum("_labelled").cast("long").alias("labelled"),
        F.sum("_clicks").cast("long").alias("clicks"),
        F.try_divide(F.sum("_clicks"), F.sum("_labelled")).alias("click_rate"),
        F.count(F.lit(1)).alias("users"),
    )


PUBLISHER_CLICK_RATE_SQL = (
    "SELECT publisher, " + CLICK_COUNTS_SQL + ", count(DISTINCT \"user\") AS users FROM ("
    + Q.clean_sql() + ") c GROUP BY publisher"
)


def hourly_click_counts(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, labelled rows and clicks per UTC event hour."""
    df = _impressions(spark, root).where(F.col("timestamp").isNotNull())
    hour_start = (F.col("timestamp") - F.pmod("timestamp", F.lit(3600))).alias("hour_start")
    return df.groupBy(hour_start).agg(*click_counts()[:3])


HOURLY_CLICK_COUNTS_SQL = """SELECT timestamp - (((timestamp % 3600) + 3600) % 3600) AS hour_start,
    count(*) AS impressions, count(label) AS labelled, count(*) FILTER (WHERE label) AS clicks
  FROM impressions WHERE timestamp IS NOT NULL GROUP BY 1"""


def publisher_daily_click_rate(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, labelled rows, clicks and click rate per cleaned publisher and UTC event day."""
    cleaned = _without_buckets(_impressions(spark, root)).where(F.col("timestamp").isNotNull())
    return cleaned.groupBy("publisher", C.epoch_day("timestamp").alias("day")).agg(*click_counts())


PUBLISHER_DAILY_CLICK_RATE_SQL = (
    "SELECT publisher, CAST(floor(timestamp / 86400) AS BIGINT) AS day, " + CLICK_COUNTS_SQL
    + " FROM (" + Q.clean_sql() + ") c WHERE timestamp IS NOT NULL GROUP BY 1, 2"
)


def top_publishers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k publishers with most impressions (ties at the boundary kept) and their share."""
    df = _impressions(spark, root)
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    counts = (
        df.where(F.col("publisher").isNotNull())
        .groupBy("publisher")
        .agg(F.count(F.lit(1)).alias("impressions"))
    )
    # The top-k report is the feature: keep the k largest per task first, so the
    # global ranking window sees at most k rows per partition (plus ties).
    per_part = Window.partitionBy(F.spark_partition_id()).orderBy(F.col("impressions").desc())
    local = counts.withColumn("_r", F.rank().over(per_part)).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.rank().over(Window.orderBy(F.col("impressions").desc())))
    top = ranked.where(F.col("rank") <= k)
    return top.crossJoin(F.broadcast(total)).select(
        F.col("rank").cast("int").alias("rank"),
        "publisher",
        "impressions",
        (F.col("impressions") / F.col("_total")).alias("share"),
    )


TOP_PUBLISHERS_SQL = """WITH c AS (SELECT publisher, count(*) AS impressions FROM impressions
    WHERE publisher IS NOT NULL GROUP BY publisher),
  r AS (SELECT CAST(rank() OVER (ORDER BY impressions DESC) AS INTEGER) AS rank, publisher, impressions FROM c)
SELECT rank, publisher, impressions, impressions::DOUBLE / (SELECT count(*) FROM impressions) AS share
  FROM r WHERE rank <= 20"""


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user: impressions, clicks, active days, first and last event time."""
    df = _impressions(spark, root).where(F.col("user").isNotNull())
    per_day = df.groupBy("user", C.epoch_day("timestamp").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("label")).alias("_clicks"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    return per_day.groupBy("user").agg(
        F.sum("_n").cast("long").alias("impressions"),
        F.sum("_clicks").cast("long").alias("clicks"),
        F.count("_day").alias("days"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )


USER_ACTIVITY_SQL = """SELECT "user", count(*) AS impressions, count(*) FILTER (WHERE label) AS clicks,
    count(DISTINCT floor(timestamp / 86400)) AS days, min(timestamp) AS first_ts, max(timestamp) AS last_ts
  FROM impressions WHERE "user" IS NOT NULL GROUP BY "user\""""


def daily_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users, impressions and clicks per UTC event day."""
    df = _impressions(spark, root).where(F.col("timestamp").isNotNull())
    per_user = df.groupBy(C.epoch_day("timestamp").alias("day"), "user").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("label")).alias("_clicks")
    )
    return per_user.groupBy("day").agg(
        F.sum("_n").cast("long").alias("impressions"),
        F.count("user").alias("users"),
        F.sum("_clicks").cast("long").alias("clicks"),
    )


DAILY_REACH_SQL = """SELECT CAST(floor(timestamp / 86400) AS BIGINT) AS day, count(*) AS impressions,
    count(DISTINCT "user") AS users, count(*) FILTER (WHERE label) AS clicks
  FROM impressions WHERE timestamp IS NOT NULL GROUP BY 1"""


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact impressions and HyperLogLog++ distinct users per publisher."""
    df = _impressions(spark, root).where(F.col("publisher").isNotNull() & F.col("user").isNotNull())
    return df.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.approx_count_distinct("user", rsd=0.01).alias("users"),
    )


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Labelled impressions, negatives and the positive share."""
    return class_balance_of(_impressions(spark, root))


def class_balance_of(df: DataFrame) -> DataFrame:
    lab = F.col("label").cast("int")
    return df.agg(
        F.count(lab).alias("labelled"),
        F.count_if(lab == 0).alias("negatives"),
    ).select(
        "labelled",
        "negatives",
        F.try_divide(F.col("labelled") - F.col("negatives"), F.col("labelled")).alias("ratio"),
    )


CLASS_BALANCE_SQL = """SELECT count(label) AS labelled, count(*) FILTER (WHERE NOT label) AS negatives,
    CASE WHEN count(label) = 0 THEN NULL
         ELSE (count(label) - count(*) FILTER (WHERE NOT label))::DOUBLE / count(label) END AS ratio
  FROM impressions"""


def with_class_weights(df: DataFrame, label: str = "label", out: str = "weight") -> DataFrame:
    """Labelled rows with a class weight: ratio for label 0, 1 - ratio for label 1.

    The ratio is one row, joined by broadcast: its size is fixed at one row.
    """
    labelled = df.where(F.col(label).isNotNull())
    ratio = class_balance_of(labelled.withColumnRenamed(label, "label")).select("ratio")
    lab = F.col(label).cast("int")
    return labelled.crossJoin(F.broadcast(ratio)).withColumn(
        out, F.when(lab == 0, F.col("ratio")).otherwise(1.0 - F.col("ratio"))
    ).drop("ratio")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled impression with the weight balancing both classes."""
    df = _impressions(spark, root).select("impid", F.col("label").cast("int").alias("label"))
    return with_class_weights(df).select("impid", "label", "weight")


CLASS_WEIGHTS_SQL = """WITH b AS (SELECT (count(label) - count(*) FILTER (WHERE NOT label))::DOUBLE
    / count(label) AS ratio FROM impressions)
SELECT impid, CAST(label AS INTEGER) AS label, CASE WHEN label THEN 1 - b.ratio ELSE b.ratio END AS weight
  FROM impressions CROSS JOIN b WHERE label IS NOT NULL"""


def missing_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Per impressions column: rows, nulls, empty strings, NaNs and empty arrays."""
    df = _impressions(spark, root)
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
        t = f.dataType.simpleString()
        if t == "string":
            aggs.append(F.count_if(c == F.lit("")).alias(f"{f.name}__empties"))
        if t == "double":
            aggs.append(F.count_if(F.isnan(c)).alias(f"{f.name}__nans"))
        if t.startswith("array"):
            aggs.append(F.count_if(F.size(c) == 0).alias(f"{f.name}__empty_arrays"))
    wide = df.agg(*aggs)
    names = set(wide.columns)

    def metric(name: str, kind: str) -> Column:
        key = f"{name}__{kind}"
        return F.col(key) if key in names else F.lit(0).cast("long")

    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("_rows").alias("rows"),
            metric(f.name, "nulls").alias("nulls"),
            metric(f.name, "empties").alias("empties"),
            metric(f.name, "nans").alias("nans"),
            metric(f.name, "empty_arrays").alias("empty_arrays"),
        )
        for f in fields
    ]
    return wide.select(F.inline(F.array(*rows)))


def _missing_sql() -> str:
    parts = []
    strings = {"impid", "os", "interests", "appOrSite", "exchange", "media", "type", "publisher",
               "network", "city", "user"}
    for c in ["impid", "label", "timestamp", "bidfloor", "os", "size", "interests", "appOrSite",
              "exchange", "media", "type", "publisher", "network", "city", "user"]:
        q = f'"{c}"'
        empties = f"count(*) FILTER (WHERE {q} = '')" if c in strings else "0::BIGINT"
        nans = f"count(*) FILTER (WHERE isnan({q}))" if c == "bidfloor" else "0::BIGINT"
        arrs = f"count(*) FILTER (WHERE len({q}) = 0)" if c == "size" else "0::BIGINT"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {q} IS NULL) AS nulls, "
            f"{empties} AS empties, {nans} AS nans, {arrs} AS empty_arrays FROM impressions"
        )
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_REPORT_SQL = _missing_sql()


def interest_click_rate(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, distinct users and click rate per single interest code."""
    codes = F.transform(F.split("interests", ","), lambda c: F.trim(c))
    df = _impressions(spark, root).select(F.explode(F.array_distinct(F.filter(codes, lambda c: c != ""))).alias("interest"), "user", "label")
    # Counted per user first, so that a frequent code is spread over its users.
    per_user = df.groupBy("interest", "user").agg(
        F.count(F.lit(1)).alias("n"), F.count("label").alias("labelled"), F.count_if("label").alias("clicks"))
    return per_user.groupBy("interest").agg(
        F.sum("n").alias("impressions"), F.sum("labelled").alias("labelled"), F.sum("clicks").alias("clicks"),
        F.try_divide(F.sum("clicks"), F.sum("labelled")).alias("click_rate"), F.count("user").alias("users"))


INTEREST_CLICK_RATE_SQL = """WITH c AS (SELECT unnest(list_distinct(list_filter(
    list_transform(string_split(interests, ','), lambda x: trim(x, ' ')), lambda x: x <> ''))) AS interest, "user", label FROM impressions)
SELECT interest, count(*) AS impressions, count(label) AS labelled, count(*) FILTER (WHERE label) AS clicks,
    CASE WHEN count(label) > 0 THEN (count(*) FILTER (WHERE label))::DOUBLE / count(label) END AS click_rate,
    count(DISTINCT "user") AS users
  FROM c GROUP BY interest"""
