"""What users and publishers saw and did before, and which users are robots.

Counts over time are taken per user and second first, then added up in order by the
distributed running total, so the many rows of one robot spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.functions.cleaning import whole_steps
from clickwise.operators.running import running_total
from clickwise.session import shuffle_partitions, written
from clickwise.sources.tables import read_table


def _distinct_impressions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "impressions").distinct()


def exposures(impressions: DataFrame) -> DataFrame:
    """Rows per (user, timestamp) and ``seen_before``, the user's rows at earlier timestamps.

    Rows without user or timestamp are left out.
    """
    counts = impressions.where(F.col("user").isNotNull() & F.col("timestamp").isNotNull()).groupBy("user", "timestamp").agg(
        F.count(F.lit(1)).alias("impressions"), F.count("label").alias("labelled"), F.count_if("label").alias("clicks"))
    ran = running_total(counts, "impressions", [F.asc("timestamp")], group_by=["user"], out="so_far")
    return ran.withColumn("seen_before", F.col("so_far") - F.col("impressions")).drop("so_far")


def click_rate_by_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Click rate by how many impressions the user had been shown before."""
    g = exposures(_distinct_impressions(spark, root)).groupBy("seen_before").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("impressions", "labelled", "clicks")])
    return g.withColumn("click_rate", F.try_divide("clicks", "labelled"))


CLICK_RATE_BY_EXPOSURE_SQL = """WITH d AS (SELECT DISTINCT * FROM impressions),
r AS (SELECT label, rank() OVER (PARTITION BY "user" ORDER BY timestamp) - 1 AS seen_before
  FROM d WHERE "user" IS NOT NULL AND timestamp IS NOT NULL)
SELECT seen_before, count(*) AS impressions, count(label) AS labelled, count(*) FILTER (WHERE label) AS clicks,
    CASE WHEN count(label) > 0 THEN (count(*) FILTER (WHERE label))::DOUBLE / count(label) END AS click_rate
  FROM r GROUP BY seen_before"""


def with_click_history(impressions: DataFrame, by: tuple[str, ...] = ("publisher", "user")) -> DataFrame:
    """Add, for each column of ``by``, the labelled rows and clicks that its value had at earlier timestamps.

    The new columns are ``<column>_labelled`` and ``<column>_clicks``.  Rows of the same
    second do not count for each other; without value or timestamp both are 0.

    The rows of a value meet in one task.  A value with more rows than a task should get is
    cut by hour, and the distributed running total adds its earlier hours.
    """
    timed = F.col("timestamp").isNotNull()
    counts = {"labelled": F.count_if(F.col("label").isNotNull() & timed), "clicks": F.count_if(F.col("label") & timed)}
    frequent = impressions.freqItems(by, max(1 / shuffle_partitions(impressions.sparkSession), 1e-4)).first()
    out = impressions
    for c, values in zip(by, frequent):
        often = F.col(c).isin([v for v in values if v is not None])
        hour = F.when(F.col(c).isNull() | often, whole_steps("timestamp", 3600)).alias("_hour")
        hours = impressions.where(often & timed).groupBy(c, hour).agg(*[n.alias(f"_{k}") for k, n in counts.items()])
        ran = running_total(hours, ["_labelled", "_clicks"], [F.asc("_hour")], group_by=[c], out=["_all_labelled", "_all_clicks"])
        earlier = ran.select(F.col(c).alias("_value"), F.col("_hour").alias("_at"), *[(F.col(f"_all_{k}") - F.col(f"_{k}")).alias(f"_{k}") for k in counts])
        # Both windows use the same dealt and sorted rows.
        upto, same_second = Window.partitionBy(c, "_hour").orderBy("timestamp"), Window.partitionBy(c, "_hour", "timestamp")
        out = out.select("*", hour).withColumns({f"{c}_{k}": n.over(upto) for k, n in counts.items()})
        out = out.withColumns({f"{c}_{k}": F.col(f"{c}_{k}") - n.over(same_second) for k, n in counts.items()})
        out = out.join(earlier, (out[c] == earlier["_value"]) & (out["_hour"] == earlier["_at"]), "left")
        out = out.withColumns({f"{c}_{k}": F.when(F.col(c).isNull(), 0).otherwise(F.col(f"{c}_{k}") + F.coalesce(f"_{k}", F.lit(0))) for k in counts})
        out = out.drop("_hour", "_value", "_at", *[f"_{k}" for k in counts])
    return out


def click_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct impression with the earlier clicks of its publisher and its user."""
    found = with_click_history(written(_distinct_impressions(spark, root).select("impid", "label", "timestamp", "publisher", "user", F.lit(1).alias("row")), "distinct"))
    return found.select("impid", "label", "timestamp", "publisher", "user", "publisher_labelled", "publisher_clicks", "user_labelled", "user_clicks")


def _before_sql(c: str) -> str:
    count = "CASE WHEN {c} IS NULL OR timestamp IS NULL THEN 0 ELSE coalesce({what} FILTER (WHERE timestamp IS NOT NULL) OVER " \
            "(PARTITION BY {c} ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) END"
    return ", ".join(f"{count.format(c=c, what=what)}::BIGINT AS {name}" for what, name in (
        ("count(label)", f"{c.strip(chr(34))}_labelled"), ("sum(label::INT)", f"{c.strip(chr(34))}_clicks")))


CLICK_HISTORY_SQL = f"""WITH d AS (SELECT DISTINCT * FROM impressions)
SELECT impid, label, timestamp, publisher, "user", {_before_sql('publisher')}, {_before_sql('"user"')} FROM d"""


def busiest_hours(impressions: DataFrame) -> DataFrame:
    """Per user: impressions, and the most within any 3600 seconds in a row, wherever they begin.

    Such a span begins at a row's own second and ends in the same or the next full hour,
    so each group of rows compared with each other covers two hours of one user.
    """
    seconds = impressions.where(F.col("user").isNotNull() & F.col("timestamp").isNotNull()).groupBy("user", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    hour = whole_steps("timestamp", 3600)
    at = F.pmod("timestamp", F.lit(3600)).cast("int")
    cells = F.array(F.struct(hour.alias("hour"), at.alias("second")), F.struct((hour - 1).alias("hour"), (at + 3600).alias("second")))
    span = Window.partitionBy("user", "hour").orderBy("second").rangeBetween(0, 3599)
    placed = seconds.select("user", "n", F.inline(cells)).withColumn("span", F.sum("n").over(span)).where("second < 3600")
    return placed.groupBy("user").agg(F.sum("n").cast("long").alias("impressions"), F.max("span").cast("long").alias("busiest_hour"))


def without_robots(impressions: DataFrame, max_per_hour: int = 10) -> tuple[DataFrame, DataFrame]:
    """(users, impressions): every user with its busiest hour and whether it is a robot, and all rows of the others.

    A robot is shown more than ``max_per_hour`` distinct impressions within an hour.
    Rows without a user stay, repeated rows too.
    """
    users = busiest_hours(impressions.distinct()).withColumn("robot", F.col("busiest_hour") > max_per_hour)
    users = written(users, "users")
    return users, impressions.join(users.where("robot").select("user"), "user", "left_anti").select(*impressions.columns)


def robot_traffic_job(spark: SparkSession, root: str, max_per_hour: int = 10) -> DataFrame:
    """Find robots by their busiest hour, and write the impressions without them as a table to train on."""
    users, kept = without_robots(read_table(spark, root, "impressions"), max_per_hour)
    written(kept, "impressions-without-robots")
    return users


ROBOT_TRAFFIC_JOB_SQL = """WITH d AS (SELECT DISTINCT * FROM impressions WHERE "user" IS NOT NULL AND timestamp IS NOT NULL),
s AS (SELECT "user", count(*) OVER (PARTITION BY "user" ORDER BY timestamp::HUGEINT RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS n FROM d)
SELECT "user", count(*) AS impressions, max(n) AS busiest_hour, max(n) > 10 AS robot FROM s GROUP BY "user\""""
