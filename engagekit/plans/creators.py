"""Creator rankings and trends over the activity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.scoring import creator_size
from engagekit.operators.ranking import rank_within_groups, running_position, top_n
from engagekit.plans.timeline import with_event_time


def creator_leaderboard(activity: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` authors with the highest engagement, with username and tier.

    Profile columns are functions of the author id, so they are grouping
    keys rather than a second join.
    """
    per_author = activity.groupBy("user_id", "username", "followers_count").agg(
        F.sum("engagement_score").cast("bigint").alias("creator_total_engagement"))
    order = [F.col("creator_total_engagement").desc(), F.col("user_id").asc()]
    top = top_n(per_author, n, order)
    return top.select("rank", "user_id", "username", "creator_total_engagement",
                      "followers_count", creator_size("followers_count").alias("creator_size"))


def creator_rank_in_region(activity: DataFrame) -> DataFrame:
    """Authors ranked by total score within each region; ties share a rank."""
    per_author = activity.groupBy("region", "user_id").agg(
        F.sum("engagement_score").cast("bigint").alias("total_score"))
    ranked = rank_within_groups(per_author, ["region"], "total_score", "region_rank")
    return ranked.select("region", "user_id", "total_score", "region_rank")


def creator_engagement_share(activity: DataFrame) -> DataFrame:
    """Each author's share of all engagement and the running share in rank order."""
    per_author = activity.groupBy("user_id").agg(
        F.sum("engagement_score").cast("bigint").alias("total_score"))
    order = [F.col("total_score").desc(), F.col("user_id").asc()]
    placed = running_position(per_author, order, "total_score", "position", "_running",
                              total_col="_grand")
    return placed.select(
        "user_id", "total_score", "position",
        (F.col("total_score") / F.col("_grand")).cast("double").alias("share"),
        (F.col("_running") / F.col("_grand")).cast("double").alias("cumulative_share"))


def creator_monthly_trend(activity: DataFrame) -> DataFrame:
    """Events and score per author and calendar month, with the change from
    the author's previous calendar month (0 when that month has no row)."""
    monthly = (with_event_time(activity).groupBy("user_id", F.trunc(F.col("event_time").cast("date"), "month").alias("month"))
               .agg(F.sum("events").cast("bigint").alias("events"),
                    F.sum("engagement_score").cast("bigint").alias("total_score")))
    w = Window.partitionBy("user_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_total = F.lag("total_score").over(w)
    previous = F.when(prev_month == F.add_months(F.col("month"), -1), prev_total).otherwise(0)
    return monthly.select("user_id", "month", "events", "total_score",
                          (F.col("total_score") - previous).cast("bigint")
                          .alias("change_from_previous"))
