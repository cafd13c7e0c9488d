"""Summaries of the activity table.

All of these are single-pass aggregations: partial sums are computed on
the map side before the shuffle, so a hot key (the viral post, the top
creator) costs one pre-aggregated row per map task, never a hot reducer.
Exact distinct counts run as a two-level aggregation on (group, value).
All of them but the creator tiers also take the totals per post of
``activity_totals`` in place of the activity rows, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.scoring import creator_size
from engagekit.functions.text import normalize_text
from engagekit.functions.times import parse_join_date
from engagekit.plans.activity import ACTIVITY_VIEW, activity_sql, tallied


def _total(name: str = "total_score") -> Column:
    return F.sum("engagement_score").cast("bigint").alias(name)


def _events(name: str = "events") -> Column:
    return F.sum("events").cast("bigint").alias(name)


def _types() -> list[Column]:
    return [F.sum(name).cast("bigint").alias(name) for name in ("likes", "comments", "shares")]


def _creators() -> Column:
    return F.count_distinct("creator_user_id").alias("creators")


def category_engagement(activity: DataFrame) -> DataFrame:
    """Total engagement score per category (category, total_engagement_score)."""
    return activity.groupBy("category").agg(_total("total_engagement_score"))


def creator_engagement_by_author(activity: DataFrame) -> DataFrame:
    """Total per post author; authors without a profile keep their own row."""
    return activity.groupBy("user_id", "username").agg(_total("creator_total_engagement"))


def creator_engagement_by_profile(activity: DataFrame) -> DataFrame:
    """Total per matched profile; authors without a profile pool into one NULL row."""
    return (activity.groupBy("creator_user_id", "username")
            .agg(_total("creator_total_engagement")))


def region_engagement(activity: DataFrame) -> DataFrame:
    """Total per post region; a NULL region is one group."""
    return activity.groupBy("region").agg(_total("region_total_engagement"))


#: Categories ranked by total engagement, with the number of posts that drew
#: scored engagement, over the activity view.
TOP_CATEGORIES_SQL = f"""
SELECT category,
       CAST(SUM(engagement_score) AS BIGINT) AS total_engagement_score,
       COUNT(DISTINCT post_id) AS total_posts
FROM {ACTIVITY_VIEW}
GROUP BY category
ORDER BY total_engagement_score DESC, category ASC
"""


def top_categories(spark: SparkSession, activity: DataFrame) -> DataFrame:
    """Categories by total score (descending, ties by category) with engaged posts."""
    return activity_sql(spark, activity, TOP_CATEGORIES_SQL)


def creator_size_tiers(activity: DataFrame) -> DataFrame:
    """One row per activity row with the creator's follower tier."""
    return activity.select("creator_user_id", "username", "followers_count",
                           creator_size("followers_count").alias("creator_size"))


def category_type_counts(activity: DataFrame) -> DataFrame:
    """Likes, comments, shares and all events per category."""
    return tallied(activity).groupBy("category").agg(
        *_types(), _events("total_events"))


def engagement_type_mix_by_post_type(activity: DataFrame) -> DataFrame:
    """Mix of engagement types per post type (NULL type is a group)."""
    agg = tallied(activity).groupBy("post_type").agg(
        *_types(), _events(), _total())
    return agg.select("post_type", "likes", "comments", "shares", "events",
                      (F.col("likes") / F.col("events")).cast("double").alias("like_ratio"),
                      "total_score")


def _breakdown(activity: DataFrame, key: Column, name: str) -> DataFrame:
    return (tallied(activity).select(key.alias(name), "engagement_score", "creator_user_id", "events")
            .groupBy(name).agg(_events(), _total(), _creators()))


def follower_tier_engagement(activity: DataFrame) -> DataFrame:
    """Events, score and distinct creators per creator size tier."""
    return _breakdown(activity, creator_size("followers_count"), "creator_size").select(
        "creator_size", "events", "total_score", "creators")


def account_type_engagement(activity: DataFrame) -> DataFrame:
    """Events, score and creators per normalised account type."""
    return _breakdown(activity, normalize_text("account_type"), "account_type").select(
        "account_type", "events", "total_score", "creators")


def country_engagement(activity: DataFrame) -> DataFrame:
    """Events, score and creators per normalised creator country."""
    return _breakdown(activity, normalize_text("country"), "country").select(
        "country", "events", "total_score", "creators")


def join_cohort_engagement(activity: DataFrame) -> DataFrame:
    """Creators, events and score per year the creator joined."""
    year = F.year(parse_join_date("join_date")).cast("int")
    return _breakdown(activity, year, "join_year").select(
        "join_year", "creators", "events", "total_score")


def region_category_matrix(activity: DataFrame) -> DataFrame:
    """Events and score per (region, category) pair present."""
    return tallied(activity).groupBy("region", "category").agg(_events(), _total())


def engagement_rollup(activity: DataFrame) -> DataFrame:
    """Totals per (category, region), per category, per region and overall.

    One aggregation over the grouping sets of ``cube``; ``grouping_id``
    tells a subtotal's NULL apart from a NULL region group. The overall row is
    there for an empty table too.
    """
    groups = tallied(activity).groupBy("category", "region").agg(_events(), _total("engagement_score"))
    nothing = activity.sparkSession.range(1).selectExpr("cast(null as string)", "cast(null as string)", "0L", "0L")
    cubed = groups.union(nothing).cube("category", "region").agg(
        F.grouping_id().alias("_gid"), _events(), _total()).where("events > 0 or _gid = 3")
    level = (F.when(F.col("_gid") == 0, "category_region").when(F.col("_gid") == 1, "category")
             .when(F.col("_gid") == 2, "region").otherwise("all"))
    return cubed.select(level.alias("level"), "category", "region", "events", "total_score")


def approx_distinct_actors_by_category(activity_with_actor: DataFrame,
                                       rsd: float = 0.02) -> DataFrame:
    """Exact events and an estimate of distinct actors per category.

    HyperLogLog++ sketches are merged on the map side, so the estimate costs
    a fixed amount of memory per category, whatever the number of actors.
    """
    return tallied(activity_with_actor).groupBy("category").agg(
        _events(), F.approx_count_distinct("actor_id", rsd).cast("double").alias("approx_actors"))


def approx_distinct_engaged_posts_by_region(activity: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact score and an estimate of distinct engaged posts per region."""
    return activity.groupBy("region").agg(
        _total(), F.approx_count_distinct("post_id", rsd).cast("double").alias("approx_posts"))


def creator_engagement_by_post_type(activity: DataFrame) -> DataFrame:
    """Events and score per post author and post format, to see which
    formats work for which creators (NULL post type is its own group)."""
    return tallied(activity).groupBy("user_id", "post_type").agg(_events(), _total())


def category_engagement_by_account_type(activity: DataFrame) -> DataFrame:
    """Events, score and distinct creators per (category, normalised account
    type), to see which kinds of accounts drive each topic; rows without a
    profile form the NULL account type."""
    keyed = tallied(activity).select("category", normalize_text("account_type").alias("account_type"),
                            "engagement_score", "creator_user_id", "events")
    return keyed.groupBy("category", "account_type").agg(_events(), _total(), _creators())
