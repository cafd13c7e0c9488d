"""Reports on the users who engage: shared audiences, weekly retention and repeated engagement.

All three reduce each user's events before anything is compared: to the set of categories,
to a bitmap of active weeks, or to counts per post. So a very active user or a viral post
costs one row per task, and equal sets or bitmaps are counted before they are expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.functions.scoring import SCORE_WEIGHTS
from engagekit.functions.times import parse_event_time, week_start
from engagekit.plans.cleaning import scored_only


def category_audience_overlap(posts: DataFrame, events: DataFrame) -> DataFrame:
    """For each pair of categories with a common user: both audiences, the common users and their share.

    ``events`` may hold repeated rows. Users are reduced to their set of categories, so
    pairs are expanded once for each set that occurs, not for each user.
    """
    engaged = scored_only(events).where(F.col("user_id").isNotNull()).select("post_id", F.col("user_id").alias("actor")).distinct()
    topics = posts.select("post_id", "category").distinct()
    sets = (engaged.join(topics, "post_id").select("actor", "category").distinct()
            .groupBy("actor").agg(F.array_sort(F.collect_set("category")).alias("categories"))
            .groupBy("categories").agg(F.count(F.lit(1)).alias("actors")))
    # A category is paired with itself as well, which gives the size of its audience.
    later = F.explode(F.expr("slice(categories, place + 1, size(categories) - place)"))
    pairs = (sets.select("categories", "actors", F.posexplode("categories").alias("place", "category_a"))
             .select("actors", "category_a", later.alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("actors").alias("shared_actors")))
    sizes = pairs.where("category_a = category_b")
    found = (pairs.where("category_a != category_b")
             .join(sizes.select("category_a", F.col("shared_actors").alias("actors_a")), "category_a")
             .join(sizes.select("category_b", F.col("shared_actors").alias("actors_b")), "category_b"))
    overlap = F.col("shared_actors") / (F.col("actors_a") + F.col("actors_b") - F.col("shared_actors"))
    return found.select("category_a", "category_b", "actors_a", "actors_b", "shared_actors", overlap.cast("double").alias("overlap"))


#: Weeks in one word of a bitmap.
_WORD = 64


def _week_number(day: Column) -> Column:
    """Whole weeks since Monday, 1969-12-29."""
    return F.floor((F.unix_date(week_start(day)) + 3) / 7).cast("int")


def _bits(n: Column) -> Column:
    """The numbers of the bits that are set in a word."""
    return F.filter(F.sequence(F.lit(0), F.lit(_WORD - 1)), lambda bit: F.getbit(n, bit) == 1)


def actor_retention_cohorts(events: DataFrame) -> DataFrame:
    """Per week in which users first engaged and number of weeks later: how many are active then.

    ``events`` may hold repeated rows. A user's active weeks are a bitmap in words of 64
    weeks, merged by bitwise OR; equal bitmaps are counted before they are expanded.
    """
    day = parse_event_time("timestamp").cast("date")
    weeks = scored_only(events).select("user_id", _week_number(day).alias("week")).where("user_id is not null and week is not null")
    words = weeks.groupBy("user_id", F.floor(F.col("week") / _WORD).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("week", F.lit(_WORD)))).alias("bits"))
    bitmaps = (words.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("weeks"))
               .groupBy("weeks").agg(F.count(F.lit(1)).alias("actors")))
    active = bitmaps.select("actors", F.flatten(F.transform(
        "weeks", lambda w: F.transform(_bits(w["bits"]), lambda bit: w["word"] * _WORD + bit))).alias("active"))
    cohorts = (active.select("actors", F.col("active")[0].alias("first"), F.explode("active").alias("week"))
               .groupBy("first", (F.col("week") - F.col("first")).alias("weeks_later")).agg(F.sum("actors").alias("active_actors")))
    sizes = cohorts.where("weeks_later = 0").select("first", F.col("active_actors").alias("cohort_size"))
    return cohorts.join(sizes, "first").select(
        F.date_from_unix_date(F.col("first") * 7 - 3).alias("cohort_week"), "weeks_later", "cohort_size", "active_actors",
        (F.col("active_actors") / F.col("cohort_size")).cast("double").alias("retention"))


def repeat_engagement_audit(events: DataFrame) -> DataFrame:
    """Users who engaged in the same way with one post more than once, and the score that this adds."""
    time, score = parse_event_time("timestamp"), F.lit(0)
    for kind, weight in SCORE_WEIGHTS.items():
        score = F.when(F.col("engagement_type") == kind, F.lit(weight)).otherwise(score)
    repeated = (scored_only(events).where(F.col("user_id").isNotNull())
                .groupBy("post_id", F.col("user_id").alias("actor_id"), "engagement_type")
                .agg(F.count(F.lit(1)).alias("events"), F.min(time).alias("first_event_time"), F.max(time).alias("last_event_time"))
                .where("events > 1"))
    return repeated.select("post_id", "actor_id", "engagement_type", "events",
                           ((F.col("events") - 1) * score).cast("long").alias("extra_score"), "first_event_time", "last_event_time")
