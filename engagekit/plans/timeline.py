"""Time series over event time, and actor activity.

Event times are parsed by the strict two-format rule; rows whose time does
not parse are left out of every time series. Calendar buckets (day, week,
hour) are computed from the wall-clock value, independent of the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.times import epoch_micros_of_wall_clock, parse_event_time, week_start
from engagekit.operators.ranking import top_n
from engagekit.plans.activity import tallied
from engagekit.plans.cleaning import scored_only


def with_event_time(activity: DataFrame) -> DataFrame:
    """Activity rows whose time parses, or totals per post and hour as they are."""
    if "event_time" in activity.columns:
        return activity
    return (tallied(activity).withColumn("event_time", parse_event_time("timestamp"))
            .where(F.col("event_time").isNotNull()))


def _counts(*names: str) -> list[Column]:
    return [F.sum(name).cast("bigint").alias(name) for name in names]


def daily_category_engagement(activity: DataFrame) -> DataFrame:
    """Events, type counts and score per (event day, category)."""
    daily = with_event_time(activity).withColumn("event_day", F.col("event_time").cast("date"))
    agg = daily.groupBy("event_day", "category").agg(
        *_counts("events", "likes", "comments", "shares"),
        F.sum("engagement_score").cast("bigint").alias("total_score"))
    return agg.select("event_day", "category", "events", "likes", "comments", "shares",
                      "total_score")


def weekly_region_activity(activity: DataFrame) -> DataFrame:
    """Events, score and distinct engaged posts per (Monday-started week, region)."""
    weekly = with_event_time(activity).withColumn(
        "week_start", week_start(F.col("event_time").cast("date")))
    return weekly.groupBy("week_start", "region").agg(
        *_counts("events"),
        F.sum("engagement_score").cast("bigint").alias("total_score"),
        F.count_distinct("post_id").alias("active_posts"))


def hourly_activity_profile(activity: DataFrame) -> DataFrame:
    """Events and score by weekday (1 = Monday) and hour of day."""
    timed = with_event_time(activity).select(
        (F.weekday(F.col("event_time").cast("date")) + 1).cast("int").alias("day_of_week"),
        F.hour("event_time").cast("int").alias("hour_of_day"), "engagement_score", "events")
    return timed.groupBy("day_of_week", "hour_of_day").agg(
        *_counts("events"),
        F.sum("engagement_score").cast("bigint").alias("total_score"))


def rolling_7day_category_engagement(activity: DataFrame, days: int = 7) -> DataFrame:
    """Daily score and the trailing ``days``-day score per category, every
    calendar day from the category's first to last event day included.

    Events are first reduced to one row per (category, day). Each category's
    days then become one map from day to score (its size is bounded by the
    number of calendar days spanned, not by the number of events); the
    calendar is expanded from it with ``sequence``, so the daily totals are
    computed once and no join is needed. The rolling window runs on the
    category partitioning that the grouping already produced.
    """
    daily = (with_event_time(activity).withColumn("event_day", F.col("event_time").cast("date"))
             .groupBy("category", "event_day")
             .agg(F.sum("engagement_score").cast("bigint").alias("daily_score")))
    per_category = daily.groupBy("category").agg(
        F.min("event_day").alias("_first"), F.max("event_day").alias("_last"),
        F.map_from_entries(F.collect_list(F.struct("event_day", "daily_score"))).alias("_days"))
    calendar = per_category.select(
        "category", "_days", F.explode(F.sequence("_first", "_last")).alias("event_day"))
    filled = calendar.select(
        "category", "event_day",
        F.coalesce(F.element_at("_days", F.col("event_day")), F.lit(0)).cast("bigint")
        .alias("daily_score"))
    w = Window.partitionBy("category").orderBy("event_day").rowsBetween(-(days - 1), 0)
    return filled.select("category", "event_day", "daily_score",
                         F.sum("daily_score").over(w).cast("bigint").alias("rolling_7d_score"))


def _scored_actor_events(events: DataFrame) -> DataFrame:
    return scored_only(events).where(F.col("user_id").isNotNull())


def actor_activity_top(events: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` actors with the most scored events, ties by actor id."""
    per_actor = _scored_actor_events(events).groupBy(F.col("user_id").alias("actor_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("engagement_score").cast("bigint").alias("total_score"),
        F.count_distinct("post_id").alias("distinct_posts"))
    top = top_n(per_actor, n, [F.col("events").desc(), F.col("actor_id").asc()])
    return top.select("rank", "actor_id", "events", "total_score", "distinct_posts")


def actor_daily_active(events: DataFrame) -> DataFrame:
    """Scored events and exact distinct actors per event day."""
    daily = (scored_only(events)
             .withColumn("event_day", parse_event_time("timestamp").cast("date"))
             .where(F.col("event_day").isNotNull()))
    return daily.groupBy("event_day").agg(F.count(F.lit(1)).alias("events"),
                                          F.count_distinct("user_id").alias("active_actors"))


#: Lag bands of the export report: name and lower bound in hours (inclusive).
LAG_BANDS = [("negative", None), ("under_1h", 0), ("1h_to_1d", 1), ("1d_to_10d", 24),
             ("over_10d", 240)]


def export_lag_report(events_with_export_time: DataFrame) -> DataFrame:
    """Rows and maximum lag in hours per lag band, for events whose time parses.

    The lag is the export instant minus the event's wall-clock time read as
    UTC, computed in microseconds so no session time zone is involved.
    """
    t = parse_event_time("timestamp")
    lag_us = F.unix_micros("exported_at") - epoch_micros_of_wall_clock(t)
    lagged = events_with_export_time.select(lag_us.alias("_lag")).where(F.col("_lag").isNotNull())
    hour = 3_600_000_000
    band = F.when(F.col("_lag") < 0, "negative")
    for name, lower in reversed(LAG_BANDS[1:]):
        band = band.when(F.col("_lag") >= lower * hour, name)
    return lagged.groupBy(band.alias("lag_band")).agg(
        F.count(F.lit(1)).alias("events"),
        (F.max("_lag") / float(hour)).cast("double").alias("max_lag_hours"))


#: Hours after the event within which an exported row counts as on time.
LATE_AFTER_HOURS = 48


def late_engagement_by_category(activity_with_export_time: DataFrame,
                                late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per category, events with a parsed time and how many of them (and how
    much score) reached the export more than ``late_after_hours`` after the
    event, read as UTC: how final a daily report is when it is first run."""
    t = parse_event_time("timestamp")
    lag_us = F.unix_micros("exported_at") - epoch_micros_of_wall_clock(t)
    timed = activity_with_export_time.select(
        "category", "engagement_score", lag_us.alias("_lag")).where(F.col("_lag").isNotNull())
    late = F.col("_lag") > F.lit(late_after_hours * 3_600_000_000)
    agg = timed.groupBy("category").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late_events"),
        F.coalesce(F.sum(F.when(late, F.col("engagement_score"))), F.lit(0))
        .cast("bigint").alias("late_score"))
    return agg.select("category", "events", "late_events", "late_score",
                      (F.col("late_events") / F.col("events")).cast("double").alias("late_share"))


def post_created_hourly_profile(posts: DataFrame) -> DataFrame:
    """Clean posts created per weekday (1 = Monday) and hour, from the parsed
    creation time, to compare posting times with engagement times."""
    created = (posts.select(parse_event_time("created_at").alias("t"))
               .where(F.col("t").isNotNull()))
    return created.groupBy(
        (F.weekday(F.col("t").cast("date")) + 1).cast("int").alias("day_of_week"),
        F.hour("t").cast("int").alias("hour_of_day")).agg(F.count(F.lit(1)).alias("posts"))


def creator_retention_by_month(activity: DataFrame) -> DataFrame:
    """Per calendar month, authors with scored engagement in it and how many of
    them also have engagement in the following month.

    Author-months are reduced to distinct pairs first; the next-month check
    is an equi-join of those pairs with the same pairs shifted back a month,
    so no author's history is gathered in one place.
    """
    months = with_event_time(activity).select("user_id", F.trunc(F.col("event_time").cast("date"), "month").alias("month")).distinct()
    following = months.select("user_id", F.add_months("month", -1).alias("month"),
                              F.lit(True).alias("_next"))
    joined = months.join(following, ["user_id", "month"], "left")
    agg = joined.groupBy("month").agg(F.count(F.lit(1)).alias("active_authors"),
                                      F.count("_next").alias("retained_next_month"))
    return agg.select("month", "active_authors", "retained_next_month",
                      (F.col("retained_next_month") / F.col("active_authors")).cast("double")
                      .alias("retention_rate"))
