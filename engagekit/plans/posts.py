"""Per-post engagement and the post rankings derived from it.

The per-post table aggregates scored events by post_id before joining
them to the posts, so the viral post is one pre-aggregated row by the time
it meets the join, and the join is one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.times import epoch_micros_of_wall_clock, hour_start, parse_event_time
from engagekit.operators.ranking import top_n, top_n_per_group
from engagekit.plans.cleaning import scored_only

_COUNTS = ["likes", "comments", "shares", "events", "total_score"]


def engagement_per_post(events: DataFrame, *by: str) -> DataFrame:
    """Counts by type and total score of scored clean events, per post_id (and the columns ``by``)."""
    scored = scored_only(events)
    agg = scored.groupBy("post_id", *by).agg(
        F.count_if(F.col("engagement_score") == 1).alias("likes"),
        F.count_if(F.col("engagement_score") == 2).alias("comments"),
        F.count_if(F.col("engagement_score") == 3).alias("shares"))
    return agg.select(
        "post_id", *by, "likes", "comments", "shares",
        (F.col("likes") + F.col("comments") + F.col("shares")).alias("events"),
        (F.col("likes") + 2 * F.col("comments") + 3 * F.col("shares")).alias("total_score"))


def post_engagement_summary(posts: DataFrame, events: DataFrame) -> DataFrame:
    """One row per clean post (silent posts included, with zero counts)."""
    per_post = engagement_per_post(events)
    joined = posts.select("post_id", "user_id", "category", "post_type", "region").join(
        per_post, "post_id", "left")
    return joined.select("post_id", "user_id", "category", "post_type", "region",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in _COUNTS])


def creator_avg_engagement_per_post(summary: DataFrame, users: DataFrame) -> DataFrame:
    """Posts, total score and average score per post for each author."""
    per_author = summary.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("total_score").cast("bigint").alias("total_score"))
    named = per_author.join(users.select(F.col("creator_user_id").alias("user_id"), "username"),
                            "user_id", "left")
    return named.select("user_id", "username", "posts", "total_score",
                        (F.col("total_score") / F.col("posts")).cast("double")
                        .alias("avg_engagement_per_post"))


def post_type_avg_engagement(summary: DataFrame) -> DataFrame:
    """Posts, total score and average score per post for each post type."""
    agg = summary.groupBy("post_type").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("total_score").cast("bigint").alias("total_score"))
    return agg.select("post_type", "posts", "total_score",
                      (F.col("total_score") / F.col("posts")).cast("double")
                      .alias("avg_score_per_post"))


def _best_first():
    return [F.col("total_score").desc(), F.col("post_id").asc(), F.col("user_id").asc()]


def top_posts(summary: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-scoring posts overall."""
    return top_n(summary, n, _best_first()).select(
        "rank", "post_id", "user_id", "category", "post_type", "total_score")


def top_posts_per_category(summary: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-scoring posts of every category."""
    return top_n_per_group(summary, ["category"], n, _best_first()).select(
        "category", "rank", "post_id", "user_id", "total_score")


def underperforming_posts(summary: DataFrame, n: int = 10) -> DataFrame:
    """Per category, the ``n`` engaged posts with the lowest score."""
    engaged = summary.where(F.col("total_score") > 0)
    order = [F.col("total_score").asc(), F.col("post_id").asc(), F.col("user_id").asc()]
    return top_n_per_group(engaged, ["category"], n, order).select(
        "category", "rank", "post_id", "user_id", "total_score", "events")


def approx_post_score_quantiles(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of per-post score per category (engaged posts).

    Each category keeps a bounded quantile sketch; the rank error is at most
    n / ``accuracy``.
    """
    engaged = summary.where(F.col("total_score") > 0)
    agg = engaged.groupBy("category").agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx("total_score", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("category", "posts",
                      *[F.col("_q")[i].cast("bigint").alias(name)
                        for i, name in enumerate(["p50", "p90", "p99"])])


def time_to_first_engagement(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Minutes from a post's creation to its first scored, timed event."""
    timed = scored_only(events).select("post_id", parse_event_time("timestamp").alias("t"))
    first = timed.where(F.col("t").isNotNull()).groupBy("post_id").agg(
        F.min("t").alias("first_event_time"))
    created = posts.select("post_id", "user_id", "category",
                           parse_event_time("created_at").alias("created"))
    joined = created.where(F.col("created").isNotNull()).join(first, "post_id", "inner")
    minutes = (epoch_micros_of_wall_clock("first_event_time") - epoch_micros_of_wall_clock("created")) / 6.0e7
    return joined.select("post_id", "user_id", "category", "first_event_time",
                         minutes.cast("double").alias("minutes_to_first"))


def creator_first_post_to_engagement(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Days from each author's first timed post to the first scored, timed event on any such post.

    Events are reduced to one row per post before the join, so a post with
    very many events brings one row to it.
    """
    first = scored_only(events).groupBy("post_id").agg(F.min(parse_event_time("timestamp")).alias("event_time"))
    created = posts.select("post_id", "user_id", parse_event_time("created_at").alias("created"))
    authors = created.where(F.col("created").isNotNull()).join(first, "post_id", "left").groupBy("user_id").agg(
        F.min("created").alias("first_post_time"), F.min("event_time").alias("first_engagement_time"))
    days = (epoch_micros_of_wall_clock("first_engagement_time") - epoch_micros_of_wall_clock("first_post_time")) / 8.64e10
    return authors.select("user_id", "first_post_time", "first_engagement_time",
                          days.cast("double").alias("days_to_first_engagement"))


def weighted_post_preview(summary: DataFrame, k: int = 1000, seed: int = 42) -> DataFrame:
    """A priority sample of ``k`` engaged posts; sums of ``estimated_score`` estimate totals without bias.

    A post's priority is its score divided by a random number below 1, which a hash of the
    row and the seed gives. The k highest are drawn, and each stands for its own score or the
    highest priority left out, whichever is larger. With k posts or fewer, all are returned.
    """
    columns = ["post_id", "user_id", "category", "post_type", "region", "total_score"]
    rows = summary.where(F.col("total_score") > 0).select(*columns)
    # Equal rows are told apart by a number, so each is drawn by a chance of its own.
    rows = rows.groupBy(*columns).agg(F.count(F.lit(1)).cast("int").alias("n")).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
    chance = (F.pmod(F.xxhash64(F.lit(seed), *columns, "copy"), F.lit(1 << 53)) + 0.5) / float(1 << 53)
    drawn = top_n(rows.withColumn("priority", F.col("total_score") / chance), k + 1, [F.desc("priority"), *map(F.col, columns), F.col("copy")])
    left_out = F.max(F.when(F.col("rank") > k, F.col("priority"))).over(Window.partitionBy())
    return (drawn.withColumn("estimated_score", F.greatest(F.col("total_score").cast("double"), left_out))
            .where(F.col("rank") <= k).select(*columns, "estimated_score"))


def category_topic_switching(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Per author: how many timed posts leave the category of the post before, and the posts' score.

    Posts are compared within each hour first. An author then has one row for each hour at
    most, so one with very many posts never sorts them all in one task.
    """
    scores = engagement_per_post(events).select("post_id", "total_score")
    timed = (posts.select("user_id", "post_id", "category", parse_event_time("created_at").alias("created"))
             .where(F.col("created").isNotNull()).join(scores, "post_id", "left").withColumn("hour", hour_start("created")))
    place = ["created", "post_id", "category"]
    within = Window.partitionBy("user_id", "hour").orderBy(*place)
    hours = (timed.withColumn("left", F.lag("category").over(within) != F.col("category"))
             .groupBy("user_id", "hour").agg(
                 F.count(F.lit(1)).alias("posts"), F.count_if("left").alias("switches"), F.sum("total_score").alias("total_score"),
                 F.min(F.struct(*place))["category"].alias("first"), F.max(F.struct(*place))["category"].alias("last")))
    between = Window.partitionBy("user_id").orderBy("hour")
    authors = (hours.withColumn("left", F.lag("last").over(between) != F.col("first"))
               .groupBy("user_id").agg(F.sum("posts").alias("posts"), (F.sum("switches") + F.count_if("left")).alias("switches"),
                                       F.coalesce(F.sum("total_score"), F.lit(0)).cast("long").alias("total_score")))
    return authors.select("user_id", "posts", "switches", F.try_divide("switches", F.col("posts") - 1).cast("double").alias("switch_share"),
                          "total_score", (F.col("total_score") / F.col("posts")).cast("double").alias("avg_score_per_post"))


def post_engagement_lifetime(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Hours from each post's creation until half and nine tenths of its timed score is reached.

    The hour in which a share is reached is found from hourly sums, and the moment from the
    events of that hour alone, so no task sorts all events of a viral post.
    """
    timed = scored_only(events).select("post_id", "engagement_score", parse_event_time("timestamp").alias("t")).where(F.col("t").isNotNull())
    moments = timed.groupBy("post_id", "t").agg(F.sum("engagement_score").alias("score")).withColumn("hour", hour_start("t"))
    by_hour = Window.partitionBy("post_id").orderBy("hour")
    tenths = F.col("until") * 10
    hours = (moments.groupBy("post_id", "hour").agg(F.sum("score").alias("in_hour"))
             .withColumn("until", F.sum("in_hour").over(by_hour))
             .withColumn("total_score", F.sum("in_hour").over(Window.partitionBy("post_id")))
             .withColumn("share", F.explode(F.array(F.lit(5), F.lit(9))))
             .where((tenths >= F.col("total_score") * F.col("share")) & (tenths - F.col("in_hour") * 10 < F.col("total_score") * F.col("share")))
             .select("post_id", "hour", "total_score", "share", (F.col("until") - F.col("in_hour")).alias("before")))
    by_moment = Window.partitionBy("post_id", "share").orderBy("t")
    reached = (moments.join(hours, ["post_id", "hour"]).withColumn("until", F.col("before") + F.sum("score").over(by_moment))
               .where(tenths >= F.col("total_score") * F.col("share")).groupBy("post_id").agg(
                   F.max("total_score").cast("long").alias("total_score"),
                   *[F.min(F.when(F.col("share") == share, F.col("t"))).alias(name) for share, name in ((5, "half"), (9, "ninety"))]))
    created = posts.select("post_id", "user_id", "category", parse_event_time("created_at").alias("created")).where(F.col("created").isNotNull())

    def hours_to(moment: str) -> Column:
        return (epoch_micros_of_wall_clock(moment) - epoch_micros_of_wall_clock("created")) / 3.6e9

    return created.join(reached, "post_id").select("post_id", "user_id", "category", "total_score",
                                                   hours_to("half").alias("hours_to_half"), hours_to("ninety").alias("hours_to_ninety"))
