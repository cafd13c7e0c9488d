"""The activity table: every scored event on a clean post, credited to the
post's author and enriched with the author's profile.

Plan shape. Posts are joined to profiles first (posts are far smaller than
events), then the events join the enriched posts on post_id. The event side
is therefore shuffled once for its deduplication (by engagement_id, which
has no hot key) and once for the join (by post_id); the join's hot post is
split by adaptive skew handling. Joining profiles after the events would
shuffle the whole event-sized result again by author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.scoring import SCORE_WEIGHTS
from engagekit.functions.times import hour_start, parse_event_time
from engagekit.plans.cleaning import clean_engagement, clean_posts, clean_users, scored_only
from engagekit.plans.posts import engagement_per_post
from engagekit.sources.exports import RawExports

ACTIVITY_COLUMNS = [
    "post_id", "user_id", "category", "post_type", "content_length", "created_at", "region",
    "engagement_id", "engagement_type", "engagement_value", "timestamp", "engagement_score",
    "creator_user_id", "username", "country", "account_type", "followers_count", "join_date",
]

#: Name of the SQL view over the activity table.
ACTIVITY_VIEW = "social_media_activity"


def enrich_posts(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Clean posts left-joined to clean profiles on the author id.

    Dealing the profiles anew leaves the join free to split an author with very many posts.
    """
    return posts.join(users.hint("rebalance"), posts["user_id"] == users["creator_user_id"], "left")


def attach_events(enriched_posts: DataFrame, events: DataFrame,
                  keep_actor: bool = False) -> DataFrame:
    """Inner join of posts to their events on exact post_id text.

    The event's own user_id (the actor) is dropped, so user_id is the author;
    with ``keep_actor`` it is kept as ``actor_id``.
    """
    events = (events.withColumnRenamed("user_id", "actor_id") if keep_actor
              else events.drop("user_id"))
    return enriched_posts.join(events, "post_id", "inner")


def activity_from_clean(posts: DataFrame, events: DataFrame, users: DataFrame,
                        extra_event_columns: list[str] | None = None) -> DataFrame:
    """Activity rows from already-cleaned posts, events and profiles.

    ``extra_event_columns`` may name ``actor_id`` (the event's user_id) and
    other event columns such as ``exported_at`` to carry after the 18.
    """
    extra = list(extra_event_columns or [])
    joined = attach_events(enrich_posts(posts, users), scored_only(events),
                           keep_actor="actor_id" in extra)
    return joined.select(*ACTIVITY_COLUMNS, *extra)


def build_activity(raw: RawExports, keep_export_time: bool = False,
                   keep_actor: bool = False) -> DataFrame:
    """The 18-column activity table from the raw exports.

    ``keep_export_time`` and ``keep_actor`` append ``exported_at`` and
    ``actor_id`` after the 18 columns.
    """
    # The actor's id is not part of the activity row: leave it out of the
    # deduplication unless it is asked for.
    event_cols = ["engagement_id", "post_id", "engagement_type", "engagement_value",
                  "timestamp"] + (["user_id"] if keep_actor else [])
    events = clean_engagement(raw.engagement, keep_export_time=keep_export_time,
                              columns=event_cols)
    extra = (["exported_at"] if keep_export_time else []) + (["actor_id"] if keep_actor else [])
    return activity_from_clean(clean_posts(raw.posts), events, clean_users(raw.users), extra)


_TALLIES = ["likes", "comments", "shares", "events"]


def activity_totals(raw: RawExports, posts: list[str], profile: list[str] | None = None,
                    by: str | None = None) -> DataFrame:
    """The activity table summed up per post, for reports that only need totals.

    Events are reduced to one row per post, or per post and "day" or "hour" of their parsed
    time (``by``), before they meet the posts: the hot post is one row for each task, and the join moves
    no event. ``posts`` and ``profile`` name the columns of posts and profiles to carry; with
    ``profile`` given, creator_user_id comes too. ``engagement_score`` is the sum of a row's
    events, which are counted in likes, comments, shares and events.
    """
    events = clean_engagement(raw.engagement, columns=["post_id", "engagement_type"] + ["timestamp"] * bool(by))
    if by:
        time = parse_event_time("timestamp")
        events = events.withColumn("event_time", time.cast("date") if by == "day" else hour_start(time)).where("event_time is not null")
    totals = engagement_per_post(events, *["event_time"] * bool(by)).withColumnRenamed("total_score", "engagement_score")
    found = clean_posts(raw.posts, columns=posts)
    if profile is not None:
        found = enrich_posts(found, clean_users(raw.users).select("creator_user_id", *profile))
    return found.join(totals, "post_id")


def tallied(activity: DataFrame) -> DataFrame:
    """Activity rows with the counts that ``activity_totals`` has, each row being one event."""
    if "events" in activity.columns:
        return activity
    kinds = [F.when(F.col("engagement_type") == kind, 1).otherwise(0) for kind in SCORE_WEIGHTS]
    return activity.withColumns(dict(zip(_TALLIES, [*kinds, F.lit(1)])))


def register_activity(activity: DataFrame, name: str = ACTIVITY_VIEW) -> str:
    """Expose the activity table to SQL under ``name``."""
    activity.createOrReplaceTempView(name)
    return name


def activity_sql(spark: SparkSession, activity: DataFrame, query: str,
                 name: str = ACTIVITY_VIEW) -> DataFrame:
    """Run SQL text against the activity table registered as ``name``."""
    register_activity(activity, name)
    return spark.sql(query)
