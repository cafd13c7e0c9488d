"""One job per report, each a function of a session and an export folder.

``root`` is a folder holding ``posts``, ``engagement`` and ``users`` as ``.parquet``,
``.csv`` or ``.json``. Every job reads the whole exports and returns a lazy DataFrame. Jobs
that publish files write to ``out_dir``, replacing or bringing up to date what an earlier
call wrote there; without it, they write below a fresh run folder in the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagekit.functions.times import event_time_format, parse_event_time, parse_join_date
from engagekit.operators.sampling import bernoulli_sample
from engagekit.plans import activity as act
from engagekit.plans import (
    audience, cleaning, creators, daily, database_export, layout, merge, publish, quality, summaries, timeline)
from engagekit.plans import posts as posts_plan
from engagekit.session import new_run_dir
from engagekit.sources.exports import EXPORT_NAMES, RawExports, load_exports, read_stored
from engagekit.sources.files import folder_bytes, read_parquet, write_parquet
from engagekit.sources.schemas import ENGAGEMENT_SCHEMA
from engagekit.streaming import jobs


def _activity(spark: SparkSession, root: str, **kw) -> DataFrame:
    return act.build_activity(load_exports(spark, root), **kw)


def _totals(spark: SparkSession, root: str, posts: list[str], profile: list[str] | None = None, **kw) -> DataFrame:
    return act.activity_totals(load_exports(spark, root), posts, profile, **kw)


# Cleaning and the activity table

def clean_posts(spark: SparkSession, root: str) -> DataFrame:
    """Clean posts: required key, author and category; one row per post; normalised text; ids
    in the form events use.
    """
    return cleaning.clean_posts(load_exports(spark, root).posts)


def clean_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Clean engagement: required id, post and type; one row per event; normalised type and its
    score.
    """
    return cleaning.clean_engagement(load_exports(spark, root).engagement)


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    """Clean creator profiles: renamed key, required username, lenient follower count, one
    deterministic row per user.
    """
    return cleaning.clean_users(load_exports(spark, root).users)


def activity_table(spark: SparkSession, root: str) -> DataFrame:
    """Every scored event on a clean post, credited to the post's author and enriched with the
    author's profile.
    """
    return _activity(spark, root)


# Summaries of the activity table

def category_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Total engagement score per content category."""
    return summaries.category_engagement(_totals(spark, root, ["category"]))


def creator_engagement_by_author(spark: SparkSession, root: str) -> DataFrame:
    """Total engagement per post author; authors without a profile keep their own row."""
    return summaries.creator_engagement_by_author(_totals(spark, root, ["user_id"], ["username"]))


def creator_engagement_by_profile(spark: SparkSession, root: str) -> DataFrame:
    """Total engagement per matched profile; authors without one pool into a single NULL row."""
    return summaries.creator_engagement_by_profile(_totals(spark, root, ["user_id"], ["username"]))


def region_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Total engagement score per post region; unknown regions form one NULL group."""
    return summaries.region_engagement(_totals(spark, root, ["region"]))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories ranked by total engagement, with the number of posts that drew scored
    engagement.
    """
    return summaries.top_categories(spark, _totals(spark, root, ["category"]))


def creator_size_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Each scored event's creator labelled SMALL, MEDIUM, LARGE or UNKNOWN by follower count."""
    return summaries.creator_size_tiers(_activity(spark, root))


def category_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Likes, comments, shares and all events per category."""
    return summaries.category_type_counts(_totals(spark, root, ["category"]))


def engagement_type_mix_by_post_type(spark: SparkSession, root: str) -> DataFrame:
    """Mix of likes, comments and shares per post format, with the like ratio."""
    return summaries.engagement_type_mix_by_post_type(_totals(spark, root, ["post_type"]))


def follower_tier_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Events, score and distinct creators per creator size tier."""
    return summaries.follower_tier_engagement(_totals(spark, root, ["user_id"], ["followers_count"]))


def account_type_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Events, score and distinct creators per normalised account type."""
    return summaries.account_type_engagement(_totals(spark, root, ["user_id"], ["account_type"]))


def country_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Events, score and distinct creators per normalised creator country."""
    return summaries.country_engagement(_totals(spark, root, ["user_id"], ["country"]))


def join_cohort_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Creators, events and score by the year creators joined."""
    return summaries.join_cohort_engagement(_totals(spark, root, ["user_id"], ["join_date"]))


def region_category_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Events and score per (region, category) pair."""
    return summaries.region_category_matrix(_totals(spark, root, ["region", "category"]))


def engagement_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Totals per (category, region), per category, per region and overall, in one table."""
    return summaries.engagement_rollup(_totals(spark, root, ["region", "category"]))


def creator_engagement_by_post_type(spark: SparkSession, root: str) -> DataFrame:
    """Events and score per post author and post format."""
    return summaries.creator_engagement_by_post_type(_totals(spark, root, ["user_id", "post_type"]))


def category_engagement_by_account_type(spark: SparkSession, root: str) -> DataFrame:
    """Events, score and creators per category and normalised account type."""
    return summaries.category_engagement_by_account_type(_totals(spark, root, ["user_id", "category"], ["account_type"]))


def late_engagement_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per category, how much engagement reaches the export more than 48 hours late."""
    return timeline.late_engagement_by_category(_activity(spark, root, keep_export_time=True))


def approx_distinct_actors_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Exact events and an estimate (within a few percent) of distinct engaging users per
    category.
    """
    return summaries.approx_distinct_actors_by_category(_activity(spark, root, keep_actor=True))


def approx_distinct_engaged_posts_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Exact score and an estimate of distinct engaged posts per region."""
    return summaries.approx_distinct_engaged_posts_by_region(_totals(spark, root, ["region"]))


# Per-post reports

#: Clean event columns a report needs beyond engagement_id: only these are
#: deduplicated and shuffled.
_TYPED_EVENTS = ["post_id", "engagement_type"]


def _posts_and_events(spark: SparkSession, root: str, post_cols: list[str],
                      event_cols: list[str]):
    raw = load_exports(spark, root)
    return (cleaning.clean_posts(raw.posts, columns=post_cols),
            cleaning.clean_engagement(raw.engagement, columns=event_cols), raw)


_SUMMARY_POSTS = ["user_id", "category", "post_type", "region"]


def post_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per clean post, silent posts included: likes, comments, shares, events and total score."""
    posts, events, _ = _posts_and_events(spark, root, _SUMMARY_POSTS, _TYPED_EVENTS)
    return posts_plan.post_engagement_summary(posts, events)


def creator_avg_engagement_per_post(spark: SparkSession, root: str) -> DataFrame:
    """Posts, total score and average score per post for each author (silent posts count as
    zero).
    """
    posts, events, raw = _posts_and_events(spark, root, _SUMMARY_POSTS, _TYPED_EVENTS)
    summary = posts_plan.post_engagement_summary(posts, events)
    return posts_plan.creator_avg_engagement_per_post(summary, cleaning.clean_users(raw.users))


def post_type_avg_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Posts, total score and average score per post for each post type."""
    return posts_plan.post_type_avg_engagement(post_engagement_summary(spark, root))


def top_posts(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest-scoring posts."""
    return posts_plan.top_posts(post_engagement_summary(spark, root))


def top_posts_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-scoring posts of every category."""
    return posts_plan.top_posts_per_category(post_engagement_summary(spark, root))


def underperforming_posts(spark: SparkSession, root: str) -> DataFrame:
    """Per category, the ten engaged posts with the lowest score."""
    return posts_plan.underperforming_posts(post_engagement_summary(spark, root))


def approx_post_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of per-post score for engaged posts, per category."""
    return posts_plan.approx_post_score_quantiles(post_engagement_summary(spark, root))


def creator_first_post_to_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Days from each creator's first post to their first scored engagement."""
    posts, events, _ = _posts_and_events(spark, root, ["user_id", "created_at"], _TYPED_EVENTS + ["timestamp"])
    return posts_plan.creator_first_post_to_engagement(posts, events)


def time_to_first_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Minutes from each post's creation to its first scored, timed event."""
    posts, events, _ = _posts_and_events(spark, root, ["user_id", "category", "created_at"],
                                         _TYPED_EVENTS + ["timestamp"])
    return posts_plan.time_to_first_engagement(posts, events)


# Creator rankings and trends

def creator_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The 100 authors with the most engagement, with username, follower count and size tier."""
    return creators.creator_leaderboard(_totals(spark, root, ["user_id"], ["username", "followers_count"]))


def creator_rank_in_region(spark: SparkSession, root: str) -> DataFrame:
    """Authors ranked by engagement within each region; ties share a rank."""
    return creators.creator_rank_in_region(_totals(spark, root, ["user_id", "region"]))


def creator_engagement_share(spark: SparkSession, root: str) -> DataFrame:
    """Each author's share of all engagement and the running share in rank order."""
    return creators.creator_engagement_share(_totals(spark, root, ["user_id"]))


def creator_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly events and score per author, with the change from the previous calendar month."""
    return creators.creator_monthly_trend(_totals(spark, root, ["user_id"], by="day"))


# Time series and actors

def daily_category_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Events, type counts and score per event day and category."""
    return timeline.daily_category_engagement(_totals(spark, root, ["category"], by="day"))


def weekly_region_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events, score and distinct engaged posts per Monday-started week and region."""
    return timeline.weekly_region_activity(_totals(spark, root, ["region"], by="day"))


def hourly_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Events and score by weekday and hour of day."""
    return timeline.hourly_activity_profile(_totals(spark, root, [], by="hour"))


def rolling_7day_category_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Daily and trailing seven-day score per category, every calendar day of its span."""
    return timeline.rolling_7day_category_engagement(_totals(spark, root, ["category"], by="day"))


def post_created_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Clean posts created per weekday and hour of day."""
    posts = cleaning.clean_posts(load_exports(spark, root).posts, columns=["created_at"])
    return timeline.post_created_hourly_profile(posts)


def creator_retention_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Authors active per month and how many are active again the next month."""
    return timeline.creator_retention_by_month(_totals(spark, root, ["user_id"], by="day"))


def actor_activity_top(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most active engaging users, with their score and the posts they touched."""
    events = cleaning.clean_engagement(load_exports(spark, root).engagement,
                                       columns=_TYPED_EVENTS + ["user_id"])
    return timeline.actor_activity_top(events)


def actor_daily_active(spark: SparkSession, root: str) -> DataFrame:
    """Scored events and distinct engaging users per event day."""
    events = cleaning.clean_engagement(load_exports(spark, root).engagement,
                                       columns=["engagement_type", "user_id", "timestamp"])
    return timeline.actor_daily_active(events)


def export_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """How late engagement rows reach the export, by lag band."""
    events = cleaning.clean_engagement(load_exports(spark, root).engagement,
                                       keep_export_time=True, columns=["timestamp"])
    return timeline.export_lag_report(events)


def parsed_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Engagement time text parsed to a wall-clock timestamp, with the form it matched."""
    events = cleaning.clean_engagement(load_exports(spark, root).engagement,
                                       columns=["timestamp"])
    return events.select("engagement_id", "timestamp",
                         parse_event_time("timestamp").alias("event_time"),
                         event_time_format("timestamp").alias("event_format"))


def user_join_dates(spark: SparkSession, root: str) -> DataFrame:
    """Profile join date text parsed to a date."""
    users = cleaning.clean_users(load_exports(spark, root).users)
    return users.select("creator_user_id", "join_date",
                        parse_join_date("join_date").alias("join_day"))


def sampled_activity(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of the activity table."""
    return bernoulli_sample(_activity(spark, root), 0.01, seed=42)


# Inspection and data quality

def inspect_raw_exports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each raw column's position, stored type, table row count and NULL count.

    The columns are those the files have, declared or not. The posts in category
    Technology and the length of each post's category are written to a run folder.
    """
    found = quality.inspect_raw_exports(RawExports(*(read_stored(spark, root, n) for n in EXPORT_NAMES)))
    declared, path = load_exports(spark, root, validate=True).posts, out_dir or new_run_dir(spark, "inspection")
    write_parquet(quality.posts_in_category(declared), f"{path}/technology_posts")
    write_parquet(quality.category_name_length(declared), f"{path}/category_name_length")
    return found.columns


def raw_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per export, repeats and incomplete rows included."""
    return quality.raw_row_counts(load_exports(spark, root))


def category_name_length(spark: SparkSession, root: str) -> DataFrame:
    """Each raw post's category text with its length, exposing padding and blanks."""
    return quality.category_name_length(load_exports(spark, root).posts)


def technology_posts_exact(spark: SparkSession, root: str) -> DataFrame:
    """Raw posts whose category text is exactly 'Technology' (case and spaces count)."""
    return quality.posts_in_category(load_exports(spark, root).posts, "Technology")


def lenient_integer_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many integer texts in each export parse by the lenient rule and how many become NULL."""
    return quality.lenient_integer_audit(load_exports(spark, root))


def column_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Filled, distinct and blank values and text length range of every raw column."""
    return quality.column_value_profile(load_exports(spark, root))


def post_id_repair_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each complete raw post id, its rewritten form, whether it changes or collides, and
    whether events use it.
    """
    raw = load_exports(spark, root)
    events = cleaning.clean_engagement(raw.engagement, columns=["post_id"])
    return quality.post_id_repair_audit(raw.posts, events)


def orphan_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Scored events whose post id matches no clean post."""
    posts, events, _ = _posts_and_events(spark, root, [], _TYPED_EVENTS)
    return quality.orphan_engagement(posts, events)


def posts_without_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Clean posts that drew no scored event."""
    posts, events, _ = _posts_and_events(spark, root, ["user_id", "category", "region",
                                                       "created_at"], _TYPED_EVENTS)
    return quality.posts_without_engagement(posts, events)


def profiles_without_posts(spark: SparkSession, root: str) -> DataFrame:
    """Clean profiles that authored no clean post."""
    raw = load_exports(spark, root)
    return quality.profiles_without_posts(cleaning.clean_posts(raw.posts, columns=["user_id"]),
                                          cleaning.clean_users(raw.users))


def conflicting_profile_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """User ids exported with several distinct rows, and the columns that differ."""
    return quality.conflicting_profile_duplicates(load_exports(spark, root).users)


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each kind of defect per export, zero counts included."""
    raw = load_exports(spark, root)
    posts = cleaning.clean_posts(raw.posts, columns=["user_id", "created_at"])
    events = cleaning.clean_engagement(raw.engagement, columns=_TYPED_EVENTS + ["timestamp"])
    return quality.data_quality_report(raw, posts, events, cleaning.clean_users(raw.users))


def quarantine_invalid_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Raw rows cleaning rejects, counted per key and reason, written as their own table.

    The activity table of the valid rows is written beside it.
    """
    raw = load_exports(spark, root)
    rejects = quality.quarantine(raw, cleaning.clean_posts(raw.posts, columns=[]))
    path = out_dir or new_run_dir(spark, "quarantine")
    write_parquet(rejects, f"{path}/quarantine")
    write_parquet(_activity(spark, root), f"{path}/activity")
    return read_parquet(spark, f"{path}/quarantine")


def activity_key_skew(spark: SparkSession, root: str) -> DataFrame:
    """The ten heaviest posts, authors and categories of the activity table, with their share
    of rows.
    """
    return quality.activity_key_skew(_activity(spark, root))


# Publishing runs

def engagement_reporting_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Full reporting run: writes the category, creator-by-author and region summaries as CSV
    and returns them as one long table.
    """
    run = publish.engagement_reporting_run(spark, load_exports(spark, root),
                                           out_dir or new_run_dir(spark, "reporting"))
    return run.summaries


def optimized_publish_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Builds activity once, publishes three summaries as CSV and Parquet, checks a read-back
    and returns the creator report.
    """
    out = publish.publish_outputs(spark, load_exports(spark, root), out_dir or new_run_dir(spark, "publish"))
    return out.creator_report


def json_summary_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the three summaries as JSON lines and returns the category summary read back."""
    return publish.json_summary_export(spark, load_exports(spark, root),
                                       out_dir or new_run_dir(spark, "json-export"))


def activity_day_partitioned_write(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes activity partitioned by event day and returns it read back, with event_date."""
    return publish.activity_day_partitioned_write(spark, load_exports(spark, root),
                                                  out_dir or new_run_dir(spark, "activity-by-day"))


def land_raw_exports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validates and lands the three exports unchanged as raw tables; returns rows landed per
    table.
    """
    return publish.land_raw_exports(spark, root, out_dir or new_run_dir(spark, "landing"))


# Incremental merges


def profile_dimension_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Upserts cleaned profiles into a persistent dimension keyed by creator id and returns it."""
    users = cleaning.clean_users(load_exports(spark, root).users)
    return merge.upsert_profiles(spark, users, f"{out_dir or new_run_dir(spark, 'profiles')}/dimension")


# Streaming



# Audiences

def category_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many users two categories share, for every pair with a common user."""
    raw = load_exports(spark, root)
    events = cleaning.clean_engagement(raw.engagement, columns=_TYPED_EVENTS + ["user_id"], unique=False)
    return audience.category_audience_overlap(cleaning.clean_posts(raw.posts, columns=["category"]), events)


def actor_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Of the users who first engaged in a week, how many are active in each later week."""
    return audience.actor_retention_cohorts(cleaning.clean_engagement(
        load_exports(spark, root).engagement, columns=["engagement_type", "user_id", "timestamp"], unique=False))


def repeat_engagement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Users who repeat the same kind of engagement on a post, and the score this adds."""
    return audience.repeat_engagement_audit(cleaning.clean_engagement(
        load_exports(spark, root).engagement, columns=_TYPED_EVENTS + ["user_id", "timestamp"]))


# Reports kept current day by day

def creator_report_daily_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The rows that each day's load inserts or updates in the creator report, stored apart for each day.

    A second call with the same ``out_dir`` replaces the stored days.
    """
    raw, path = load_exports(spark, root), out_dir or new_run_dir(spark, "creator-changes")
    events = daily.with_utc_export_day(cleaning.clean_engagement(raw.engagement, columns=_TYPED_EVENTS, keep_export_time=True))
    scores = daily.daily_creator_scores(cleaning.clean_posts(raw.posts, columns=["user_id"]), events)
    daily.store_creator_changes(daily.creator_daily_changes(scores, cleaning.clean_users(raw.users)), path)
    return read_parquet(spark, path).select("load_day", "user_id", "username", "operation", "previous_total", "new_total")


# Posts over their lifetime

def category_topic_switching(spark: SparkSession, root: str) -> DataFrame:
    """How often creators change category from one post to the next, with their score per post."""
    posts, events, _ = _posts_and_events(spark, root, ["user_id", "category", "created_at"], _TYPED_EVENTS)
    return posts_plan.category_topic_switching(posts, events)


def post_engagement_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Hours until each post has half and nine tenths of its score."""
    posts, events, _ = _posts_and_events(spark, root, ["user_id", "category", "created_at"], _TYPED_EVENTS + ["timestamp"])
    return posts_plan.post_engagement_lifetime(posts, events)


def weighted_post_preview(spark: SparkSession, root: str, k: int = 1000, seed: int = 42) -> DataFrame:
    """A weighted sample of posts from which engagement totals of any group can be estimated."""
    return posts_plan.weighted_post_preview(post_engagement_summary(spark, root), k, seed)


# Layout of tables

def activity_filter_layout(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stores activity for filters by day, category and region, and returns the files that each value needs."""
    path = f"{out_dir or new_run_dir(spark, 'filter-layout')}/activity"
    layout.store_for_filters(_activity(spark, root), path)
    return layout.files_by_filter(spark, path)


def partition_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each partition of the activity table and its summaries, before they are dealt out for files."""
    activity = _activity(spark, root)
    return layout.partition_sizes({
        "activity": activity, "category": summaries.category_engagement(activity),
        "creator": summaries.creator_engagement_by_profile(activity), "region": summaries.region_engagement(activity)})


def reporting_database_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the category, creator and region summaries as files for PostgreSQL, with the script that loads them."""
    path, keys = out_dir or new_run_dir(spark, "database-export"), ("creator_user_id", "username")
    write_parquet(publish.summary_sets(_activity(spark, root), keys), f"{path}/summaries")
    return database_export.export_summaries(spark, *publish.split_summaries(read_parquet(spark, f"{path}/summaries"), keys), path)
