"""Inspection and data-quality reports over the raw exports.

These reports explain what cleaning does: what the raw tables hold, which
rows cleaning rejects and why, which values fail the casts, which ids the
post-id rewrite changes, and which events or profiles fall out of the joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.scoring import SCORE_WEIGHTS
from engagekit.functions.text import is_lenient_int, normalize_text, repair_post_id
from engagekit.functions.times import parse_event_time, parse_join_date
from engagekit.operators.profile import row_counts, schema_profile, union_all, value_profile
from engagekit.operators.ranking import top_n_per_group
from engagekit.plans.cleaning import scored_only
from engagekit.sources.exports import RawExports
from engagekit.sources.schemas import INTEGER_TEXT_COLUMNS, KEY_COLUMNS, REQUIRED_COLUMNS


def _any_null(columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def _complete(df: DataFrame, name: str) -> DataFrame:
    return df.where(~_any_null(REQUIRED_COLUMNS[name]))


# Inspection of the raw exports

def category_name_length(raw_posts: DataFrame) -> DataFrame:
    """Each raw post's category with its length in code points."""
    return raw_posts.select("post_id", "category",
                            F.length("category").cast("int").alias("category_length"))


def posts_in_category(raw_posts: DataFrame, value: str = "Technology") -> DataFrame:
    """Raw posts whose category text equals ``value`` exactly (case and spaces count)."""
    return raw_posts.where(F.col("category") == value)


def preview(df: DataFrame, n: int = 20, order_by: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def raw_row_counts(raw: RawExports) -> DataFrame:
    """Raw rows per export, repeats and incomplete rows included."""
    return row_counts(dict(raw.items()))


@dataclass(frozen=True)
class RawInspection:
    """Column profile of the raw exports plus the two raw-text views."""

    columns: DataFrame
    technology_posts: DataFrame
    category_lengths: DataFrame


def inspect_raw_exports(raw: RawExports) -> RawInspection:
    """Stored type, position, row count and NULL count of every raw column."""
    columns = union_all([schema_profile(name, df) for name, df in raw.items()])
    return RawInspection(columns, posts_in_category(raw.posts), category_name_length(raw.posts))


def column_value_profile(raw: RawExports) -> DataFrame:
    """Filled, distinct, blank and length range of every raw column."""
    return union_all([value_profile(name, df) for name, df in raw.items()])


def lenient_integer_audit(raw: RawExports) -> DataFrame:
    """How many integer texts parse by the lenient rule, per table and column."""
    parts = []
    for name, df in raw.items():
        col = INTEGER_TEXT_COLUMNS[name]
        agg = df.agg(F.count(col).alias("raw_non_null"),
                     F.count_if(is_lenient_int(col)).alias("parsed"))
        parts.append(agg.select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                                "raw_non_null", "parsed",
                                (F.col("raw_non_null") - F.col("parsed")).alias("unparsed")))
    return union_all(parts)


# Rows that cleaning and the joins lose

def post_id_repair_audit(raw_posts: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Every distinct complete raw post id, its repaired form, whether the
    rewrite changes it or collides with another id, and whether events use it."""
    ids = (_complete(raw_posts, "posts").select(F.col("post_id").alias("raw_post_id")).distinct()
           .withColumn("repaired_id", repair_post_id("raw_post_id")))
    # A collision group holds the raw ids sharing a repaired id: a handful at most.
    sharing = F.count(F.lit(1)).over(Window.partitionBy("repaired_id"))
    status = (F.when(sharing > 1, "collision")
              .when(F.col("repaired_id") != F.col("raw_post_id"), "rewritten")
              .otherwise("unchanged"))
    engaged = clean_events.select(F.col("post_id").alias("repaired_id")).distinct() \
        .withColumn("has_events", F.lit(True))
    audited = ids.withColumn("status", status).join(engaged, "repaired_id", "left")
    return audited.select("raw_post_id", "repaired_id", "status",
                          F.coalesce("has_events", F.lit(False)).alias("has_events"))


def orphan_engagement(clean_posts: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Scored events whose post_id matches no clean post."""
    # Dealing the ids anew leaves the join free to split a post with very many events.
    posts = clean_posts.select("post_id").hint("rebalance")
    return scored_only(clean_events).join(posts, "post_id", "left_anti").select(
        "engagement_id", "post_id", "engagement_type", "engagement_score")


def posts_without_engagement(clean_posts: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Clean posts that drew no scored event."""
    engaged = scored_only(clean_events).select("post_id").distinct()
    return clean_posts.join(engaged, "post_id", "left_anti").select(
        "post_id", "user_id", "category", "region", "created_at")


def profiles_without_posts(clean_posts: DataFrame, clean_users: DataFrame) -> DataFrame:
    """Clean profiles that authored no clean post."""
    authors = clean_posts.select(F.col("user_id").alias("creator_user_id")).distinct()
    return clean_users.join(authors, "creator_user_id", "left_anti").select(
        "creator_user_id", "username")


def conflicting_profile_duplicates(raw_users: DataFrame) -> DataFrame:
    """User ids exported with several distinct rows, and the columns that differ.

    A column differs when its non-NULL values are not all equal, or when it
    is NULL on some rows and not on others.
    """
    cols = raw_users.columns
    # Non-NULL values differ when their minimum and maximum differ; NULL
    # differs from a value when only some rows are NULL. Only one distinct
    # count (of whole rows) is needed, so the rows are not expanded per column.
    rows = F.count(F.lit(1))
    differs = {c: (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < rows))
               for c in cols if c != "user_id"}
    agg = raw_users.groupBy("user_id").agg(
        rows.alias("raw_rows"),
        F.count_distinct(F.struct(*cols)).alias("versions"),
        *[F.coalesce(d, F.lit(False)).alias(f"_d_{c}") for c, d in differs.items()])
    names = F.array_compact(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in differs]))
    return agg.where(F.col("versions") >= 2).select(
        "user_id", "raw_rows", "versions", names.alias("differing_columns"))


def quarantine(raw: RawExports, clean_posts: DataFrame,
               weights: dict[str, int] = SCORE_WEIGHTS) -> DataFrame:
    """Rejected raw rows counted per (source, record_key, reason).

    Each row gets the first reason that applies: missing_required, then
    duplicate (copies beyond the first complete one), then for engagement
    unscored_type and orphan_post. Rows with no reason are the valid rows
    that cleaning passes on.

    One aggregation per export, by its key, counts the incomplete and the
    complete rows of each key (and, for events, takes the complete copy's
    type and post id); the reasons are then read off each key's row. Only
    the orphan check joins, against the distinct clean post ids.
    """
    parts = []
    for name, df in raw.items():
        key = KEY_COLUMNS[name]
        complete = ~_any_null(REQUIRED_COLUMNS[name])
        extra = []
        if name == "engagement":
            extra = [F.min(F.when(complete, F.col("post_id"))).alias("_post_id"),
                     F.min(F.when(complete, normalize_text("engagement_type"))).alias("_type")]
        per_key = df.groupBy(key).agg(F.count_if(~complete).alias("_missing"),
                                      F.count_if(complete).alias("_copies"), *extra)
        reasons = [F.struct(F.lit("missing_required").alias("reason"),
                            F.col("_missing").alias("n")),
                   F.struct(F.lit("duplicate").alias("reason"),
                            (F.col("_copies") - 1).alias("n"))]
        if name == "engagement":
            posts = clean_posts.select(F.col("post_id").alias("_post_id"),
                                       F.lit(True).alias("_post")).distinct()
            per_key = per_key.join(posts, "_post_id", "left")
            scored = F.col("_type").isin(list(weights))
            kept = F.col("_copies") > 0
            reasons += [
                F.struct(F.lit("unscored_type").alias("reason"),
                         F.when(kept & ~scored, 1).otherwise(0).alias("n")),
                F.struct(F.lit("orphan_post").alias("reason"),
                         F.when(kept & scored & F.col("_post").isNull(), 1).otherwise(0)
                         .alias("n"))]
        exploded = per_key.select(F.col(key).alias("record_key"),
                                  F.inline(F.array(*reasons)))
        parts.append(exploded.where(F.col("n") > 0).select(
            F.lit(name).alias("source"), "record_key", "reason",
            F.col("n").cast("bigint").alias("n")))
    return union_all(parts)


def _checks(name: str, frame: DataFrame, checks: list[str]) -> DataFrame:
    """Unpivot a one-row aggregate into (table_name, check, n) rows."""
    rows = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("n"))
                     for c in checks])
    return frame.select(F.lit(name).alias("table_name"), F.inline(rows))


def data_quality_report(raw: RawExports, clean_posts: DataFrame, clean_events: DataFrame,
                        clean_users: DataFrame) -> DataFrame:
    """Counts of each defect per export; every defined check appears, zeros included.

    Each table is read in few passes: one aggregation over the raw rows
    (rows, incomplete, duplicate, bad_integer), and one over the clean rows
    joined to the key set they are checked against (bad_time, no_profile,
    unscored, orphan). Every aggregation is a single row, so nothing but the
    counts leaves the tasks.
    """
    parts = []
    for name, df in raw.items():
        key, required = KEY_COLUMNS[name], REQUIRED_COLUMNS[name]
        complete = ~_any_null(required)
        base = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~complete).alias("incomplete"),
            (F.count_if(complete) - F.count_distinct(F.when(complete, F.col(key))))
            .alias("duplicate"),
            F.count_if(is_lenient_int(INTEGER_TEXT_COLUMNS[name]) == F.lit(False))
            .alias("bad_integer"))
        parts.append(_checks(name, base, ["rows", "incomplete", "duplicate", "bad_integer"]))

    def bad_time(col: str, parser) -> Column:
        return F.count_if(F.col(col).isNotNull() & parser(col).isNull()).alias("bad_time")

    profiles = clean_users.select(F.col("creator_user_id").alias("user_id"),
                                  F.lit(True).alias("_profile"))
    posts = clean_posts.join(profiles.hint("rebalance"), "user_id", "left").agg(
        bad_time("created_at", parse_event_time),
        F.count_if(F.col("_profile").isNull()).alias("no_profile"))
    parts.append(_checks("posts", posts, ["bad_time", "no_profile"]))

    # Two posts may share an id after its rewrite; an event on it is still one event.
    post_ids = clean_posts.select("post_id").distinct().withColumn("_post", F.lit(True)).hint("rebalance")
    events = clean_events.join(post_ids, "post_id", "left").agg(
        bad_time("timestamp", parse_event_time),
        F.count_if(F.col("engagement_score") <= 0).alias("unscored"),
        F.count_if((F.col("engagement_score") > 0) & F.col("_post").isNull()).alias("orphan"))
    parts.append(_checks("engagement", events, ["bad_time", "unscored", "orphan"]))

    users = clean_users.agg(bad_time("join_date", parse_join_date))
    parts.append(_checks("users", users, ["bad_time"]))
    return union_all(parts)


def activity_key_skew(activity: DataFrame, n: int = 10,
                      key_columns: tuple[str, ...] = ("post_id", "user_id", "category")) -> DataFrame:
    """The ``n`` heaviest values of each key column with their share of all rows."""
    long = activity.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("key_column"), F.col(c).alias("key_value"))
        for c in key_columns])).alias("_k")).select("_k.key_column", "_k.key_value")
    counts = long.groupBy("key_column", "key_value").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("key_column").agg(F.sum("rows").alias("_all"))
    top = top_n_per_group(counts, ["key_column"], n,
                          [F.col("rows").desc(), F.col("key_value").asc()])
    return top.join(totals, "key_column").select(
        "key_column", "rank", "key_value", "rows",
        (F.col("rows") / F.col("_all")).cast("double").alias("share"))
