"""Cleaning of the three raw exports.

The order of the steps is part of the result: casts first, then the
required-column check, then deduplication, then text normalisation (and,
for posts, the id rewrite). Trimming after deduplication means rows that
differ only in padding are still distinct rows before normalisation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.scoring import SCORE_WEIGHTS, engagement_score
from engagekit.functions.text import lenient_int, normalize_text, repair_post_id
from engagekit.operators.dedupe import drop_copies, least_row_per_key, require
from engagekit.sources.schemas import REQUIRED_COLUMNS

POST_COLUMNS = ["post_id", "user_id", "category", "post_type", "content_length",
                "created_at", "region"]
ENGAGEMENT_COLUMNS = ["engagement_id", "post_id", "engagement_type", "engagement_value",
                      "user_id", "timestamp"]
USER_COLUMNS = ["creator_user_id", "username", "country", "account_type",
                "followers_count", "join_date"]

#: Order in which conflicting profile rows are compared to pick the survivor.
USER_SURVIVOR_ORDER = ["username", "country", "account_type", "followers_count", "join_date"]


def _subset(all_columns: list[str], columns: list[str] | None, key: str) -> list[str]:
    """The columns to keep, in table order; the key is always kept."""
    if columns is None:
        return list(all_columns)
    unknown = set(columns) - set(all_columns)
    if unknown:
        raise ValueError(f"unknown columns {sorted(unknown)}")
    return [c for c in all_columns if c == key or c in columns]


def clean_posts(raw: DataFrame, columns: list[str] | None = None,
                unique: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """One normalised row per raw post id, with the id in the form events use.

    Requires post_id, user_id and category; content_length becomes an int by
    the lenient rule; category, post_type and region are space-trimmed and
    upper-cased; every 'P100' in the id becomes 'P1'. Two raw ids that
    rewrite alike both stay, so post_id may repeat.

    ``columns`` keeps only those clean columns (post_id always). Repeated
    rows are copies, so deduplicating fewer columns is just as exact and
    shuffles less. ``unique`` may give another way to keep one row per key, such as
    that of a stream.
    """
    keep = _subset(POST_COLUMNS, columns, "post_id")
    posts = require(raw.select(*POST_COLUMNS), REQUIRED_COLUMNS["posts"]).select(*keep)
    if "content_length" in keep:
        posts = posts.withColumn("content_length", lenient_int("content_length"))
    posts = unique(posts, "post_id") if unique else drop_copies(posts, ["post_id"])
    exprs = {
        "post_id": repair_post_id("post_id").alias("post_id"),
        "category": normalize_text("category").alias("category"),
        "post_type": normalize_text("post_type").alias("post_type"),
        "region": normalize_text("region").alias("region"),
    }
    return posts.select(*[exprs.get(c, F.col(c)) for c in keep])


def clean_engagement(raw: DataFrame, weights: dict[str, int] = SCORE_WEIGHTS,
                     keep_export_time: bool = False, carry: tuple[str, ...] = (),
                     columns: list[str] | None = None, unique: bool = True) -> DataFrame:
    """One scored row per engagement id.

    Requires engagement_id, post_id and engagement_type; engagement_value
    becomes an int by the lenient rule; the type is space-trimmed and
    upper-cased and scored by ``weights`` (other types score 0 and stay).
    Ids and times are never trimmed. ``keep_export_time`` carries
    ``exported_at`` along (repeated rows share it), as does ``carry`` for
    other columns that repeated rows share.

    ``columns`` keeps only those clean columns (engagement_id always;
    engagement_score whenever engagement_type is kept), which makes the
    deduplication shuffle narrower. With ``unique`` off, repeated rows stay and
    nothing is shuffled: for reports that only ask who or what is present.
    """
    keep = _subset(ENGAGEMENT_COLUMNS, columns, "engagement_id")
    extra = (["exported_at"] if keep_export_time else []) + list(carry)
    events = require(raw.select(*ENGAGEMENT_COLUMNS, *extra),
                     REQUIRED_COLUMNS["engagement"]).select(*keep, *extra)
    if "engagement_value" in keep:
        events = events.withColumn("engagement_value", lenient_int("engagement_value"))
    if unique:
        events = drop_copies(events, ["engagement_id"])
    if "engagement_type" not in keep:
        return events
    events = events.withColumn("engagement_type", normalize_text("engagement_type"))
    return events.withColumn("engagement_score", engagement_score("engagement_type", weights))


def clean_users(raw: DataFrame) -> DataFrame:
    """One deterministic profile row per creator id.

    The key is renamed creator_user_id; followers_count becomes an int by the
    lenient rule; rows without an id or username are dropped; among the rest
    the least row by (username, country, account_type, followers_count,
    join_date) survives. No text is trimmed or case-changed.
    """
    users = (raw.select("user_id", "username", "country", "account_type",
                        "followers_count", "join_date")
             .withColumnRenamed("user_id", "creator_user_id")
             .withColumn("followers_count", lenient_int("followers_count")))
    users = require(users, ["creator_user_id", "username"])
    return least_row_per_key(users, "creator_user_id", USER_SURVIVOR_ORDER).select(*USER_COLUMNS)


def scored_only(df: DataFrame) -> DataFrame:
    """Keep events of a known type (positive score)."""
    return df.where(F.col("engagement_score") > 0)
