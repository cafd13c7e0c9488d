"""Declared schemas of the three raw exports.

Every exported column is text exactly as exported, except the engagement
export time. Declaring the schemas avoids an inference pass over the data
and keeps dirty values (``'N/A'``, ``' 2'``) intact for the cleaning rules.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


POSTS_SCHEMA = T.StructType(_text(
    "post_id", "user_id", "category", "post_type", "content_length",
    "created_at", "region", "title"))

ENGAGEMENT_SCHEMA = T.StructType(_text(
    "engagement_id", "post_id", "engagement_type", "engagement_value",
    "user_id", "timestamp") + [T.StructField("exported_at", T.TimestampType(), True)])

USERS_SCHEMA = T.StructType(_text(
    "user_id", "username", "country", "account_type", "followers_count", "join_date"))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "posts": POSTS_SCHEMA,
    "engagement": ENGAGEMENT_SCHEMA,
    "users": USERS_SCHEMA,
}

#: Columns a row must have to survive cleaning, per export.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "posts": ["post_id", "user_id", "category"],
    "engagement": ["engagement_id", "post_id", "engagement_type"],
    "users": ["user_id", "username"],
}

#: The key column of each export (its first column).
KEY_COLUMNS: dict[str, str] = {
    "posts": "post_id",
    "engagement": "engagement_id",
    "users": "user_id",
}

#: Integer-text column of each export, cast by the lenient rule.
INTEGER_TEXT_COLUMNS: dict[str, str] = {
    "posts": "content_length",
    "engagement": "engagement_value",
    "users": "followers_count",
}
