"""Row requirements and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL.

    Written as IS NOT NULL conditions (rather than ``dropna``) so that they
    reach the Parquet scan as pushed filters.
    """
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables whose rows sharing a key are copies.

    Because copies are identical, removing duplicate rows keeps exactly one
    row per key. Grouping on the whole row runs as a hash aggregation with
    map-side combining (``dropDuplicates(keys)`` would need a sort-based
    ``first`` per column); a key holds at most its few copies, so there is
    no hot group.
    """
    return df.distinct()


def least_row_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is least by ``order`` (NULL before any value).

    Deterministic under any partitioning or input order: the survivor is the
    minimum of a struct, compared field by field, text by code point. The
    aggregate also tells the optimizer that the result is unique on ``key``.
    """
    rest = [c for c in df.columns if c != key]
    ordered = list(order) + [c for c in rest if c not in order]
    least = F.min(F.struct(*[F.col(c) for c in ordered])).alias("_least")
    picked = df.groupBy(key).agg(least)
    return picked.select(key, *[F.col(f"_least.{c}").alias(c) for c in rest])
