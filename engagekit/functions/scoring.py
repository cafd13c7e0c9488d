"""Engagement scoring and creator size tiers as native expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Score of each normalised engagement type; any other type scores 0.
SCORE_WEIGHTS: dict[str, int] = {"LIKE": 1, "COMMENT": 2, "SHARE": 3}

#: Follower bounds of the size tiers: below 1000 SMALL, below 10000 MEDIUM,
#: otherwise LARGE; a missing follower count is UNKNOWN.
TIER_BOUNDS: tuple[int, int] = (1000, 10000)
TIER_LABELS: tuple[str, str, str] = ("SMALL", "MEDIUM", "LARGE")
UNKNOWN_TIER = "UNKNOWN"


def engagement_score(c: Column | str, weights: Mapping[str, int] = SCORE_WEIGHTS,
                     default: int = 0) -> Column:
    """Score of a normalised engagement type; ``default`` for other types."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for kind, weight in weights.items():
        expr = (F.when(col == kind, F.lit(weight)) if expr is None
                else expr.when(col == kind, F.lit(weight)))
    if expr is None:
        return F.lit(default).cast("int")
    return expr.otherwise(F.lit(default)).cast("int")


def creator_size(c: Column | str, bounds: Sequence[int] = TIER_BOUNDS,
                 labels: Sequence[str] = TIER_LABELS,
                 unknown: str = UNKNOWN_TIER) -> Column:
    """Tier label of a follower count; negative counts are the smallest tier."""
    col = F.col(c) if isinstance(c, str) else c
    expr = F.when(col.isNull(), F.lit(unknown))
    for bound, label in zip(bounds, labels):
        expr = expr.when(col < bound, F.lit(label))
    return expr.otherwise(F.lit(labels[len(bounds)]))
