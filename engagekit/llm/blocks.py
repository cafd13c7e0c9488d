"""Comparing the members of candidate groups with each other in tasks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a block on average; a task compares the members of two blocks.
BLOCK = 96


def candidate_groups(keys: DataFrame) -> DataFrame:
    """(center, id): for each id the smallest ids it shares a bucket with, itself included.

    ``keys`` has the columns ``bucket`` and ``id``. Any two ids that share a
    bucket share its smallest id as a center, so comparing within the groups of
    the centers compares every such pair, though an id that meets the same
    others in many buckets is in few groups. Groups of one id are left out.
    """
    centers = keys.groupBy("bucket").agg(F.min("id").alias("center"), F.max("id").alias("last")).where("center < last")
    return keys.join(centers.drop("last"), "bucket").select("center", "id").distinct()


def block_pairs(groups: DataFrame) -> DataFrame:
    """(center, id, n, own, one, two): the pairs of blocks in which an id is compared.

    A group is cut into blocks by a hash of the id; every two blocks, and each
    block with itself if it is the only one, meet in one task. So no task grows
    with the group.
    """
    sizes = groups.groupBy("center").agg(F.ceil(F.count("*") / BLOCK).alias("n"))
    # Dealing the sizes anew leaves the join free to split a very large group.
    cut = groups.join(sizes.hint("rebalance"), "center").withColumn("own", F.pmod(F.xxhash64("id"), "n"))
    return (cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
            .where("n = 1 or own != other")
            .select("center", "id", "n", "own", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of few links that connect what the symmetric matrix connects."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1, initial=len(linked)))
        least = least[least]
        if (least == label).all():
            return np.flatnonzero(label != np.arange(len(label))), label[label != np.arange(len(label))]
        label = least
