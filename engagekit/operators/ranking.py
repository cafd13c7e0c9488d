"""Ranking operators that stay distributed however large a group grows.

* ``top_n`` and ``top_n_per_group`` keep the first n rows in a total order.
  Spark plans them as a map-side partial top-n before the shuffle, so a
  group never ships more than n rows per map task.
* ``rank_within_groups`` gives each row 1 + the number of rows in its group
  with a strictly higher value. It ranks a histogram of distinct values per
  group (bounded by the value range, not by the group size) and joins it
  back, instead of sorting a whole group in one task.
* ``running_position`` numbers rows in one global order and keeps a running
  sum: a range-partitioned sort, per-partition offsets from a tiny table of
  partition totals, and per-partition numbering. No step gathers the data
  into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.session import checkpoint_root


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` (a total order), numbered 1..n."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], n: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n.

    The filter on ``row_number`` lets the optimizer insert a partial
    per-group limit before the shuffle (WindowGroupLimit).
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= n)


def rank_within_groups(df: DataFrame, group: Sequence[str], value: str,
                       rank_col: str = "rank") -> DataFrame:
    """Competition rank by ``value`` descending within each group; ties share a rank."""
    keys = list(group)
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*keys).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = hist.select(*keys, value,
                        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1)
                        .cast("int").alias(rank_col))
    # Null-safe equality, so a NULL group (such as an unknown region) is ranked too.
    r = ranks.select(*[F.col(c).alias(f"_r_{c}") for c in [*keys, value]], rank_col)
    cond = None
    for c in [*keys, value]:
        eq = df[c].eqNullSafe(r[f"_r_{c}"])
        cond = eq if cond is None else cond & eq
    return df.join(r, cond, "inner").drop(*[f"_r_{c}" for c in [*keys, value]])


def running_position(df: DataFrame, order: Sequence[Column], value: str,
                     position_col: str = "position", running_col: str = "running",
                     total_col: str | None = None,
                     num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in a global total order and a running sum of ``value``.

    With ``total_col`` the grand total of ``value`` is added as well.

    The sorted, partition-tagged rows are checkpointed to the shared
    checkpoint folder, so the partition of every row is fixed before the
    partition offsets are computed from it.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id()))
    tagged = tagged.checkpoint(eager=True)
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = tagged.select(
        "*",
        F.row_number().over(Window.partitionBy("_part").orderBy(*order)).alias("_pos"),
        F.sum(value).over(within).alias("_run"))
    totals = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"),
                                         F.sum(value).alias("_sum"))
    # The partition totals table has one row per shuffle partition, so
    # windows over it and its broadcast are bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_cnt_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.sum("_sum").over(Window.partitionBy()).alias("_grand_total"))
    joined = local.join(F.broadcast(offsets), "_part")
    out = joined.withColumn(position_col, (F.col("_cnt_before") + F.col("_pos")).cast("bigint"))
    out = out.withColumn(running_col, F.col("_sum_before") + F.col("_run"))
    if total_col:
        out = out.withColumn(total_col, F.col("_grand_total"))
    return out.drop("_part", "_pos", "_run", "_cnt_before", "_sum_before", "_grand_total")
