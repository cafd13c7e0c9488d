"""Materialisation and partition-layout operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.operators.ranking import running_position


@contextmanager
def materialized(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
                 ) -> Iterator[DataFrame]:
    """Compute ``df`` once, share it with every action in the block, then release it.

    Blocks lost with an executor are recomputed from the plan, so the cache
    is an accelerator, never the only copy.
    """
    cached = df.persist(level)
    cached.count()
    try:
        yield cached
    finally:
        cached.unpersist()


def partition_report(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition (partition_id, rows), which also shows skew."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count(F.lit(1)).alias("rows"))


#: Bits of each column's place in the interleaved order.
_BITS = 10


def value_places(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each value's place among the values of its column, as the share of rows before it
    (_column, _value, _place). NULL is a value of its own."""
    values = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("_column"), F.col(c).cast("string").alias("_value"))
                                          for i, c in enumerate(columns)])))
    counts = values.groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_n"))
    rows = running_position(counts, [F.col("_column"), F.col("_value")], "_n", running_col="_until", total_col="_all")
    # All columns have as many values as there are rows, so each takes an equal stretch.
    middle = F.col("_until") - F.col("_n") / 2 - F.col("_column") * F.col("_all") / len(columns)
    return rows.select("_column", "_value", F.least(F.lit((1 << _BITS) - 1), F.floor(middle * len(columns) / F.col("_all") * (1 << _BITS))).alias("_place"))


def interleaved_place(df: DataFrame, columns: Sequence[str], places: DataFrame, name: str = "place") -> DataFrame:
    """Add a number that orders rows along a curve through all of ``columns``.

    The bits of the values' ``places`` (see ``value_places``) are interleaved. Rows that lie
    close on the curve agree in all columns nearly, so a table cut into files along it can be
    searched by any of them. Store the places first: their size is known then, and while they
    are few, no row of the table is moved to meet them.
    """
    place = F.lit(0).cast("long")
    for i, column in enumerate(columns):
        own = places.where(F.col("_column") == i).select(F.col("_value").alias(f"_value{i}"), F.col("_place").alias(f"_place{i}"))
        df = df.join(own.hint("rebalance"), df[column].cast("string").eqNullSafe(own[f"_value{i}"])).drop(f"_value{i}")
        for bit in range(_BITS):
            place += F.getbit(f"_place{i}", F.lit(bit)).cast("long") * (1 << (bit * len(columns) + i))
    return df.withColumn(name, place).drop(*[f"_place{i}" for i in range(len(columns))])
